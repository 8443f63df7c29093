import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfledger.sources.csv_files import write_csv
from shelfledger.sources.layout import write_table
from tests.comparison import assert_same_rows


def test_overwrite_replaces_table_and_archives_previous_version(spark, tmp_path):
    path = str(tmp_path / "report.parquet")
    original_df = write_table(spark.range(2), path).cache()
    assert original_df.count() == 2
    assert_same_rows(write_table(spark.range(5, 6), path), [(5,)])
    original_df.unpersist()
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "report.parquet",
        "_replaced",
    }
    (archived_path,) = tmp_path.glob("_replaced/*/report.parquet")
    assert_same_rows(spark.read.parquet(str(archived_path)), [(0,), (1,)])


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "report.parquet")
    write_table(spark.range(2), path)
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        write_table(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"), path
        )
    assert_same_rows(spark.read.parquet(path), [(0,), (1,)])


def test_csv_export_archives_unrelated_files_in_output_directory(spark, tmp_path):
    (tmp_path / "listings").mkdir()
    (tmp_path / "listings" / "notes.txt").write_text("mine")
    assert_same_rows(write_csv(spark.range(1), str(tmp_path / "listings")), [(0,)])
    (notes_path,) = tmp_path.glob("_replaced/*/listings/notes.txt")
    assert notes_path.read_text() == "mine"
