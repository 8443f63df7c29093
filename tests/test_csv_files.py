"""Tests for reading and writing CSV files. Malformed records are synthetic and intentional."""

import csv
import gzip
import io
from collections import Counter
from math import inf, nan
from pathlib import Path
from random import Random

import pandas as pd
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from shelfledger.functions.csv_fields import MISSING_TOKENS
from shelfledger.plans import listing_files
from shelfledger.schema import LISTING_TYPES
from shelfledger.sources import csv_files
from tests.comparison import assert_same_rows, sum_plan_metric, collect_rows
from tests.tables import listing, write_tables

HEADER = ",".join(LISTING_TYPES)


def write(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def as_csv(rows, line_end="\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_records_when_splits_start_inside_quotes(
    spark, settings, tmp_path, line_end
):
    rng = Random(3)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "a", " ", "\\", "é"]
    rows = [
        (
            number,
            *(
                "".join(rng.choices(tokens, k=rng.choice([1, 4, 9, 300])))
                for _ in range(2)
            ),
        )
        for number in range(40)
    ]
    path = write(tmp_path / "one.csv", as_csv([("n", "a", "b"), *rows], line_end))
    settings({"spark.sql.files.maxPartitionBytes": "150"})
    assert spark.read.text(path).rdd.getNumPartitions() > 30
    assert_same_rows(csv_files.read_csv(spark, path, {"n": "bigint"}), rows)


def test_records_are_numbered_by_line_across_files(spark, tmp_path):
    write(tmp_path / "a.csv", '\ufeffx,"y"\n1,"two\nlines"\n\n3,last')
    write(tmp_path / "b.csv", "")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"x,y\r\nx,y\r\n"))
    columns, records_df = csv_files.read_records(spark, str(tmp_path))
    assert columns == ["x", "y"]
    assert_same_rows(
        records_df, [(2, '1,"two\nlines"'), (4, ""), (5, "3,last"), (7, "x,y")]
    )


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path):
    text = 'n,t\n1,"never closed\n2,plain\n3,"quoted\nand long"\n4,"open to the end\n5,plain\n'
    df = csv_files.read_csv(spark, write(tmp_path / "a.csv", text), {"n": "bigint"})
    assert_same_rows(df, [(2, "plain"), (3, "quoted\nand long"), (5, "plain")])


def test_stray_quote_does_not_cause_partition_skew(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    valid_rows = [(number, "plain") for number in range(600)]
    path = write(tmp_path / "a.csv", 'n,t\n-1,"stray\n' + as_csv(valid_rows))
    df = csv_files.read_csv(spark, path, {"n": "bigint"})
    rows_with_partition_id = collect_rows(df.selectExpr("*", "spark_partition_id()"))
    assert_same_rows([row[:2] for row in rows_with_partition_id], valid_rows)
    assert (
        max(Counter(row[2] for row in rows_with_partition_id).values())
        < len(valid_rows) / 2
    )


@pytest.mark.parametrize("split_bytes", ["9", "1m"])
def test_quarantines_whole_record_with_text_after_closing_quote(
    spark, settings, tmp_path, split_bytes
):
    bad_record = '1,a,c,5,,4,"line one\n77\nline three"x,s,v,i'
    path = write(tmp_path / "raw" / "a.csv", f"\n \r\n{HEADER}\n{bad_record}\n2,b\n")
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    valid_df = listing_files.read_listings_csv(spark, path, str(tmp_path))
    assert collect_rows(valid_df.select("product_id", "title")) == [(2, "b")]
    assert collect_rows(spark.read.parquet(str(tmp_path / "bad_records.parquet"))) == [
        (4, bad_record)
    ]


def test_malformed_and_oversized_records_do_not_depend_on_split_size(
    spark, settings, tmp_path
):
    tokens = ['"', ',"', '",', '"\n', "\n", "\n", "\n", "ab", "plain text"]
    path = write(tmp_path / "a.csv", "x\n" + "".join(Random(8).choices(tokens, k=900)))
    expected = collect_rows(
        csv_files.read_records(spark, path, max_record_bytes=30).rows
    )
    multiline_records = [text for _, text in expected if "\n" in text]
    assert len(multiline_records) > 10 and max(map(len, multiline_records)) < 30
    settings({"spark.sql.files.maxPartitionBytes": "41"})
    assert_same_rows(
        csv_files.read_records(spark, path, max_record_bytes=30).rows, expected
    )


def test_only_records_that_cross_a_split_are_shuffled(spark, settings, tmp_path):
    path = write(
        tmp_path / "a.csv", as_csv([("n", "t"), *((n, "a\nb\nc") for n in range(2000))])
    )
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    records_df = csv_files.read_records(spark, path).rows
    assert len(records_df.collect()) == 2000
    num_splits = spark.read.text(path).rdd.getNumPartitions()
    assert (
        0
        < sum_plan_metric(records_df, "Exchange", "shuffleRecordsWritten")
        < 2 * num_splits
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write(tmp_path / "a.csv", "x,y\n1,2\n")
    write(tmp_path / "b.csv", "y,x\n1,2\n")
    with pytest.raises(PySparkException, match="different header"):
        csv_files.read_records(spark, str(tmp_path)).rows.collect()


def test_header_allows_empty_column_name_but_rejects_duplicates(spark, tmp_path):
    df = csv_files.read_csv(
        spark, write(tmp_path / "a.csv", ",x\n0,1\n"), {"x": "bigint"}
    )
    assert (df.columns, collect_rows(df)) == (["", "x"], [("0", 1)])
    with pytest.raises(ValueError, match="repeats"):
        csv_files.read_records(spark, write(tmp_path / "b.csv", "x,y,x\n1,2,3\n"))


def test_types_are_inferred_from_every_value(spark, tmp_path):
    text = "id,unit price,a.b,no`ne,big\n1,NA,7,,1\n 2 ,1e3,7x,N/A,9223372036854775808\n3\n"
    df = csv_files.read_csv(spark, write(tmp_path / "a.csv", text))
    assert df.dtypes == [
        ("id", "bigint"),
        ("unit price", "double"),
        ("a.b", "string"),
        ("no`ne", "string"),
        ("big", "double"),
    ]
    assert_same_rows(
        df,
        [
            (1, None, "7", None, 1.0),
            (2, 1e3, "7x", None, 2.0**63),
            (3, None, None, None, None),
        ],
    )


@hypothesis_settings(max_examples=3, deadline=None, suppress_health_check=HealthCheck)
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.floats(allow_nan=False),
            st.text('",\\\r\n\t #aNA😀\x00'),
        ),
        min_size=60,
    )
)
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("round_trip"))
    saved_df = csv_files.write_csv(
        spark.createDataFrame(rows, "n long, x double, text string"), path
    )
    expected = [(n, x, None if text in MISSING_TOKENS else text) for n, x, text in rows]
    assert_same_rows(saved_df, expected)
    assert_same_rows(csv_files.read_csv(spark, path, dict(saved_df.dtypes)), expected)


def test_export_reads_consistently_with_column_pruning(spark, awkward):
    saved_df = listing_files.export_listings_csv(spark, awkward)
    full_rows = collect_rows(saved_df)
    assert saved_df.count() == len(full_rows)
    for position, name in enumerate(saved_df.columns):
        assert_same_rows(saved_df.select(name), [(row[position],) for row in full_rows])


def test_export_is_readable_by_pandas_and_overwritten_on_rerun(spark, tmp_path):
    titles = ['12" pan, "big"\\', " padded ", "two\r\nlines", "  "]
    listings = [
        listing(2**62 + i, title, price=price)
        for i, (title, price) in enumerate(zip(titles, [inf, -inf, nan, 1e22]))
    ]
    source = write_tables(tmp_path / "source", listings=listings)
    target = tmp_path / "csv"
    for _ in range(2):
        listing_files.export_listings_csv(spark, source, str(target))
    pdf = pd.concat(map(pd.read_csv, target.glob("listings/*.csv")))
    assert list(pdf.columns) == list(LISTING_TYPES)
    assert list(pdf["product_id"]) == [row[0] for row in listings]
    assert list(pdf["title"]) == titles
    # pandas parses an overflowing number as a string; casting to float restores the infinity.
    assert list(pdf["initial_price"].astype(float).fillna(0)) == [inf, -inf, 0, 1e22]


@pytest.fixture
def raw_export(tmp_path):
    records = [
        '1,Kite,Toys,10,,4.5,"good,\nreally",,,,red',
        '1,Kite,Toys,10.00,0,4.5,"good,\nreally",Not Available,NA,,"red"',
        "",
        "2,Pan,Home,cheap,5,3,,,,,blue",
        "3,Cup,Home,NaN,60",
    ]
    return write(
        tmp_path / "raw" / "export.csv", "\n".join([f"{HEADER},colour", *records])
    )


def test_cleaning_preserves_extra_columns_and_writes_reports(
    spark, raw_export, tmp_path
):
    target = tmp_path / "target"
    for _ in range(2):
        cleaned_df = listing_files.clean_listings_csv(spark, raw_export, str(target))
    assert cleaned_df.columns == [*LISTING_TYPES, "colour", "quantity", "total_amount"]
    kite, cup = sorted(cleaned_df.collect())
    assert (kite.discount, kite.seller_name, kite.colour) == (
        0.0,
        "Not Available",
        "red",
    )
    assert kite.total_amount == 10 * kite.quantity
    assert (cup.rating, cup.colour, cup.total_amount) == (None, None, None)

    def read_report(name):
        return spark.read.parquet(str(target / f"{name}.parquet"))

    assert collect_rows(read_report("bad_records")) == [
        (7, "2,Pan,Home,cheap,5,3,,,,,blue")
    ]
    assert collect_rows(read_report("duplicate_rows")) == [(1, 0)]
    missing_stats = collect_rows(read_report("missing_values"))
    assert {("discount", 5, 3, 1, 0), ("rating", 6, 3, 1, 1)} < set(missing_stats)


def test_csv_profile_preview_and_cleaning_report(spark, raw_export, tmp_path):
    columns = listing_files.explore_listings_csv(spark, raw_export).collect()
    profile = {column.column_name: column for column in columns}
    assert (profile["discount"].median, profile["colour"].missing_count) == (30.0, 1)

    head_tail_df = listing_files.listing_head_tail(spark, raw_export, limit=1)
    titles_df = head_tail_df.select("side", "row_index", "title")
    assert_same_rows(titles_df, [("head", 0, "Kite"), ("tail", 2, "Cup")])

    report_df = listing_files.listing_cleaning_report(spark, raw_export, str(tmp_path))
    assert collect_rows(report_df) == [(1, 1, 3, 13, 3, 2, 1, 1, 2, 4.5)]
    categories_df = spark.read.parquet(str(tmp_path / "top_categories.parquet"))
    assert_same_rows(categories_df, [(1, "Home", 1), (2, "Toys", 1)])
    prices_df = spark.read.parquet(str(tmp_path / "most_expensive.parquet"))
    assert_same_rows(prices_df, [(1, "Kite", 10.0), (2, "Cup", None)])


def test_extra_columns_allow_any_name_and_have_inferred_types(spark, tmp_path):
    extra_cols = ["verdict", "record_no", "bad_text", "copies", "row", "digest", "gaps"]
    records = [
        f"1,Kite,Toys,10,,4.5,,,,,a,b,c,d,e,f,{value}" for value in ("50", "50.0", "7")
    ]
    path = write(
        tmp_path / "raw" / "a.csv",
        "\n".join([",".join([HEADER, *extra_cols]), *records]),
    )

    cleaned_df = listing_files.clean_listings_csv(spark, path, str(tmp_path))
    assert_same_rows(
        cleaned_df.select(extra_cols), [(*"abcdef", 50.0), (*"abcdef", 7.0)]
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "duplicate_rows.parquet"))
    ) == [(1, 0)]
    report = listing_files.listing_cleaning_report(spark, path).first()
    assert (report.rows_loaded, report.duplicate_rows, report.rows_kept) == (3, 1, 2)
    profile = (
        listing_files.explore_listings_csv(spark, path)
        .where("column_name = 'gaps'")
        .first()
    )
    assert (profile.data_type, profile.min_value, profile.median) == (
        "double",
        7.0,
        50.0,
    )


def test_schemaless_csv_is_typed_profiled_and_deduplicated(spark, tmp_path):
    path = write(
        tmp_path / "raw" / "a.csv", 'n,unit.price,t\n1,50,a\n1,50.0,a\n4,NA, a\n"x"y\n'
    )
    for _ in range(2):
        profile_df = listing_files.load_undeclared_csv(spark, path, str(tmp_path))
    assert_same_rows(
        profile_df.select(
            "column_name", "data_type", "missing_count", "mean", "q3", "rows_kept"
        ),
        [
            ("n", "bigint", 0, 2.0, 2.5, 2),
            ("unit.price", "double", 1, 50.0, 50.0, 2),
            ("t", "string", 0, None, None, 2),
        ],
    )
    saved_df = spark.read.parquet(str(tmp_path / "distinct_rows.parquet"))
    assert saved_df.columns == ["n", "unit.price", "t"]
    assert_same_rows(saved_df, [(1, 50.0, "a"), (4, None, " a")])
    header_only_profile_df = listing_files.load_undeclared_csv(
        spark, write(tmp_path / "b.csv", "t\n")
    )
    assert collect_rows(header_only_profile_df) == [
        ("t", 1, "string", 0, 0, *[None] * 7, 0)
    ]
