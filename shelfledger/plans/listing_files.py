"""Jobs that load, profile, clean and export listings as CSV.

``source`` is a CSV file, a folder of CSV files or a glob pattern. It can also be a table folder
whose ``listing_csv`` table holds raw records already extracted from their files. Columns outside
the listing schema pass through with inferred types.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from shelfledger.functions import offers
from shelfledger.functions.sql_text import quoted
from shelfledger.operators import (
    cleaning,
    csv_records,
    listing_highlights,
    profiling,
    ranking,
)
from shelfledger.operators.csv_records import BAD, BLANK, GOOD
from shelfledger.schema import LISTING_CORE_COLUMNS, LISTING_TYPES
from shelfledger.session import run_concurrently
from shelfledger.sources import csv_files, scratch
from shelfledger.sources.layout import write_table
from shelfledger.sources.tables import Source, open_tables, read_table, table_path

BAD_RECORDS = "bad_records"


def read_listings_csv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return valid, typed listings; quarantine bad records in ``target`` with their raw text."""
    target = target or scratch.create_scratch_folder(spark, "listings")
    parsed_df = scratch.save(_parse(_read_listing_records(spark, source)))
    write_table(csv_records.bad_records(parsed_df), table_path(target, BAD_RECORDS))
    return csv_records.select_valid_rows(parsed_df)


def infer_listing_csv_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return each column's inferred type and the value counts used to infer it."""
    records = _read_listing_records(spark, source)
    return csv_records.infer_types(records.rows, records.names)


def listing_head_tail(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return the first and last valid records in file order, indexed among valid records only."""
    records = _read_listing_records(spark, source)
    parsed_df = _parse(records)
    valid_keys_df = parsed_df.filter(col("verdict") == GOOD).select("record_no")
    head_tail_df = ranking.head_and_tail(
        scratch.checkpoint(valid_keys_df), "record_no", limit
    )
    types = dict(csv_records.select_valid_rows(parsed_df).dtypes)
    preview_df = csv_records.parse_records(
        records.rows.join(head_tail_df, "record_no", "semi"), types
    )
    return head_tail_df.join(preview_df, "record_no").select(
        "side", "row_index", "row.*"
    )


def explore_listings_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column before cleaning: type, missing values and summary statistics."""
    valid_df = csv_records.select_valid_rows(
        _parse(_read_listing_records(spark, source))
    )
    # String columns are only profiled for nulls, so the checkpoint can omit their contents.
    string_columns = [
        name for name, data_type in valid_df.dtypes if data_type == "string"
    ]
    compact_df = scratch.checkpoint(
        valid_df.withColumns(
            {name: F.expr(f"nvl2({quoted(name)}, '', NULL)") for name in string_columns}
        )
    )
    return profiling.explore(compact_df)


def clean_listings_csv(
    spark: SparkSession, source: Source, target: str | None = None, *, seed: int = 42
) -> DataFrame:
    """Clean raw listings: fill missing values, deduplicate, add quantity and total, and write CSV.

    Writes the CSV files to ``target/cleaned`` and the tables ``bad_records``, ``missing_values``
    and ``duplicate_rows`` to ``target``. A rerun overwrites all outputs. Returns the written rows.
    """
    target = target or scratch.create_scratch_folder(spark, "cleaned_listings")
    parsed_df = scratch.save(_parse(_read_listing_records(spark, source)))
    valid_df = csv_records.select_valid_rows(parsed_df)
    cleaned_df = cleaning.clean_listings(valid_df)
    written_df = csv_files.write_csv(
        cleaning.with_quantity_and_total(cleaned_df, seed, by_content=True),
        f"{target}/cleaned",
    )
    rows_loaded = valid_df.agg(F.count("*")).scalar()
    row_hashes_df = written_df.select(
        unhex(sha2(to_json(struct("*")), 256)).alias("digest")
    )
    duplicate_counts_df = profiling.duplicate_count(row_hashes_df).select(
        (rows_loaded - col("row_count")).alias("duplicates_before"),
        col("duplicate_rows").alias("duplicates_after"),
    )
    reports = {
        BAD_RECORDS: csv_records.bad_records(parsed_df),
        "missing_values": profiling.missing_counts(valid_df, cleaning.LISTING_FILLS),
        "duplicate_rows": duplicate_counts_df,
    }
    _write_tables(spark, target, reports)
    return written_df


def listing_cleaning_report(
    spark: SparkSession, source: Source, target: str | None = None, *, limit: int = 10
) -> DataFrame:
    """Return a single row of data quality metrics covering each cleaning stage.

    Also writes ``top_categories`` and ``most_expensive`` for the cleaned listings to ``target``.
    """
    target = target or scratch.create_scratch_folder(spark, "cleaning_report")
    parsed_df = _parse(_read_listing_records(spark, source)).select("verdict", "row.*")
    # Rename extra columns by position so that they cannot collide with the metric columns.
    columns = [
        name if name in LISTING_TYPES else f"further_{position}"
        for position, name in enumerate(parsed_df.columns[1:])
    ]
    null_count = F.expr(" + ".join(f"int({column} IS NULL)" for column in columns))
    grouped_df = scratch.checkpoint(
        cleaning.fill_listings(
            parsed_df.toDF("verdict", *columns).withColumn("gaps", null_count)
        )
        .groupBy("verdict", *columns)
        .agg(F.count("*").alias("copies"), F.sum("gaps").alias("missing_before"))
        .withColumn("missing_after", null_count * col("copies"))
        .select(
            "verdict",
            "copies",
            "missing_before",
            "missing_after",
            *LISTING_CORE_COLUMNS,
        )
    )
    is_valid = col("verdict") == GOOD
    highlights = {
        "top_categories": listing_highlights.top_categories(
            grouped_df.filter(is_valid), limit
        ),
        "most_expensive": listing_highlights.most_expensive(
            grouped_df.filter(is_valid), limit
        ),
    }
    _write_tables(spark, target, highlights)

    def sum_if(expr: str, condition: Column) -> Column:
        return F.sum(when(condition, F.expr(expr)))

    counts = {
        "blank_records": sum_if("copies", col("verdict") == BLANK),
        "bad_records": sum_if("copies", col("verdict") == BAD),
        "rows_loaded": sum_if("copies", is_valid),
        "missing_before": sum_if("missing_before", is_valid),
        "missing_after": sum_if("missing_after", is_valid),
        "high_rated": sum_if("copies", is_valid & offers.is_high_rated()),
        "deep_discount": sum_if("copies", is_valid & offers.is_deep_discount()),
        "duplicate_rows": sum_if("copies - 1", is_valid),
        "rows_kept": count_if(is_valid),
    }
    return grouped_df.agg(
        *(coalesce(count, lit(0)).alias(name) for name, count in counts.items()),
        avg(when(is_valid, col("rating"))).alias("average_rating"),
    )


def export_listings_csv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the ``listings`` table as CSV to ``target/listings`` and return the written rows.

    A rerun overwrites the previous export.
    """
    target = target or scratch.create_scratch_folder(spark, "listings_csv")
    return csv_files.write_csv(
        read_table(spark, source, "listings"), f"{target}/listings"
    )


def load_undeclared_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load CSV files with any header, infer the schema from all values, and profile the columns.

    Writes the tables ``distinct_rows`` (deduplicated with numbers compared by value) and
    ``bad_records`` to ``target``. A rerun overwrites both. Returns one row per column.
    """
    target = target or scratch.create_scratch_folder(spark, "undeclared_csv")
    parsed_df = scratch.save(
        csv_files.parse(csv_files.read_records(spark, source), known={})
    )
    valid_df = csv_records.select_valid_rows(parsed_df)
    write_table(csv_records.bad_records(parsed_df), table_path(target, BAD_RECORDS))
    distinct_df = write_table(valid_df.distinct(), table_path(target, "distinct_rows"))
    profile_df = profiling.explore(valid_df).drop("non_null_count")
    return profile_df.withColumn("rows_kept", distinct_df.agg(F.count("*")).scalar())


def _read_listing_records(spark: SparkSession, source: Source) -> csv_files.CsvRecords:
    tables = open_tables(spark, source)
    if "listing_csv" not in tables:
        return csv_files.read_records(spark, source)
    return csv_files.CsvRecords(list(LISTING_TYPES), tables["listing_csv"])


def _parse(records: csv_files.CsvRecords) -> DataFrame:
    return csv_files.parse(records, LISTING_TYPES)


def _write_tables(
    spark: SparkSession, folder: str, tables: dict[str, DataFrame]
) -> None:
    writes = [
        partial(write_table, df, table_path(folder, name))
        for name, df in tables.items()
    ]
    run_concurrently(spark, writes)
