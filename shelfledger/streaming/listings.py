"""Streaming job that cleans and deduplicates listing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, unhex

from shelfledger.operators import cleaning, csv_records
from shelfledger.operators.csv_records import BAD, BLANK, GOOD
from shelfledger.schema import CSV_RECORD_TYPES, LISTING_TYPES
from shelfledger.sources.publish import Draft
from shelfledger.sources.tables import read_stream
from shelfledger.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    maintain_tables,
)


def stream_clean_listings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Fill missing values in ``listing_csv``, deduplicate, and append to ``cleaned_listings``.

    Malformed records go to ``bad_records``. Deduplication spans all batches, and its state stores a
    SHA-256 digest of each listing instead of the full text.
    """
    records_df = read_stream(
        spark, source, "listing_csv", CSV_RECORD_TYPES, files_per_batch
    )
    parsed_df = (
        csv_records.parse_records(records_df, LISTING_TYPES)
        .filter(col("verdict") != BLANK)
        .select("record_no", "verdict", "bad_text", "row.*")
    )
    # Adding 0 normalises -0.0 to 0.0, so that equal numbers serialise identically.
    value_exprs = ", ".join(
        f"{name} + 0 AS {name}" if data_type == "double" else name
        for name, data_type in LISTING_TYPES.items()
    )
    dedup_key_expr = f"IF(verdict = '{BAD}', concat(record_no, ' ', bad_text), to_json(struct({value_exprs})))"
    filled_df = cleaning.fill_listings(parsed_df)
    filled_df = filled_df.withColumn("digest", unhex(sha2(expr(dedup_key_expr), 256)))

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        valid_df = batch_df.filter(col("verdict") == GOOD)
        draft.append("cleaned_listings", valid_df.select(*LISTING_TYPES))
        draft.append("bad_records", csv_records.bad_records(batch_df))

    deduplicated_df = deduplicate_stream(filled_df, ["digest"]).drop("digest")
    tables = maintain_tables(
        deduplicated_df,
        source,
        target,
        "clean_listings",
        stage_batch,
        every,
        large_state=True,
    )
    return tables["cleaned_listings"]
