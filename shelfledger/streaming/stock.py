"""Streaming jobs for the ``stock_updates`` feed, which has at-least-once delivery and late data.

There is no watermark: each update is counted exactly once, however late it or a duplicate arrives.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.operators.joins import prefilter_by_keys
from shelfledger.operators.updates import validate_stock_updates
from shelfledger.schema import PRODUCTS, STOCK_UPDATE_TYPES
from shelfledger.sources.publish import Draft
from shelfledger.sources.tables import read_stream
from shelfledger.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    maintain_tables,
    merge,
    sum_by,
)


def stream_stock_levels(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each product's running balance in ``stock_levels`` and flag negative balances.

    Valid updates are always applied. Invalid ones are written to ``unusable_stock_updates``.
    """

    def compute_balances(df: DataFrame) -> DataFrame:
        totals = sum_by(df.drop("oversold"), ["product_id"])
        return totals.withColumn("oversold", col("balance") < 0)

    def stage_changes(batch_df: DataFrame, draft: Draft) -> None:
        updates = validate_stock_updates(
            batch_df, _get_batch_products(batch_df, draft).select("product_id")
        )
        changes = updates.filter("problem IS NULL").selectExpr(
            "product_id", "1 AS update_count", "qty_change AS balance"
        )
        if "stock_levels" not in draft.base:
            opening_balances = draft.base[PRODUCTS.stored].selectExpr(
                "product_id", "0", "stock_qty"
            )
            changes = changes.union(opening_balances)
        merge(draft, "stock_levels", changes, ["product_id"], compute_balances)
        draft.append("unusable_stock_updates", updates.filter("problem IS NOT NULL"))

    stream = _read_update_stream(spark, incoming or source, files_per_batch)
    tables = maintain_tables(
        stream, source, target, "stock_levels", stage_changes, every, large_state=True
    )
    return tables["stock_levels"]


def stream_daily_stock_movement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the units added and removed per day and category in ``daily_stock_movement``.

    Updates are grouped by their UTC issue date, so a late update corrects an earlier day's totals.
    """
    keys = ["movement_date", "category"]

    def stage_changes(batch_df: DataFrame, draft: Draft) -> None:
        movements = (
            batch_df.dropna(subset=["qty_change", "issued_at"])
            .join(_get_batch_products(batch_df, draft), "product_id")
            .selectExpr(
                "date(issued_at) AS movement_date",
                "category",
                "1 AS update_count",
                "greatest(qty_change, 0) AS units_in",
                "greatest(-bigint(qty_change), 0) AS units_out",
            )
        )
        merge(
            draft, "daily_stock_movement", movements, keys, partial(sum_by, keys=keys)
        )

    stream = _read_update_stream(spark, incoming or source, files_per_batch)
    tables = maintain_tables(
        stream, source, target, "stock_movement", stage_changes, every, large_state=True
    )
    return tables["daily_stock_movement"]


def _read_update_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    stream = read_stream(
        spark, folder, "stock_updates", STOCK_UPDATE_TYPES, files_per_batch
    )
    return deduplicate_stream(stream, ["update_id"])


def _get_batch_products(batch_df: DataFrame, draft: Draft) -> DataFrame:
    return prefilter_by_keys(
        draft.base[PRODUCTS.stored], batch_df.select("product_id"), batch_df.count()
    )
