"""Streaming jobs that aggregate, validate and place orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnull, min_by, struct

from shelfledger.operators.joins import union_all, prefilter_by_keys
from shelfledger.operators.key_rules import check_against_stored
from shelfledger.operators.transactions import validate_serially
from shelfledger.plans.order_placement import stage_placed_orders
from shelfledger.plans.sales_reports import status_totals
from shelfledger.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec
from shelfledger.sources.publish import Draft
from shelfledger.sources.scratch import checkpoint, create_scratch_folder
from shelfledger.sources.tables import Tables, open_tables, read_stream
from shelfledger.streaming.runner import FILES_PER_BATCH, maintain_tables, merge, sum_by


def stream_revenue_by_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain order count and revenue per status in ``revenue_by_status`` from ``shop_orders``.

    Includes both orders that arrive as files and orders committed by jobs. After a change that
    rewrites stored orders, such as an update, the totals are fully recomputed.
    """
    target = target or create_scratch_folder(spark, "status_totals")

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.replace("revenue_by_status", batch_df)

    def has_changed() -> bool:
        latest_snapshot = open_tables(spark, source)
        return latest_snapshot.paths(ORDERS.stored) != stream_snapshot.paths(
            ORDERS.stored
        )

    while True:
        stream_snapshot = open_tables(spark, source)
        orders_df = read_stream(
            spark, stream_snapshot, ORDERS.stored, ORDERS.types, files_per_batch
        )
        rewrite_version = stream_snapshot.manifest.rewritten.get(ORDERS.stored)
        job_name = (
            f"status_totals_since_{rewrite_version}"
            if rewrite_version
            else "status_totals"
        )
        tables = maintain_tables(
            status_totals(orders_df),
            source,
            target,
            job_name,
            stage_batch,
            every,
            "complete",
            until=has_changed,
        )
        if not has_changed():
            return tables["revenue_by_status"]


def stream_order_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming order headers and upsert one row per new order into ``order_intake``.

    The valid header with the lowest ``txn_id`` is kept, even if it arrives last, and ``times_sent``
    counts the valid headers. Invalid headers go to ``quarantined_headers`` with a violated rule.
    """
    headers = read_stream(
        spark,
        incoming or source,
        ORDERS.incoming,
        ORDERS.incoming_types,
        files_per_batch,
    )

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        keys = {
            CUSTOMERS: batch_df.select("customer_id"),
            ORDERS: batch_df.select("order_id"),
        }
        stored_tables = _prune_stored_tables(draft.base, keys)
        checked_df = checkpoint(check_against_stored(batch_df, ORDERS, stored_tables))
        is_valid = isnull("broken_rule")
        valid_df = checked_df.filter(is_valid).selectExpr(
            *ORDERS.columns, "txn_id", "1L AS times_sent"
        )
        merge(draft, "order_intake", valid_df, ["order_id"], _deduplicate_headers)
        draft.append(
            "quarantined_headers",
            checked_df.filter(~is_valid).select("sent.*", "broken_rule"),
        )

    return maintain_tables(headers, source, target, "order_intake", stage_batch, every)[
        "order_intake"
    ]


def stream_place_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    headers_from: str | None = None,
    items_from: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply order transactions as their headers arrive, and return sales and stock per product.

    Producers write a transaction's items before its header, so the header marks it as complete.
    Batches are applied in arrival order, and transactions within a batch in ``txn_id`` order. After
    each batch, orders, order items and products are published atomically.
    """
    headers = read_stream(
        spark,
        headers_from or source,
        ORDERS.incoming,
        ORDERS.incoming_types,
        files_per_batch,
    )

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        min_txn_id, max_txn_id = batch_df.selectExpr(
            "min(txn_id)", "max(txn_id)"
        ).first()
        # The range filter lets the scan skip item files from other batches.
        in_txn_range = col("txn_id").between(min_txn_id, max_txn_id)
        incoming_tables = open_tables(spark, items_from or source)
        items = incoming_tables.as_declared(
            ORDER_ITEMS.incoming, ORDER_ITEMS.incoming_types
        ).filter(in_txn_range)
        keys = {
            CUSTOMERS: batch_df.select("customer_id"),
            PRODUCTS: items.select("product_id"),
            ORDERS: batch_df.select("order_id").union(items.select("order_id")),
            ORDER_ITEMS: items.select("item_id"),
        }
        validation_result = validate_serially(
            batch_df, items, _prune_stored_tables(draft.base, keys), keep=checkpoint
        )
        stage_placed_orders(draft, validation_result, batch_df, items)
        draft.append("batch_sales", _product_sales(validation_result.new_items()))

    tables = maintain_tables(
        headers, source, target, "order_stream", stage_batch, every
    )
    sales_df = sum_by(tables["batch_sales"], ["product_id"])
    return (
        tables[PRODUCTS.stored]
        .join(sales_df, "product_id", "left")
        .fillna({"units_sold": 0, "txn_count": 0})
        .withColumn("stock_before", expr("int(stock_qty + units_sold)"))
        .select("product_id", "stock_before", "units_sold", "txn_count", "stock_qty")
    )


def _prune_stored_tables(
    tables: Tables, keys: Mapping[TableSpec, DataFrame]
) -> dict[str, DataFrame]:
    """Filter each stored table to the rows that a batch could conflict with or reference.

    The batch's key range is pushed down to the scan, so files outside that range are skipped.
    """
    key_stats_df = union_all(
        keys_df.toDF("id").selectExpr(
            f"'{spec.stored}' AS name", "struct(min(id), max(id), count(*)) AS extent"
        )
        for spec, keys_df in keys.items()
    )
    stats_by_table = dict(key_stats_df.collect())
    pruned_tables = {}
    for spec, keys_df in keys.items():
        min_key, max_key, key_count = stats_by_table[spec.stored]
        in_range_df = tables[spec.stored].filter(
            col(spec.key).between(min_key, max_key)
        )
        pruned_tables[spec.stored] = prefilter_by_keys(in_range_df, keys_df, key_count)
    return pruned_tables


def _deduplicate_headers(headers: DataFrame) -> DataFrame:
    earliest_header = min_by(struct(*ORDERS.columns[1:], "txn_id"), "txn_id")
    return (
        headers.groupBy("order_id")
        .agg(earliest_header.alias("earliest"), F.sum("times_sent").alias("times_sent"))
        .select("order_id", "earliest.*", "times_sent")
    )


def _product_sales(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        count_distinct("txn_id").alias("txn_count"),
    )
