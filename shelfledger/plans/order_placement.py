"""Jobs that place incoming orders, as individual transactions or as one atomic batch.

Headers are validated against the stored tables, items against those tables and the new headers,
and stock against all the new items.

Orders, order items and products are published to ``target`` atomically, so readers see all three
new tables or none; see ``sources.publish.change_tables`` for reruns and for in-place updates by
``batch_no``. Transactions are read from the folder ``incoming``, which defaults to the source.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from shelfledger.functions.money import as_money
from shelfledger.operators import transactions
from shelfledger.operators.joins import as_lookup, skew_safe_outer_join, union_all
from shelfledger.operators.row_rules import conform_to_schema
from shelfledger.operators.transactions import Transactions
from shelfledger.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from shelfledger.sources.publish import Draft, change_tables
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import Source, open_tables

# The column summed for each table's control total, which shows whether a batch changed the table.
CONTROL_COLUMNS = {
    ORDERS: "total_amount",
    ORDER_ITEMS: "quantity",
    PRODUCTS: "stock_qty",
}


def place_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Place each incoming order as one transaction, in ``txn_id`` order, and return the outcomes.

    A transaction inserts its header, inserts its items and decrements stock. If a step fails, it is
    rolled back and its raw rows are quarantined in ``rolled_back_orders`` and
    ``rolled_back_order_items``.
    """

    def stage_changes(draft: Draft) -> None:
        raw_dfs = _read_incoming_orders(spark, incoming or source)
        batch = transactions.validate_serially(*raw_dfs, draft.base)
        stage_placed_orders(draft, batch, *raw_dfs)
        draft.replace("order_outcomes", batch.outcomes())

    return change_tables(
        spark, source, target, "place_orders", batch_no, stage_changes
    )["order_outcomes"]


def order_batch_commit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Atomically commit all valid orders that stock can fulfil regardless of processing order.

    Returns the inserted orders with their items and each item's remaining stock. The other
    transactions are quarantined in ``left_out_orders`` and ``left_out_order_items``.
    """

    def stage_changes(draft: Draft) -> None:
        raw_dfs = _read_incoming_orders(spark, incoming or source)
        batch = transactions.reject_oversold(
            transactions.validate_independent(*raw_dfs, draft.base)
        )
        _quarantine_failed_orders(draft, "left_out", batch, *raw_dfs)
        demand = as_lookup(batch.demand())
        _stage_if_in_stock(draft, batch, demand)
        remaining_stock_df = demand.selectExpr(
            "product_id", "int(stock_qty - units) AS stock_qty"
        )
        draft.replace("batch_lines", _order_lines(batch, remaining_stock_df))

    return change_tables(spark, source, target, "order_batch", batch_no, stage_changes)[
        "batch_lines"
    ]


def order_batch_rollback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Attempt all valid orders as one atomic batch, rolling back on any stock shortfall.

    Returns, per table, the staged row count and the resulting row count and control total.
    Products with insufficient stock are written to ``batch_violations``, and invalid transactions
    are quarantined in ``left_out_orders`` and ``left_out_order_items``.
    """

    def stage_changes(draft: Draft) -> None:
        raw_dfs = _read_incoming_orders(spark, incoming or source)
        batch = transactions.validate_independent(*raw_dfs, draft.base)
        _quarantine_failed_orders(draft, "left_out", batch, *raw_dfs)
        demand = as_lookup(batch.demand())
        violation_count = _stage_if_in_stock(draft, batch, demand)
        staged = {
            ORDERS: batch.new_orders(),
            ORDER_ITEMS: batch.new_items(),
            PRODUCTS: demand,
        }
        attempt_df = union_all(
            df.selectExpr(
                f"'{spec.stored}' AS table_name",
                f"{violation_count} = 0 AS committed",
                f"{violation_count}L AS short_products",
                "count(*) AS staged_rows",
            )
            for spec, df in staged.items()
        )
        draft.replace("batch_attempt", attempt_df)

    tables = change_tables(
        spark, source, target, "order_batch_attempt", batch_no, stage_changes
    )
    control_totals_df = union_all(
        tables[spec.stored].select(
            lit(spec.stored).alias("table_name"),
            count("*").alias("row_count"),
            as_money(F.sum(column)).alias("control_total"),
        )
        for spec, column in CONTROL_COLUMNS.items()
    )
    return tables["batch_attempt"].join(control_totals_df, "table_name")


def stock_shortfall(spark: SparkSession, source: Source) -> DataFrame:
    """Return products whose total demand from incoming items, valid or not, exceeds stock."""
    tables = open_tables(spark, source)
    demand = (
        conform_to_schema(tables[ORDER_ITEMS.incoming], ORDER_ITEMS)
        .filter("quantity > 0")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_asked"),
            count_distinct("txn_id").alias("txn_count"),
        )
    )
    return (
        tables[PRODUCTS.stored]
        .join(demand, "product_id")
        .withColumn("shortfall", expr("units_asked - stock_qty"))
        .filter("shortfall > 0")
        .select(
            "product_id",
            "product_name",
            "stock_qty",
            "units_asked",
            "shortfall",
            "txn_count",
        )
    )


def stage_placed_orders(
    draft: Draft,
    batch: Transactions,
    raw_headers_df: DataFrame,
    raw_items_df: DataFrame,
) -> None:
    """Stage the changes from committed transactions and quarantine the rolled-back ones."""
    _stage_commits(draft, batch, as_lookup(batch.demand()))
    _quarantine_failed_orders(draft, "rolled_back", batch, raw_headers_df, raw_items_df)


def _read_incoming_orders(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, folder)
    return tables[ORDERS.incoming], tables[ORDER_ITEMS.incoming]


def _stage_if_in_stock(draft: Draft, batch: Transactions, demand: DataFrame) -> int:
    """Stage the batch only if it passes the final stock check; return the oversold product count."""
    violations_df = transactions.find_stock_violations(demand)
    draft.replace("batch_violations", violations_df)
    violation_count = violations_df.count()
    if not violation_count:
        _stage_commits(draft, batch, demand)
    return violation_count


def _stage_commits(draft: Draft, batch: Transactions, demand: DataFrame) -> None:
    draft.append(ORDERS.stored, batch.new_orders())
    draft.append(ORDER_ITEMS.stored, batch.new_items())
    decrement_stock = partial(transactions.lower_stock, demand=demand)
    draft.rewrite(PRODUCTS.stored, demand.select("product_id"), decrement_stock)


def _quarantine_failed_orders(
    draft: Draft,
    prefix: str,
    batch: Transactions,
    raw_headers_df: DataFrame,
    raw_items_df: DataFrame,
) -> None:
    draft.append(
        f"{prefix}_{ORDERS.name}", raw_headers_df.join(batch.failures, "txn_id")
    )
    draft.append(
        f"{prefix}_{ORDER_ITEMS.name}",
        raw_items_df.join(batch.failures, "txn_id", "semi"),
    )


def _order_lines(batch: Transactions, remaining_stock_df: DataFrame) -> DataFrame:
    """Return one row per new item, plus one for each new order without items."""
    items_df = batch.new_items().join(remaining_stock_df, "product_id").drop("order_id")
    items_df = items_df.withColumnRenamed("txn_id", "item_txn_id")
    item_columns = [name for name in ORDER_ITEMS.columns if name != "order_id"]
    lines_df = skew_safe_outer_join(
        checkpoint(batch.new_orders()), items_df, "txn_id", "item_txn_id"
    )
    return lines_df.select(*ORDERS.columns, *item_columns, "stock_qty")
