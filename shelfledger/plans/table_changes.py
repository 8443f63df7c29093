"""Jobs that insert into or update the shop tables.

Each job reads tables from ``source`` and atomically publishes the changed ones to ``target``; see
``sources.publish.change_tables`` for rerun behavior and in-place updates using ``batch_no``.
Changes are read from the ``incoming`` directory, which defaults to ``source``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import NumericType

from shelfledger.functions import sent_values
from shelfledger.operators import inserts, row_rules, updates
from shelfledger.operators.joins import union_all
from shelfledger.schema import CUSTOMERS, ORDERS, PRODUCTS, SHOP_TABLES, TableSpec
from shelfledger.session import run_concurrently
from shelfledger.sources.publish import Draft, change_tables
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import open_tables, read_table

# Deduplication order for a product's rows: latest statement first, then highest values.
_CATALOG_PRECEDENCE = (
    "txn_id",
    "unit_price",
    "stock_qty",
    "product_name",
    "category",
    "brand",
)


def insert_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Apply customer insert statements in order.

    Returns the resulting table, with the ``txn_id`` that inserted each new row. Statements with a
    duplicate id or email, or an invalid row, are rejected and written to ``rejected_customers``.
    """
    return _insert(spark, CUSTOMERS, source, target, incoming, batch_no)


def insert_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Apply product insert statements in order.

    Returns the resulting table, with the ``txn_id`` that inserted each new row. Statements with a
    duplicate id or an invalid row are rejected and written to ``rejected_products``.
    """
    return _insert(spark, PRODUCTS, source, target, incoming, batch_no)


def insert_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Insert order headers without their line items.

    Returns the resulting table, with the ``txn_id`` that inserted each new row. Headers with an
    unknown customer, duplicate id or invalid value are rejected and written to ``rejected_orders``.
    """
    return _insert(spark, ORDERS, source, target, incoming, batch_no)


def load_incoming_with_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Bulk-load all four incoming tables in dependency order and return each row's outcome.

    Rows are validated individually rather than per transaction, and stock is not adjusted. Rows
    flagged 'invalid', 'duplicate' or 'orphan' are written raw to the ``quarantined_...`` tables.
    """
    raw_tables = open_tables(spark, incoming or source)

    def stage_changes(draft: Draft) -> None:
        validation_tasks = [
            partial(
                inserts.screen_rows,
                raw_tables[spec.incoming],
                spec,
                draft.base[spec.stored],
            )
            for spec in SHOP_TABLES
        ]
        is_loaded = col("outcome") == inserts.LOADED
        keys, outcomes = {}, []
        for spec, validated in zip(
            SHOP_TABLES, run_concurrently(spark, validation_tasks)
        ):
            rows = inserts.flag_orphans(validated, spec, keys)
            loaded = rows.filter(is_loaded).select(*spec.columns, "txn_id")
            keys[spec] = (
                draft.base[spec.stored].select(spec.key).union(loaded.select(spec.key))
            )
            draft.append(spec.stored, loaded)
            draft.append(
                f"quarantined_{spec.name}",
                rows.filter(~is_loaded).select("sent.*", "outcome", "broken_rule"),
            )
            lineage_exprs = [
                f"'{spec.incoming}' AS table_name",
                "txn_id",
                f"{spec.key} AS row_key",
            ]
            outcomes.append(rows.selectExpr(*lineage_exprs, "outcome"))
        draft.replace("load_outcomes", union_all(outcomes))

    return change_tables(
        spark, source, target, "load_incoming", batch_no, stage_changes
    )["load_outcomes"]


def apply_stock_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Apply a feed of stock changes in bulk, and return each product's stock before and after.

    Updates are deduplicated within and across feeds; ``seen_stock_updates`` tracks processed ids.
    A product's net change is rejected if it would make the stock invalid. Those updates and any
    invalid ones are written to ``rejected_stock_updates``.
    """

    def stage_changes(draft: Draft) -> None:
        feed = read_table(spark, incoming or source, "stock_updates").distinct()
        if "seen_stock_updates" in draft.base:
            feed = feed.join(draft.base["seen_stock_updates"], "update_id", "anti")
        feed = checkpoint(feed)
        draft.append("seen_stock_updates", feed.select("update_id"))
        products = checkpoint(updates.change_stock(draft.base[PRODUCTS.stored], feed))
        rejected = (
            updates.validate_stock_updates(
                feed, products.select("product_id", "outcome")
            )
            .filter("problem IS NOT NULL OR outcome = 'refused'")
            .selectExpr(*feed.columns, "coalesce(problem, outcome) AS problem")
        )
        draft.replace(PRODUCTS.stored, products.select(*PRODUCTS.columns))
        draft.append("rejected_stock_updates", rejected)
        draft.replace(
            "stock_outcomes",
            products.select(
                "product_id", "stock_before", "net_change", "stock_qty", "outcome"
            ),
        )

    return change_tables(
        spark, source, target, "stock_updates", batch_no, stage_changes
    )["stock_outcomes"]


def catalog_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Upsert incoming products into the catalog, using the latest valid row for each id.

    Returns the merged catalog with each product's ``action``. Rows that violate a row-level
    constraint are written to ``rejected_products``; the rest of their statement is still applied.
    """

    def stage_changes(draft: Draft) -> None:
        rows = row_rules.conform_to_schema(
            read_table(spark, incoming or source, PRODUCTS.incoming), PRODUCTS
        )
        is_valid = isnull("broken_rule")
        catalog = draft.base[PRODUCTS.stored]
        merged = updates.upsert(
            catalog, rows.filter(is_valid), PRODUCTS, _CATALOG_PRECEDENCE
        )
        draft.replace(PRODUCTS.stored, merged)
        draft.append(
            "rejected_products", rows.filter(~is_valid).select("sent.*", "broken_rule")
        )

    published = change_tables(
        spark, source, target, "catalog_upsert", batch_no, stage_changes
    )
    return published.as_written(PRODUCTS.stored)


def update_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    table: str = "products",
    column: str = "stock_qty",
    value: str = "stock_qty - 1",
    where: str = "stock_qty > 0",
    batch_no: int | None = None,
) -> DataFrame:
    """Set a column to a SQL expression in rows matching ``where`` and return the resulting table.

    By default, decrements the stock of every in-stock product by one. Numeric values are rounded to
    the column's scale. If any new value violates a constraint, the table is left unchanged and the
    violations are written to ``update_violations``. Key columns cannot be updated.
    """
    spec = {spec.name: spec for spec in SHOP_TABLES}[table]
    field = {field.name: field for field in spec.fields}[column]
    if spec.is_id(field) or field.unique:
        raise ValueError(f"{column} is a key of {table} and cannot be updated.")
    result_field = read_table(spark, source, spec.stored).selectExpr(value).schema[0]
    if isinstance(result_field.dataType, NumericType):
        value = sent_values.format_numeric_value(value, field)
    parsed = expr(
        sent_values.parse_value(f"string({value})", field, today="current_date()")
    )
    update = partial(
        updates.update_where, condition=expr(where), assignments={column: parsed}
    )

    def stage_changes(draft: Draft) -> None:
        matching = draft.base[spec.stored].filter(where)
        proposed = row_rules.conform_to_schema(
            matching.withColumn(column, expr(value)), spec
        )
        violations = checkpoint(
            row_rules.find_row_violations(proposed, spec).drop("txn_id")
        )
        draft.replace("update_violations", violations)
        if violations.isEmpty():
            draft.rewrite(spec.stored, matching.select(spec.key), update)

    return change_tables(spark, source, target, "update_rows", batch_no, stage_changes)[
        spec.stored
    ]


def compact_table(spark: SparkSession, source: str, *, table: str) -> DataFrame:
    """Compact a table's appended batches into a few evenly sized files and return the table."""
    draft = Draft(open_tables(spark, source), source)
    draft.replace(table, draft.base.as_written(table).hint("rebalance"))
    return draft.publish()[table]


def _insert(
    spark: SparkSession,
    spec: TableSpec,
    source: str,
    target: str | None,
    incoming: str | None,
    batch_no: int | None,
) -> DataFrame:
    def stage_changes(draft: Draft) -> None:
        raw_rows = read_table(spark, incoming or source, spec.incoming)
        insert_fn = (
            inserts.insert_single_rows if spec is ORDERS else inserts.insert_statements
        )
        accepted, rejected = insert_fn(raw_rows, spec, draft.base)
        draft.append(spec.stored, accepted)
        draft.append(f"rejected_{spec.name}", rejected)

    published = change_tables(
        spark, source, target, f"insert_{spec.name}", batch_no, stage_changes
    )
    return published.as_written(spec.stored)
