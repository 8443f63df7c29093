"""Build and update the shop database: four typed, validated tables clustered for lookups."""

import re
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfledger.functions.money import MONEY_TYPE, as_money
from shelfledger.functions.sql_text import to_ddl
from shelfledger.operators import key_rules
from shelfledger.operators.joins import union_all
from shelfledger.operators.row_rules import conform_to_schema, select_key_columns
from shelfledger.plans.order_placement import CONTROL_COLUMNS, place_orders
from shelfledger.plans.table_changes import insert_customers, insert_products
from shelfledger.schema import ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_TABLES, TableSpec
from shelfledger.session import run_concurrently
from shelfledger.sources import files, layout, scratch
from shelfledger.sources.namespace import create_tables, table_name
from shelfledger.sources.publish import commit
from shelfledger.sources.tables import Manifest, Tables, open_tables, table_path

_AMOUNT_COLUMNS = {
    PRODUCTS: "unit_price",
    ORDERS: "total_amount",
    ORDER_ITEMS: "unit_price",
}


def build_shop_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Create a namespace in ``target``, load the four shop tables into it, and summarise them.

    A table that violates any rule is left empty, as are its dependent tables; details are written to
    the ``violations`` table in the target. The namespace defaults to the target folder's name. A
    rerun, even after an interruption, overwrites the rows and discards changes made since the build.
    """
    target = files.qualify_path(
        spark, target or scratch.create_scratch_folder(spark, "shop")
    )
    namespace = namespace or re.sub(r"\W", "_", basename(target), flags=re.ASCII)
    tables = open_tables(spark, source)
    source_dfs = {spec: tables.as_written(spec.stored) for spec in SHOP_TABLES}
    for spec in SHOP_TABLES:
        layout.check_no_input_overwrite(
            source_dfs[spec], table_path(target, spec.stored)
        )

    create_tables(spark, namespace, target)
    version = open_tables(spark, target).manifest.version + 1
    rewritten = {spec.stored: version for spec in SHOP_TABLES}
    commit(
        spark,
        target,
        Manifest(target, version, rewritten=rewritten, namespace=namespace),
    )
    loadable_specs = _validate(spark, source_dfs, table_path(target, "violations"))

    def load_table(spec: TableSpec) -> DataFrame:
        name = table_name(namespace, spec)
        df = (
            source_dfs[spec]
            if spec in loadable_specs
            else source_dfs[spec].filter("false")
        )
        df = conform_to_schema(df, spec).select(*spec.columns)
        files.archive_if_exists(spark, table_path(target, spec.stored))
        layout.cluster_rows(df, spec.cluster_by, spec.key).write.insertInto(name)
        return _summarise_table(spark.table(name), spec)

    return union_all(
        run_concurrently(spark, [partial(load_table, spec) for spec in SHOP_TABLES])
    )


def operate_shop_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    incoming: str | None = None,
    batch_no: int = 1,
) -> DataFrame:
    """Build the database, insert the incoming customers and products, and place the incoming orders.

    Each step sees the commits of the preceding steps. Returns the row count, the number of rows
    added since the build, and a control total for each table and lookup value.

    The build is skipped if changes have already been applied, as is any step that has reached
    ``batch_no``. A rerun therefore resumes an interrupted run; a higher number applies new changes.
    """
    target = target or scratch.create_scratch_folder(spark, "shop")
    manifest = open_tables(spark, target).manifest
    if not (manifest.namespace and manifest.applied):
        build_shop_database(spark, source, target)
    for apply_step in (insert_customers, insert_products, place_orders):
        apply_step(
            spark, target, target, incoming=incoming or source, batch_no=batch_no
        )

    tables = open_tables(spark, target)
    weighted_dfs = run_concurrently(
        spark, [partial(_with_count_weights, tables, spec) for spec in SHOP_TABLES]
    )
    return _lookup_totals(dict(zip(SHOP_TABLES, weighted_dfs)))


def _with_count_weights(tables: Tables, spec: TableSpec) -> DataFrame:
    """Read a table with weights that sum to its current (``now``) and initial (``built``) row counts.

    Current rows count towards both. Rows from paths added or removed since the build are appended
    as corrections to ``built``, so unchanged data is scanned only once.
    """
    name = spec.stored
    current_paths = set(tables.paths(name))
    initial_paths = {table_path(tables.manifest.origin, name)}
    table = tables.spark.table(table_name(tables.manifest.namespace, spec))
    weighted_dfs = [table.selectExpr("*", "1 AS now", "1 AS built")]
    for paths, weight in (
        (current_paths - initial_paths, -1),
        (initial_paths - current_paths, 1),
    ):
        if paths:
            df = tables.read_paths(name, sorted(paths), to_ddl(spec.types))
            weighted_dfs.append(df.selectExpr("*", "0 AS now", f"{weight} AS built"))
    amount_expr = f"IF(now = 1, {CONTROL_COLUMNS.get(spec, 0)}, NULL) AS amount"
    return union_all(weighted_dfs).selectExpr("*", amount_expr)


def _lookup_totals(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    """Compute row counts and control totals by each clustering column, or by order status for items."""
    sum_exprs = [F.sum(name).alias(name) for name in ("now", "built", "amount")]

    def compute_totals(spec: TableSpec) -> DataFrame:
        df, columns = tables[spec], spec.cluster_by
        if spec is ORDER_ITEMS:
            order_totals = df.groupBy("order_id").agg(*sum_exprs).alias("items")
            df = order_totals.join(
                tables[ORDERS].alias("orders"), "order_id"
            ).selectExpr(
                "status",
                "items.now * orders.now AS now",
                "items.built * orders.built AS built",
                "items.amount * orders.now AS amount",
            )
            columns = ["status"]
        stack_args = ", ".join(f"'{column}', string({column})" for column in columns)
        return (
            df.groupBy(*columns)
            .agg(*sum_exprs)
            .selectExpr(
                "*",
                f"stack({len(columns)}, {stack_args}) AS (lookup_column, lookup_value)",
            )
            .groupBy("lookup_column", "lookup_value")
            .agg(*sum_exprs)
            .filter("now > 0")
            .select(
                lit(spec.name).alias("table_name"),
                "lookup_column",
                "lookup_value",
                col("now").alias("row_count"),
                expr("now - built AS added_rows"),
                as_money("amount").alias("control_total"),
            )
        )

    return union_all(map(compute_totals, SHOP_TABLES))


def _validate(
    spark: SparkSession, rows: dict[TableSpec, DataFrame], report_path: str
) -> list[TableSpec]:
    """Write all violations, and return the tables with none in themselves or their ancestors."""
    keys = {
        spec: select_key_columns(rows[spec], spec).select(spec.key)
        for spec in SHOP_TABLES
    }

    def find_violations(spec: TableSpec) -> DataFrame:
        violations = key_rules.violations(rows[spec], spec, None, keys).drop("txn_id")
        return violations.selectExpr(f"'{spec.name}' AS table_name", "*")

    reports = run_concurrently(
        spark, [partial(find_violations, spec) for spec in SHOP_TABLES]
    )
    saved_violations = layout.write_table(union_all(reports), report_path)
    invalid_tables = {
        row.table_name
        for row in saved_violations.select("table_name").distinct().collect()
    }
    loadable_specs = []
    for spec in SHOP_TABLES:
        if spec.name not in invalid_tables and all(
            parent in loadable_specs for parent in spec.parents
        ):
            loadable_specs.append(spec)
    return loadable_specs


def _summarise_table(table: DataFrame, spec: TableSpec) -> DataFrame:
    return table.selectExpr(
        f"'{spec.name}' AS table_name",
        f"{len(table.columns)} AS column_count",
        "count(*) AS row_count",
        f"min({spec.key}) AS min_key",
        f"max({spec.key}) AS max_key",
        " + ".join(f"count_if({name} IS NULL)" for name in spec.columns)
        + " AS null_cells",
        f"CAST(coalesce(sum({_AMOUNT_COLUMNS.get(spec, 0)}), 0) AS {MONEY_TYPE}) AS amount_total",
    )
