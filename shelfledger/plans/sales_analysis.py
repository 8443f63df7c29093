"""Sales analytics that join multiple shop tables.

An item's gross value is quantity times the price charged; its net value is gross minus discount.
Sums are exact and rounded once. Large tables are aggregated before joining to customers or
products, so a hot key (a best-seller or a very active customer) is a single row in the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    months_between,
    trunc,
    zeroifnull,
)

from shelfledger.functions.money import as_money, gross_value, net_value, price_tier
from shelfledger.operators.profiling import distinct_estimate
from shelfledger.operators.ranking import top_n_per_group
from shelfledger.schema import CANCELLED, DELIVERED
from shelfledger.sources import scratch
from shelfledger.sources.layout import write_layout
from shelfledger.sources.tables import (
    NamedTables,
    Source,
    open_tables,
    read_table,
    table_path,
)

_FACT_COLUMNS = (
    "item_id",
    "order_id",
    "order_date",
    "status",
    "customer_id",
    "city",
    "state",
    "is_premium",
    "product_id",
    "category",
    "brand",
    "quantity",
    "unit_price",
    "discount_pct",
)


def sales_fact_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one denormalized row per order item to ``sales_facts`` in ``target``, sorted by date.

    Returns the written table. A rerun overwrites it.
    """
    tables = open_tables(spark, source)
    orders = tables["shop_orders"].join(tables["shop_customers"], "customer_id")
    facts = (
        tables["shop_order_items"]
        .join(tables["shop_products"].drop("unit_price"), "product_id")
        .join(orders, "order_id")
        .select(*_FACT_COLUMNS, as_money(net_value()).alias("net_amount"))
    )
    path = table_path(
        target or scratch.create_scratch_folder(spark, "sales_facts"), "sales_facts"
    )
    return write_layout(facts, path, "item_id", cluster_by=["order_date"])


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's stored total against the gross and net totals of its items."""
    tables = open_tables(spark, source)
    item_totals = (
        tables["shop_order_items"]
        .groupBy("order_id")
        .agg(count("*").alias("items"), *_value_sums())
    )
    return (
        tables["shop_orders"]
        .join(item_totals, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            zeroifnull("items").alias("item_count"),
            as_money("gross").alias("gross_amount"),
            as_money("net").alias("net_amount"),
        )
        .selectExpr(
            "*",
            """CASE WHEN item_count = 0 THEN 'no_items'
                    WHEN total_amount = net_amount THEN 'matches_net'
                    WHEN total_amount = gross_amount THEN 'matches_gross'
                    ELSE 'differs' END AS verdict""",
        )
    )


def product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, buyers, units, net sales and items sold at a non-catalog price by product.

    Includes products with no sales and excludes cancelled orders.
    """
    tables = open_tables(spark, source)
    products = tables["shop_products"]
    catalog_prices = products.selectExpr("product_id", "unit_price AS catalog_price")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("units", "net_sales", "repriced_items")
    ]
    # Aggregate by order, then buyer, then product, so row counts give distinct orders and buyers.
    sales = (
        tables["shop_order_items"]
        .join(catalog_prices, "product_id")
        .groupBy("product_id", "order_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(net_value()).alias("net_sales"),
            expr("count_if(unit_price != catalog_price) AS repriced_items"),
        )
        .join(_uncancelled_orders(tables), "order_id")
        .groupBy("product_id", "customer_id")
        .agg(count("*").alias("orders"), *sum_exprs)
        .groupBy("product_id")
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("buyer_count"),
            *sum_exprs,
        )
    )
    return (
        products.select("product_id", "product_name", "category")
        .join(sales, "product_id", "left")
        .withColumn("net_sales", as_money("net_sales"))
        .fillna(0)
    )


def top_products_per_category(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the top products per category by delivered units, breaking ties by lowest id."""
    tables = open_tables(spark, source)
    delivered_orders = tables["shop_orders"].filter(col("status") == DELIVERED)
    units_by_product = (
        tables["shop_order_items"]
        .join(delivered_orders, "order_id", "semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    sales = tables["shop_products"].join(units_by_product, "product_id")
    top_n = top_n_per_group(
        sales, ["category"], [desc("units"), asc("product_id")], limit
    )
    return top_n.select("category", "place", "product_id", "product_name", "units")


def category_tier_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate product count, units, and gross and net sales by category and catalog price tier.

    Excludes cancelled orders.
    """
    tables = open_tables(spark, source)
    by_product = get_sold_items(tables).groupBy("product_id")
    sales = by_product.agg(F.sum("quantity").alias("units"), *_value_sums())
    return (
        tables["shop_products"]
        .join(sales, "product_id", "left")
        .groupBy("category", price_tier("unit_price").alias("price_tier"))
        .agg(
            count("*").alias("product_count"),
            zeroifnull(F.sum("units")).alias("units"),
            as_money(F.sum("gross")).alias("gross_sales"),
            as_money(F.sum("net")).alias("net_sales"),
        )
    )


def customer_order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return order counts, delivered revenue, and first and last order dates per customer.

    Includes customers with no orders.
    """
    tables = open_tables(spark, source)
    order_metrics = (
        tables["shop_orders"]
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            count_if(col("status") == DELIVERED).alias("delivered_orders"),
            count_if(col("status") == CANCELLED).alias("cancelled_orders"),
            _delivered_revenue().alias("delivered_revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return (
        tables["shop_customers"]
        .select("customer_id", "is_premium")
        .join(order_metrics, "customer_id", "left")
        .withColumn("delivered_revenue", as_money("delivered_revenue"))
        .fillna(0)
    )


def monthly_revenue_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, buyers and delivered revenue (total and premium) by month and state."""
    tables = open_tables(spark, source)
    return (
        tables["shop_orders"]
        .groupBy("customer_id", _order_month())
        .agg(count("*").alias("orders"), _delivered_revenue().alias("revenue"))
        .join(tables["shop_customers"], "customer_id")
        .groupBy("order_month", "state")
        .agg(
            F.sum("orders").alias("total_orders"),
            count("*").alias("buyer_count"),
            as_money(F.sum("revenue")).alias("delivered_revenue"),
            as_money(expr("sum(revenue) FILTER (WHERE is_premium)")).alias(
                "premium_revenue"
            ),
        )
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly active and returning customers, revenue and retention per signup cohort.

    ``month_no`` is the number of calendar months since signup, and every cohort has a row for
    month 0. A returning customer also ordered in an earlier month. Excludes cancelled orders.
    """
    tables = open_tables(spark, source)
    cohorts = tables["shop_customers"].select(
        "customer_id", trunc("join_date", "month").alias("cohort_month")
    )
    # Each window partition has one row per month in which the customer ordered.
    first_order_month = F.min("month").over(Window.partitionBy("customer_id"))
    monthly_activity = (
        _uncancelled_orders(tables)
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("returned", col("month") > first_order_month)
        .join(cohorts, "customer_id")
        .withColumn("month_no", months_between("month", "cohort_month").cast("int"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    month_zero_rows = cohort_sizes.selectExpr("cohort_month", "0 AS month_no")
    return (
        monthly_activity.unionByName(month_zero_rows, allowMissingColumns=True)
        .groupBy("cohort_month", "month_no")
        .agg(
            count("returned").alias("active_customers"),
            count_if("returned").alias("returning_customers"),
            as_money(F.sum("revenue")).alias("revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "month_no",
            "cohort_size",
            "active_customers",
            "returning_customers",
            "revenue",
            "active_customers / cohort_size AS retention",
        )
    )


def category_buyers_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Return the item count and approximate distinct buyer count per category and month.

    Excludes cancelled orders.
    """
    tables = open_tables(spark, source)
    return (
        get_sold_items(tables)
        .join(tables["shop_products"], "product_id")
        .groupBy("category", _order_month())
        .agg(
            count("*").alias("item_count"),
            expr(distinct_estimate("customer_id")).alias("buyer_estimate"),
        )
    )


def frequent_products_approx(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find products on at least ``share`` of all order lines, estimating counts in a single scan.

    The fixed-size frequent-items sketch has an error below ``share / 4`` regardless of row order,
    so there are no false negatives and no product below ``share / 2`` is reported.
    """
    top_k_expr = f"approx_top_k(product_id, {round(2 / share)}, {round(20 / share)})"
    return (
        read_table(spark, source, "shop_order_items")
        .selectExpr("count(*) AS lines", f"{top_k_expr} AS leaders")
        .selectExpr("lines", "inline(leaders) AS (product_id, count_estimate)")
        .filter(col("count_estimate") >= col("lines") * (0.75 * share))
        .drop("lines")
    )


def get_sold_items(tables: NamedTables) -> DataFrame:
    """Join order items to their orders, excluding cancelled orders."""
    return tables["shop_order_items"].join(_uncancelled_orders(tables), "order_id")


def _uncancelled_orders(tables: NamedTables) -> DataFrame:
    return tables["shop_orders"].filter(col("status") != CANCELLED)


def _value_sums() -> list[Column]:
    return [F.sum(gross_value()).alias("gross"), F.sum(net_value()).alias("net")]


def _delivered_revenue() -> Column:
    return expr(f"sum(total_amount) FILTER (WHERE status = '{DELIVERED}')")


def _order_month() -> Column:
    return trunc("order_date", "month").alias("order_month")
