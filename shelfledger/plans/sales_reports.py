"""Standard reports on customers, products, orders and order items.

String comparisons are exact and date ranges are inclusive. Revenue is always an order's stored
``total_amount``, which can differ from the sum of its items.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, isnull, when

from shelfledger.functions.dates import in_year
from shelfledger.functions.money import MONEY_TYPE, mean_price, price_tier
from shelfledger.operators.joins import skew_safe_outer_join
from shelfledger.schema import CANCELLED, DELIVERED
from shelfledger.sources.tables import Source, open_tables, read_table


def all_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return all customers with all columns."""
    return read_table(spark, source, "shop_customers")


def customer_names_and_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's first name, last name and city."""
    return read_table(spark, source, "shop_customers").select(
        "first_name", "last_name", "city"
    )


def product_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct product categories."""
    return read_table(spark, source, "shop_products").select("category").distinct()


def delivered_orders(
    spark: SparkSession, source: Source, *, status: str = DELIVERED
) -> DataFrame:
    """Return orders with the given status (delivered by default)."""
    return read_table(spark, source, "shop_orders").filter(col("status") == status)


def costly_electronics(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Electronics",
    price_above: int = 2000,
) -> DataFrame:
    """Return products in ``category`` whose unit price exceeds ``price_above``."""
    products = read_table(spark, source, "shop_products")
    return products.filter(
        (col("category") == category) & (col("unit_price") > price_above)
    )


def state_signups_in_range(
    spark: SparkSession,
    source: Source,
    *,
    state: str = "Maharashtra",
    joined_from: date = date(2024, 1, 1),
    joined_to: date = date(2024, 12, 31),
) -> DataFrame:
    """Return customers in ``state`` who signed up within the date range."""
    in_range = col("join_date").between(joined_from, joined_to)
    return read_table(spark, source, "shop_customers").filter(
        (col("state") == state) & in_range
    )


def uncancelled_orders_in_range(
    spark: SparkSession,
    source: Source,
    *,
    ordered_from: date = date(2024, 8, 10),
    ordered_to: date = date(2024, 8, 25),
) -> DataFrame:
    """Return orders placed within the date range, excluding cancelled orders."""
    in_range = col("order_date").between(ordered_from, ordered_to)
    return read_table(spark, source, "shop_orders").filter(
        in_range & (col("status") != CANCELLED)
    )


def orders_on_day(
    spark: SparkSession, source: Source, *, day: date = date(2024, 8, 15)
) -> DataFrame:
    """Return orders placed on the given date."""
    return read_table(spark, source, "shop_orders").filter(col("order_date") == day)


def customers_joined_in_year(
    spark: SparkSession, source: Source, *, year: int = 2024
) -> DataFrame:
    """Return customers who signed up in the given calendar year."""
    return read_table(spark, source, "shop_customers").filter(
        in_year("join_date", year)
    )


def product_price_tiers(
    spark: SparkSession,
    source: Source,
    *,
    budget_below: int = 1000,
    premium_above: int = 3000,
) -> DataFrame:
    """Classify each product as Budget, Mid-Range or Premium by unit price."""
    tier = price_tier("unit_price", budget_below, premium_above).alias("price_tier")
    return read_table(spark, source, "shop_products").select(
        "product_name", "unit_price", tier
    )


def order_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count all orders, regardless of status."""
    return read_table(spark, source, "shop_orders").agg(
        count("*").alias("total_orders")
    )


def delivered_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue from delivered orders, or null if there are none."""
    revenue = F.sum("total_amount").cast(MONEY_TYPE).alias("total_revenue")
    return delivered_orders(spark, source).agg(revenue)


def delivery_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the counts of delivered orders and of all other orders in a single row."""
    is_delivered = col("status") == DELIVERED
    return read_table(spark, source, "shop_orders").agg(
        count_if(is_delivered).alias("delivered"),
        count_if(~is_delivered).alias("not_delivered"),
    )


def status_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by status for a batch or streaming DataFrame."""
    return orders.groupBy("status").agg(
        count("*").alias("total_orders"),
        F.sum("total_amount").cast(MONEY_TYPE).alias("total_revenue"),
    )


def revenue_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and revenue per status, sorted by revenue descending."""
    totals = status_totals(read_table(spark, source, "shop_orders"))
    return totals.orderBy(desc("total_revenue"), "status")


def category_average_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean catalog price per category, rounded to two decimal places."""
    products = read_table(spark, source, "shop_products")
    return products.groupBy("category").agg(
        mean_price("unit_price").alias("average_price")
    )


def category_price_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum and minimum catalog price per category."""
    products = read_table(spark, source, "shop_products")
    return products.groupBy("category").agg(
        F.max("unit_price").alias("most_expensive"),
        F.min("unit_price").alias("cheapest"),
    )


def costly_categories(
    spark: SparkSession, source: Source, *, mean_above: int = 2000
) -> DataFrame:
    """Return categories whose unrounded mean catalog price exceeds ``mean_above``."""
    return (
        read_table(spark, source, "shop_products")
        .groupBy("category")
        .agg(
            mean_price("unit_price").alias("average_price"),
            (F.sum("unit_price") > count("unit_price") * mean_above).alias("costly"),
        )
        .filter("costly")
        .drop("costly")
    )


def orders_with_customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its customer's name."""
    tables = open_tables(spark, source)
    return (
        tables["shop_orders"]
        .join(tables["shop_customers"], "customer_id")
        .select("order_id", "order_date", "first_name", "last_name", "total_amount")
    )


def customers_with_any_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Left join customers to their orders, sorted by customer id and order id."""
    tables = open_tables(spark, source)
    orders = _rename_customer_key(tables["shop_orders"])
    return (
        skew_safe_outer_join(
            tables["shop_customers"], orders, "customer_id", "order_customer_id"
        )
        .select(
            "customer_id", "first_name", "last_name", "order_id", "order_date", "status"
        )
        .orderBy("customer_id", "order_id")
    )


def order_item_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's product name, quantity, price charged and discount, sorted by order id."""
    tables = open_tables(spark, source)
    return (
        tables["shop_order_items"]
        .join(tables["shop_orders"], "order_id", "semi")
        .join(
            tables["shop_products"].select("product_id", "product_name"), "product_id"
        )
        .orderBy("order_id", "item_id")
        .select("order_id", "product_name", "quantity", "unit_price", "discount_pct")
    )


def incoming_orders_with_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Join raw incoming orders to stored customers, keeping unmatched orders."""
    tables = open_tables(spark, source)
    orders = _rename_customer_key(tables["incoming_orders"])
    return tables["shop_customers"].join(
        orders, expr("customer_id = order_customer_id"), "right"
    )


def customer_order_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Full outer join stored customers to incoming orders and label each row's ``match_kind``."""
    tables = open_tables(spark, source)
    orders = _rename_customer_key(tables["incoming_orders"])
    joined = skew_safe_outer_join(
        tables["shop_customers"],
        orders,
        "customer_id",
        "order_customer_id",
        keep_orphans=True,
    )
    match_kind = (
        when(isnull("txn_id"), "customer_only")
        .when(isnull("customer_id"), "order_only")
        .otherwise("matched")
    )
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "txn_id",
        "order_id",
        "order_customer_id",
    ).withColumn("match_kind", match_kind)


def _rename_customer_key(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed("customer_id", "order_customer_id")
