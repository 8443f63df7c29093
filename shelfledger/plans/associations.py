"""Duplicate listing detection and market basket analysis."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfledger.operators.components import connected_components
from shelfledger.operators.itemsets import find_frequent_itemsets
from shelfledger.operators.joins import join_aggregate
from shelfledger.schema import CANCELLED
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import Source, open_tables, read_table


def duplicate_listing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate listings, returning each listing id with its group id and group size.

    Two ids are linked if they share a title and seller, ignoring leading and trailing spaces and
    ASCII case. An id can have several titles, so groups are the connected components of these links.
    The group id is the smallest id in the component.
    """
    listings = read_table(spark, source, "listings").filter("product_id IS NOT NULL")
    match_keys = ["title", "seller_name"]
    offers = listings.selectExpr(
        "product_id AS a",
        *(
            f"translate(trim({name}), '{ascii_uppercase}', '{ascii_lowercase}') AS {name}"
            for name in match_keys
        ),
    ).filter("title != '' AND seller_name != ''")
    # Linking each id to the smallest matching id yields the same components as linking all pairs.
    id_bounds = offers.groupBy(*match_keys).agg(
        F.min("a").alias("b"), F.max("a").alias("largest")
    )
    edges = join_aggregate(offers, id_bounds.filter("b < largest"), match_keys).select(
        "a", "b"
    )

    labels = checkpoint(
        connected_components(edges).withColumnRenamed("node", "product_id")
    )
    groups = labels.groupBy("label").agg(
        F.min("product_id").alias("first"), count("*").alias("size")
    )
    return (
        listings.select("product_id")
        .distinct()
        .join(join_aggregate(labels, groups, "label"), "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(first, product_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def products_bought_together(
    spark: SparkSession, source: Source, *, min_orders: int = 10
) -> DataFrame:
    """Return exact counts of product pairs and triples in at least ``min_orders`` uncancelled orders."""
    tables = open_tables(spark, source)
    basket_items = (
        tables["shop_order_items"]
        .select("order_id", "product_id")
        .distinct()
        .join(
            tables["shop_orders"].filter(col("status") != CANCELLED), "order_id", "semi"
        )
        .toDF("basket", "product")
    )
    return find_frequent_itemsets(basket_items, min_orders).selectExpr(
        "products[0] AS product_a",
        "products[1] AS product_b",
        "get(products, 2) AS product_c",
        "baskets AS order_count",
    )
