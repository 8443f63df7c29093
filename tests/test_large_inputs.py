"""Tests for code paths specific to large inputs: non-broadcast joins and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from shelfledger import open_tables
from shelfledger.jobs import JOBS
from shelfledger.operators import joins
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    get_reference_sql,
)
from tests.one_by_one import simulate_serial_orders
from tests.tables import TYPES


@pytest.fixture(autouse=True)
def nothing_is_small(settings, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        }
    )


def with_skewed_column(spark, source, table, column) -> dict:
    """Return all source tables, with `column` set to a hot key in about a third of `table`."""
    tables = {name: open_tables(spark, source)[name] for name in TYPES}
    hot_key = tables[table].dropna(subset=column).first()[column]
    skewed_col = when(expr("pmod(xxhash64(*), 3) = 0"), hot_key).otherwise(col(column))
    # Spark splits skewed partitions by map task, so use several partitions to mimic a large table.
    return tables | {
        table: tables[table].withColumn(column, skewed_col).repartition(8).checkpoint()
    }


@pytest.mark.parametrize(
    "name, table, column",
    [
        ("orders_with_customer_names", "shop_orders", "customer_id"),
        ("customers_with_any_orders", "shop_orders", "customer_id"),
        ("order_item_details", "shop_order_items", "product_id"),
        ("order_item_details", "shop_order_items", "order_id"),
        ("product_performance", "shop_order_items", "order_id"),
        ("incoming_orders_with_customers", "incoming_orders", "customer_id"),
        ("customer_order_matching", "incoming_orders", "customer_id"),
        ("check_unique_emails", "incoming_customers", "email"),
        ("check_foreign_keys", "incoming_order_items", "product_id"),
        ("predict_listing_ratings", "listings", "seller_name"),
    ],
)
def test_join_splits_skewed_partition(spark, sample, name, table, column):
    result_df = JOBS[name](spark, with_skewed_column(spark, sample, table, column))
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name, table, column",
    [
        ("customers_with_any_orders", "shop_orders", "customer_id"),
        ("order_item_details", "shop_order_items", "order_id"),
        ("listings_sorted_by_price", "listings", "initial_price"),
    ],
)
def test_sort_spreads_hot_key_across_partitions(
    spark, settings, sample, name, table, column
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = JOBS[name](spark, with_skewed_column(spark, sample, table, column))
    partition_sizes = result_df.select(spark_partition_id()).toPandas().value_counts()
    assert partition_sizes.max() < partition_sizes.sum() / 5


@pytest.mark.parametrize(
    "name",
    [
        "insert_orders",
        "load_incoming_with_quarantine",
        "order_batch_commit",
        "products_bought_together",
        "seller_scorecard",
        "stream_order_intake",
    ],
)
def test_results_do_not_depend_on_broadcasts(spark, awkward, name):
    assert_matches_sql(
        JOBS[name](spark, awkward), awkward, get_reference_sql(JOBS[name])
    )


def test_orders_are_placed_without_broadcasts(spark, awkward):
    assert_same_rows(
        JOBS["place_orders"](spark, awkward), simulate_serial_orders(awkward).outcomes
    )


@pytest.mark.parametrize("limit, broadcast", [(9, False), (10, True)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    df, keys_df = spark.range(1000), spark.range(10)
    for right_df in (
        joins.as_lookup(keys_df),
        joins.prefilter_by_keys(df, keys_df, key_count=10),
    ):
        joined_df = keys_df.join(right_df, "id", "left")
        assert ("Broadcast" in get_physical_plan(joined_df), joined_df.count()) == (
            broadcast,
            10,
        )


def shuffle_keys(df) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_high_seller_cardinality_does_not_shuffle_listings_by_category(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 500)
    listings_df = open_tables(spark, sample)["listings"]
    source = {
        "listings": listings_df.withColumn("seller_name", expr("string(product_id)"))
    }
    assert set(shuffle_keys(JOBS["predict_listing_ratings"](spark, source))) == {
        "by_seller"
    }


def test_recommendations_use_salted_shuffle_with_skewed_customer(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1800)
    source = with_skewed_column(spark, sample, "shop_orders", "customer_id")
    keys = shuffle_keys(JOBS["product_recommendations"](spark, source))
    assert "shelf, section, salt" in keys and "shelf, section" not in keys
