import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfledger import open_tables
from shelfledger.plans import layouts, sales_reports, table_changes
from shelfledger.sources.publish import Draft
from shelfledger.streaming.orders import stream_revenue_by_status
from tests.comparison import assert_same_rows, get_physical_plan
from tests.tables import (
    customer,
    order,
    product,
    incoming_order,
    incoming_product,
    write_tables,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "a shop 100%")


def open_draft(spark, folder) -> Draft:
    return Draft(open_tables(spark, folder), folder)


def publish(spark, folder, **dfs_by_table):
    draft = open_draft(spark, folder)
    for name, df in dfs_by_table.items():
        draft.append(name, df)
    return draft.publish()


def test_failed_write_leaves_all_tables_unchanged(spark, folder):
    publish(spark, folder, a=spark.range(1), b=spark.range(1))
    failing_df = spark.range(5).filter("raise_error('lost') IS NULL")
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish(spark, folder, a=spark.range(5), b=failing_df)
    tables = open_tables(spark, folder)
    assert (tables["a"].count(), tables["b"].count()) == (1, 1)


def test_open_tables_provides_snapshot_isolation(spark, folder):
    publish(spark, folder, a=spark.range(1))
    snapshot = open_tables(spark, folder)
    publish(spark, folder, a=spark.range(2))
    assert (snapshot["a"].count(), open_tables(spark, folder)["a"].count()) == (1, 3)


def test_concurrent_publish_from_stale_snapshot_is_rejected(spark, folder):
    stale_draft = open_draft(spark, folder)
    publish(spark, folder, a=spark.range(1))
    stale_draft.replace("a", spark.range(9))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert open_tables(spark, folder)["a"].count() == 1


def test_rewrite_replaces_only_files_with_matching_keys(spark, folder):
    before_df = publish(
        spark, folder, a=spark.range(0, 8, 1, 4).selectExpr("id", "0 AS n")
    )["a"]
    for key, unchanged_file_count in ((5, 3), (99, 3), (0, 2)):
        draft = open_draft(spark, folder)
        update_expr = f"n + int(id = {key}) AS n"
        draft.rewrite(
            "a", spark.range(key, key + 1), lambda df: df.selectExpr("id", update_expr)
        )
        after_df = draft.publish()["a"]
        assert (
            len(set(before_df.inputFiles()) & set(after_df.inputFiles()))
            == unchanged_file_count
        )
    assert_same_rows(after_df, [(key, int(key in (0, 5))) for key in range(8)])


def test_in_place_batches_are_idempotent_and_write_only_new_rows(spark, tmp_path):
    updates = [(1, 1, -3, None)]
    shop = write_tables(
        tmp_path / "shop", shop_products=[product(1)], stock_updates=updates
    )
    with pytest.raises(ValueError, match="batch_no"):
        table_changes.apply_stock_updates(spark, shop, f"file:{shop}/")
    for _ in range(2):
        table_changes.apply_stock_updates(spark, shop, shop, batch_no=1)
    updated_df = open_tables(spark, shop)["shop_products"]
    assert_same_rows(updated_df, [product(1, stock=7)])

    feed = write_tables(tmp_path / "feed", incoming_products=[incoming_product(4, 2)])
    after_insert_df = table_changes.insert_products(
        spark, shop, shop, incoming=feed, batch_no=1
    )
    stock_df = after_insert_df.select("product_id", "stock_qty", "txn_id")
    assert_same_rows(stock_df, [(1, 7, None), (2, 0, 4)])
    assert set(updated_df.inputFiles()) < set(after_insert_df.inputFiles())


def test_compaction_preserves_rows_and_applied_batch_metadata(spark, folder):
    for batch_no in range(3):
        draft = open_draft(spark, folder)
        draft.append("a", spark.range(4))
        draft.publish({"job": batch_no})
    compacted_df = table_changes.compact_table(spark, folder, table="a")
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (12, 1)
    assert open_tables(spark, folder).manifest.applied == {"job": 2}


def test_first_insert_preserves_existing_files_and_partitioning(
    spark, settings, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    orders = [order(1), order(2, status="Shipped")]
    feed = write_tables(
        tmp_path / "feed", shop_orders=orders, incoming_orders=[incoming_order(1, 3)]
    )
    shop = write_tables(tmp_path / "shop", shop_customers=[customer(1)])
    (tmp_path / "shop" / "shop_orders.parquet").unlink()
    layouts.orders_layout_by_status(spark, feed, shop)
    original_files = set(open_tables(spark, shop)["shop_orders"].inputFiles())

    after_insert_df = table_changes.insert_orders(
        spark, shop, shop, incoming=feed, batch_no=1
    )
    assert original_files < set(after_insert_df.inputFiles())
    assert (
        spark.read.parquet(*set(after_insert_df.inputFiles()) - original_files).count()
        == 1
    )
    delivered_df = sales_reports.delivered_orders(spark, shop)
    assert "PartitionFilters: [isnotnull(status" in get_physical_plan(delivered_df)
    assert_same_rows(delivered_df, orders[:1])
    with pytest.raises(ValueError, match="partitioned"):
        stream_revenue_by_status(spark, shop)

    update = {
        "table": "orders",
        "column": "total_amount",
        "value": "1",
        "where": "order_id = 2",
    }
    updated_df = table_changes.update_rows(spark, shop, shop, batch_no=1, **update)
    assert len(original_files & set(updated_df.inputFiles())) == 1
    assert_same_rows(
        updated_df.select("order_id", "status", "total_amount"),
        [(1, "Delivered", 10), (2, "Shipped", 1), (3, "Pending", 5)],
    )
    with pytest.raises(ValueError, match="partitioned"):
        stream_revenue_by_status(spark, shop)
    table_changes.compact_table(spark, shop, table="shop_orders")
    streamed_df = stream_revenue_by_status(spark, shop)
    assert_same_rows(streamed_df, sales_reports.revenue_by_status(spark, shop))
