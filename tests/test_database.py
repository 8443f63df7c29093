from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfledger import open_tables
from shelfledger.plans import layouts
from shelfledger.plans.database import build_shop_database, operate_shop_database
from shelfledger.schema import CUSTOMERS, PRODUCTS, SHOP_TABLES
from tests.comparison import assert_same_rows, sum_plan_metric, query_rows, collect_rows
from tests.one_by_one import simulate_serial_inserts, simulate_serial_orders
from tests.tables import (
    customer,
    item,
    order,
    product,
    incoming_customer,
    incoming_item,
    incoming_order,
    incoming_product,
    write_tables,
)


def test_build_is_idempotent_and_applies_column_defaults(spark, awkward, tmp_path):
    target = str(tmp_path / "my shop")
    for _ in range(2):
        build_shop_database(spark, awkward, target)
    for spec in SHOP_TABLES:
        expected_df = open_tables(spark, awkward)[spec.stored]
        assert spark.table(f"my_shop.{spec.name}").columns == spec.columns
        assert_same_rows(spark.table(f"my_shop.{spec.name}"), expected_df)
        assert_same_rows(open_tables(spark, target)[spec.stored], expected_df)

    spark.sql(
        """INSERT INTO my_shop.orders (order_id, customer_id, order_date, total_amount)
           VALUES (-1, 1, DATE '2025-01-01', 5)"""
    )
    assert (
        spark.table("my_shop.orders").filter("order_id = -1").first().status
        == "Pending"
    )
    spark.sql(
        "INSERT INTO my_shop.orders VALUES (-2, 1, current_date(), 'Shipped', 7.50)"
    )
    assert (
        spark.table("my_shop.orders").filter("order_id = -2").first().status
        == "Shipped"
    )
    with pytest.raises(ValueError, match="exists already"):
        build_shop_database(
            spark, awkward, str(tmp_path / "elsewhere"), namespace="my_shop"
        )


def test_invalid_table_and_its_dependants_stay_empty(spark, awkward, tmp_path):
    source = write_tables(
        tmp_path / "source",
        shop_customers=[customer(1), customer(2, city="x" * 51)],
        shop_products=[product(1)],
        shop_orders=[order(1)],
        shop_order_items=[item(1, 1, 1)],
    )
    target = str(tmp_path / "faulty_shop")
    build_shop_database(spark, awkward, target)
    counts_df = build_shop_database(spark, source, target).select(
        "table_name", "row_count"
    )
    assert_same_rows(
        counts_df,
        [("customers", 0), ("products", 1), ("orders", 0), ("order_items", 0)],
    )
    violations_df = open_tables(spark, target)["violations"]
    assert_same_rows(
        violations_df, [("customers", 2, "city", "type", "too_long", "x" * 51)]
    )
    with pytest.raises(ValueError, match="its own source"):
        build_shop_database(spark, source, source)


def value_ranges(table_dir: Path, column: str) -> list[tuple]:
    file_values = [
        pq.read_table(path)[column].to_pylist() for path in table_dir.glob("*.parquet")
    ]
    return sorted((min(values), max(values)) for values in file_values if values)


@pytest.mark.parametrize(
    "job, table, column",
    [
        (layouts.orders_layout_by_date, "shop_orders", "order_date"),
        (layouts.customers_layout_by_place, "shop_customers", "state"),
        (layouts.products_layout_by_category, "shop_products", "category"),
    ],
)
def test_clustered_files_do_not_overlap(
    spark, settings, awkward, tmp_path, job, table, column
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for _ in range(2):
        job(spark, awkward, str(tmp_path))
    ranges = value_ranges(tmp_path / f"{table}.parquet", column)
    assert len(ranges) == 8
    assert all(prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:]))
    assert_same_rows(
        open_tables(spark, str(tmp_path))[table], open_tables(spark, awkward)[table]
    )


def test_status_layout_removes_stale_partitions(spark, settings, awkward, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    target = tmp_path / "copy"
    layouts.orders_layout_by_status(spark, awkward, str(target))
    assert len(list(target.glob("*/status=*"))) == 4
    source = write_tables(tmp_path / "source", shop_orders=[order(1)])
    layouts.orders_layout_by_status(spark, source, str(target))
    assert [path.name for path in target.glob("*/status=*")] == ["status=Delivered"]
    with pytest.raises(ValueError, match="its own source"):
        layouts.orders_layout_by_status(spark, source, f"{source}/")


def rows_scanned(df) -> int:
    assert df.collect()
    return sum_plan_metric(df, "Scan", "numOutputRows")


def test_city_only_filter_skips_files_despite_overlapping_ranges(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    customers = [
        customer(n, f"State {n % 8}", f"{'AMZ'[n % 3]}-town {n}") for n in range(800)
    ]
    source = write_tables(tmp_path / "source", shop_customers=customers)
    layouts.customers_layout_by_place(spark, source, str(tmp_path))
    df = open_tables(spark, str(tmp_path))["shop_customers"]
    assert rows_scanned(df.filter("city = 'M-town 400'")) <= 200


def test_new_customers_can_order_new_products_and_rerun_is_idempotent(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        shop_customers=[customer(1, city="")],
        shop_products=[product(1)],
        shop_orders=[order(1)],
        shop_order_items=[item(1, 1, 1, quantity=2)],
        incoming_customers=[
            incoming_customer(1, 2, "b@shop.example"),
            incoming_customer(2, 3, None),
        ],
        incoming_products=[incoming_product(1, 2, stock="4")],
        incoming_orders=[
            incoming_order(1, 2, customer_id=2),
            incoming_order(2, 3, customer_id=3),
        ],
        incoming_order_items=[
            incoming_item(1, 2, 2, product_id=2, quantity="3"),
            incoming_item(2, 3, 3),
        ],
    )
    expected = [
        ("customers", "city", "", 1, 0, 0),
        ("customers", "city", "Oss", 1, 1, 0),
        ("customers", "state", "Tarn", 2, 1, 0),
        ("products", "category", "Toys", 2, 1, 11),
        ("orders", "order_date", "2024-08-15", 1, 0, 10),
        ("orders", "order_date", "2025-07-01", 1, 1, 5),
        ("orders", "status", "Delivered", 1, 0, 10),
        ("orders", "status", "Pending", 1, 1, 5),
        ("order_items", "status", "Delivered", 1, 0, 2),
        ("order_items", "status", "Pending", 1, 1, 3),
    ]
    target = str(tmp_path / "small_shop")
    for _ in range(2):
        assert_same_rows(operate_shop_database(spark, source, target), expected)
    build_shop_database(spark, source, target)
    assert collect_rows(spark.table("small_shop.orders")) == [order(1)]
    assert collect_rows(open_tables(spark, target)["shop_orders"]) == [order(1)]


def test_commits_are_visible_and_preserve_data_skipping(
    spark, settings, sample, tmp_path
):
    settings({"spark.sql.files.maxRecordsPerFile": "400"})
    target = str(tmp_path / "busy_shop")
    operate_shop_database(spark, sample, target)
    for spec in SHOP_TABLES:
        df = spark.table(f"busy_shop.{spec.name}")
        assert df.dtypes == list(spec.types.items())
        assert_same_rows(df, open_tables(spark, target)[spec.stored])
        assert df.count() > open_tables(spark, sample)[spec.stored].count()
        for column in spec.cluster_by:
            rarest_value = (
                df.groupBy(column).count().orderBy("count", column).first()[column]
            )
            assert rows_scanned(df.filter(df[column] == rarest_value)) < df.count() / 2

    order_tables = (
        "shop_orders",
        "shop_order_items",
        "incoming_orders",
        "incoming_order_items",
    )
    customers = simulate_serial_inserts(sample, CUSTOMERS, ["customer_id", "email"])
    post_insert_source = write_tables(
        tmp_path / "one_by_one",
        shop_customers=[row[:-1] for row in customers],
        shop_products=[
            row[:-1]
            for row in simulate_serial_inserts(sample, PRODUCTS, ["product_id"])
        ],
        **{name: query_rows(sample, f"SELECT * FROM {name}") for name in order_tables},
    )
    expected = simulate_serial_orders(post_insert_source)
    stock_df = spark.table("busy_shop.products").select("product_id", "stock_qty")
    assert_same_rows(stock_df, expected.stock.items())
    assert_same_rows(
        spark.table("busy_shop.orders").select("order_id"), zip(expected.orders)
    )


def test_lookups_scan_unchanged_rows_once(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        shop_customers=[customer(1)],
        shop_products=[product(1)],
        shop_orders=[order(1)],
        shop_order_items=[item(n, 1, 1) for n in range(1000)],
        incoming_orders=[incoming_order(1, 2)],
        incoming_order_items=[
            incoming_item(1, 1000, 2),
            incoming_item(1, 1001, 1, quantity="3"),
        ],
    )
    lookups_df = operate_shop_database(spark, source, str(tmp_path / "bulky_shop"))
    assert rows_scanned(lookups_df) < 1100
    assert_same_rows(
        [
            row
            for row in lookups_df.collect()
            if row.table_name in ("products", "order_items")
        ],
        [
            ("products", "category", "Toys", 1, 0, 6),
            ("order_items", "status", "Delivered", 1001, 1, 1003),
            ("order_items", "status", "Pending", 1, 1, 1),
        ],
    )
