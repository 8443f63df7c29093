from datetime import date
from decimal import Decimal

import pytest

from shelfledger import open_tables
from shelfledger.plans import order_placement, order_placement_sql
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.one_by_one import simulate_serial_orders
from tests.tables import (
    customer,
    item,
    order,
    product,
    incoming_item,
    incoming_order,
    write_tables,
)


@pytest.fixture
def shop(tmp_path):
    def write_source_tables(orders, items):
        return write_tables(
            tmp_path / "source",
            shop_customers=[customer(1)],
            shop_products=[product(1, stock=5), product(2, stock=1)],
            shop_orders=[order(1)],
            shop_order_items=[item(1, 1, 1)],
            incoming_orders=orders,
            incoming_order_items=items,
        )

    return write_source_tables


def assert_matches_serial_placement(spark, source, target):
    expected = simulate_serial_orders(source)
    assert_same_rows(
        order_placement.place_orders(spark, source, target), expected.outcomes
    )
    tables = open_tables(spark, target)
    stock_df = tables["shop_products"].select("product_id", "stock_qty")
    assert_same_rows(stock_df, expected.stock.items())
    assert_same_rows(tables["shop_orders"].select("order_id"), zip(expected.orders))
    assert_same_rows(tables["shop_order_items"].select("item_id"), zip(expected.items))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_place_orders_matches_serial_execution(spark, request, tmp_path, tables):
    assert_matches_serial_placement(
        spark, request.getfixturevalue(tables), str(tmp_path)
    )


def test_place_orders_is_idempotent_on_edge_cases(spark, tmp_path):
    source = write_tables(tmp_path / "source", **generate_edge_case_tables(seed=2))
    order_placement.place_orders(spark, source, str(tmp_path / "target"))
    assert_matches_serial_placement(spark, source, str(tmp_path / "target"))


def test_rollback_records_first_failed_step_and_violated_constraint(
    spark, shop, tmp_path
):
    source = shop(
        [
            incoming_order(1, 10),
            incoming_order(2, 10),
            incoming_order(3, 10),
            incoming_order(4, 11, customer_id=9),
            incoming_order(5, 12),
            incoming_order(6, 13),
            incoming_order(7, 14),
            incoming_order(8, 15),
        ],
        [
            incoming_item(1, 20, 10, quantity="3"),
            incoming_item(1, 21, 10, quantity="3"),
            incoming_item(2, 20, 10, quantity="4"),
            incoming_item(3, 22, 10, quantity="0"),
            incoming_item(5, 23, 13),
            incoming_item(6, 24, 10),
            incoming_item(7, 20, 14),
            incoming_item(99, 25, 1),
        ],
    )
    order_placement.place_orders(spark, source, str(tmp_path / "target"))
    tables = open_tables(spark, str(tmp_path / "target"))
    assert_same_rows(
        tables["rolled_back_orders"].select(
            "txn_id", "status", "failed_step", "broken_rule"
        ),
        [
            (1, "DEFAULT", "stock", "check(stock_qty)"),
            (3, "DEFAULT", "order", "primary_key(order_id)"),
            (4, "DEFAULT", "order", "foreign_key(customer_id)"),
            (5, "DEFAULT", "items", "foreign_key(order_id)"),
            (7, "DEFAULT", "items", "primary_key(item_id)"),
        ],
    )
    assert_same_rows(
        tables["rolled_back_order_items"].select("txn_id"), zip([1, 1, 3, 5, 7])
    )
    placed_orders = [
        (key, 1, date(2025, 7, 1), "Pending", Decimal("5.00")) for key in (10, 13, 15)
    ]
    assert_same_rows(tables["shop_orders"], [order(1), *placed_orders])
    assert_same_rows(
        tables["shop_products"], [product(1, stock=0), product(2, stock=1)]
    )


def test_batch_with_sufficient_stock_updates_orders_items_and_products(
    spark, shop, tmp_path
):
    source = shop(
        [incoming_order(1, 10), incoming_order(2, 11)],
        [incoming_item(1, 20, 10, quantity="5")],
    )
    result_df = order_placement.order_batch_rollback(
        spark, source, str(tmp_path / "target")
    )
    assert_matches_sql(result_df, source, order_placement_sql.ORDER_BATCH_ROLLBACK)
    tables = open_tables(spark, str(tmp_path / "target"))
    assert (tables["shop_orders"].count(), tables["shop_order_items"].count()) == (3, 2)
    assert_same_rows(
        tables["shop_products"], [product(1, stock=0), product(2, stock=1)]
    )


def test_batch_rolls_back_when_stock_is_one_unit_short(spark, shop, tmp_path):
    source = shop(
        [incoming_order(1, 10), incoming_order(2, 11)],
        [
            incoming_item(1, 20, 10, quantity="5"),
            incoming_item(2, 21, 11),
            incoming_item(2, 22, 11, 2),
        ],
    )
    order_placement.order_batch_rollback(spark, source, str(tmp_path / "target"))
    tables = open_tables(spark, str(tmp_path / "target"))
    assert_same_rows(tables["batch_violations"], [(1, "check(stock_qty)", "-1")])
    for name in ("shop_orders", "shop_order_items", "shop_products"):
        assert_same_rows(tables[name], open_tables(spark, source)[name])


def test_batch_commit_excludes_all_orders_for_oversold_product(spark, shop, tmp_path):
    source = shop(
        [
            incoming_order(1, 10),
            incoming_order(2, 11),
            incoming_order(3, 12),
            incoming_order(4, 1),
        ],
        [
            incoming_item(1, 20, 10, product_id=2),
            incoming_item(2, 21, 11, product_id=2),
            incoming_item(2, 22, 11),
            incoming_item(3, 23, 12),
        ],
    )
    order_placement.order_batch_commit(spark, source, str(tmp_path / "target"))
    tables = open_tables(spark, str(tmp_path / "target"))
    excluded_df = tables["left_out_orders"].select("txn_id", "failed_step")
    assert_same_rows(excluded_df, [(1, "stock"), (2, "stock"), (4, "order")])
    assert_same_rows(tables["shop_orders"].select("order_id"), [(1,), (12,)])
    assert_same_rows(
        tables["shop_products"], [product(1, stock=4), product(2, stock=1)]
    )
