"""Check job output against manually calculated results for synthetic boundary-value data."""

from datetime import date
from decimal import Decimal

import pytest

from shelfledger.jobs import JOBS
from tests.comparison import assert_same_rows
from tests.tables import (
    customer,
    item,
    listing,
    order,
    product,
    incoming_customer,
    incoming_item,
    incoming_order,
    incoming_product,
    write_tables,
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        shop_customers=[
            customer(1, "Maharashtra", joined=date(2023, 12, 31)),
            customer(2, "Maharashtra", joined=date(2024, 1, 1)),
            customer(3, "Maharashtra", joined=date(2024, 12, 31)),
            customer(4, "Maharashtra", joined=date(2025, 1, 1)),
            customer(5, "maharashtra", joined=date(2024, 1, 20)),
        ],
        shop_products=[
            product(1, "999.99"),
            product(2, "1000.00"),
            product(3, "2000.00", category="Electronics"),
            product(4, "2000.01", category="Electronics"),
            product(5, "3000.00", category="Electronics "),
            product(6, "3000.01", category="Electronics "),
            product(7, "2000.00", category="Home"),
        ],
        shop_orders=[
            order(1, 2, date(2024, 8, 9), "Delivered", "1.10"),
            order(2, 2, date(2024, 8, 10), "Pending", "20.00"),
            order(3, 3, date(2024, 8, 15), "Cancelled", "300.00"),
            order(4, 3, date(2024, 8, 25), "Delivered", "2.20"),
            order(5, 2, date(2024, 9, 1), "Shipped", "0.00"),
        ],
        shop_order_items=[
            item(1, 1, 1, quantity=2, price="999.99", discount="50"),
            item(2, 1, 1, price="0.05", discount="10"),
            item(3, 2, 1, price="5.00", discount=None),
            item(4, 3, 2),
        ],
        incoming_customers=[
            incoming_customer(1, 5, "c1@shop.example"),
            incoming_customer(2, 6, "C1@shop.example", joined="2023-02-29"),
            incoming_customer(3, 6, None, premium=None),
            incoming_customer(4, None, None, premium="YES"),
        ],
        incoming_products=[
            incoming_product(5, 8, price="0.004", stock="2147483648"),
            incoming_product(6, 9, price="0.005", stock="-1"),
        ],
        incoming_orders=[
            incoming_order(7, 10, customer_id=1, status="pending"),
            incoming_order(8, 11, customer_id=6),
            incoming_order(9, 12, customer_id=99),
        ],
        incoming_order_items=[
            incoming_item(7, 20, 10, product_id=9, discount="100.004"),
            incoming_item(8, 21, 13, quantity="0", discount="100.005"),
        ],
        listings=[
            listing(1, discount=50.0),
            listing(2, discount=50.5),
            listing(3, discount=None),
        ],
    )


# Job name -> (space-separated columns to select, expected rows).
EXPECTED = {
    "product_categories": (
        "category",
        [("Toys",), ("Electronics",), ("Electronics ",), ("Home",)],
    ),
    "delivered_orders": ("order_id", [(1,), (4,)]),
    "costly_electronics": ("product_id", [(4,)]),
    "state_signups_in_range": ("customer_id", [(2,), (3,)]),
    "customers_joined_in_year": ("customer_id", [(2,), (3,), (5,)]),
    "uncancelled_orders_in_range": ("order_id", [(2,), (4,)]),
    "orders_on_day": ("order_id", [(3,)]),
    "deep_discount_listings": ("product_id", [(2,)]),
    "high_rated_listings": ("product_id", [(1,), (2,), (3,)]),
    "product_price_tiers": (
        "product_name price_tier",
        [
            ("Kite 1", "Budget"),
            *((f"Kite {product_id}", "Mid-Range") for product_id in (2, 3, 4, 5, 7)),
            ("Kite 6", "Premium"),
        ],
    ),
    "order_count": ("*", [(5,)]),
    "delivered_revenue": ("*", [(Decimal("3.30"),)]),
    "delivery_counts": ("*", [(2, 3)]),
    "revenue_by_status": (
        "*",
        [
            ("Cancelled", 1, 300),
            ("Pending", 1, 20),
            ("Delivered", 2, Decimal("3.30")),
            ("Shipped", 1, 0),
        ],
    ),
    "category_average_price": (
        "*",
        [
            ("Toys", 1000),
            ("Electronics", Decimal("2000.01")),
            ("Electronics ", Decimal("3000.01")),
            ("Home", 2000),
        ],
    ),
    "costly_categories": ("category", [("Electronics",), ("Electronics ",)]),
    "customers_with_any_orders": (
        "customer_id order_id",
        [(1, None), (2, 1), (2, 2), (2, 5), (3, 3), (3, 4), (4, None), (5, None)],
    ),
    "order_item_details": (
        "order_id product_name unit_price",
        [
            (1, "Kite 1", Decimal("999.99")),
            (1, "Kite 1", Decimal("0.05")),
            (2, "Kite 1", 5),
            (3, "Kite 2", 10),
        ],
    ),
    "incoming_orders_with_customers": (
        "order_id customer_id",
        [(10, 1), (11, None), (12, None)],
    ),
    "customer_order_matching": (
        "customer_id order_id match_kind",
        [
            (1, 10, "matched"),
            *((key, None, "customer_only") for key in (2, 3, 4, 5)),
            (None, 11, "order_only"),
            (None, 12, "order_only"),
        ],
    ),
    "product_performance": (
        "product_id order_count buyer_count units net_sales repriced_items",
        [
            (1, 2, 1, 4, Decimal("1005.04"), 2),
            *((key, 0, 0, 0, 0, 0) for key in range(2, 8)),
        ],
    ),
    "customer_cohort_retention": (
        "*",
        [
            (date(2023, 12, 1), 0, 1, 0, 0, 0, 0.0),
            (date(2024, 1, 1), 0, 2, 0, 0, 0, 0.0),
            (date(2024, 1, 1), 7, 2, 1, 0, Decimal("21.10"), 0.5),
            (date(2024, 1, 1), 8, 2, 1, 1, 0, 0.5),
            (date(2024, 12, 1), -4, 1, 1, 0, Decimal("2.20"), 1.0),
            (date(2024, 12, 1), 0, 1, 0, 0, 0, 0.0),
            (date(2025, 1, 1), 0, 1, 0, 0, 0, 0.0),
        ],
    ),
    "check_primary_keys": (
        "row_key incoming_rows already_stored",
        [(5, 1, True), (6, 2, False), (None, 1, False)],
    ),
    "check_unique_emails": ("*", [(1, 5, "c1@shop.example", 1, True)]),
    "check_required_values": ("txn_id column_name", [(3, "email"), (4, "email")]),
    "check_value_rules": (
        "txn_id bad_value",
        [(5, "0.004"), (6, "-1"), (7, "pending"), (8, "0"), (8, "100.005")],
    ),
    "check_type_bounds": (
        "problem bad_value",
        [("unreadable", "2023-02-29"), ("overflow", "2147483648")],
    ),
    "check_foreign_keys": (
        "column_name missing_id",
        [("customer_id", 99), ("order_id", 13)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, shop, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(JOBS[name](spark, shop).select(*columns.split()), expected_rows)
