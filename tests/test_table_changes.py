from datetime import date
from decimal import Decimal

import pytest

from shelfledger import open_tables
from shelfledger.operators import key_rules, row_rules
from shelfledger.plans import data_quality, table_changes
from shelfledger.schema import CUSTOMERS, ORDERS, PRODUCTS, SHOP_TABLES
from tests.comparison import assert_same_rows, collect_rows
from tests.one_by_one import simulate_serial_inserts
from tests.tables import (
    customer,
    product,
    incoming_customer,
    incoming_product,
    write_tables,
)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "job, spec, unique_columns",
    [
        (table_changes.insert_customers, CUSTOMERS, ["customer_id", "email"]),
        (table_changes.insert_products, PRODUCTS, ["product_id"]),
    ],
)
def test_inserts_match_serial_execution(
    spark, request, tables, job, spec, unique_columns
):
    source = request.getfixturevalue(tables)
    assert_same_rows(
        job(spark, source), simulate_serial_inserts(source, spec, unique_columns)
    )


def test_rejected_insert_releases_keys_and_records_violated_constraint(spark, tmp_path):
    incoming_rows = [
        incoming_customer(1, 10, "a@shop.example"),
        incoming_customer(2, 10, "b@shop.example"),
        incoming_customer(3, 11, "b@shop.example"),
        incoming_customer(4, 12, "A@shop.example", premium=None),
        incoming_customer(5, 13, "c1@shop.example"),
        incoming_customer(6, 14, "d@shop.example"),
        incoming_customer(6, 15, "e@shop.example", joined="2025-02-30"),
    ]
    source = write_tables(
        tmp_path / "in", shop_customers=[customer(1)], incoming_customers=incoming_rows
    )
    result_df = table_changes.insert_customers(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        result_df.select("customer_id", "is_premium", "txn_id"),
        [(1, False, None), (10, False, 1), (11, False, 3), (12, None, 4)],
    )
    rejected_df = open_tables(spark, str(tmp_path / "out"))["rejected_customers"]
    rules = {2: "primary_key(customer_id)", 5: "unique(email)", 6: "type(join_date)"}
    assert_same_rows(
        rejected_df, [(*row, rules[row[0]]) for row in incoming_rows if row[0] in rules]
    )


def test_bulk_load_enforces_constraints_and_reconciles_row_counts(
    spark, awkward, tmp_path
):
    table_changes.load_incoming_with_quarantine(spark, awkward, str(tmp_path))
    before = open_tables(spark, awkward)
    after = open_tables(spark, str(tmp_path))
    for spec in SHOP_TABLES:
        result_df = after[spec.stored]
        parent_keys = {
            parent: after[parent.stored].select(parent.key) for parent in spec.parents
        }
        assert key_rules.violations(result_df, spec, None, parent_keys).isEmpty()
        incoming_df = before[spec.incoming]
        quarantined_df = after[f"quarantined_{spec.name}"]
        loaded_count = incoming_df.exceptAll(
            quarantined_df.select(incoming_df.columns)
        ).count()
        assert 0 < loaded_count == result_df.count() - before[spec.stored].count()
        assert loaded_count + quarantined_df.count() == incoming_df.count()


def test_invalid_stock_updates_are_rejected_without_duplicates(spark, tmp_path):
    updates = [(1, 1, -4), (2, 2, -11), (3, 9, 1), (4, None, 1), (5, 1, None)]
    source = write_tables(
        tmp_path / "in",
        shop_products=[product(1), product(2)],
        stock_updates=[(*update, None) for update in updates * 2],
    )
    for _ in range(2):
        table_changes.apply_stock_updates(spark, source, str(tmp_path / "out"))
    tables = open_tables(spark, str(tmp_path / "out"))
    assert_same_rows(tables["shop_products"], [product(1, stock=6), product(2)])
    assert_same_rows(
        tables["rejected_stock_updates"].select("update_id", "problem"),
        [(2, "refused"), (3, "unknown_product"), (4, "no_product"), (5, "no_quantity")],
    )


def test_stock_updates_are_deduplicated_across_batches(spark, tmp_path):
    first, second = (1, 1, -4, None), (2, 1, -1, None)
    shop = write_tables(
        tmp_path / "shop", shop_products=[product(1)], stock_updates=[first]
    )
    next_batch = write_tables(tmp_path / "later", stock_updates=[first, second])
    table_changes.apply_stock_updates(spark, shop, shop, batch_no=1)
    outcomes_df = table_changes.apply_stock_updates(
        spark, shop, shop, incoming=next_batch, batch_no=2
    )
    assert collect_rows(outcomes_df) == [(1, 6, -1, 5, "updated")]


def test_update_rounds_fractional_stock_and_rejects_overflow(spark, tmp_path):
    products = [product(1, stock=3), product(2, stock=25_000_000)]
    source = write_tables(tmp_path / "in", shop_products=products)
    target = str(tmp_path / "out")
    for factor in ("1.5", "1.5D"):
        result_df = table_changes.update_rows(
            spark, source, value=f"stock_qty * {factor}"
        )
        assert_same_rows(result_df, [product(1, stock=5), product(2, stock=37_500_000)])
    result_df = table_changes.update_rows(
        spark, source, target, value="stock_qty * 100.5"
    )
    assert_same_rows(result_df, products)
    violations_df = open_tables(spark, target)["update_violations"]
    assert collect_rows(violations_df) == [
        (2, "stock_qty", "type", "overflow", "2512500000")
    ]


def test_catalog_upsert_is_idempotent(spark, awkward, tmp_path):
    merged_df = table_changes.catalog_upsert(spark, awkward, str(tmp_path))
    rerun_df = table_changes.catalog_upsert(spark, str(tmp_path))
    assert_same_rows(
        rerun_df, [(*row[:-1], "unchanged") for row in collect_rows(merged_df)]
    )


def test_update_rounds_new_values_to_column_scale(spark, tmp_path):
    source = write_tables(
        tmp_path, shop_products=[product(1, "0.05"), product(2, "0.05")]
    )
    result_df = table_changes.update_rows(
        spark,
        source,
        column="unit_price",
        value="unit_price * 1.1",
        where="product_id = 2",
    )
    assert_same_rows(result_df, [product(1, "0.05"), product(2, "0.06")])


@pytest.mark.parametrize("where", ["false", "product_id = 2"])
def test_update_with_different_value_type_preserves_unmatched_rows(
    spark, tmp_path, where
):
    products = [product(1, "99999999.99"), product(2, "4.00")]
    source = write_tables(tmp_path, shop_products=products)
    result_df = table_changes.update_rows(
        spark, source, column="unit_price", value="4e0", where=where
    )
    assert_same_rows(result_df, products)


def test_update_rolls_back_on_constraint_violation(spark, tmp_path):
    products = [product(1, stock=3), product(2, stock=0)]
    source = write_tables(tmp_path / "in", shop_products=products)
    target = str(tmp_path / "out")
    assert_same_rows(
        table_changes.update_rows(spark, source, target, where="true"), products
    )
    violations_df = open_tables(spark, target)["update_violations"]
    assert_same_rows(violations_df, [(2, "stock_qty", "check", None, "-1")])
    with pytest.raises(ValueError, match="key"):
        table_changes.update_rows(spark, source, column="product_id", value="1")


def test_default_applies_to_missing_column_but_not_explicit_null(spark, tmp_path):
    incoming_rows = [incoming_product(1, 1, stock=None)]
    tables = open_tables(spark, write_tables(tmp_path, incoming_products=incoming_rows))
    with_null = {spec.incoming: tables[spec.incoming] for spec in SHOP_TABLES}
    without_column = {name: df.drop("stock_qty") for name, df in with_null.items()}
    for source, expected in ((with_null, (None, False)), (without_column, ("0", True))):
        defaults_df = data_quality.apply_column_defaults(spark, source)
        assert collect_rows(defaults_df.select("final_value", "defaulted")) == [
            expected
        ]


def test_conform_to_schema_casts_all_string_input(spark):
    df = spark.createDataFrame(
        [("7", " 8", "2024-02-29", "1.005"), ("7", "x", "2024-02-29", "1")],
        "order_id string, customer_id string, order_date string, total_amount string",
    )
    day = date(2024, 2, 29)
    assert_same_rows(
        row_rules.conform_to_schema(df, ORDERS).select(*ORDERS.columns, "broken_rule"),
        [
            (7, 8, day, "Pending", Decimal("1.01"), None),
            (7, None, day, "Pending", Decimal("1.00"), "not_null(customer_id)"),
        ],
    )


def test_audit_checks_each_constraint_independently_for_overlong_email(spark, tmp_path):
    rows = [incoming_customer(key, key, "x" * 101) for key in (1, 2)]
    audit_df = data_quality.integrity_audit(
        spark, write_tables(tmp_path, incoming_customers=rows)
    )
    failed_df = audit_df.filter("violating_rows > 0").select(
        "column_name", "rule", "violating_rows"
    )
    assert_same_rows(failed_df, [("email", "type", 2), ("email", "unique", 2)])


def test_audit_saves_each_violation_with_its_value(spark, tmp_path):
    rows = [incoming_product(7, 1, price="-50", stock="x")]
    source = write_tables(
        tmp_path / "in", shop_products=[product(1)], incoming_products=rows
    )
    audit_df = data_quality.integrity_audit(spark, source, str(tmp_path / "out"))
    assert (audit_df.count(), audit_df.filter("violating_rows > 0").count()) == (52, 3)
    assert_same_rows(
        open_tables(spark, str(tmp_path / "out"))["violations"],
        [
            ("incoming_products", 7, 1, "product_id", "primary_key", None, "1"),
            ("incoming_products", 7, 1, "unit_price", "check", None, "-50"),
            ("incoming_products", 7, 1, "stock_qty", "type", "unreadable", "x"),
        ],
    )
