from datetime import date
from decimal import Decimal
from shutil import copyfile

import pytest

from shelfledger import cli, open_tables
from shelfledger.jobs import JOBS
from shelfledger.plans import sales_reports
from shelfledger.plans.report_suite import sales_report_suite
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.tables import customer, order, write_tables


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("revenue_by_status", "total_revenue", True),
        ("customers_with_any_orders", "customer_id", False),
        ("order_item_details", "order_id", False),
        ("listings_sorted_by_price", "price_rank", False),
    ],
)
def test_sorted_reports_return_rows_in_order(
    spark, settings, sample, name, column, descending
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [row[column] for row in JOBS[name](spark, sample).collect()]
    assert values == sorted(values, reverse=descending)


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("delivered_orders", "EqualTo(status,Delivered)"),
        ("costly_electronics", "GreaterThan(unit_price,2000.00)"),
        ("state_signups_in_range", "EqualTo(state,Maharashtra)"),
        ("uncancelled_orders_in_range", "LessThanOrEqual(order_date,2024-08-25)"),
        ("orders_on_day", "EqualTo(order_date,2024-08-15)"),
        ("customers_joined_in_year", "GreaterThanOrEqual(join_date,2024-01-01)"),
        ("high_rated_listings", "GreaterThanOrEqual(rating,4.0)"),
        ("deep_discount_listings", "GreaterThan(discount,50.0)"),
        (
            "delivered_revenue",
            "ReadSchema: struct<status:string,total_amount:decimal(12,2)>",
        ),
    ],
)
def test_reports_use_predicate_pushdown_and_column_pruning(
    spark, settings, sample, name, pushed
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert pushed in get_physical_plan(JOBS[name](spark, sample))


def test_mean_price_is_rounded_once_and_compared_unrounded(spark):
    products_df = spark.range(100_001).selectExpr(
        """inline(array(('just under half', IF(id < 50000, 10.01, 10)),
                        ('just over', IF(id = 0, 2000.01, 2000)),
                        ('at the limit', 2000))) AS (category, price)"""
    )
    source = {
        "shop_products": products_df.selectExpr(
            "*", "price::DECIMAL(10,2) AS unit_price"
        )
    }
    mean_prices = dict(
        collect_rows(sales_reports.category_average_price(spark, source))
    )
    assert mean_prices["just under half"] == Decimal("10.00")
    costly_categories_df = sales_reports.costly_categories(spark, source)
    assert collect_rows(costly_categories_df) == [("just over", Decimal("2000.00"))]


def test_suite_rejects_unknown_parameters_and_schema_mismatches(spark, tmp_path):
    source = write_tables(tmp_path)
    with pytest.raises(TypeError, match="colour"):
        sales_report_suite(spark, source, colour="red")
    copyfile(tmp_path / "incoming_orders.parquet", tmp_path / "shop_orders.parquet")
    with pytest.raises(
        ValueError, match="shop_orders.order_date should be date but is string"
    ):
        sales_report_suite(spark, source)


def test_cli_passes_parameters_to_suite(spark, tmp_path):
    day = date(2023, 3, 4)
    customers = [customer(1), customer(2, "Wold")]
    orders = [order(1), order(2, day=day)]
    source = write_tables(tmp_path / "in", shop_customers=customers, shop_orders=orders)
    target = str(tmp_path / "out")
    summary_path = str(tmp_path / "sizes")
    options = ["--state=Wold", f"--day={day}", f"--output={summary_path}"]
    cli.main(["sales_report_suite", source, target, *options])
    reports = open_tables(spark, target)
    assert_same_rows(reports["state_signups_in_range"], customers[1:])
    assert_same_rows(reports["orders_on_day"], orders[1:])
    assert spark.read.parquet(summary_path).count() == 20


def test_cli_runs_sql_against_shop_tables(spark, awkward, capsys):
    cli.main(["run_sql", awkward, "--query", "SELECT count(*) * 1001 FROM order_items"])
    assert "400400" in capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "source" in capsys.readouterr().out
