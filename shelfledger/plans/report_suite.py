"""Running all sales reports over one state of the shop tables and saving the results."""

from collections.abc import Callable
from functools import partial
from inspect import Parameter, signature

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.joins import union_all
from shelfledger.plans import sales_reports
from shelfledger.schema import SHOP_TABLES
from shelfledger.session import run_concurrently
from shelfledger.sources import scratch
from shelfledger.sources.layout import write_table
from shelfledger.sources.tables import Tables, open_tables, table_path

REPORTS = (
    sales_reports.order_item_details,
    sales_reports.customers_with_any_orders,
    sales_reports.orders_with_customer_names,
    sales_reports.all_customers,
    sales_reports.customer_names_and_cities,
    sales_reports.product_categories,
    sales_reports.delivered_orders,
    sales_reports.costly_electronics,
    sales_reports.state_signups_in_range,
    sales_reports.uncancelled_orders_in_range,
    sales_reports.orders_on_day,
    sales_reports.customers_joined_in_year,
    sales_reports.product_price_tiers,
    sales_reports.order_count,
    sales_reports.delivered_revenue,
    sales_reports.delivery_counts,
    sales_reports.revenue_by_status,
    sales_reports.category_average_price,
    sales_reports.category_price_range,
    sales_reports.costly_categories,
)

REPORT_PARAMETERS = {
    name: parameter
    for report in REPORTS
    for name, parameter in signature(report).parameters.items()
    if parameter.kind is Parameter.KEYWORD_ONLY
}


def sales_report_suite(
    spark: SparkSession, source: str, target: str | None = None, **parameters
) -> DataFrame:
    """Run all sales reports, save each as a table in ``target``, and list the saved sizes.

    ``parameters`` go to the reports that take them, such as ``state="Kerala"`` or ``year=2023``.
    A rerun replaces every result.
    """
    if unknown := parameters.keys() - REPORT_PARAMETERS.keys():
        raise TypeError(f"No report takes {', '.join(sorted(unknown))}.")
    tables = _validate_table_schemas(open_tables(spark, source))
    target = target or scratch.create_scratch_folder(spark, "sales_reports")

    def save(report: Callable[..., DataFrame]) -> DataFrame:
        accepted = signature(report).parameters
        own = {name: value for name, value in parameters.items() if name in accepted}
        saved = write_table(
            report(spark, tables, **own), table_path(target, report.__name__)
        )
        return saved.selectExpr(
            f"'{report.__name__}' AS report",
            "count(*) AS row_count",
            f"{len(saved.columns)} AS column_count",
        )

    return union_all(
        run_concurrently(spark, [partial(save, report) for report in REPORTS])
    )


def _validate_table_schemas(tables: Tables) -> dict[str, DataFrame]:
    """The four shop tables, once their files are known to have the declared columns and types."""
    problems = []
    for spec in SHOP_TABLES:
        found = dict(tables.as_written(spec.stored).dtypes)
        problems += [
            f"{spec.stored}.{name} should be {declared} but is {found.get(name, 'absent')}"
            for name, declared in spec.types.items()
            if found.get(name) != declared
        ]
    if problems:
        raise ValueError("; ".join(problems))
    return {spec.stored: tables[spec.stored] for spec in SHOP_TABLES}
