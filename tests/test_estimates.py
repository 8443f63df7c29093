"""Check that sketch-based jobs stay within their documented error bounds."""

from math import isnan

import pytest

from shelfledger.plans import listing_reports, sales_analysis
from shelfledger.schema import LISTING_TYPES
from tests.comparison import query_rows, collect_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def listing_values(source) -> dict[str, list]:
    rows = [
        tuple(
            None if isinstance(value, float) and isnan(value) else value
            for value in row
        )
        for row in query_rows(source, "SELECT * FROM listings")
    ]
    columns = {
        name: [row[i] for row in rows if row[i] is not None]
        for i, name in enumerate(LISTING_TYPES)
    }
    return {**columns, "*": rows}


def test_approx_quartiles_are_observed_values_within_rank_error(spark, source):
    columns = listing_values(source)
    estimates = collect_rows(listing_reports.listing_quartiles_approx(spark, source))
    assert len({row[:2] for row in estimates}) == len(estimates) == 9
    for name, percentile, n, estimate in estimates:
        values = columns[name]
        assert n == len(values)
        assert estimate in values if values else estimate is None
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.001) * n - 1
        )


def test_approx_distinct_counts_are_within_error_bounds(spark, source):
    columns = listing_values(source)
    estimates = collect_rows(
        listing_reports.listing_distinct_counts_approx(spark, source)
    )
    assert [row[0] for row in estimates] == list(columns)
    for name, count, estimate in estimates:
        distinct_count = len(set(columns[name]))
        assert count == len(columns[name])
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_approx_buyer_counts_are_within_error_bounds(spark, source):
    exact_rows = query_rows(
        source,
        """SELECT category, date_trunc('month', order_date)::DATE, count(*),
                  count(DISTINCT customer_id)
           FROM shop_order_items
           JOIN shop_orders USING (order_id)
           JOIN shop_products USING (product_id)
           WHERE status <> 'Cancelled' GROUP BY ALL""",
    )
    estimates = collect_rows(sales_analysis.category_buyers_approx(spark, source))
    for actual, expected in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3] >= 1 and abs(actual[3] - expected[3]) <= 0.05 * expected[3] + 2


def test_approx_frequent_products_are_within_error_bounds(spark, source):
    sql = "SELECT product_id, count(*) FROM shop_order_items GROUP BY ALL"
    counts = dict(query_rows(source, sql))
    total_items = sum(counts.values())
    estimates = dict(
        collect_rows(sales_analysis.frequent_products_approx(spark, source))
    )
    assert all(
        key in estimates
        for key, count in counts.items()
        if count >= 0.002 * total_items
    )
    for key, estimate in estimates.items():
        assert abs(estimate - counts[key]) <= 0.001 * total_items <= counts[key]
