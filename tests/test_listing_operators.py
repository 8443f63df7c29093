from collections import Counter
from math import nan, sqrt

import pytest

from shelfledger.jobs import JOBS
from shelfledger.operators import cleaning, profiling
from shelfledger.plans import listing_files, listing_reports
from shelfledger.plans.listing_files_sql import PARSING_STAGES
from tests.awkward import generate_edge_case_tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    query_rows,
    collect_rows,
    get_reference_sql,
)
from tests.tables import listing, write_tables


def assert_uniform_quantities(rows):
    """Assert that (price, quantity, total) rows have near-uniform quantities and correct totals."""
    counts = Counter(quantity for _, quantity, _ in rows)
    assert counts.keys() == {1, 2, 3, 4, 5}
    assert all(
        abs(n / len(rows) - 0.2) < 0.01 + 3 / sqrt(len(rows)) for n in counts.values()
    )
    assert all(total == (price and price * quantity) for price, quantity, total in rows)


def test_cleaned_csv_is_deduplicated_and_imputed_with_uniform_quantities(spark, sample):
    cleaned_rows = collect_rows(listing_files.clean_listings_csv(spark, sample))
    expected = query_rows(sample, f"{PARSING_STAGES} SELECT * FROM cleaned")
    assert_same_rows([row[:10] for row in cleaned_rows], expected)
    assert_uniform_quantities([(row[3], *row[10:]) for row in cleaned_rows])


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_cleaning_handles_edge_cases_and_empty_input(spark, request, tables):
    source = request.getfixturevalue(tables)
    cleaned_df = listing_files.clean_listings_csv(spark, source).drop(
        "quantity", "total_amount"
    )
    assert_matches_sql(cleaned_df, source, f"{PARSING_STAGES} SELECT * FROM cleaned")


def test_quantities_stay_uniform_when_most_rows_are_duplicates(spark, tmp_path):
    source = write_tables(
        tmp_path, listings=[listing()] * 3000 + [listing(None, price=nan)] * 50
    )
    totals = collect_rows(listing_reports.listing_quantity_totals(spark, source))
    assert Counter(row[:2] for row in totals) == {(1, 9.5): 3000, (None, None): 50}
    assert_uniform_quantities([row[1:] for row in totals])


def test_content_based_random_ints_do_not_depend_on_partitioning(spark):
    def generate_rows(num_partitions, seed):
        df = spark.range(200).repartition(num_partitions)
        return sorted(
            collect_rows(cleaning.with_random_int(df, "n", 1, 5, seed, by_content=True))
        )

    assert (
        generate_rows(2, seed=1) == generate_rows(7, seed=1) != generate_rows(7, seed=2)
    )


def test_cleaning_is_idempotent(spark, awkward):
    cleaned_df = cleaning.clean_listings(
        spark.read.parquet(f"{awkward}/listings.parquet")
    )
    assert_same_rows(cleaning.clean_listings(cleaned_df), cleaned_df)


def test_fill_missing_accepts_string_for_numeric_column_and_rejects_unknown_columns(
    spark,
):
    df = spark.createDataFrame([(nan, None), (1.5, 2)], "`a.b` double, n int")
    filled_df = cleaning.fill_missing(df, {"a.b": "it's\\", "n": 0})
    assert_same_rows(filled_df, [("it's\\", 0), ("1.5", 2)])
    with pytest.raises(ValueError, match="colour"):
        cleaning.fill_missing(df, {"colour": "red"})


def test_describe_interpolates_and_skips_missing_values(spark):
    df = spark.createDataFrame(
        [
            (1, 7.0, None, "a"),
            (2, nan, None, "b"),
            (3, None, None, "c"),
            (4, None, nan, "d"),
        ],
        "`n o` int, one double, none double, text string",
    )
    assert_same_rows(
        profiling.describe(df),
        [
            ("n o", 4, 2.5, sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
            ("one", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("none", 0, *[None] * 7),
        ],
    )


@pytest.mark.parametrize(
    "name",
    ["listings_sorted_by_price", "most_expensive_listings", "listing_duplicate_count"],
)
def test_infinite_prices_are_not_treated_as_missing(spark, tmp_path, name):
    source = write_tables(
        tmp_path, **generate_edge_case_tables(seed=3, infinities=True)
    )
    assert_matches_sql(JOBS[name](spark, source), source, get_reference_sql(JOBS[name]))
