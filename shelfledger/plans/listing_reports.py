"""Jobs that profile, clean and summarise the typed ``listings`` table.

*Filled* listings have 0 for a missing discount and 'Not Available' for missing free text.
*Cleaned* listings are filled and then deduplicated. NaN is always returned as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    count,
    count_if,
    desc_nulls_last,
    expr,
)

from shelfledger.functions import offers
from shelfledger.operators import cleaning, listing_highlights, profiling, ranking
from shelfledger.schema import LISTING_CORE_COLUMNS
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import Source, read_table


def listing_shape(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row and column counts."""
    return profiling.shape(read_table(spark, source, "listings"))


def listing_column_info(spark: SparkSession, source: Source) -> DataFrame:
    """Return each column's position, type, non-null count and missing count."""
    return profiling.column_info(read_table(spark, source, "listings"))


def listing_missing_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values per column, before and after filling."""
    return profiling.missing_counts(
        read_table(spark, source, "listings"), cleaning.LISTING_FILLS
    )


def listing_describe(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact summary statistics for each numeric column, before any cleaning."""
    return profiling.describe(read_table(spark, source, "listings"))


def listing_quartiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate price, discount and rating quartiles in one scan, without a large shuffle."""
    numeric_df = read_table(spark, source, "listings").select(
        "initial_price", "discount", "rating"
    )
    return profiling.estimate_percentiles(numeric_df, [25, 50, 75])


def listing_distinct_counts_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts per column and for whole rows in one scan."""
    return profiling.estimate_distinct(read_table(spark, source, "listings"))


def listing_duplicate_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows, excluding first occurrences, before and after filling.

    A raw row is identified by its filled values plus a null mask of the filled columns. Tracking
    the masks seen for each filled row in a bitset gives both counts in one shuffle.
    """
    raw_df = cleaning.normalize_missing(read_table(spark, source, "listings"))
    null_mask = " + ".join(
        f"IF({name} IS NULL, {2**bit}, 0)"
        for bit, name in enumerate(cleaning.LISTING_FILLS)
    )
    grouped_df = (
        cleaning.fill_listings(
            raw_df.selectExpr("*", f"shiftleft(1L, {null_mask}) AS pattern")
        )
        .groupBy(*raw_df.columns)
        .agg(
            count("*").alias("copies"), bit_count(bit_or("pattern")).alias("raw_forms")
        )
    )
    return grouped_df.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(copies - raw_forms), 0) AS raw_duplicates",
        "coalesce(sum(copies - 1), 0) AS filled_duplicates",
    )


def fill_listing_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the filled listings, including duplicates."""
    return cleaning.fill_listings(read_table(spark, source, "listings"))


def listing_core_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the filled listings without the long free-text columns."""
    return fill_listing_gaps(spark, source).select(*LISTING_CORE_COLUMNS)


def drop_duplicate_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate listings on all columns, without filling missing values first."""
    return cleaning.normalize_missing(read_table(spark, source, "listings")).distinct()


def listing_quantity_totals(
    spark: SparkSession, source: Source, *, seed: int = 42
) -> DataFrame:
    """Assign each listing a random quantity from 1 to 5 and compute its total before discount."""
    prices_df = read_table(spark, source, "listings").select(
        "product_id", "initial_price"
    )
    return cleaning.with_quantity_and_total(cleaning.normalize_missing(prices_df), seed)


def high_rated_listings(
    spark: SparkSession, source: Source, *, at_least: float = offers.HIGH_RATING
) -> DataFrame:
    """Return the filled listings rated ``at_least`` or higher."""
    return _filter_and_fill_listings(spark, source, offers.is_high_rated(at_least))


def deep_discount_listings(
    spark: SparkSession, source: Source, *, above: float = offers.DEEP_DISCOUNT
) -> DataFrame:
    """Return the filled listings discounted by more than ``above`` percent."""
    if above < 0:
        raise ValueError("A discount limit cannot be negative.")
    return _filter_and_fill_listings(spark, source, offers.is_deep_discount(above))


def average_listing_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and mean rating of the cleaned listings that have a rating."""
    return _load_cleaned_listings(spark, source).agg(
        count("rating").alias("rated_listings"), avg("rating").alias("average_rating")
    )


def top_listing_categories(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the most frequent categories in the cleaned listings."""
    return listing_highlights.top_categories(
        _load_cleaned_listings(spark, source), limit
    )


def most_expensive_listings(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the title and price of the most expensive cleaned listings.

    Only rows with one of the ``limit`` highest distinct prices can qualify, so only those are
    deduplicated.
    """
    filled_df = fill_listing_gaps(spark, source)
    prices_df = filled_df.selectExpr("initial_price AS top_price").distinct()
    top_prices_df = prices_df.orderBy(desc_nulls_last("top_price")).limit(limit)
    candidates_df = filled_df.join(
        top_prices_df, expr("initial_price <=> top_price"), "semi"
    )
    return listing_highlights.most_expensive(candidates_df.distinct(), limit)


def listings_sorted_by_price(spark: SparkSession, source: Source) -> DataFrame:
    """Sort and rank all cleaned listings by descending price; ties share a rank."""
    listings_df = _load_cleaned_listings(spark, source).select(*LISTING_CORE_COLUMNS)
    return ranking.sort_with_rank(listings_df, "initial_price", "price_rank")


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise cleaned listings by seller: count, ratings, deep discounts, exact median price."""
    listings_df = checkpoint(
        _load_cleaned_listings(spark, source).select(
            "seller_name", "initial_price", "discount", "rating"
        )
    )
    metrics_df = listings_df.groupBy("seller_name").agg(
        count("*").alias("listing_count"),
        count_if(offers.is_high_rated()).alias("high_rated"),
        count_if(offers.is_deep_discount()).alias("deep_discount"),
        avg("rating").alias("average_rating"),
    )
    medians_df = ranking.exact_quantiles(
        listings_df, ["seller_name"], "initial_price", {"median_price": 0.5}
    )
    return metrics_df.join(medians_df, "seller_name", "left")


def _filter_and_fill_listings(
    spark: SparkSession, source: Source, condition: Column
) -> DataFrame:
    """Filter before filling for predicate pushdown, and again afterwards to drop NaN matches."""
    listings_df = read_table(spark, source, "listings")
    return cleaning.fill_listings(listings_df.filter(condition)).filter(condition)


def _load_cleaned_listings(spark: SparkSession, source: Source) -> DataFrame:
    return cleaning.clean_listings(read_table(spark, source, "listings"))
