"""Cleaning steps for listings. Unrecognised columns pass through unchanged."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfledger.functions.missing import fill_missing_sql, row_hash
from shelfledger.functions.sql_text import quoted

NOT_AVAILABLE = "Not Available"

# Defaults for missing values. Ids, titles, categories, prices and ratings are never imputed.
LISTING_FILLS = {
    "discount": 0,
    "what_customers_said": NOT_AVAILABLE,
    "seller_name": NOT_AVAILABLE,
    "videos": NOT_AVAILABLE,
    "seller_information": NOT_AVAILABLE,
}

MAX_QUANTITY = 5


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, str | int | float]
) -> DataFrame:
    """Replace NaN with null in every column, then fill nulls in the ``fill_values`` columns."""
    if unknown_columns := fill_values.keys() - set(df.columns):
        raise ValueError(
            f"No such column to fill: {', '.join(sorted(unknown_columns))}."
        )
    fill_exprs = [
        f"{fill_missing_sql(name, data_type, fill_values.get(name))} AS {quoted(name)}"
        for name, data_type in df.dtypes
    ]
    return df.selectExpr(*fill_exprs)


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would count NaN as a value, and sort it above all numbers."""
    return fill_missing(df, {})


def fill_listings(listings: DataFrame) -> DataFrame:
    """Fill missing discounts and free-text fields with their defaults."""
    return fill_missing(listings, LISTING_FILLS)


def clean_listings(listings: DataFrame) -> DataFrame:
    """Fill missing values, then drop duplicate rows.

    Filling comes first, so rows that differ only by a missing versus zero discount are duplicates.
    Partial aggregation deduplicates within each task before the shuffle, however many copies exist.
    """
    return fill_listings(listings).distinct()


def with_random_int(
    df: DataFrame, column: str, low: int, high: int, seed: int, by_content: bool = False
) -> DataFrame:
    """Add a column of uniformly random integers from ``low`` to ``high``, inclusive.

    By default each row is sampled independently. After a shuffle use ``by_content``, which derives
    the value from a row hash: duplicate rows get the same value, but task retries are deterministic.
    """
    range_size = high - low + 1
    if by_content:
        offset_expr = (
            f"pmod(xxhash64({seed}, {row_hash(dict(df.dtypes))}), {range_size})"
        )
    else:
        offset_expr = f"floor(rand({seed}) * {range_size})"
    return df.withColumn(column, expr(f"{low} + {offset_expr}"))


def with_quantity_and_total(
    listings: DataFrame, seed: int, by_content: bool = False
) -> DataFrame:
    """Add a random ``quantity`` and the resulting pre-discount ``total_amount``."""
    with_quantity = with_random_int(
        listings, "quantity", 1, MAX_QUANTITY, seed, by_content
    )
    return with_quantity.withColumn("total_amount", expr("initial_price * quantity"))
