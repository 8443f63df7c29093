"""Summary reports produced at the end of a cleaning run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from shelfledger.operators.profiling import value_counts
from shelfledger.operators.ranking import top_n


def top_categories(listings: DataFrame, limit: int) -> DataFrame:
    """Return the categories with the most listings."""
    return value_counts(listings, "category", limit).withColumnRenamed(
        "count", "listing_count"
    )


def most_expensive(listings: DataFrame, limit: int) -> DataFrame:
    """Return the title and price of the most expensive listings.

    Ties are broken by title, and nulls sort last.
    """
    order_by = [desc_nulls_last("initial_price"), asc_nulls_last("title")]
    return top_n(listings.select("title", "initial_price"), order_by, limit)
