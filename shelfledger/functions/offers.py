"""Rating and discount predicates for listings. Callers must convert NaN to null first."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HIGH_RATING = 4.0
DEEP_DISCOUNT = 50.0


def is_high_rated(threshold: float = HIGH_RATING) -> Column:
    """Check whether the rating is at least ``threshold``."""
    return col("rating") >= threshold


def is_deep_discount(threshold: float = DEEP_DISCOUNT) -> Column:
    """Check whether the discount percentage exceeds ``threshold``."""
    return col("discount") > threshold
