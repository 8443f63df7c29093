"""Date filters that support predicate pushdown."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col


def in_year(column: str, year: int) -> Column:
    """Check whether the date falls in the given calendar year.

    Unlike ``year(column) = year``, a range is pushed down to Parquet and skips other years' data.
    """
    return col(column).between(date(year, 1, 1), date(year, 12, 31))
