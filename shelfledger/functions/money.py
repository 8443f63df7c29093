"""Exact decimal arithmetic for prices and totals. Amounts round to cents, half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when

MONEY_TYPE = "decimal(38,2)"


def gross_value() -> Column:
    """Return an order item's quantity multiplied by its unit price."""
    return expr("quantity * unit_price")


def net_value() -> Column:
    """Return an order item's unrounded value after discount, treating a null discount as 0."""
    return expr("quantity * (unit_price * (1 - coalesce(discount_pct, 0.00) * 0.01))")


def as_money(amount: Column | str) -> Column:
    """Round an amount to cents, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def mean_price(price_col: str) -> Column:
    """Aggregate a price column to its mean, rounding only once, to cents.

    ``avg`` of a decimal rounds to six places first, which would turn 10.0049999 into 10.01.
    """
    return try_divide(F.sum(price_col), count(price_col)).cast("decimal(10,2)")


def price_tier(
    price_col: str, budget_below: int = 1000, premium_above: int = 3000
) -> Column:
    """Classify a price as 'Budget', 'Mid-Range' (both bounds inclusive) or otherwise 'Premium'."""
    return (
        when(col(price_col) < budget_below, "Budget")
        .when(col(price_col) <= premium_above, "Mid-Range")
        .otherwise("Premium")
    )
