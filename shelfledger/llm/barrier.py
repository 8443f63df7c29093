"""An optimizer barrier for plans where pushing down a caller's filters would be harmful."""

from pyspark.sql import DataFrame


def stop_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-row generator, which blocks predicate pushdown."""
    return rows.selectExpr("inline(array(struct(*)))")
