"""Join helpers that let adaptive query execution (AQE) split skewed keys across tasks.

Spark splits a skewed join partition only on a side whose rows can be matched independently, and
only if both inputs come directly from a shuffle. These helpers keep joins within those limits.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from shelfledger.sources.scratch import checkpoint

# Lookups hold ids, numbers and bounded-length strings, so this many rows take about 50 MB.
BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def as_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame for reuse across joins, and broadcast it if it is small.

    Spark has no size estimate for a checkpoint and would otherwise shuffle each join's large side.
    """
    lookup = checkpoint(rows)
    return broadcast(lookup) if lookup.count() <= BROADCAST_ROWS else lookup


def prefilter_by_keys(table: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Filter a table with a unique key to the rows matching a batch of ``key_count`` keys.

    For a small batch, downstream joins then only scan the table and never shuffle it. For a large
    batch, filtering would cost as much as it saves, so the table is returned unchanged.
    """
    if key_count > BROADCAST_ROWS:
        return table
    return broadcast(table.join(broadcast(keys), keys.columns, "semi"))


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same key.

    By default Spark runs the final aggregation in the join's stage, which pins each key to one
    task. Rebalancing the small aggregate moves it into a separate stage.
    """
    return rows.join(aggregated.hint("rebalance"), on, how)


def with_match_flag(
    rows: DataFrame, column: str, keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``column`` has a match in ``keys``.

    ``keys`` must be a single column without duplicates.
    """
    flagged_keys = keys.toDF(column).withColumn(flag_column, lit(True))
    return rows.join(flagged_keys, column, "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def skew_safe_outer_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    child_key: str,
    keep_orphans: bool = False,
) -> DataFrame:
    """Left outer join parents to their children, or full outer join with ``keep_orphans``.

    Spark cannot split the child side of either join, so a parent with a third of the children
    would be processed by one task. Instead, children are joined to their parent, which can be
    split, and childless parents are added by an anti join against the distinct child keys.
    """
    join_condition = col(key) == col(child_key)
    matched = parents.join(
        children, join_condition, "right" if keep_orphans else "inner"
    )
    unmatched_parents = parents.join(
        children.select(child_key).distinct(), join_condition, "anti"
    )
    return matched.unionByName(unmatched_parents, allowMissingColumns=True)
