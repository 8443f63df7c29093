"""Exact quantiles, ranks and top-k lists that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from shelfledger.operators.joins import join_aggregate
from shelfledger.operators.running_totals import (
    exclusive_prefix_sum,
    with_slice,
    with_prefix_sums,
)
from shelfledger.sources.scratch import checkpoint


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, with linear interpolation.

    Spark's ``percentile`` holds all distinct values of a group in one buffer. This function instead
    uses value counts per slice to locate the slices containing the target positions, and sorts only
    those. Keys must not be null, and groups without values are omitted.
    """
    values = df.select(*keys, col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    counts = checkpoint(values.groupBy(*keys, "value").agg(count("*").alias("copies")))
    sliced = with_slice(counts, "value")
    slice_keys = [*keys, "slice"]

    positions = {
        name: f"{fraction}D * (total - 1)" for name, fraction in quantiles.items()
    }
    contains_quantile = " OR ".join(
        f"(ceil({position}) >= skipped AND floor({position}) < skipped + size)"
        for position in positions.values()
    )
    target_slices = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("copies").alias("size"))
        .withColumn("skipped", exclusive_prefix_sum(col("size"), keys, "slice"))
        .withColumn("total", F.sum("size").over(Window.partitionBy(*keys)))
        .filter(contains_quantile)
    )
    ranked = sliced.join(target_slices, slice_keys).withColumn(
        "first",
        col("skipped") + exclusive_prefix_sum(col("copies"), slice_keys, "value"),
    )
    return ranked.groupBy(*keys).agg(
        *(_interpolate_at(position).alias(name) for name, position in positions.items())
    )


def _interpolate_at(position: str) -> Column:
    lower = f"max(IF(first <= floor({position}), value, NULL))"
    upper = f"max(IF(first <= ceil({position}), value, NULL))"
    weight = f"max({position} - floor({position}))"
    return expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def sort_with_rank(df: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Sort rows by a numeric column, descending with nulls last, and add ``rank_column``.

    A rank is 1 plus the number of rows that sort strictly earlier, so ties share a rank.
    """
    with_row_ids = checkpoint(df).withColumn(
        "tie_breaker", monotonically_increasing_id()
    )
    non_null = with_row_ids.dropna(subset=column)
    counts = non_null.groupBy(column).count().withColumn("descending", -col(column))
    ranks = with_prefix_sums(
        checkpoint(counts), [], "descending", {"higher": col("count")}
    )
    non_null_count = non_null.agg(count("*")).scalar()
    return (
        join_aggregate(with_row_ids, ranks.select(column, "higher"), column, "left")
        .withColumn(rank_column, coalesce("higher", non_null_count) + 1)
        .orderBy(rank_column, "tie_breaker")
        .select(*df.columns, rank_column)
    )


def top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered in ``place``, without a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(limit).select(row_number, "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``place``.

    Spark also applies the limit map-side, so a large group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def head_and_tail(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return the first and last ``limit`` rows by a unique column, with ``side`` and ``row_index``."""
    row_count = df.agg(count("*")).scalar()
    head = top_n(df, [asc(order_by)], limit).select(
        lit("head").alias("side"), (col("place") - 1).alias("row_index"), *df.columns
    )
    tail = top_n(df, [desc(order_by)], limit).select(
        lit("tail").alias("side"),
        (row_count - col("place")).alias("row_index"),
        *df.columns,
    )
    return head.unionByName(tail)
