"""Data profiling for any flat table. Null and NaN both count as missing.

Each profile aggregates all columns in one scan, then unpivots the result to one row per column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, lit, posexplode
from pyspark.sql.types import NumericType

from shelfledger.functions.missing import fill_missing_sql, nan_as_null, row_hash
from shelfledger.functions.sql_text import literal, quoted
from shelfledger.operators.cleaning import normalize_missing
from shelfledger.operators.ranking import exact_quantiles, top_n

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_STATISTICS = ("mean", "std_dev", "min_value", *QUARTILES, "max_value")

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8% and takes at most 16 KB.
HLL_LOG_BUCKETS = 14


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and missing counts."""
    agg_exprs = {
        name: f"""{position} AS column_no, {literal(data_type)} AS data_type, count(*) AS row_count,
                  count({nan_as_null(name, data_type)}) AS non_null_count"""
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    }
    return _aggregate_per_column(df, agg_exprs).selectExpr(
        "*", "row_count - non_null_count AS missing_count"
    )


def missing_counts(
    df: DataFrame, fill_values: Mapping[str, str | int | float]
) -> DataFrame:
    """Count each column's missing values before and after applying ``fill_values``."""
    agg_exprs = {
        name: f"""{position} AS column_no, count(*) AS row_count,
                  count_if({nan_as_null(name, data_type)} IS NULL) AS missing_before,
                  count_if({fill_missing_sql(name, data_type, fill_values.get(name))} IS NULL) AS missing_after"""
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    }
    return _aggregate_per_column(df, agg_exprs)


def describe(df: DataFrame) -> DataFrame:
    """Return each numeric column's count, mean, sample stddev, min, max and exact quartiles."""
    value_exprs = {
        field.name: f"nanvl(CAST({quoted(field.name)} AS DOUBLE), NULL)"
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    if not value_exprs:
        raise ValueError("There is no numeric column to describe.")
    agg_exprs = {name: f"""count({expr}) AS value_count, avg({expr}) AS mean,
                  stddev_samp({expr}) AS std_dev, min({expr}) AS min_value,
                  max({expr}) AS max_value""" for name, expr in value_exprs.items()}
    stack_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in value_exprs.items()
    )
    unpivoted = df.selectExpr(
        f"stack({len(value_exprs)}, {stack_args}) AS (column_name, value)"
    )
    quartiles = exact_quantiles(unpivoted, ["column_name"], "value", QUARTILES)
    stats = _aggregate_per_column(df, agg_exprs).join(quartiles, "column_name", "left")
    return stats.select("column_name", "value_count", *_STATISTICS)


def explore(df: DataFrame) -> DataFrame:
    """Join ``column_info`` to ``describe``. Statistics are null for non-numeric columns."""
    info = column_info(df)
    if not any(isinstance(field.dataType, NumericType) for field in df.schema):
        return info.withColumns(dict.fromkeys(_STATISTICS, lit(None).cast("double")))
    return info.join(describe(df).drop("value_count"), "column_name", "left")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return the total and duplicate row counts. Three identical rows count as two duplicates."""
    positional_names = [f"column_{i}" for i in range(len(df.columns))]
    counts = (
        normalize_missing(df.toDF(*positional_names)).groupBy(*positional_names).count()
    )
    return counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count - 1), 0) AS duplicate_rows",
    )


def value_counts(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the most frequent values with ``place`` and ``count``, breaking ties by value."""
    name = quoted(column)
    counts = (
        normalize_missing(df.select(name))
        .filter(f"{name} IS NOT NULL")
        .groupBy(name)
        .count()
    )
    return top_n(counts, [desc("count"), asc(name)], limit)


def estimate_percentiles(
    df: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return approximate percentiles, with one row per column and percentile.

    Each estimate is a value from the column with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    agg_exprs = {
        name: f"""count({expr}) AS value_count,
                  percentile_approx(double({expr}), array({fractions}), {accuracy}) AS estimates"""
        for name, expr in _nan_as_null_exprs(df).items()
    }
    return (
        _aggregate_per_column(df, agg_exprs)
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percent"))
        .selectExpr(
            "column_name", "percent", "value_count", "estimates[position] AS estimate"
        )
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return the exact value count and approximate distinct count for each column.

    Whole rows are reported under the column name ``*``.
    """
    agg_exprs = {}
    for name, expr in {
        **_nan_as_null_exprs(df),
        "*": row_hash(dict(df.dtypes)),
    }.items():
        estimate = distinct_estimate(f"nvl2({expr}, xxhash64({expr}), NULL)")
        agg_exprs[name] = (
            f"count({expr}) AS value_count, {estimate} AS distinct_estimate"
        )
    return _aggregate_per_column(df, agg_exprs)


def distinct_estimate(int_expr: str) -> str:
    """Build SQL for the approximate distinct count of integers, using a mergeable HLL sketch."""
    return f"hll_sketch_estimate(hll_sketch_agg({int_expr}, {HLL_LOG_BUCKETS}))"


def _nan_as_null_exprs(df: DataFrame) -> dict[str, str]:
    return {name: nan_as_null(name, data_type) for name, data_type in df.dtypes}


def _aggregate_per_column(df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Compute each column's named aggregates and return one row per column."""
    structs = (
        f"struct({literal(name)} AS column_name, {sql})"
        for name, sql in agg_exprs.items()
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS columns").selectExpr(
        "inline(columns)"
    )
