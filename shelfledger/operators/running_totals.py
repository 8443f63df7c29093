"""Running totals (prefix sums) that scale to large or skewed groups.

A window function sorts each of its partitions in a single task. To avoid that, rows are range
partitioned into slices of roughly equal size. Windows run within a slice, and each slice is offset
by the total of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

_SLICES_PER_PARTITION = 4
# Slice boundaries are embedded in the query plan, and the quantile sketch grows with their number.
_MAX_SLICES = 8192
# From this magnitude on, distinct integers can be equal as doubles and must not be treated as ties.
_EXACT_IN_DOUBLE = 2**53


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amounts: Mapping[str, Column],
    tiebreakers: Sequence[str] = (),
    tie_share: str | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of each named amount, partitioned by ``keys``.

    ``order_col`` is a numeric column; nulls sort first, and ties are sorted by ``tiebreakers``. Keys
    must not be null. ``df`` is scanned three times, so it should be a table or a checkpoint.

    If ``order_col`` may be skewed, pass ``tie_share`` to spread tied rows across slices: a non-null
    expression that increases with ``tiebreakers`` and is uniformly distributed from 0 to 1.
    """
    sliced_df = with_slice(df, order_col, tie_share)
    return prefix_sums_across_slices(
        sliced_df, keys, order_col, amounts, tiebreakers
    ).drop("slice")


def prefix_sums_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amounts: Mapping[str, Column],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_prefix_sums``, for rows that already have a ``slice``, e.g. inside a loop."""
    slice_keys = [*keys, "slice"]
    slice_totals = sliced_df.groupBy(*slice_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = slice_totals.withColumns(
        {name: exclusive_prefix_sum(col(name), keys, "slice") for name in amounts}
    )
    prefix_sums = {
        name: col(name)
        + exclusive_prefix_sum(amount, slice_keys, order_col, *tiebreakers)
        for name, amount in amounts.items()
    }
    return sliced_df.join(offsets, slice_keys).withColumns(prefix_sums)


def exclusive_prefix_sum(
    amount: Column, keys: Sequence[str], *order_cols: str
) -> Column:
    """Sum ``amount`` over the preceding rows of a window. Only suitable for small groups."""
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - amount


def with_slice(
    df: DataFrame, order_col: str, tie_share: str | None = None
) -> DataFrame:
    """Add ``slice``, which increases with ``order_col`` and splits rows into roughly equal ranges.

    The boundaries are computed once and embedded as literals. Unlike a range partitioner's, they are
    therefore identical across plan branches and retries. A frequent value spans several boundaries,
    and ``tie_share`` distributes its rows across the slices between them.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    sort_value = f"coalesce(double({order_col}), double('-inf'))"
    boundaries = df.selectExpr(f"{sort_value} AS value").approxQuantile(
        "value", probabilities, 0.25 / num_slices
    )
    if tie_share is None:
        return _with_boundary_count(
            df, "slice", sorted(set(boundaries)), f"<= {sort_value}"
        )

    sliced_df = _with_boundary_count(df, "slice", boundaries, f"<= {sort_value}")
    interpolated_slice = (
        f"first_slice + int(rint(({tie_share}) * (slice - first_slice)))"
    )
    is_exact = f"{order_col} IS NULL OR abs({sort_value}) < {_EXACT_IN_DOUBLE}"
    # Joining on a nullable slice would push a null check below the binary search, tripling the
    # expression at each step.
    return (
        _with_boundary_count(sliced_df, "first_slice", boundaries, f"< {sort_value}")
        .withColumn(
            "slice",
            expr(f"coalesce(IF({is_exact}, {interpolated_slice}, NULL), slice)"),
        )
        .drop("first_slice")
    )


def _with_boundary_count(
    df: DataFrame, output_col: str, boundaries: Sequence[float], comparison: str
) -> DataFrame:
    """Add the number of sorted boundaries that satisfy ``comparison``, using binary search."""
    boundary_array = (
        f"CAST(split('{','.join(map(repr, boundaries))}', ',') AS ARRAY<DOUBLE>)"
    )
    df = df.withColumn(output_col, lit(0))
    for step in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        condition = f"get({boundary_array}, {output_col} + {step - 1}) {comparison}"
        df = df.withColumn(
            output_col, expr(f"{output_col} + IF({condition}, {step}, 0)")
        )
    return df
