from collections import Counter
from math import inf
from random import Random

import numpy as np
from pyspark.sql.functions import col

from shelfledger.operators import ranking, running_totals
from tests.comparison import assert_same_rows, collect_rows


def test_slices_are_monotonic_and_balanced_despite_outliers(spark):
    df = spark.range(8000).selectExpr("IF(id < 10, -id * 1e15, id * id) AS x")
    slices = [
        slice_id
        for _, slice_id in sorted(collect_rows(running_totals.with_slice(df, "x")))
    ]
    assert slices == sorted(slices)
    assert max(Counter(slices).values()) < 8000 / 16


def test_exclusive_prefix_sums_span_slices_and_reset_per_group(spark):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), position, rng.randint(0, 9)) for position in range(500)
    ]
    expected, group_totals = [], Counter()
    for group, position, amount in rows:
        expected.append((group, position, amount, group_totals[group]))
        group_totals[group] += amount
    df = spark.createDataFrame(rows, "group string, position long, amount long")
    amounts = {"sum": col("amount")}
    prefix_sums_df = running_totals.with_prefix_sums(df, ["group"], "position", amounts)
    assert_same_rows(prefix_sums_df, expected)


def test_exact_quantiles_match_numpy(spark):
    rng = Random(2)
    groups = {
        "spread": [rng.gauss(0, 1e6) for _ in range(1001)],
        "ties": [float(rng.choice([1, 1, 1, 2, 9])) for _ in range(400)],
        "far apart": [-1e9, 1e9],
        "single": [3.0],
    }
    quantiles = {"least": 0.0, "tenth": 0.1, "median": 0.5, "q3": 0.75, "most": 1.0}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, ("nothing", None)], "group string, x double")
    assert_same_rows(
        ranking.exact_quantiles(df, ["group"], "x", quantiles),
        [
            (name, *np.quantile(x, [*quantiles.values()]).tolist())
            for name, x in groups.items()
        ],
    )


def test_exact_quantiles_handle_infinite_values(spark):
    df = spark.createDataFrame([(x,) for x in (-inf, 1.0, 2.0, inf, inf)], "x double")
    quantiles = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 0.6, "e": 0.9}
    assert collect_rows(ranking.exact_quantiles(df, [], "x", quantiles)) == [
        (-inf, 1, 2, inf, inf)
    ]


def test_sort_with_rank_gives_ties_equal_rank_and_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [(x,) for x in (2.0, None, 9.0, 2.0, -1.0, None)], "x double"
    )
    ranked_rows = ranking.sort_with_rank(df, "x", "rank").collect()
    assert ranked_rows == [
        (9.0, 1),
        (2.0, 2),
        (2.0, 2),
        (-1.0, 4),
        (None, 5),
        (None, 5),
    ]


def test_head_and_tail_overlap_in_small_table(spark):
    result_df = ranking.head_and_tail(spark.range(10, 40, 10), "id", limit=2)
    assert_same_rows(
        result_df, [("head", 0, 10), ("head", 1, 20), ("tail", 1, 20), ("tail", 2, 30)]
    )
