from random import Random

import pytest
from pyspark.sql.functions import lit

from shelfledger.operators.running_totals import with_slice, with_prefix_sums
from tests.comparison import assert_same_rows


def make_sampling_input(spark, ids):
    rng = Random(1)
    rows = [(key, rng.random()) for key in ids]
    return rows, spark.createDataFrame(rows, "id long, lot double").coalesce(2)


@pytest.mark.parametrize(
    "ids",
    [
        [*range(300), *[None] * 300, *[150] * 300, -(2**63), 2**63 - 1],
        [2**62 + offset for offset in range(300)],
        [None] * 50,
        [],
    ],
    ids=["hot values", "equal as doubles", "only nulls", "no rows"],
)
def test_rows_are_numbered_in_order_when_ties_span_slices(spark, ids):
    rows, df = make_sampling_input(spark, ids)
    numbered_df = with_prefix_sums(
        df, [], "id", {"place": lit(1)}, ["lot"], tie_share="lot"
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
    expected = [(*row, row_index) for row_index, row in enumerate(sorted_rows)]
    assert_same_rows(numbered_df.select("id", "lot", "place"), expected)


@pytest.mark.parametrize("hot_id", [None, 500])
def test_skewed_key_is_distributed_across_slices(spark, hot_id):
    rows, df = make_sampling_input(spark, [*range(1000), *[hot_id] * 1000])
    slice_sizes = (
        with_slice(df, "id", tie_share="lot").groupBy("slice").count().collect()
    )
    assert max(size for _, size in slice_sizes) < len(rows) / 10


def test_slice_lookup_is_not_inlined_into_filter(spark, capsys):
    _, df = make_sampling_input(spark, range(100))
    with_prefix_sums(
        df, [], "id", {"place": lit(1)}, ["lot"], tie_share="lot"
    ).explain()
    assert "Filter" not in capsys.readouterr().out
