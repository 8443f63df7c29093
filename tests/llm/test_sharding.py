import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest

from shelfledger.llm import sharding
from shelfledger.llm.corpus_jobs import document_shards
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    query_rows,
    collect_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def verify_shard_sizes(assignments_df, rows) -> Counter:
    """Validate sizes, slots and co-location of identical texts, then return bytes per shard."""
    assignments = assignments_df.collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_docs
    ]
    assert_same_rows([row[:3] for row in assignments], expected)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row[2] for row in expected}
    )
    return shard_sizes


@pytest.mark.parametrize("shards, stretch_groups", [(1, 256), (3, 256), (7, 2)])
def test_contiguous_partitioning_minimizes_max_shard_size(
    spark, monkeypatch, shards, stretch_groups
):
    monkeypatch.setattr(sharding, "_STRETCH_GROUPS", stretch_groups)
    rng = Random(shards)
    rows = [(doc_id, "x" * rng.randrange(120)) for doc_id in range(150)]
    docs_df = documents(spark, rows)
    size_by_hash = Counter()
    for text_hash, size in collect_rows(
        docs_df.selectExpr("xxhash64(text)", "length(text) + 1")
    ):
        size_by_hash[text_hash] += size
    sizes = [size_by_hash[text_hash] for text_hash in sorted(size_by_hash)]

    @cache
    def minimize_max_size(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), minimize_max_size(end, remaining_shards - 1))
            for end in ends
        )

    shard_sizes = verify_shard_sizes(sharding.assign_shards(docs_df, shards), rows)
    assert set(shard_sizes) == set(range(shards)) and max(
        shard_sizes.values()
    ) == minimize_max_size(0, shards)


def test_skewed_group_leaves_other_shards_balanced(spark):
    rows = [
        (doc_id, f"text {doc_id if doc_id % 3 else 0:04d}") for doc_id in range(2100)
    ]
    shard_sizes = verify_shard_sizes(
        sharding.assign_shards(documents(spark, rows), 8), rows
    )
    assert shard_sizes == {0: 7000, **dict.fromkeys(range(1, 8), 2000)}


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (None, "no id")], [(1, "alone")], []]
)
def test_edge_case_rows_are_assigned_and_written(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    output_dir = str(tmp_path / "out")
    assignments_df = sharding.assign_shards(docs_df, 8)
    assert set(verify_shard_sizes(assignments_df, rows)) <= set(range(8))
    sharding.write_shards(docs_df, assignments_df, output_dir)
    written_df = spark.read.schema("doc_id long, text string, shard int").parquet(
        output_dir
    )
    assert_same_rows(written_df.drop("shard"), rows)
    assert_same_rows(written_df.drop("text"), assignments_df.select("doc_id", "shard"))


def test_sample_shards_are_balanced(spark, sample):
    assignments_df = document_shards(spark, sample)
    shard_sizes = verify_shard_sizes(
        assignments_df, query_rows(sample, "SELECT doc_id, text FROM documents")
    )
    assert (
        len(shard_sizes) == 8
        and max(shard_sizes.values()) < 1.02 * shard_sizes.total() / 8
    )
    assert collect_rows(assignments_df.select("law", "grown_shard").distinct()) == [
        ("bytes", None)
    ]
    assert "Python" not in get_physical_plan(assignments_df)
