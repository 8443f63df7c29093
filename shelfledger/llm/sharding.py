"""Partition a corpus into balanced shards, keeping identical texts in the same shard.

Groups of identical texts are ordered by hash, which also randomises the corpus order. A binary
search finds the smallest capacity at which a greedy pass fits them into the shards, and that pass
determines the shard boundaries. This minimises the largest shard over all contiguous partitions.

With prefix sums, a greedy pass needs one lookup per shard to find the first group that would
overflow it, so the search reads only groups near the boundaries. No Python runs on the executors.
"""

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from shelfledger.operators.running_totals import with_prefix_sums
from shelfledger.sources import scratch

# Prefix sums are fetched in pages of about _STRETCH_GROUPS groups and kept in a bounded cache.
_STRETCH_GROUPS = 256
_STRETCHES_AT_ONCE = 256
_STRETCHES_HELD = 2048

_CONTENT = "binary(coalesce(text, ''))"
# Spread rows with a duplicate or null ID across tasks to avoid skew.
_HASH_SHARE = "text_hash / pow(2, 64) + 0.5"


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator; null text is treated as
    empty. ``slot`` is the zero-based position within the shard, ordered by ``doc_id`` with nulls
    first. Duplicate rows each get their own slot.

    A group larger than the average shard would raise the capacity of all shards and leave some
    empty. These groups are assigned first, one per shard, and the search partitions the rest.
    Shards are empty only if there are very few groups. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    doc_metadata = scratch.save(
        docs.selectExpr(
            "doc_id",
            f"length({_CONTENT}) + 1L AS size",
            f"crc32({_CONTENT}) AS text_crc32",
            f"xxhash64({_CONTENT}) AS text_hash",
        )
    )
    groups = scratch.save(
        doc_metadata.groupBy("text_hash").agg(F.sum("size").alias("size"))
    )
    sharded = doc_metadata.withColumn("shard", _group_shard_id(groups, shards))
    assignments = with_prefix_sums(
        sharded,
        ["shard"],
        "doc_id",
        {"slot": lit(1)},
        ["text_hash"],
        tie_share=_HASH_SHARE,
    )
    return assignments.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, assignments: DataFrame, folder: str) -> None:
    """Write ``doc_id`` and ``text`` to a new folder as Parquet, partitioned by assigned shard.

    Multiple tasks write each shard. Its files hold ascending ``doc_id`` ranges, matching slot order.
    """
    join_key = "struct(doc_id, text_crc32) AS key"
    texts = docs.selectExpr("doc_id", "text", f"crc32({_CONTENT}) AS text_crc32")
    (
        texts.selectExpr(join_key, "doc_id", "text")
        .join(assignments.selectExpr(join_key, "shard").dropDuplicates(["key"]), "key")
        .drop("key")
        .repartitionByRange("shard", "doc_id")
        .sortWithinPartitions("shard", "doc_id")
        .write.partitionBy("shard")
        .parquet(folder)
    )


def _group_shard_id(groups: DataFrame, shards: int) -> Column:
    total_bytes, n_groups = groups.agg(F.sum("size"), F.count("*")).first()
    largest_groups = groups.orderBy(desc("size"), "text_hash").take(shards)
    oversized = []
    while (
        largest_groups
        and largest_groups[0].size * (shards - len(oversized)) > total_bytes
    ):
        total_bytes -= largest_groups[0].size
        oversized.append(largest_groups.pop(0).text_hash)

    boundaries = []
    if largest_groups:
        regular_groups = groups.filter(~col("text_hash").isin(oversized))
        group_offsets = with_prefix_sums(
            regular_groups, [], "text_hash", {"start": col("size")}
        )
        layout = _GroupLayout(
            scratch.save(group_offsets), total_bytes, n_groups - len(oversized)
        )
        boundaries = layout.minimax_cuts(
            shards - len(oversized), largest_groups[0].size
        )

    dedicated_shard = (
        f"nullif(array_position({_bigint_array_sql(oversized)}, text_hash), 0) - 1"
    )
    range_shard = f"{len(oversized)} + size(filter({_bigint_array_sql(boundaries)}, cut -> cut <= text_hash))"
    return expr(f"int(coalesce({dedicated_shard}, {range_shard}))")


def _bigint_array_sql(values: list[int]) -> str:
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"


class _GroupLayout:
    """Contiguous groups spanning ``total`` bytes, each with a ``start`` byte offset."""

    def __init__(self, groups: DataFrame, total: int, count: int):
        self._groups = groups
        self._total = total
        self._width = _STRETCH_GROUPS * total // count
        self._stretches: dict[int, list[tuple[int, int]]] = {}

    def minimax_cuts(self, shards: int, max_group_size: int) -> list[int]:
        """Return the boundaries: the hash of the starting group of each shard after the first."""
        avg_shard_size = -(-self._total // shards)
        # The upper bound is always feasible: at that capacity, no shard closes below average size.
        low = max(avg_shard_size, max_group_size)
        high = avg_shard_size + max_group_size
        while low < high:
            capacity = (low + high) // 2
            if self._greedy_cuts(capacity, shards) is None:
                low = capacity + 1
            else:
                high = capacity
        return self._greedy_cuts(low, shards)

    def _greedy_cuts(self, capacity: int, shards: int) -> list[int] | None:
        boundaries, start = [], 0
        while (limit := start + capacity) < self._total:
            if len(boundaries) == shards - 1:
                return None
            if limit // self._width not in self._stretches:
                self._fetch(
                    range(limit, self._total, capacity)[: _STRETCHES_AT_ONCE // 2]
                )
            page = self._stretches[limit // self._width]
            start, text_hash = page[bisect_right(page, limit, key=lambda g: g[0]) - 1]
            boundaries.append(text_hash)
        return boundaries

    def _fetch(self, limits: range) -> None:
        """Prefetch the pages at and just before this pass's expected boundary offsets."""
        if len(self._stretches) > _STRETCHES_HELD:
            self._stretches.clear()
        page_ids = {
            limit // self._width - lookback for limit in limits for lookback in (0, 1)
        }
        page_range = (
            f"sequence(start DIV {self._width}L, (start + size - 1) DIV {self._width}L)"
        )
        group_pages = self._groups.selectExpr(
            f"explode({page_range}) AS stretch", "start", "text_hash"
        )
        uncached = group_pages.filter(
            col("stretch").isin(page_ids - self._stretches.keys())
        )
        for page_id, start, text_hash in sorted(uncached.collect()):
            self._stretches.setdefault(page_id, []).append((start, text_hash))
