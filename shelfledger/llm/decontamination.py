"""Detect benchmark items in documents, even when numbers, names and units have been changed.

Both sides are normalized to ``templates``, and their token windows (n-grams) are joined by hash.
Aligned windows are then checked for slot consistency: a reparameterized question substitutes each
value consistently, whereas a text that only shares its wording does not.

A Bloom filter of benchmark windows is broadcast and applied during the scan, so only the few
candidate document windows are shuffled. The filter's size is capped; a larger benchmark only sends
more false positives to the join. A passage shared by many items is joined once, and its matches are
then attributed to each of those items.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    greatest,
    lead,
    least,
    lit,
    when,
    xxhash64,
)

from shelfledger.llm.batches import TEXT, TEXT_HASH, map_text_batches
from shelfledger.llm.templates import LITERAL, TemplateBatch, build_template_batches
from shelfledger.operators.joins import as_lookup, join_aggregate
from shelfledger.sources import scratch

_WINDOW_SCHEMA = (
    "id long, text_hash long, reading long, position long, key long, slots array<long>"
)
_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a benchmark item in a document.

    ``window`` is the number of tokens hashed together; a shorter item forms a single window. A
    match must cover ``min_tokens`` of the item's tokens (or all tokens its windows cover, if fewer)
    and ``min_words`` non-placeholder words. ``min_consistency`` is the minimum fraction of slots
    that must follow a one-to-one substitution. If any window of an item has fewer than
    ``min_words`` words, the item is also matched literally, with its unchanged numbers and units
    counting as words.

    Text is considered shared if it occurs in more than ``instruction_templates`` distinct
    templates. A shared run of at least ``passage_tokens`` tokens is a passage, and any part of it
    counts toward a match like other text. A shorter run is a boilerplate instruction, and counts
    only for items that contain no rarer text.
    """

    window: int = 8
    min_tokens: int = 13
    min_words: int = 4
    min_consistency: float = 0.75
    instruction_templates: int = 20
    passage_tokens: int = 50


def find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the longest match for each matching document-item pair.

    ``matched_tokens`` is the match length, and ``changed_slots`` is the number of values that
    differ from the item's. Null and empty texts on either side never match, nor do items with fewer
    than ``min_words`` tokens. Duplicate rows count once. Distinct texts are evaluated separately
    even if their ids are equal or null. If either table is empty, there are no matches.
    """
    return _find_matches_with_hash(docs, benchmark, rules).drop("text_hash")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a ``find_matches`` summary for every row."""
    summaries = (
        _find_matches_with_hash(docs, benchmark, rules)
        .groupBy(
            col("doc_id").alias("matched_id"), col("text_hash").alias("matched_hash")
        )
        .agg(
            count("*").alias("items"),
            F.max("matched_tokens").alias("tokens"),
            F.max("changed_slots").alias("changes"),
        )
    )
    return (
        docs.selectExpr("doc_id", f"{TEXT_HASH} AS text_hash")
        .join(
            summaries,
            expr("doc_id <=> matched_id AND text_hash = matched_hash"),
            "left",
        )
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0L) AS n_items",
            "coalesce(tokens, 0L) AS matched_tokens",
            "(changes > 0) IS TRUE AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows matched by ``find_matches``, preserving all input columns."""
    matched = as_lookup(
        _find_matches_with_hash(docs, benchmark, rules)
        .select("doc_id", "text_hash")
        .distinct()
    )
    same_id = docs["doc_id"].eqNullSafe(matched["doc_id"])
    return docs.join(
        matched, same_id & (expr(TEXT_HASH) == matched["text_hash"]), "anti"
    )


def _find_matches_with_hash(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Compute the ``find_matches`` result, including each document's ``text_hash``."""
    benchmark_windows = scratch.save(_build_benchmark_windows(benchmark, rules))
    part_windows = scratch.save(
        benchmark_windows.select("part", "place", "key", "item_slots").distinct()
    )
    part_items = benchmark_windows.filter("place = 0").drop(
        "place", "key", "item_slots"
    )
    window_sizes = [
        row[0] for row in part_windows.select(F.size("item_slots")).distinct().collect()
    ]
    include_literal = not benchmark_windows.filter("literal").isEmpty()
    doc_windows = _build_document_windows(
        docs,
        window_sizes or [rules.window],
        include_literal,
        _build_bloom_filter(part_windows),
    )
    part_matches = (
        doc_windows.join(part_windows, "key")
        .withColumn("places", expr("sequence(place, place + size(slots) - 1)"))
        .withColumn("pairs", arrays_zip("places", "item_slots", "slots"))
        .groupBy(
            "doc_id",
            "text_hash",
            "reading",
            "part",
            expr("position - place AS position"),
        )
        .agg(
            _collect_array_union("places").alias("places"),
            _collect_array_union("filter(pairs, p -> p.item_slots != 0)").alias(
                "pairs"
            ),
        )
    )
    match_keys = ["doc_id", "text_hash", "item_id", "item_hash"]
    item_pair = "struct(start + p.places AS places, p.item_slots AS item_slots, p.slots AS slots)"
    item_matches = (
        part_matches.join(part_items, "part")
        .groupBy(*match_keys, "reading", "literal", "needed", expr("position - start"))
        .agg(
            F.size(
                _collect_array_union("transform(places, place -> start + place)")
            ).alias("matched_tokens"),
            _collect_array_union(f"transform(pairs, p -> {item_pair})").alias("pairs"),
        )
    )
    # Each extra mapping for a value, in either direction, counts as one substitution conflict.
    conflict_count = """2 * size(array_distinct(arrays_zip(pairs.item_slots, pairs.slots)))
        - size(array_distinct(pairs.item_slots)) - size(array_distinct(pairs.slots))"""
    closeness_score = "-size(filter(pairs, p -> p.item_slots != p.slots)) AS closeness"
    placeholder_count = "IF(literal, 0, size(pairs))"
    return (
        item_matches.filter(
            f"matched_tokens >= greatest(needed, {placeholder_count} + {rules.min_words})"
        )
        .filter(f"{conflict_count} <= (1 - {rules.min_consistency}) * size(pairs)")
        .groupBy(*match_keys)
        .agg(
            F.max("matched_tokens").alias("matched_tokens"),
            # Literal matches skip changed values, so prefer a template match for counting them.
            expr(
                f"max(struct(NOT literal, matched_tokens, {closeness_score})) AS best"
            ),
        )
        .selectExpr(*match_keys, "matched_tokens", "-best.closeness AS changed_slots")
        .drop("item_hash")
    )


def _collect_array_union(array_expr: str) -> Column:
    """Aggregate a group's arrays into a single array of distinct elements."""
    return array_distinct(flatten(collect_set(expr(array_expr))))


def _build_benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build the windows used to match each item, with the token count ``needed`` for a match.

    Each shared run in an item forms a ``part``, and the remaining windows form one more. Identical
    parts have the same id. ``start`` is a part's offset within its item, and ``place`` is a
    window's offset within its part.
    """

    def extract_item_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        window_batches = []
        for templates in build_template_batches(batch["text"], literal=True):
            lengths = np.diff(templates.offsets)
            for size in range(min(rules.min_words, rules.window), rules.window + 1):
                keys = templates.window_keys(size)
                whole_item_starts = templates.offsets[:-1][lengths == size]
                starts = (
                    np.arange(len(keys)) if size == rules.window else whole_item_starts
                )
                window_batches.append(
                    _build_window_batch(batch, templates, keys, starts, size)
                )
        return pa.concat_batches(window_batches)

    items = _texts(benchmark, "item_id").distinct()
    item_spec = Window.partitionBy("id", "text_hash", "reading")
    # A template window with fewer than two words would match any table of names and numbers.
    # Literal windows handle those cases and are redundant if all an item's windows have enough words.
    windows = scratch.save(
        map_text_batches(items, extract_item_windows, _WINDOW_SCHEMA)
        .withColumn("literal", col("reading") == LITERAL)
        .withColumn("words", expr("size(filter(slots, slot -> slot = 0))"))
        .withColumn("fewest_words", F.min("words").over(item_spec))
        .filter(f"IF(literal, fewest_words < {rules.min_words}, words >= 2)")
        .withColumn("template", bit_xor(xxhash64("position", "key")).over(item_spec))
    )
    template_counts = windows.groupBy("key").agg(
        count_distinct("template").alias("templates")
    )
    max_frequency = greatest(
        F.min("templates").over(item_spec), lit(rules.instruction_templates)
    )
    ordered_spec = item_spec.orderBy("position")
    preceding_spec = ordered_spec.rowsBetween(Window.unboundedPreceding, -1)
    # A run tolerates short gaps where items differ, such as a fill-in-the-blank.
    is_run_start = expr(
        f"shared AND (position - last_shared <= {2 * rules.window}) IS NOT TRUE"
    )
    run_spec = Window.partitionBy("id", "text_hash", "reading", "run")
    start = F.min("position").over(run_spec)
    end = expr("max(position + size(slots))").over(run_spec)
    gap = lead("position").over(ordered_spec) - col("position")
    return (
        join_aggregate(windows, template_counts, "key")
        .withColumns(
            {
                "rare": max_frequency,
                "shared": col("templates") > rules.instruction_templates,
            }
        )
        .withColumn(
            "last_shared",
            F.max(expr("IF(shared, position, NULL)")).over(preceding_spec),
        )
        .withColumn(
            "run", when(col("shared"), count_if(is_run_start).over(ordered_spec))
        )
        .withColumn("run_tokens", end - start)
        .filter(f"templates <= rare OR run_tokens >= {rules.passage_tokens}")
        .withColumn("covers", least(gap, F.size("slots")))
        .withColumn(
            "needed", least(F.sum("covers").over(item_spec), lit(rules.min_tokens))
        )
        .withColumn("start", start)
        .withColumn("place", expr("position - start"))
        .withColumn("part", bit_xor(xxhash64("place", "key", "slots")).over(run_spec))
        .selectExpr(
            "id AS item_id",
            "text_hash AS item_hash",
            "literal",
            "part",
            "start",
            "place",
            "key",
            "slots AS item_slots",
            "needed",
        )
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, setting one bit for each 32-bit half of every key."""
    target_bits = _FILTER_BITS_PER_WINDOW * (windows.count() + 1)
    num_bits = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS)
    set_bits = (
        windows.selectExpr("explode(array(key, shiftrightunsigned(key, 32))) AS half")
        .groupBy(expr(f"(half & {num_bits - 1}) DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(half & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        words = bloom_filter.take(hashes >> 6 & len(bloom_filter) - 1)
        return words >> (hashes & 63) & 1 != 0

    keys = keys.view(np.int64)
    candidate_indices = np.flatnonzero(is_bit_set(keys))
    return candidate_indices[is_bit_set(keys[candidate_indices] >> 32)]


def _build_document_windows(
    docs: DataFrame,
    window_sizes: Sequence[int],
    include_literal: bool,
    bloom_filter: np.ndarray,
) -> DataFrame:
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_candidate_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        window_batches = []
        for templates in build_template_batches(batch["text"], include_literal):
            for size in window_sizes:
                keys = templates.window_keys(size)
                starts = _probe_bloom_filter(keys, broadcast_filter.value)
                window_batches.append(
                    _build_window_batch(batch, templates, keys, starts, size)
                )
        return pa.concat_batches(window_batches)

    windows = map_text_batches(
        _texts(docs, "doc_id"), extract_candidate_windows, _WINDOW_SCHEMA
    )
    return windows.withColumnRenamed("id", "doc_id")


def _texts(df: DataFrame, id_col: str) -> DataFrame:
    return df.selectExpr(f"bigint({id_col}) AS id", f"{TEXT_HASH} AS text_hash", TEXT)


def _build_window_batch(
    batch: pa.RecordBatch,
    templates: TemplateBatch,
    keys: np.ndarray,
    starts: np.ndarray,
    size: int,
) -> pa.RecordBatch:
    starts, row_indices, slots = templates.windows(starts, size)
    slot_offsets = np.arange(len(starts) + 1, dtype=np.int32) * size
    return pa.record_batch(
        {
            "id": batch["id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "reading": np.full(len(starts), templates.seed),
            "position": starts - templates.offsets[row_indices],
            "key": keys[starts].view(np.int64),
            "slots": pa.ListArray.from_arrays(
                slot_offsets, slots.ravel().view(np.int64)
            ),
        }
    )
