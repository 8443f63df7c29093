"""Group near-duplicate documents using an inverted index on MinHash signature coordinates.

1. Documents with equal shingle sets collapse into one node, so exact duplicates add no further cost.
2. Each node is indexed under every (coordinate, value) pair of its signature. Two sets collide in a
   coordinate with probability equal to their Jaccard similarity, so similar sets reach a collision
   threshold.
3. Prefix filter: with posting lists ordered from short to long, two nodes that collide ``t`` times
   share a list that is not among the last ``t - 1`` of either. Those long lists, which are caused by
   common passages, are skipped.
4. Within the remaining lists, collisions are counted over whole signatures, skipping nodes that are
   already connected (see ``linking``). Pairs that reach the threshold form candidate groups.
5. Within those groups, edges are verified on the full shingle sets. Only candidate texts are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    monotonically_increasing_id,
    size,
)
from xxhash import xxh3_128_digest

from shelfledger.llm.batches import (
    TEXT,
    TEXT_HASH,
    map_text_batches,
    lengths_to_offsets,
)
from shelfledger.llm.linking import find_spanning_edges
from shelfledger.llm.shingles import build_shingle_sets, compute_minhash_signatures
from shelfledger.operators.components import connected_components
from shelfledger.operators.joins import as_lookup, join_aggregate
from shelfledger.sources import scratch


@dataclass(frozen=True)
class MinHash:
    """Settings for MinHash near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. A pair exactly at that similarity misses the collision threshold
    with probability at most ``miss_rate``, and a more similar pair far less often. A task compares at
    most two blocks at a time, each of about ``block_documents`` documents or ``block_bytes`` of text.
    """

    min_percent: int = 80
    shingle_words: int = 5
    coordinates: int = 96
    miss_rate: float = 1e-6
    block_documents: int = 1024
    block_bytes: int = 4 << 20

    @property
    def min_collisions(self) -> int:
        p, n = self.min_percent / 100, self.coordinates
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            sum(probability <= self.miss_rate for probability in binomial_cdf), 1
        )


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    The component id is the smallest ``doc_id`` in the connected component, and that document is
    kept. A text that is null or has no words matches nothing. Duplicate rows give duplicate results,
    rows with a null id are matched like any other, and empty input gives empty output.
    """
    return _assign_components(docs, minhash).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, preserving all columns.

    Rows with the same ``doc_id`` and text are deduplicated.
    """
    duplicate_keys = scratch.save(
        _assign_components(docs, minhash)
        .groupBy("doc_id", "text_hash")
        .agg(
            count("*").alias("copies"),
            expr("bool_and(doc_id <=> component_id) AS kept"),
        )
        .filter("copies > 1 OR NOT kept")
    )

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        keys = as_lookup(keys.select("doc_id", "text_hash"))
        same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
        return docs.join(keys, same_id & (expr(TEXT_HASH) == keys["text_hash"]), how)

    unique_docs = join_docs(duplicate_keys, "anti")
    keys_to_deduplicate = duplicate_keys.filter("kept")
    if keys_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_docs(keys_to_deduplicate, "semi").dropDuplicates(["doc_id", "text"])
    )


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_HASH} AS text_hash", TEXT
    )
    signatures = scratch.save(
        _compute_signatures(texts, minhash).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    canonical_rows = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"))
    )
    nodes = scratch.save(
        join_aggregate(
            signatures.drop("signature", "sketch"), canonical_rows, "digest", "left"
        ).drop("digest")
    )
    excluded_rows = as_lookup(nodes.filter("NOT row <=> node").select("row"))
    node_signatures = signatures.join(excluded_rows, "row", "anti").withColumnRenamed(
        "row", "node"
    )

    candidates = _find_candidate_groups(node_signatures, minhash)
    labels = connected_components(
        _verify_candidate_edges(candidates, nodes, texts, minhash)
    )
    labelled_docs = scratch.save(
        nodes.join(labels, "node", "left").selectExpr(
            "doc_id", "text_hash", "n_shingles", "coalesce(label, node, row) AS label"
        )
    )
    component_ids = labelled_docs.groupBy("label").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_aggregate(labelled_docs, component_ids, "label")


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Replace each text with the size, ``digest`` and MinHash ``signature`` of its shingle set.

    The ``sketch`` keeps one byte per coordinate. Counting collisions on it gives no false negatives.
    """

    def compute_batch_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_shingle_sets(batch["text"], minhash.shingle_words)
        signatures = compute_minhash_signatures(shingle_sets, minhash.coordinates)
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * minhash.coordinates
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "signature": pa.ListArray.from_arrays(
                    offsets, signatures.ravel().view(np.int64)
                ),
                "sketch": [
                    row.tobytes() for row in (signatures >> 16).astype(np.uint8)
                ],
            }
        )

    schema = """doc_id long, text_hash long, n_shingles long, digest binary, signature array<long>,
        sketch binary"""
    return map_text_batches(
        texts, compute_batch_signatures, schema, batch_bytes=1 << 20
    )


def _find_candidate_groups(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Group nodes that reach the collision threshold with another node.

    Returns each such ``node`` with its ``group``, ``centrality`` and prefix posting ``lists``.
    """
    threshold = minhash.min_collisions
    postings = signatures.selectExpr(
        "node", "posexplode(signature) AS (coordinate, value)"
    ).selectExpr("node", "xxhash64(coordinate, value) AS list")
    # Single-node posting lists sort first and contain no pairs, so they are safe to drop.
    list_lengths = (
        postings.groupBy("list").agg(count("*").alias("length")).filter("length > 1")
    )
    prefixes = scratch.save(
        join_aggregate(postings, list_lengths, "list")
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(length, list))).list AS lists"),
            F.sum("length").alias("centrality"),
        )
        .filter(size("lists") >= threshold)
        .withColumn("lists", F.slice("lists", 1, size("lists") - (threshold - 1)))
    )
    sketches = scratch.save(
        signatures.join(as_lookup(prefixes.select("node")), "node").selectExpr(
            "node", "sketch AS payload"
        )
    )
    members = prefixes.selectExpr(
        "explode(lists) AS group",
        "node",
        "centrality",
        f"1D / {minhash.block_documents} AS load",
    )
    labels = connected_components(
        find_spanning_edges(
            members, sketches, partial(_make_collision_predicate, threshold)
        )
    )
    return scratch.save(
        labels.join(prefixes, "node").withColumnRenamed("label", "group")
    )


def _verify_candidate_edges(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    columns = ["group", "node", "centrality", "n_shingles"]
    candidate_lookup = as_lookup(
        candidates.join(nodes.filter("row = node"), "node").selectExpr(
            *columns, "doc_id AS wanted_id", "text_hash AS wanted_hash"
        )
    )
    load_expr = f"""least(1D, greatest(
        1D / {minhash.block_documents}, octet_length(text) / {minhash.block_bytes}D))"""
    members = scratch.save(
        texts.join(
            candidate_lookup, expr("doc_id <=> wanted_id AND text_hash = wanted_hash")
        )
        .selectExpr(*columns, f"{load_expr} AS load", "text AS payload")
        .dropDuplicates(["node"])
    )

    def with_prefix_keys(df: DataFrame) -> DataFrame:
        eligible_nodes = _prune_candidates(members.join(df, "node", "semi"), minhash)
        prefix_keys = candidates.join(eligible_nodes, "node").select(
            "node", explode("lists").alias("key")
        )
        return df.join(prefix_keys, "node")

    payloads = members.select("node", "payload")
    similarity = partial(_make_jaccard_predicate, minhash)
    return find_spanning_edges(
        members.drop("payload"), payloads, similarity, with_prefix_keys
    )


def _prune_candidates(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes whose upper bound on Jaccard similarity reaches the threshold.

    ``members`` must contain whole groups. Shingles unique to a node within its group count in every
    union and in no intersection, so pages that share a template but have too much unique content
    are pruned without any pairwise comparison.
    """

    def extract_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = [
            hashes.view(np.int64)
            for hashes in build_shingle_sets(batch["payload"], minhash.shingle_words)
        ]
        return batch.drop_columns("payload").append_column(
            "shingles", pa.array(shingle_sets)
        )

    schema = "group long, node long, shingles array<long>"
    unique_counts = (
        map_text_batches(
            members.select("group", "node", "payload"),
            extract_shingles,
            schema,
            "payload",
        )
        .select("group", "node", explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    sizes = scratch.save(
        members.drop("payload").join(unique_counts, "node", "left").fillna({"own": 0})
    )
    group_minimums = sizes.groupBy("group").agg(
        F.min("own").alias("least_own"), F.min("n_shingles").alias("least_size")
    )
    min_union_size = "greatest(n_shingles + least_own, own + least_size)"
    return (
        join_aggregate(sizes, group_minimums, "group")
        .filter(f"100 * (n_shingles - own) >= {minhash.min_percent} * {min_union_size}")
        .select("node")
    )


def _make_collision_predicate(threshold: int, sketches: Sequence[bytes]):
    matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    return (
        lambda member, candidates: (matrix[candidates] == matrix[member]).sum(axis=1)
        >= threshold
    )


def _make_jaccard_predicate(minhash: MinHash, texts: Sequence[str]):
    shingle_sets = build_shingle_sets(
        pa.array(texts, pa.string()), minhash.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    ids_by_member = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
    member_mask = np.zeros(len(vocabulary), bool)

    def is_similar(member: int, candidates: np.ndarray) -> np.ndarray:
        member_mask[ids_by_member[member]] = True
        hits = member_mask.take(
            np.concatenate(
                [ids_by_member[candidate] for candidate in candidates.tolist()]
            )
        )
        member_mask[ids_by_member[member]] = False
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return 100 * intersection >= minhash.min_percent * (
            sizes[member] + sizes[candidates] - intersection
        )

    return is_similar
