import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfledger.llm import linking
from shelfledger.llm.corpus_jobs import near_duplicate_documents
from shelfledger.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfledger.llm.shingles import build_shingle_sets, compute_minhash_signatures
from tests.comparison import assert_same_rows, query_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def compare_all_pairs(rows, min_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (key, len(shingle_sets[key]), min(groups[key]), key == min(groups[key]))
        for key, _ in rows
    ]


def apply_random_edits(text: str, rng: Random, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_minhash_collisions_follow_binomial_distribution():
    texts = [prose(seed, num_words) for seed in range(400) for num_words in (104, 89)]
    signatures = compute_minhash_signatures(build_shingle_sets(pa.array(texts), 5), 96)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.85, abs=0.6)
    assert collisions.std() == pytest.approx(np.sqrt(96 * 0.85 * 0.15), rel=0.15)
    assert MinHash(85).min_collisions == 63


@pytest.mark.parametrize("block_documents", [12, 1024])
def test_groups_match_brute_force_for_clusters_chains_and_shared_passages(
    spark, block_documents
):
    rng, words = Random(1), prose(2, 400).split()
    texts = [
        apply_random_edits(prose(1, 150), rng, rng.randint(1, 4)) for _ in range(80)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{prose(3, 90)} {prose(seed, rng.randint(3, 40))}" for seed in range(10, 60)
    ]
    texts += [prose(4, 104), prose(4, 89), prose(5, 104), prose(5, 88)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    minhash = MinHash(85, block_documents=block_documents)
    groups_df = find_near_duplicate_groups(documents(spark, rows), minhash)
    assert_same_rows(groups_df, compare_all_pairs(rows, 85))


def test_large_near_duplicate_group_skips_cross_block_comparisons(spark, monkeypatch):
    monkeypatch.delattr(linking, "_tiles_with_strays")
    rows = [(doc_id, f"{prose(1, 120)} {doc_id % 600}") for doc_id in range(900)]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), MinHash(block_documents=50)
    )
    assert collect_rows(groups_df.groupBy("component_id").count()) == [(0, 900)]


def test_template_pages_and_long_chains_avoid_comparing_all_block_pairs(
    spark, monkeypatch
):
    captured_tiles = []
    original_link_tiles = linking._link_tiles

    def spy_link_tiles(tiles, *args):
        captured_tiles.append(tiles)
        return original_link_tiles(tiles, *args)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    words = prose(1, 5000).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 4800, 6)]
    pages = [f"{prose(2, 130)} {prose(seed, 14)}" for seed in range(10, 810)]
    docs_df = documents(spark, enumerate(chain + pages))
    groups_df = find_near_duplicate_groups(docs_df, MinHash(85, block_documents=20))
    assert_same_rows(
        groups_df.filter("kept").select("doc_id"), zip([0, *range(800, 1600)])
    )
    # Each group has 40 blocks, so comparing all block pairs would shuffle each text 40 times.
    assert captured_tiles[-1].count() < 8 * docs_df.count()


def test_edge_case_rows_follow_word_tokenization_rules(spark):
    short_texts = [
        "A b",
        "a\tB\n",
        "b a",
        "É",
        "é",
        "a\u00a0b",
        "again " * 5,
        "again " * 4,
        None,
        "",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(short_texts, start=100)]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)), compare_all_pairs(rows, 80)
    )
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    unique_rows = [
        (1, prose(1, 100)),
        (3, prose(2, 100)),
        (4, None),
        (5, None),
        (None, prose(3, 100)),
    ]
    duplicate_rows = [(2, prose(1, 101)), (3, prose(2, 100)), (None, prose(1, 99))]
    deduplicated_df = drop_near_duplicates(
        documents(spark, unique_rows + duplicate_rows)
    )
    assert_same_rows(deduplicated_df, documents(spark, unique_rows))


def test_sample_groups_match_brute_force(spark, sample):
    rows = query_rows(sample, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        near_duplicate_documents(spark, sample), compare_all_pairs(rows, 85)
    )
