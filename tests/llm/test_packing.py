import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement, groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfledger.llm.corpus_jobs import packed_sequences
from shelfledger.llm.packing import assemble_sequences, pack_documents
from shelfledger.llm.packing_plan import (
    find_best_configurations,
    complete_by_best_fit,
    plan_sequences,
)
from shelfledger.llm.tokenizing import vocabulary_path
from tests.comparison import assert_same_rows, query_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture
def vocabulary():
    return vocabulary_path("byte_bpe_50k.json")


def crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def verify_packed_sequences(packed_df, rows, vocabulary, capacity) -> dict[int, list]:
    """Validate packed pieces against direct tokenization and return them grouped by sequence ID."""
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece_index, start, end - start, crc32(ids[start:end]))
            )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sequences = {
        key: list(group)
        for key, group in groupby(pieces, lambda piece: piece.sequence_id)
    }
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_length <= capacity
    return sequences


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_covers_every_piece_exactly_once(histogram):
    planned_counts = Counter()
    for configuration, num_sequences in plan_sequences(histogram, 24).items():
        assert sum(length * count for length, count in configuration) <= 24
        planned_counts.update(
            {length: count * num_sequences for length, count in configuration}
        )
    assert planned_counts == histogram


def test_knapsack_finds_optimal_configurations():
    prices = np.zeros(14)
    prices[[3, 4, 6, 9]] = 0.21, 0.33, 0.4, 0.8
    lengths = np.flatnonzero(prices)
    candidates = [
        candidate
        for n in range(5)
        for candidate in combinations_with_replacement(lengths, n)
    ]
    candidates = [candidate for candidate in candidates if sum(candidate) <= 13]
    for length, configuration in zip(
        lengths, find_best_configurations(prices), strict=True
    ):
        max_value = max(
            prices[list(candidate)].sum()
            for candidate in candidates
            if length in candidate
        )
        assert sum(prices[n] * count for n, count in configuration) == pytest.approx(
            max_value
        )


def test_linear_program_uses_fewer_sequences_than_best_fit():
    histogram = {52: 6000, 27: 6000, 26: 6000, 24: 12_000}
    assert complete_by_best_fit(Counter(), histogram, 102).total() == 10_500
    assert plan_sequences(histogram, 102).total() <= 9_010


def test_padding_is_under_one_percent_for_lengths_near_a_third_of_capacity():
    lengths = Random(1).choices(range(110, 230), k=50_000)
    assert plan_sequences(Counter(lengths), 512).total() < 1.01 * sum(lengths) / 512


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (None, " a" * 63), (70, " a" * 64), (71, " a" * 127)], []],
)
def test_edge_case_rows_are_packed_and_assembled(spark, vocabulary, rows):
    docs_df = documents(spark, rows)
    packed_df = pack_documents(docs_df, vocabulary, 0, 64)
    sequences = verify_packed_sequences(packed_df, rows, vocabulary, 64)
    assembled_rows = assemble_sequences(docs_df, packed_df, vocabulary, 0, 64).collect()
    assert len(assembled_rows) == len(sequences)
    for row in assembled_rows:
        checksums = [
            crc32(piece_ids)
            for piece_ids in np.split(np.array(row.ids), row.offsets[1:])
        ]
        assert checksums == [piece.ids_crc32 for piece in sequences[row.sequence_id]]


def test_sample_sequence_count_is_within_one_of_lower_bound(spark, sample, vocabulary):
    rows = query_rows(sample, "SELECT doc_id, text FROM documents")
    sequences = verify_packed_sequences(
        packed_sequences(spark, sample), rows, vocabulary, 2048
    )
    num_tokens = sum(
        piece.length for sequence in sequences.values() for piece in sequence
    )
    assert len(sequences) <= -(-num_tokens // 2048) + 1
