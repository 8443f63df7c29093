import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from shelfledger.llm import varbyte
from shelfledger.llm.corpus_jobs import store_token_ids
from shelfledger.llm.token_files import (
    MAGIC,
    read_part,
    read_token_files,
    write_token_files,
)
from shelfledger.llm.tokenizing import vocabulary_path
from tests.comparison import assert_same_rows, query_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


@pytest.fixture
def vocabulary():
    return vocabulary_path("word_bpe_49k.json")


def expected_token_rows(rows, vocabulary) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary)
    offset = 0
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    return expected


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(values):
    control, data = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(control, data, len(values)).tolist() == values


def test_varbyte_stores_widths_in_separate_control_bytes():
    control, data = varbyte.encode(np.array([255, 256, 65536, 2**24, 7]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes.fromhex("ff 0001 000001 00000001 07 00 00 00")
    with pytest.raises(ValueError, match="control bytes"):
        varbyte.decode(control, data[:-1], 5)


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, (None, "no id")], []])
def test_token_files_contain_all_documents_in_order(
    spark, settings, tmp_path, vocabulary, rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "my tokens 100%"
    docs_df = documents(spark, rows)
    write_token_files(docs_df, str(output_dir), vocabulary, 1, blocks_per_file=1)
    expected = expected_token_rows(rows, vocabulary)
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    filenames = sorted(path.name for path in output_dir.glob("*.tok"))
    stored_keys = [
        key
        for name in filenames
        for keys, _, _ in read_part(str(output_dir), name)
        for key in keys
    ]
    assert [key.as_py() for key in stored_keys] == [row[0] for row in expected]
    token_counts = Counter(token for *_, ids in expected for token in ids)
    tokens_by_frequency = sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert np.fromfile(output_dir / "ranks.bin", "<u4").tolist() == tokens_by_frequency
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), vocabulary, 1)


def test_sample_uses_under_two_bytes_per_token_and_corruption_is_detected(
    spark, sample, tmp_path, vocabulary
):
    expected = expected_token_rows(
        query_rows(sample, "SELECT doc_id, text FROM documents"), vocabulary
    )
    assert_same_rows(
        store_token_ids(spark, sample, str(tmp_path)), [row[:4] for row in expected]
    )
    part_files = list(tmp_path.glob("tokens/*.tok"))
    assert sum(path.stat().st_size for path in part_files) < 1.6 * sum(
        row[2] for row in expected
    )
    part_files[0].write_bytes(MAGIC)
    with pytest.raises(PySparkException, match="index lists"):
        read_token_files(spark, str(tmp_path / "tokens")).collect()


@pytest.mark.parametrize("hot_id", [None, 500])
def test_hot_key_is_distributed_across_files(spark, settings, tmp_path, hot_id):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(doc_id, prose(doc_id, 5)) for doc_id in range(1000)] + [
        (hot_id, "a copy")
    ] * 1000
    stored_df = store_token_ids(
        spark, {"documents": documents(spark, rows)}, str(tmp_path)
    )
    index_df = spark.read.parquet(str(tmp_path / "tokens" / "index"))
    assert max(part.n_docs for part in index_df.collect()) < len(rows) / 4

    sorted_rows = sorted(stored_df.collect(), key=lambda row: row.start)
    assert [row.doc_id for row in sorted_rows] == sorted(
        (doc_id for doc_id, _ in rows),
        key=lambda doc_id: -1 if doc_id is None else doc_id,
    )
    assert all(
        prev.start + prev.n_tokens == curr.start for prev, curr in pairwise(sorted_rows)
    )
