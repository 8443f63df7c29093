"""Pack tokenized documents into as few training sequences as possible.

The planner only receives a histogram of chunk lengths. Chunks of equal length are interchangeable,
so each is assigned its position in the plan by its rank among them, and no token ids are shuffled.
"""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_list, lit, sort_array, struct

from shelfledger.llm.batches import lengths_to_offsets
from shelfledger.llm.packing_plan import Plan, plan_sequences
from shelfledger.llm.tokenizing import map_tokens
from shelfledger.operators.running_totals import with_prefix_sums
from shelfledger.sources import scratch

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_CHUNK_KEY = ["doc_id", "piece", "ids_crc32"]
# Avoids skew by spreading chunks with the same or a null document id over many tasks.
_CHECKSUM_FRACTION = "ids_crc32 / pow(2, 32)"


def pack_documents(
    docs: DataFrame, vocabulary: str, eos_id: int, capacity: int
) -> DataFrame:
    """Return every chunk from ``chunk_documents`` with its assigned ``sequence_id`` and ``offset``.

    Sequences hold at most ``capacity`` tokens and have no gaps. A null or empty text gives one chunk
    with only the EOS token, duplicate rows are each packed, and empty input gives empty output.
    """
    return pack_chunks(
        scratch.save(chunk_documents(docs, vocabulary, eos_id, capacity)), capacity
    )


def chunk_documents(
    docs: DataFrame, vocabulary: str, eos_id: int, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Split documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    Only a document with more than ``capacity`` tokens is split. All its chunks but the first are full.
    The checksum is over little-endian 32-bit token ids; ``with_ids`` adds the ``ids`` themselves.
    """

    def chunk_batch(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        chunk_counts = -(-np.diff(offsets) // capacity)
        doc_index = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_index = (
            np.arange(len(doc_index)) - lengths_to_offsets(chunk_counts)[doc_index]
        )
        ends = offsets[doc_index + 1] - capacity * (
            chunk_counts[doc_index] - 1 - chunk_index
        )
        starts = np.maximum(ends - capacity, offsets[doc_index])
        token_ids = token_ids.astype("<u4", copy=False)
        columns = {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": starts - offsets[doc_index],
            "length": ends - starts,
            "ids_crc32": [
                zlib.crc32(token_ids[start:end]) for start, end in zip(starts, ends)
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                np.append(0, ends), token_ids.astype(np.int32)
            )
        return pa.record_batch(columns)

    schema = f"{_CHUNK_SCHEMA}, ids array<int>" if with_ids else _CHUNK_SCHEMA
    return map_tokens(docs, vocabulary, eos_id, chunk_batch, schema)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the materialized output of ``chunk_documents``."""
    plan = plan_sequences(dict(chunks.groupBy("length").count().collect()), capacity)
    ranked = with_prefix_sums(
        chunks,
        ["length"],
        "doc_id",
        {"rank": lit(1)},
        ["ids_crc32", "piece"],
        _CHECKSUM_FRACTION,
    )
    # The plan is safe to broadcast: its size is bounded by the capacity and the planner's rounds.
    return (
        ranked.join(
            broadcast(_build_placement_lookup(chunks.sparkSession, plan)), "length"
        )
        .filter("rank >= first_rank AND rank < first_rank + copies * sequences")
        .selectExpr(
            *chunks.columns,
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(
    docs: DataFrame, placements: DataFrame, vocabulary: str, eos_id: int, capacity: int
) -> DataFrame:
    """Build training sequences from the output of ``pack_documents`` called with the same arguments.

    Each row has a ``sequence_id``, its unpadded token ``ids``, and the start ``offsets`` of its
    chunks, from which a trainer builds its attention mask.
    """
    chunks = chunk_documents(docs, vocabulary, eos_id, capacity, with_ids=True)
    join_key = struct(*_CHUNK_KEY).alias("key")
    return (
        placements.select(join_key, "sequence_id", "offset")
        .join(chunks.select(join_key, "ids").dropDuplicates(["key"]), "key")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "ids"))).alias("pieces"))
        .selectExpr(
            "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
        )
    )


def _build_placement_lookup(spark: SparkSession, plan: Plan) -> DataFrame:
    """Map each chunk length in each configuration to its rank range, first sequence and offset."""
    column_names = [
        "length",
        "first_rank",
        "copies",
        "sequences",
        "first_sequence",
        "first_offset",
    ]
    rows, next_rank, next_sequence = [], Counter(), 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, n_chunks in configuration:
            rows.append(
                (
                    length,
                    next_rank[length],
                    n_chunks,
                    n_sequences,
                    next_sequence,
                    offset,
                )
            )
            next_rank[length] += n_chunks * n_sequences
            offset += n_chunks * length
        next_sequence += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
