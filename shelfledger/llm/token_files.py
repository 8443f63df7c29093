"""A compact binary store of token IDs, sorted by ``doc_id``.

Token IDs are encoded by corpus frequency rank, most frequent first, so most take one data byte. A
store is a folder containing:

- ``ranks.bin``: the token ID for each rank, as uint32 values.
- ``part-*.tok``: the documents, in file name order. Each file is ``MAGIC`` followed by blocks. A
  block holds its document count and data size in bytes (uint32 each); each document's ID (int64),
  length (uint32) and one-byte null ID flag; and the ``varbyte`` control and data bytes.
- ``index``: a Parquet table listing each ``file`` with its ``n_docs``, ``n_tokens`` and ``start``.
  It is written last, and only the files it lists belong to the store.

All integers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from shelfledger.llm import storage, varbyte
from shelfledger.llm.batches import lengths_to_offsets, split_batches
from shelfledger.llm.tokenizing import map_tokens
from shelfledger.operators.running_totals import with_prefix_sums
from shelfledger.sources import files, scratch
from shelfledger.tasks import Batches, map_partitions

MAGIC = b"TOKRANK1"

_BLOCK_HEADER = struct.Struct("<II")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<u4"), ("no_id", "?")])
_BLOCK_BYTES = 1 << 18
# The last column is a unique tiebreaker, so range partitioning can split any run of duplicate rows.
_SORT_COLUMNS = ("doc_id", "ids_hash", "row")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    blocks_per_file: int = 512,
) -> None:
    """Tokenize all documents, append ``eos_id`` to each, and write them to a new folder.

    Null or empty text is stored as just the EOS token. Rows with the same ``doc_id`` are all stored
    contiguously, spanning multiple files if needed. Null IDs sort first. Frequency ties are broken
    by token ID. Empty input produces a store with no part files.
    """
    spark = docs.sparkSession
    folder = storage.validate_output_folder(spark, folder)
    vocab_size = (
        max(eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def pack_token_ids(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        packed = [
            part.tobytes()
            for part in np.split(token_ids.astype(id_dtype), offsets[1:-1])
        ]
        return pa.record_batch({"doc_id": doc_ids, "ids": packed})

    tokens = scratch.save(
        map_tokens(
            docs, tokenizer_path, eos_id, pack_token_ids, "doc_id long, ids binary"
        ).withColumns(
            {"ids_hash": xxhash64("ids"), "row": monotonically_increasing_id()}
        )
    )
    rank_to_id = _ids_by_frequency(tokens, id_dtype, vocab_size)
    files.write_bytes(spark, f"{folder}/ranks.bin", rank_to_id.tobytes())
    id_to_rank = np.zeros(vocab_size, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def write_partition(batches: Batches) -> Batches:
        blocks = enumerate(split_batches(batches, "ids", _BLOCK_BYTES))
        for file_index, group in groupby(
            blocks, lambda block: block[0] // blocks_per_file
        ):
            file_name = storage.part_file_name(file_index, ".tok")
            file_blocks = (block for _, block in group)
            index_entry = _write_part(
                f"{folder}/{file_name}", file_blocks, id_dtype, id_to_rank
            )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **index_entry}])

    sorted_tokens = tokens.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    parts = scratch.save(
        map_partitions(
            sorted_tokens,
            write_partition,
            "file string, last_doc_id long, n_docs long, n_tokens long",
        )
    )
    index = with_prefix_sums(
        parts, [], "last_doc_id", {"start": col("n_tokens")}, ["file"]
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read a store's documents as ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset. The checksum covers the decoded token IDs as
    32-bit integers, so it can verify a store even if ``with_ids`` is false. A truncated file raises
    an error.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for part in (row for batch in batches for row in batch.to_pylist()):
            start = part["start"]
            for doc_ids, token_ids, offsets in read_part(folder, part["file"]):
                columns = {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(token_ids[a:b]) for a, b in pairwise(offsets)
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        offsets, token_ids.astype(np.int32)
                    )
                yield pa.record_batch(columns)
                start += len(token_ids)
            if start != part["start"] + part["n_tokens"]:
                raise ValueError(
                    f"{part['file']} does not have the tokens that the index lists."
                )

    index = spark.read.parquet(f"{folder}/index")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_partitions(
        index.repartition(max(index.count(), 1)),
        read_partition,
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def read_part(
    folder: str, file_name: str
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document IDs, token IDs and offsets for each block of a file, without using Spark."""
    with storage.open_file(f"{folder}/ranks.bin") as ranks_file:
        rank_to_id = np.frombuffer(ranks_file.read(), "<u4")
    with storage.open_file(f"{folder}/{file_name}") as part_file:
        if part_file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{file_name} is not a token file.")
        while header := part_file.read(_BLOCK_HEADER.size):
            n_docs, data_size = _BLOCK_HEADER.unpack(header)
            documents = np.frombuffer(
                part_file.read(n_docs * _DOCUMENT_DTYPE.itemsize),
                _DOCUMENT_DTYPE,
                n_docs,
            )
            offsets = lengths_to_offsets(documents["length"])
            control = part_file.read(varbyte.control_size(offsets[-1]))
            ranks = varbyte.decode(control, part_file.read(data_size), offsets[-1])
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["no_id"].copy()
            )
            yield doc_ids, rank_to_id.take(ranks), offsets


def _ids_by_frequency(
    tokens: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                _unpack_token_ids(batch, id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partition_counts = map_partitions(
        tokens.select("ids"), count_tokens, "id long, uses long"
    )
    totals = partition_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ranked = totals.sort_by([("uses", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4")


def _unpack_token_ids(
    batch: pa.RecordBatch, id_dtype: np.dtype
) -> tuple[np.ndarray, list[int]]:
    packed = batch["ids"].to_pylist()
    lengths = [len(doc_bytes) // id_dtype.itemsize for doc_bytes in packed]
    return np.frombuffer(b"".join(packed), id_dtype), lengths


def _write_part(
    path: str, blocks: Batches, id_dtype: np.dtype, id_to_rank: np.ndarray
) -> dict[str, int]:
    index_entry = {"last_doc_id": 0, "n_docs": 0, "n_tokens": 0}
    with storage.whole_file(path) as part_file:
        part_file.write(MAGIC)
        for block in blocks:
            token_ids, lengths = _unpack_token_ids(block, id_dtype)
            doc_ids = block["doc_id"].to_pylist()
            records = [
                (doc_id or 0, length, doc_id is None)
                for doc_id, length in zip(doc_ids, lengths)
            ]
            documents = np.array(records, _DOCUMENT_DTYPE)
            control, data = varbyte.encode(id_to_rank.take(token_ids))
            header = _BLOCK_HEADER.pack(len(documents), len(data))
            part_file.writelines([header, documents.tobytes(), control, data])
            index_entry["last_doc_id"] = doc_ids[-1]
            index_entry["n_docs"] += len(documents)
            index_entry["n_tokens"] += len(token_ids)
    return index_entry
