"""Helpers for vectorized text processing in size-limited Arrow batches."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfledger.tasks import Batches, map_partitions, ship_library

# All operators treat null text as an empty string.
TEXT = "coalesce(text, '') AS text"
# Distinguishes rows with duplicate or null ids.
TEXT_HASH = "xxhash64(coalesce(text, ''))"

_BATCH_BYTES = 2 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and limit the Arrow batch size unless already configured.

    Several copies of each batch are held off-heap. With long texts, every task would fill Spark's
    default batch size of 64 MB.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _BATCH_BYTES)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch that ``split_batches`` produces from the DataFrame."""
    prepare_session(df.sparkSession)
    return map_partitions(
        df,
        lambda batches: map(func, split_batches(batches, column, batch_bytes)),
        schema,
    )


def split_batches(
    batches: Batches, column: str, batch_bytes: int = _BATCH_BYTES
) -> Batches:
    """Yield non-empty batches containing roughly ``batch_bytes`` of data in ``column``.

    Vectorized operations use many times the size of their input, so task memory depends on this
    limit and the longest text rather than on Spark's batch size. Values are never split.
    """
    for batch in filter(len, batches):
        byte_lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = lengths_to_offsets(byte_lengths)[:-1] // batch_bytes
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        for start, end in pairwise(boundaries):
            yield batch[start:end]
        # Arrow and NumPy each retain freed memory, and workers are reused for other operators.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets
