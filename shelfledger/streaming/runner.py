"""Shared streaming utilities: exactly-once micro-batch publishing and deduplication."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.operators.joins import as_lookup
from shelfledger.sources import files, scratch
from shelfledger.sources.publish import Draft, change_tables
from shelfledger.sources.tables import Tables, open_tables

FILES_PER_BATCH = 1000

_POLL_SECONDS = 5
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def maintain_tables(
    stream: DataFrame,
    source: str,
    target: str | None,
    job_name: str,
    stage_changes: Callable[[DataFrame, Draft], None],
    every: str | None = None,
    output_mode: str = "append",
    large_state: bool = False,
    until: Callable[[], bool] = lambda: False,
) -> Tables:
    """Run ``stage_changes`` on each micro-batch and publish its changes atomically to ``target``.

    The target is initialized from the tables in ``source``. Each published version records its
    batch ID, so after a restart a committed batch is skipped and an interrupted one is reprocessed.

    By default, process all available data and return the final tables. If ``every`` sets a trigger
    interval, such as '1 minute', keep running until the ``until`` callback returns True. Streams
    that use ``deduplicate_stream`` must set ``large_state``.
    """
    spark = stream.sparkSession
    target = target or scratch.create_scratch_folder(spark, job_name)
    checkpoint_dir = f"{target}/_progress/{job_name}"
    if job_name in open_tables(spark, target).manifest.applied and not files.exists(
        spark, checkpoint_dir
    ):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so old and new batches cannot be told apart."
        )

    def publish_batch(rows: DataFrame, batch_id: int) -> Tables:
        base = target if open_tables(spark, target).manifest.version else source
        return change_tables(
            spark, base, target, job_name, batch_id, partial(stage_changes, rows)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize every batch, even one that will be skipped, or its state is not committed.
        publish_batch(_rebind_to_session(spark, scratch.checkpoint(batch_df)), batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark) if large_state else nullcontext():
        query = writer.start(checkpointLocation=checkpoint_dir)
    while not query.awaitTermination(_POLL_SECONDS):
        if every and until():
            query.stop()

    tables = open_tables(spark, target)
    if job_name in tables.manifest.applied:
        return tables
    return publish_batch(spark.createDataFrame([], stream.schema), -1)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key over the lifetime of the stream, however late a duplicate arrives.

    Streaming deduplication shuffles every row, so a heavily duplicated key would overload one
    task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def merge(
    draft: Draft,
    table_name: str,
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert rows into a table, using ``aggregate`` to reduce them to one row per key."""
    if table_name not in draft.base:
        draft.replace(table_name, aggregate(rows))
        return
    updates = as_lookup(aggregate(rows))
    draft.rewrite(
        table_name,
        updates.select(*keys),
        lambda current: aggregate(current.unionByName(updates)),
    )


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sum_exprs = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sum_exprs)


def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to ``spark``, because the stream's own session has AQE disabled."""
    view = f"batch_{uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB so that state can exceed memory, unless a state store is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
