"""Utilities for running this library's Python functions on executors."""

from collections.abc import Callable, Iterator
from io import BytesIO
from itertools import islice
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.sources import files, scratch

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_SLICE = 512
_SHIP_LOCK = Lock()
_SHIPPED_APP_IDS: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, which may not have it installed."""
    app_id = spark.sparkContext.applicationId
    with _SHIP_LOCK:
        if app_id not in _SHIPPED_APP_IDS:
            _add_archive(spark)
            _SHIPPED_APP_IDS.add(app_id)


def map_partitions(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors, then apply ``function`` with ``mapInArrow``."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator, for logic that depends on earlier rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        results = function(_iter_rows(batches))
        while chunk := list(islice(results, _ROWS_PER_SLICE)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return map_partitions(rows, process_partition, schema)


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            chunk = batch.slice(start, _ROWS_PER_SLICE)
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def _add_archive(spark: SparkSession) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package came from an archive passed to spark-submit, so executors already have it.
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{scratch.create_scratch_folder(spark, 'library')}/{package_dir.name}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
