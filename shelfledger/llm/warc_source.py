"""A Spark data source for WARC archives.

Files are grouped into partitions of similar size. Predicates on header columns, including the
record type, are evaluated as soon as a record's headers are parsed. Payloads are decoded only for
matching records, and only if the payload column is requested.
"""

import operator
from collections.abc import Iterator, Sequence
from io import BufferedReader
from posixpath import basename

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from shelfledger.llm.barrier import stop_filter_pushdown
from shelfledger.llm.storage import resolve_filesystem
from shelfledger.llm.warc_records import Record, extract_http_payload, read_records
from shelfledger.tasks import ship_library

# Maps column names to WARC headers. The last three are extensions added by ``write_warc``.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
    "page_id": "Page-ID",
    "refers_to_page": "Refers-To-Page-ID",
    "payload_bytes": "Payload-Length",
}
COLUMNS = (*HEADER_COLUMNS, "file", "payload")

_NUMERIC_COLUMNS = {"content_length", "page_id", "refers_to_page", "payload_bytes"}
_ARROW_TYPES = {
    LongType(): pa.int64(),
    StringType(): pa.string(),
    BinaryType(): pa.binary(),
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = COLUMNS,
    where: Column | str = "true",
) -> DataFrame:
    """Read records from a WARC file, or from all ``.warc`` and ``.warc.gz`` files under a folder.

    ``where`` filters on ``columns``; its header predicates are pushed down to the reader. Spark
    does not prune columns for Python data sources, so omit ``payload`` to read only the headers.
    Missing headers are null. The payload is the message body for HTTP records and the whole block
    for all others. A folder with no archives returns an empty DataFrame.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format(WarcSource.name()).schema(_build_schema(columns))
    records = reader.load(path, minPartitions=spark.sparkContext.defaultParallelism)
    return stop_filter_pushdown(records.filter(where))


class WarcSource(datasource.DataSource):
    """Data source for the ``warc`` format, with options ``partitionBytes`` and ``minPartitions``.

    Spark 4.1 keeps one reader per ``load``, so predicates pushed down for one query would also
    filter the next. Call ``load`` for each scan, or use ``read_warc``, whose result is reusable.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return _build_schema(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema.names,
            int(self.options.get("partitionBytes", 256 << 20)),
            int(self.options.get("minPartitions", 1)),
        )


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self, path: str, columns: list[str], partition_bytes: int, min_partitions: int
    ):
        self._path = path
        self._columns = columns
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._predicates: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Group consecutive files into partitions.

        Files are not splittable, because payload content could be mistaken for a record boundary.
        """
        archives = self._list_archives()
        total_bytes = sum(archive.size for archive in archives)
        target_bytes = min(self._partition_bytes, total_bytes / self._min_partitions)
        file_groups, group_bytes = [[]], 0
        for archive in archives:
            if file_groups[-1] and group_bytes + archive.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(archive.path)
            group_bytes += archive.size
        return [datasource.InputPartition(group) for group in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {f.name: _ARROW_TYPES[f.dataType] for f in _build_schema(self._columns)}
        )
        rows, batch_bytes = [], 0
        for path, record in self._wanted_records(partition.value):
            rows.append(
                [_get_column_value(name, record, path) for name in self._columns]
            )
            batch_bytes += int(record.headers["content-length"])
            if len(rows) >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    def _list_archives(self) -> list[fs.FileInfo]:
        file_system, path = resolve_filesystem(self._path)
        if (file_info := file_system.get_file_info(path)).is_file:
            return [file_info]
        entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        archives = [
            e for e in entries if e.is_file and e.path.endswith((".warc", ".warc.gz"))
        ]
        return sorted(archives, key=lambda archive: archive.path)

    def _wanted_records(self, paths: list[str]) -> Iterator[tuple[str, Record]]:
        file_system, _ = resolve_filesystem(self._path)
        for path in paths:
            with file_system.open_input_file(path) as file:
                try:
                    for record in read_records(
                        BufferedReader(file, 1 << 20), file.size()
                    ):
                        if all(
                            _evaluate_predicate(predicate, record)
                            for predicate in self._predicates
                        ):
                            yield path, record
                except (ValueError, EOFError) as error:
                    raise ValueError(f"{path}: {error}") from error


def _build_schema(columns: Sequence[str]) -> StructType:
    if unknown := set(columns) - set(COLUMNS):
        raise ValueError(f"WARC records have no columns {sorted(unknown)}.")
    types = {"payload": BinaryType()} | dict.fromkeys(_NUMERIC_COLUMNS, LongType())
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


def _get_column_value(
    column: str, record: Record, path: str
) -> str | int | bytes | None:
    if column == "file":
        return basename(path)
    if column != "payload":
        return _get_header_value(column, record)
    is_http = record.headers.get("content-type", "").startswith("application/http")
    return extract_http_payload(record.block()) if is_http else record.block()


def _get_header_value(column: str, record: Record) -> str | int | None:
    value = record.headers.get(HEADER_COLUMNS[column].lower())
    return int(value) if value is not None and column in _NUMERIC_COLUMNS else value


def _is_header_predicate(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_predicate(predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    )
    return is_supported and predicate.attribute[0] in HEADER_COLUMNS


def _evaluate_predicate(predicate: datasource.Filter, record: Record) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning ``None`` for unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, record)
        return None if child_result is None else not child_result
    value = _get_header_value(predicate.attribute[0], record)
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
