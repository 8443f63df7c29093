"""Batch and streaming readers for the tables in a folder.

An unversioned folder holds one ``NAME.parquet`` file or directory per table. A folder that jobs have
published to also holds versioned manifests, each listing the files of one consistent snapshot.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfledger.functions.sql_text import to_ddl, quoted
from shelfledger.schema import CSV_RECORD_TYPES, SHOP_TABLES, STOCK_UPDATE_TYPES
from shelfledger.sources import files

MANIFEST_FOLDER = "_versions"

# Listings and incoming tables are deliberately excluded: their producers may add or omit columns.
_DECLARED_TYPES = {
    **{spec.stored: spec.types for spec in SHOP_TABLES},
    "stock_updates": STOCK_UPDATE_TYPES,
    "listing_csv": CSV_RECORD_TYPES,
}


@dataclass(frozen=True)
class Manifest:
    """Metadata for one published snapshot of a folder.

    ``paths`` and ``schemas`` describe the tables that jobs have written. All other tables are read
    from the unversioned ``origin`` folder. ``applied`` maps each job to its last batch number, and
    ``rewritten`` maps each table to the last version that was not append-only. ``namespace`` is set
    for a database registered in the catalog.
    """

    origin: str
    version: int = 0
    paths: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    rewritten: dict[str, int] = field(default_factory=dict)
    namespace: str | None = None


class Tables:
    """A snapshot of a folder's tables as of the time it was opened."""

    def __init__(self, spark: SparkSession, folder: str, manifest: Manifest):
        self.spark = spark
        self.folder = folder
        self.manifest = manifest
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table, using its declared schema if it has one."""
        if name not in self._opened:
            types = _DECLARED_TYPES.get(name)
            self._opened[name] = (
                self.as_declared(name, types) if types else self.as_written(name)
            )
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return name in self.manifest.paths or files.exists(
            self.spark, self.paths(name)[0]
        )

    def as_declared(self, name: str, types: Mapping[str, str]) -> DataFrame:
        """Read a table with exactly the given columns and types."""
        return self.read_paths(name, self.paths(name), to_ddl(types))

    def as_written(self, name: str) -> DataFrame:
        """Read a table with the schema it was written with."""
        if schema := self.manifest.schemas.get(name):
            return self.read_paths(name, self.paths(name), schema)
        return self.spark.read.parquet(*self.paths(name))

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data files and folders."""
        return self.manifest.paths.get(name, [table_path(self.manifest.origin, name)])

    def read_paths(
        self, name: str, paths: Sequence[str], schema: str, *metadata_columns: str
    ) -> DataFrame:
        """Read the given paths of a table, selecting ``schema`` columns and ``metadata_columns``.

        Paths in the origin folder are scanned separately because they may be partitioned by
        directory, while files added later are not.
        """
        base_path = table_path(self.manifest.origin, name)
        origin_paths = [
            path for path in paths if f"{path}/".startswith(f"{base_path}/")
        ]
        added_paths = [
            path for path in paths if not f"{path}/".startswith(f"{base_path}/")
        ]
        scans = []
        if origin_paths:
            options = {} if origin_paths == [base_path] else {"basePath": base_path}
            scans.append(
                self.spark.read.schema(schema).options(**options).parquet(*origin_paths)
            )
        if added_paths or not origin_paths:
            scans.append(self.spark.read.schema(schema).parquet(*added_paths))
        columns = [*map(quoted, StructType.fromDDL(schema).names), *metadata_columns]
        return reduce(DataFrame.union, (scan.selectExpr(*columns) for scan in scans))


# NamedTables looks up a table by name; Source is any input accepted by a job that reads tables.
NamedTables = Tables | Mapping[str, DataFrame]
Source = str | NamedTables


def table_path(folder: str, name: str) -> str:
    """Return a table's path in an unversioned folder."""
    return f"{folder}/{name}.parquet"


def open_tables(spark: SparkSession, source: Source) -> NamedTables:
    """Open a folder's latest snapshot. ``Tables`` and DataFrame mappings are returned unchanged."""
    if isinstance(source, (Tables, Mapping)):
        return source
    manifest_path = files.last_match(spark, f"{source}/{MANIFEST_FOLDER}/*.json")
    if manifest_path is None:
        return Tables(spark, source, Manifest(origin=files.qualify_path(spark, source)))
    return Tables(
        spark, source, Manifest(**json.loads(files.read_text(spark, manifest_path)))
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a single table from a source."""
    return open_tables(spark, source)[name]


def read_stream(
    spark: SparkSession,
    source: str | Tables,
    name: str,
    types: Mapping[str, str],
    files_per_batch: int | None,
) -> DataFrame:
    """Stream a table's current files, followed by new files arriving in its unversioned folder.

    Rows that jobs publish later are picked up when the stream restarts.
    """
    paths = [
        files.qualify_path(spark, path)
        for path in open_tables(spark, source).paths(name)
    ]
    reader = spark.readStream.schema(to_ddl(types))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts one directory or one glob, and a glob prevents partition discovery.
    location = paths[0]
    if len(paths) > 1 or files.is_file(spark, location):
        has_partition_paths = any(
            "=" in path.partition(f"/{name}.parquet/")[2] for path in paths
        )
        if has_partition_paths or files.last_match(spark, f"{location}/*=*"):
            raise ValueError(
                f"{name} is partitioned and has changed; compact it to stream it."
            )
        location = files.build_glob_pattern(paths)
    # By default the source ignores files over a week older than its newest file, dropping late data.
    return reader.option("maxFileAge", "36500d").parquet(location)
