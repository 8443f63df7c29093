"""Commit changes to multiple tables atomically.

New rows are written to new folders, and then a single manifest listing them is renamed into place.
Nothing is overwritten or deleted, so a job that fails midway leaves the previous snapshot readable.
Each target supports only one writer at a time.
"""

import json
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.sql_text import to_ddl
from shelfledger.schema import SHOP_TABLES
from shelfledger.session import run_concurrently
from shelfledger.sources import files, layout, namespace, scratch
from shelfledger.sources.tables import MANIFEST_FOLDER, Manifest, Tables, open_tables

_SPECS = {spec.stored: spec for spec in SHOP_TABLES}


class Draft:
    """Staged changes to the ``base`` tables, to be published atomically to the ``target`` folder.

    A change writes only new rows or affected files, using the table's declared layout. All other
    files, including those in the source, are referenced by the manifest without being copied.
    """

    def __init__(self, base: Tables, target: str):
        self.base = base
        self._spark = base.spark
        self._target = files.qualify_path(base.spark, target)
        self._in_place = files.is_same_path(base.spark, base.folder, target)
        latest = base if self._in_place else open_tables(base.spark, target)
        self._version = latest.manifest.version + 1
        self._new_rows: dict[str, DataFrame] = {}
        self._kept_paths: dict[str, list[str]] = {}

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._stage(name, rows, kept_paths=[])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if name not in self.base:
            self.replace(name, rows)
            return
        aligned_df = (
            self.base[name].filter("false").unionByName(rows, allowMissingColumns=True)
        )
        self._stage(name, aligned_df, self.base.paths(name))

    def rewrite(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files that contain any of ``keys`` by applying ``transform`` to their rows.

        ``transform`` must leave rows with other keys unchanged. It may insert rows for new keys.
        """
        table_df = self.base[name]
        schema = self.base.manifest.schemas.get(name, to_ddl(dict(table_df.dtypes)))
        with_path_df = self.base.read_paths(
            name, self.base.paths(name), schema, "_metadata.file_path"
        )
        matched_files_df = (
            with_path_df.join(keys, keys.columns, "semi").select("file_path").distinct()
        )
        matched_paths = sorted(
            files.from_uri(row.file_path) for row in matched_files_df.collect()
        )
        kept_paths = sorted(
            set(map(files.from_uri, table_df.inputFiles())) - set(matched_paths)
        )
        self._stage(
            name,
            transform(self.base.read_paths(name, matched_paths, schema)),
            kept_paths,
        )

    def publish(self, applied_batches: dict[str, int] | None = None) -> Tables:
        """Write all staged changes and commit them as the target's current snapshot."""
        folder = f"{self._target}/data/{self._version:010d}-{uuid4().hex}"
        staged = self._new_rows.items()
        run_concurrently(
            self._spark, [partial(_write, name, rows, folder) for name, rows in staged]
        )
        base_manifest = self.base.manifest
        paths = {
            name: [*kept_paths, f"{folder}/{name}"]
            for name, kept_paths in self._kept_paths.items()
        }
        rewritten = {
            name: self._version
            for name, kept_paths in self._kept_paths.items()
            if not self._in_place or kept_paths != self.base.paths(name)
        }
        manifest = Manifest(
            origin=base_manifest.origin,
            version=self._version,
            paths=base_manifest.paths | paths,
            schemas=base_manifest.schemas
            | {name: to_ddl(dict(rows.dtypes)) for name, rows in staged},
            applied=base_manifest.applied | (applied_batches or {}),
            rewritten=base_manifest.rewritten | rewritten,
            namespace=base_manifest.namespace if self._in_place else None,
        )
        return commit(self._spark, self._target, manifest)

    def _stage(self, name: str, rows: DataFrame, kept_paths: list[str]) -> None:
        if name in self._new_rows:
            raise ValueError(f"{name} is already changed in this draft.")
        self._new_rows[name] = rows
        self._kept_paths[name] = kept_paths


def commit(spark: SparkSession, target: str, manifest: Manifest) -> Tables:
    """Commit a manifest as the current snapshot of ``target``. Its version must not exist yet."""
    staging_path = f"{target}/data/{manifest.version:010d}-{uuid4().hex}.json"
    files.write_text(spark, staging_path, json.dumps(asdict(manifest), indent=1))
    files.rename_no_overwrite(
        spark, staging_path, f"{target}/{MANIFEST_FOLDER}/{manifest.version:010d}.json"
    )
    tables = Tables(spark, target, manifest)
    namespace.sync_namespace(tables)
    return tables


def change_tables(
    spark: SparkSession,
    source: str,
    target: str | None,
    job_name: str,
    batch_no: int | None,
    stage_changes: Callable[[Draft], None],
) -> Tables:
    """Apply ``stage_changes`` to the ``source`` tables and publish to ``target`` exactly once.

    With a separate target, reruns are idempotent because they start from the same source. To update
    a folder in place, pass it as both source and target and use increasing batch numbers: batches
    at or below the job's last applied number are skipped. The target defaults to a scratch folder.
    """
    target = target or scratch.create_scratch_folder(spark, job_name)
    base = open_tables(spark, source)
    if files.is_same_path(spark, source, target):
        if batch_no is None:
            raise ValueError(
                "Changing a folder in place needs a batch_no, to recognise a rerun."
            )
        if batch_no <= base.manifest.applied.get(job_name, batch_no - 1):
            namespace.sync_namespace(base)
            return base
    draft = Draft(base, target)
    stage_changes(draft)
    return draft.publish({} if batch_no is None else {job_name: batch_no})


def _write(name: str, rows: DataFrame, folder: str) -> None:
    options = {}
    if spec := _SPECS.get(name):
        rows = layout.cluster_rows(rows, spec.cluster_by, spec.key)
        options = layout.write_options(spec.cluster_by)
    rows.write.options(**options).parquet(f"{folder}/{name}")
