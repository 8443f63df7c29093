"""File utilities for any Hadoop-compatible file system available to Spark."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from os.path import commonprefix
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    return qualify_path(spark, path) == qualify_path(spark, other_path)


def from_uri(uri: str) -> str:
    """Convert an absolute, percent-encoded URI reported by Spark to a qualified path."""
    return unquote(uri).replace(":///", ":/", 1)


def build_glob_pattern(paths: Sequence[str]) -> str:
    """Build a glob matching exactly these qualified paths, which must share a file system."""
    common_folder = commonprefix(paths).rpartition("/")[0]
    if not common_folder or common_folder.endswith(":/"):
        raise ValueError(
            f"These paths lie on different file systems: {', '.join(paths)}."
        )
    alternatives = (
        re.sub(r"[,{}]", r"\\\g<0>", path[len(common_folder) + 1 :]) for path in paths
    )
    return f"{common_folder}/{{{','.join(alternatives)}}}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in name order that matches a glob pattern, or None if none match."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename_no_overwrite(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, new_hadoop_path = _get_fs_and_path(spark, new_path)
    fs.mkdirs(new_hadoop_path.getParent())
    if fs.exists(new_hadoop_path) or not fs.rename(hadoop_path, new_hadoop_path):
        raise FileExistsError(new_path)


def archive_if_exists(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, into the sibling ``_replaced`` folder."""
    if exists(spark, path):
        folder, _, name = qualify_path(spark, path).rpartition("/")
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
        rename_no_overwrite(spark, path, f"{folder}/{REPLACED_FOLDER}/{version}/{name}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to; on success, the output is available at ``path``.

    Spark's overwrite mode deletes existing data before writing. This instead keeps the previous
    output in place until the new one is complete, and then archives it.
    """
    if not exists(spark, path):
        yield path
        return
    folder, _, name = qualify_path(spark, path).rpartition("/")
    staging_path = f"{folder}/_{name}.{uuid4().hex}"
    yield staging_path
    archive_if_exists(spark, path)
    rename_no_overwrite(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
