"""Read and write binary files directly from Spark tasks on any file system Arrow supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import split
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from shelfledger.sources import files


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def validate_output_folder(spark: SparkSession, folder: str) -> str:
    """Check that the output folder does not exist and return its fully qualified path."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    return files.qualify_path(spark, folder)


def part_file_name(file_index: int, suffix: str) -> str:
    """Build a part file name for the current task. Names sort by partition ID, then file index."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` on success.

    A failed task leaves at most a hidden temporary file, and a retry overwrites its completed files.
    """
    file_system, resolved_path = resolve_filesystem(path)
    folder, name = split(resolved_path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        yield out
    file_system.move(temp_path, resolved_path)


def open_file(path: str) -> pa.NativeFile:
    file_system, resolved_path = resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)
