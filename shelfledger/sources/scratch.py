"""Working storage in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results go there rather than to executor disks, so losing an executor loses no data.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    In local mode, this defaults to a temporary folder that is deleted on application exit. In any
    other mode, the folder must be configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    folder = f"file:{tempfile.gettempdir()}/shelfledger_{uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted on application exit, and return its path."""
    folder = f"{get_checkpoint_folder(spark)}/{prefix}_{uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it when a plan uses it more than once."""
    spark = rows.sparkSession
    folder = files.qualify_path(spark, get_checkpoint_folder(spark))
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(folder):
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def save(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a temporary Parquet table and read it back.

    Use this instead of ``checkpoint`` in loops: a checkpoint inherits its plan's size estimate,
    which is multiplied by every join in every iteration, while a table reports its actual size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
