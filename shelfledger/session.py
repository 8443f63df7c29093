"""SparkSession setup and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "shelfledger",
    "spark.sql.session.timeZone": "UTC",
    # Joins are written so that adaptive query execution can split a skewed key across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs checkpoint in every micro-batch, so unused checkpoints must be cleaned up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One batch of orders generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_CONCURRENT_ACTIONS = 8

T = TypeVar("T")


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with ``DEFAULT_SETTINGS``, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Returns results in the order of ``actions``. Exceptions are raised after all actions finish.
    """
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
