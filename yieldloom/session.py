"""Spark session setup, expression caching and concurrent job submission."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache, wraps
from typing import Any, TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Built = TypeVar("Built")

ROWS_PER_TASK = "spark.yieldloom.rowsPerTask"
ROWS_PER_PARTITION = "spark.yieldloom.rowsPerPartition"
BROADCAST_ROWS = "spark.yieldloom.broadcastRows"
BROADCAST_BYTES = "spark.yieldloom.broadcastBytes"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Replies compress so well that even a small shuffle has enough parsing work to keep every core busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # One micro-batch generates more classes than the default 100-entry cache can retain for the next.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent checkpoints from accumulating in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("yieldloom").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(ROWS_PER_TASK, "50000"))


def get_max_rows_per_partition(spark: SparkSession) -> int:
    """Return the approximate row limit for a partition that holds many small groups."""
    return int(spark.conf.get(ROWS_PER_PARTITION, "200000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a broadcast table."""
    return int(spark.conf.get(BROADCAST_ROWS, "250000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def built_once(func: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the expressions that a function builds from constant arguments, per Spark application.

    Building a decoder's expressions takes thousands of JVM calls, which would otherwise repeat in every micro-batch.
    """
    cached_func = cache(lambda _spark_context, *args: func(*args))

    @wraps(func)
    def wrapper(*args: object) -> Built:
        return cached_func(SparkContext.getOrCreate(), *args)

    return wrapper


def submit_async(spark: SparkSession, job: Callable[[], Any]) -> Future:
    """Run a job in a background thread and return its future."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(job))
    pool.shutdown(wait=False)
    return future


def run_together(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order.

    Every job runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
