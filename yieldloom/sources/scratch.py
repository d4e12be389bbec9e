"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from yieldloom.sources.files import ManagedFolder

_CHECKPOINT_DIR_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's checkpoint folder, below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="yieldloom-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``. Use this for results that are reused or must stay stable across actions."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and read it back. Unlike a checkpoint, this allows column pruning."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection.

    Use this for a chain of ``materialize_to_parquet`` steps that are never recomputed, so that only one step's
    shuffle files are on disk at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary directory path on shared storage and delete the directory on exit."""
    folder = ManagedFolder(spark, new_scratch_path(spark, prefix))
    try:
        yield folder.path
    finally:
        folder.remove()
