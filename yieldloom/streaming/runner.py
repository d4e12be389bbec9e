"""Read landed files as a stream and pass each micro-batch to a job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yieldloom import schemas
from yieldloom.sources.files import Location
from yieldloom.sources.warehouse import Warehouse

HOURLY = "1 hour"


def read_landed(
    spark: SparkSession, folder: str, table: str, max_bytes: int | None = None
) -> DataFrame:
    """Return a stream of the Parquet files anywhere under ``folder``, using the schema of ``table``.

    A micro-batch reads all new files, or the oldest ones up to ``max_bytes``; a file over that limit gets its
    own micro-batch. Files are read whole, so a poll that lands as one file is never split.
    """
    Location(spark, folder).make_folder()
    # By default Spark ignores files timestamped a week before the newest, which would skip restored files.
    reader = spark.readStream.schema(schemas.INPUTS[table]).options(maxFileAge="36500d")
    if max_bytes is not None:
        reader = reader.options(maxBytesPerTrigger=max_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits an empty micro-batch on every start and at every trigger interval."""
    heartbeats = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return heartbeats.filter("value < 0").select()


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Union ``stream`` with an empty heartbeat stream so micro-batches run even without new data."""
    return stream.unionByName(
        create_heartbeat_stream(stream.sparkSession), allowMissingColumns=True
    )


def parse_increment_number(label: str) -> int:
    """Return the 1-based micro-batch number from a label generated by ``start``."""
    return int(label.rpartition("-")[2]) + 1


def start(
    stream: DataFrame,
    name: str,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch at the interval ``every``; if None, process available data and stop.

    The checkpoint is stored in the warehouse under ``name``. On restart, Spark retries the unfinished
    micro-batch with the same rows and label, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{warehouse.path('stream_progress')}/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, micro_batch_id: process_batch(
            batch_df, f"{name}-{micro_batch_id}"
        )
    ).start()
