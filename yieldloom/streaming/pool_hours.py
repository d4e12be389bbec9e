"""Maintain hourly pool history, handling duplicate, late and corrected reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yieldloom.analytics.pool_hours import standing_reports
from yieldloom.functions.times import to_epoch_day
from yieldloom.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from yieldloom.sources.tables import PartitionOverwriteTable
from yieldloom.sources.warehouse import Warehouse
from yieldloom.streaming.replay import replay_table
from yieldloom.streaming.runner import HOURLY, read_landed, start

HOURLY_HISTORY_SCHEMA = build_schema(
    pool_id=TEXT,
    period_start=TIMESTAMP,
    record_id=LONG,
    volume_usd=DOUBLE,
    fees_usd=DOUBLE,
    received_at=TIMESTAMP,
)


def get_hourly_history_table(warehouse: Warehouse) -> PartitionOverwriteTable:
    """Return the table with one row per pool and hour, partitioned by day so a correction rewrites only that day."""
    return PartitionOverwriteTable(
        warehouse.spark,
        warehouse.path("pool_hours"),
        HOURLY_HISTORY_SCHEMA,
        to_epoch_day("period_start"),
    )


def pool_hours_stream(
    folder: str, warehouse: Warehouse, every: str | None = HOURLY
) -> StreamingQuery:
    """Start a stream that upserts hourly reports, keeping the highest record ID regardless of arrival order."""
    reports = read_landed(warehouse.spark, folder, "pool_hours")
    history_table = get_hourly_history_table(warehouse)
    return start(
        reports,
        "hours",
        warehouse,
        lambda batch_df, _: history_table.merge(batch_df, standing_reports),
        every,
    )


def stream_pool_hours_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the hourly pool reports through the upsert stream and return the stored rows."""
    warehouse = warehouse or Warehouse.fresh(spark)
    replay_table(data_dir, "pool_hours", "record_id", pool_hours_stream, warehouse)
    return get_hourly_history_table(warehouse).read()
