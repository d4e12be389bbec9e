"""Streaming versions of the four ingest jobs, reading replies from a landing folder.

All except the yield stream expect each poll to arrive complete. A reply that arrives after its poll is
quarantined as late, and the batch job applies it on its next run over the same folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldloom import schemas
from yieldloom.feeds.replies import SERVICE_FEEDS, filter_by_feed
from yieldloom.operators.frames import union_all
from yieldloom.plans import ingest
from yieldloom.session import run_together
from yieldloom.sources.inputs import read_table
from yieldloom.sources.tables import PartitionOverwriteTable
from yieldloom.sources.warehouse import Warehouse
from yieldloom.streaming.editions import Editions, split_by_registry_version
from yieldloom.streaming.replay import replay_table
from yieldloom.streaming.runner import HOURLY, read_landed, start

POLL_STARTS_SCHEMA = schemas.build_schema(
    batch_id=schemas.LONG, fetched_at=schemas.TIMESTAMP
)


def staking_stream(
    folder: str, warehouse: Warehouse, every: str | None = HOURLY
) -> StreamingQuery:
    """Start a stream that updates the site and staking tables. Out-of-order polls are quarantined."""
    replies = read_landed(warehouse.spark, folder, "feed_replies")
    return start(
        replies,
        "staking",
        warehouse,
        lambda polls, _: ingest.ingest_staking(polls, warehouse),
        every,
    )


def price_stream(
    folder: str,
    warehouse: Warehouse,
    registry: DataFrame | Editions,
    every: str | None = HOURLY,
) -> StreamingQuery:
    """Start a stream that updates the price table. Out-of-order polls are quarantined."""

    def process_batch(replies: DataFrame, _: str) -> None:
        for polls, registry_df in split_by_registry_version(replies, registry):
            ingest.ingest_prices(polls, registry_df, warehouse)

    return start(
        read_landed(warehouse.spark, folder, "feed_replies"),
        "prices",
        warehouse,
        process_batch,
        every,
    )


def pool_stream(
    folder: str, warehouse: Warehouse, every: str | None = HOURLY
) -> StreamingQuery:
    """Start a stream that updates the pool table. Polls may arrive in any order."""
    replies = read_landed(warehouse.spark, folder, "feed_replies")
    return start(
        replies,
        "pools",
        warehouse,
        lambda polls, _: ingest.ingest_pools(polls, warehouse),
        every,
    )


def yield_stream(
    folder: str,
    warehouse: Warehouse,
    registry: DataFrame | Editions,
    every: str | None = HOURLY,
) -> StreamingQuery:
    """Start a stream that updates the yield table. A poll's replies may arrive separately and arbitrarily late."""

    def process_batch(replies: DataFrame, _: str) -> None:
        for polls, registry_df in split_by_registry_version(
            _accumulate_yield_replies(replies, warehouse), registry
        ):
            ingest.ingest_yields(polls, registry_df, warehouse)

    return start(
        read_landed(warehouse.spark, folder, "feed_replies"),
        "yields",
        warehouse,
        process_batch,
        every,
    )


def listed_assets_stream(
    folder: str,
    warehouse: Warehouse,
    registry: DataFrame | Editions,
    every: str | None = HOURLY,
) -> StreamingQuery:
    """Start a stream that updates yields and prices from complete polls, using one registry snapshot for both."""

    def process_batch(replies: DataFrame, _: str) -> None:
        for polls, registry_df in split_by_registry_version(replies, registry):
            jobs = (
                partial(job, polls, registry_df, warehouse)
                for job in (ingest.ingest_yields, ingest.ingest_prices)
            )
            run_together(warehouse.spark, *jobs)

    return start(
        read_landed(warehouse.spark, folder, "feed_replies"),
        "listed-assets",
        warehouse,
        process_batch,
        every,
    )


def _get_poll_start_times(replies: DataFrame) -> DataFrame:
    return replies.groupBy("batch_id").agg(F.min("fetched_at").alias("fetched_at"))


def _accumulate_yield_replies(replies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert new yield replies and return all stored ones for the affected polls, plus a start-time row per poll.

    Replies are stored in a table partitioned by poll rather than in streaming state, which would either grow
    without bound or drop late data. Every step is idempotent.
    """
    spark = warehouse.spark
    replies_table = PartitionOverwriteTable(
        spark, warehouse.path("yield_replies"), schemas.FEED_REPLIES, F.col("batch_id")
    )
    poll_starts_table = PartitionOverwriteTable(
        spark, warehouse.path("poll_starts"), POLL_STARTS_SCHEMA
    )
    affected_batch_ids, *_ = run_together(
        spark,
        lambda: replies_table.partitions_of(replies),
        lambda: replies_table.upsert(
            filter_by_feed(replies, *SERVICE_FEEDS["yields"]), "reply_id"
        ),
        lambda: poll_starts_table.merge(replies, _get_poll_start_times),
    )
    return union_all(
        [
            replies_table.read(affected_batch_ids),
            poll_starts_table.read().filter(F.col("batch_id").isin(affected_batch_ids)),
        ]
    )


def replay_with_registry_versions(
    data_dir: str, registry_versions: Editions, warehouse: Warehouse
) -> DataFrame:
    """Replay each poll against the registry version in effect at the time and return the stored yields and prices."""
    replay_table(
        data_dir,
        "feed_replies",
        "batch_id",
        partial(listed_assets_stream, registry=registry_versions),
        warehouse,
    )
    tables = (
        warehouse.read(name).withColumn("fact_table", F.lit(name))
        for name in ("asset_yields", "asset_prices")
    )
    columns = (
        "fact_table",
        "batch_id",
        "asset_id",
        "line_no",
        "symbol",
        "total_apr",
        "price_usdt",
        "created_at",
    )
    return union_all(tables).select(*columns)


def stream_staking_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the landed polls in order through the staking stream and return the stored rows."""
    warehouse = warehouse or Warehouse.fresh(spark)
    replay_table(data_dir, "feed_replies", "batch_id", staking_stream, warehouse)
    return ingest.read_stored_staking(warehouse)


def stream_price_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the landed polls in order through the price stream and return the stored rows."""
    registry = read_table(spark, data_dir, "asset_registry")
    start_stream = partial(price_stream, registry=registry)
    warehouse = warehouse or Warehouse.fresh(spark)
    replay_table(data_dir, "feed_replies", "batch_id", start_stream, warehouse)
    return ingest.read_stored_prices(warehouse)


def stream_pool_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the landed polls through the pool stream and return the stored rows."""
    warehouse = warehouse or Warehouse.fresh(spark)
    replay_table(data_dir, "feed_replies", "batch_id", pool_stream, warehouse)
    return ingest.read_stored_pools(warehouse)


def stream_yield_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay replies through the yield stream in arrival order, which splits polls, and return the stored rows."""
    registry = read_table(spark, data_dir, "asset_registry")
    start_stream = partial(yield_stream, registry=registry)
    warehouse = warehouse or Warehouse.fresh(spark)
    replay_table(data_dir, "feed_replies", "reply_id", start_stream, warehouse)
    return ingest.read_stored_yields(warehouse)
