"""Process the backlog after downtime in size-limited micro-batches (increments).

The limit applies to the total bytes of new files, which are read oldest first regardless of poll boundaries. A poll
that spans micro-batches is written from its first part and replaced as more arrives, with change detection
re-evaluated each time. The final stored result is therefore independent of the limit.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldloom.plans.incremental import IncrementalLoader
from yieldloom.plans.ingest import ingest_all
from yieldloom.schemas import INT, LONG, build_schema
from yieldloom.sources.landing import get_polls_per_file, file_metadata_columns
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.tables import AppendTable
from yieldloom.sources.warehouse import Warehouse
from yieldloom.streaming.editions import Editions, split_by_registry_version
from yieldloom.streaming.runner import parse_increment_number, read_landed, start

log = logging.getLogger(__name__)

MAX_INCREMENT_BYTES = 64 * 2**30
INCREMENTS_SCHEMA = build_schema(increment_no=INT, n_files=LONG, n_bytes=LONG)


def get_backlog_increments_table(warehouse: Warehouse) -> AppendTable:
    """Return the table that records the file count and total bytes of each ingested micro-batch."""
    return AppendTable(
        warehouse.spark, warehouse.path("backlog_increments"), INCREMENTS_SCHEMA
    )


def start_backlog_stream(
    landing_dir: str,
    warehouse: Warehouse,
    registry: DataFrame | Editions,
    max_bytes: int = MAX_INCREMENT_BYTES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start ingesting all services' replies, up to ``max_bytes`` per micro-batch. A larger file is processed alone."""
    loader = IncrementalLoader(landing_dir, warehouse, "backlog")

    def ingest_replies(replies_df: DataFrame) -> None:
        for version_replies_df, registry_df in split_by_registry_version(
            replies_df, registry
        ):
            ingest_all(version_replies_df, registry_df, warehouse, backfill=True)

    def process_batch(replies_df: DataFrame, label: str) -> None:
        file_polls_df = checkpointed(get_polls_per_file(replies_df))
        loader.take_in(file_polls_df, ingest_replies)
        files_df = file_polls_df.select("file_path", "file_size").distinct()
        stats_df = files_df.agg(
            F.lit(parse_increment_number(label)),
            F.count("*"),
            F.coalesce(F.sum("file_size"), F.lit(0)),
        )
        get_backlog_increments_table(warehouse).append_once(
            stats_df.toDF(*INCREMENTS_SCHEMA.names), label
        )
        log.info(
            "Increment %d of the backlog has been taken in.",
            parse_increment_number(label),
        )

    stream_df = read_landed(warehouse.spark, landing_dir, "feed_replies", max_bytes)
    return start(
        stream_df.select("feed", "batch_id", *file_metadata_columns()),
        "backlog",
        warehouse,
        process_batch,
        trigger_interval,
    )


def drain_backlog(
    landing_dir: str,
    warehouse: Warehouse,
    registry: DataFrame | Editions,
    max_bytes: int = MAX_INCREMENT_BYTES,
) -> DataFrame:
    """Run the stream until all available files are ingested and return the sizes of all micro-batches to date."""
    start_backlog_stream(landing_dir, warehouse, registry, max_bytes).awaitTermination()
    return get_backlog_increments_table(warehouse).read()
