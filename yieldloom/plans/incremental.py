"""Incremental ingestion of a landing folder, with cost proportional to new data rather than total history.

New files determine which polls are affected. Those polls are reprocessed from all their files, regardless of
location, as is the next poll of a change-gated service, whose outcome may change. No other files are read. After
each run, the warehouse matches the result of a single full load of all files landed so far.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom import schemas
from yieldloom.feeds.replies import SERVICE_FEEDS, service_of_reply
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import Measured
from yieldloom.plans.ingest import JOBS, ingest_all
from yieldloom.plans.ingest_run import EMPTY, LATE, NO_REGISTRY, UNCHANGED
from yieldloom.plans.ledger import LEDGERED_TABLES
from yieldloom.plans.repair import select_key_metrics
from yieldloom.sources.landing import (
    FILES_SCHEMA,
    LandingIndex,
    list_files,
    read_reply_files,
)
from yieldloom.sources.warehouse import POLL_KEYS, Warehouse

NEW_REPLY_COUNTS_SCHEMA = schemas.build_schema(
    service=schemas.TEXT, batch_id=schemas.LONG, n_new=schemas.LONG
)


@dataclass(frozen=True)
class IncrementalLoader:
    """Loads the landing ``folder`` into a warehouse for the given ``services``, tracking progress per ``reader``."""

    folder: str
    warehouse: Warehouse
    reader: str
    services: Collection[str] = tuple(JOBS)

    @property
    def index(self) -> LandingIndex:
        return LandingIndex(self.warehouse, self.reader)

    def take_in(
        self, new_files: DataFrame, ingest: Callable[[DataFrame], None]
    ) -> DataFrame:
        """Call ``ingest`` with all replies of the polls affected by ``new_files``, then add the files to the index.

        Return ``n_new`` for each poll: the number of replies not present in any previously indexed file.
        """
        spark = self.warehouse.spark
        indexed_files = self.index.contents()
        replies = None
        polls = Measured.of(self._polls_to_decide(new_files))
        batch_ids = F.broadcast(polls.rows) if polls.is_small else polls.rows
        if polls.n_rows:
            # Skip files deleted since indexing. The ingest job then quarantines new replies for their polls.
            poll_files = indexed_files.unionByName(new_files).join(
                batch_ids, "batch_id", "left_semi"
            )
            replies = read_reply_files(
                list_files(spark, self.folder).join(
                    poll_files, FILES_SCHEMA.names, "left_semi"
                )
            )
        if replies is not None:
            replies = replies.join(batch_ids, "batch_id", "left_semi")
            ingest(replies.select(*schemas.FEED_REPLIES.names))
        self.index.enter(new_files)
        return (
            schemas.create_empty_df(spark, NEW_REPLY_COUNTS_SCHEMA)
            if replies is None
            else _count_new_replies(replies, indexed_files)
        )

    def _polls_to_decide(self, new_files: DataFrame) -> DataFrame:
        """Return the batch ids of affected or deferred polls, and of the next hash-compared poll after each."""
        logged_polls = _read_poll_logs(self.warehouse, self.services)
        # A reply from any feed can change the timestamp of every poll with the same batch id.
        touched_batches = new_files.groupBy("batch_id").agg(
            F.lit(True).alias("is_touched")
        )
        incoming_polls = new_files.select(POLL_KEYS).filter(
            F.col("service").isin(*self.services)
        )
        polls = union_all([logged_polls, incoming_polls]).join(
            touched_batches, "batch_id", "left"
        )
        is_pending = F.col("is_touched") | F.col("reason").isin(LATE, NO_REGISTRY)
        was_compared = F.isnotnull("data_hash")
        # The window input has only one row per poll, plus one for each of its new files.
        preceding_window = (
            Window.partitionBy("service")
            .orderBy("batch_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        follows_pending = F.last(
            F.when(is_pending, True).when(was_compared, False), ignorenulls=True
        ).over(preceding_window)
        needs_processing = is_pending | (was_compared & follows_pending)
        return (
            polls.withColumn("is_wanted", needs_processing)
            .filter("is_wanted")
            .select("batch_id")
            .distinct()
        )


def ingest_landed(folder: str, registry: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ingest new files under ``folder`` for all services and return the ``n_new`` reply count per affected poll.

    If there are no new files, no replies are read and no data changes. Safe to rerun after an interruption.
    """
    loader = IncrementalLoader(folder, warehouse, "runs")
    if (new_files := loader.index.discover(folder)) is None:
        for service in SERVICE_FEEDS:
            warehouse.record_run(service)
        return schemas.create_empty_df(warehouse.spark, NEW_REPLY_COUNTS_SCHEMA)
    return loader.take_in(
        new_files,
        lambda replies: ingest_all(replies, registry, warehouse, backfill=True),
    )


def get_poll_outcomes(warehouse: Warehouse, new_reply_counts: DataFrame) -> DataFrame:
    """Return the current outcome of every poll, joined with a run's ``new_reply_counts``.

    ``outcome`` is ``stored``, ``unchanged``, ``rejected`` or ``empty``. ``n_facts`` and ``max_amount`` are read from
    the fact tables.
    """
    metrics_by_poll = select_key_metrics(warehouse.facts().by_name()).groupBy(POLL_KEYS)
    fact_stats = metrics_by_poll.agg(
        F.count("*").alias("n_facts"), F.max("amount").alias("max_amount")
    )
    polls = (
        _read_poll_logs(warehouse, SERVICE_FEEDS)
        .join(fact_stats, POLL_KEYS, "left")
        .join(new_reply_counts, POLL_KEYS, "left")
    )
    reason = F.col("reason")
    has_rows = F.isnotnull("n_facts") | F.col("service").isin(*LEDGERED_TABLES)
    outcome = (
        F.when(reason.isNull() & has_rows, "stored")
        .when(reason.isNull() | reason.isin(EMPTY, NO_REGISTRY), EMPTY)
        .when(reason == UNCHANGED, UNCHANGED)
        .otherwise("rejected")
    )
    poll_outcomes = polls.select(
        *POLL_KEYS, "n_new", outcome.alias("outcome"), "n_facts", "max_amount"
    )
    return poll_outcomes.fillna(0, ["n_new", "n_facts"])


def _read_poll_logs(warehouse: Warehouse, services: Collection[str]) -> DataFrame:
    logs = (
        warehouse.poll_log(service).read().withColumn("service", F.lit(service))
        for service in services
    )
    return union_all(logs).select(*POLL_KEYS, "data_hash", "reason")


def _count_new_replies(replies: DataFrame, indexed_files: DataFrame) -> DataFrame:
    reply_ids = replies.select(
        service_of_reply(), "batch_id", "reply_id", *FILES_SCHEMA.names
    )
    seen_ids = reply_ids.join(indexed_files, FILES_SCHEMA.names, "left_semi")
    return (
        reply_ids.join(seen_ids, "reply_id", "left_anti")
        .groupBy(POLL_KEYS)
        .agg(F.count_distinct("reply_id").alias("n_new"))
    )
