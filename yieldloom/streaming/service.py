"""Top-level service that ingests polls as they land and appends a unified run and a health report at every tick.

Each ingest job and the ticker run as separate streaming queries with their own checkpoints, sharing only the
tables. Failures are therefore isolated: a failed query's polls stay in the landing folder and are processed in
order when it restarts. Runs include only completed polls.
"""

import logging
import time
from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldloom.feeds.replies import SERVICE_FEEDS
from yieldloom.functions.times import SECONDS_PER_HOUR
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.plans import unified
from yieldloom.plans.incremental import IncrementalLoader
from yieldloom.plans.ingest import JOBS, Job
from yieldloom.plans.ledger import import_batches
from yieldloom.plans.states import current_facts_by_period
from yieldloom.plans.upgrade import prepare_tables
from yieldloom.quality.health import MAX_AGE_SECONDS
from yieldloom.sources.facts import Facts
from yieldloom.sources.inputs import read_facts, read_table
from yieldloom.sources.landing import get_polls_per_file, file_metadata_columns
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.warehouse import POLL_KEYS, Warehouse, with_service
from yieldloom.streaming.backlog import MAX_INCREMENT_BYTES
from yieldloom.streaming.clocks import Clock, ReplayedClock
from yieldloom.streaming.editions import Editions, split_by_registry_version
from yieldloom.streaming.replay import landing_folder, replay
from yieldloom.streaming.runner import read_landed, start, with_heartbeat
from yieldloom.streaming.timetable import (
    Timetable,
    append_ticks,
    tick_index_at_or_after,
    get_last_tick,
    effective_from,
    tick_time,
)
from yieldloom.streaming.unified import WarehouseFollower

log = logging.getLogger(__name__)

TICKER, REFRESH = "ticker", "unified"


class Service:
    """Prepares the tables in the clock's warehouse and updates them from the replies that land in ``folder``.

    ``every`` is the trigger interval; if None, each query processes the available data and stops. A service
    whose last heartbeat is ``max_age`` seconds old is considered failed. ``errors`` maps failed jobs to their errors.
    """

    def __init__(
        self,
        folder: str,
        registry: DataFrame | Editions,
        clock: Clock,
        every: str | None = "1 minute",
        max_age: int = MAX_AGE_SECONDS,
        max_bytes: int = MAX_INCREMENT_BYTES,
        jobs: Mapping[str, Job] = JOBS,
    ):
        self.warehouse = clock.warehouse
        self.timetable = Timetable(clock.warehouse)
        self.errors: dict[str, str] = {}
        self._folder = folder
        self._registry = registry
        self._clock = clock
        self._jobs = jobs
        self._every = every
        self._max_age = max_age
        self._max_bytes = max_bytes
        self._queries: dict[str, StreamingQuery] = {}
        self._follower = WarehouseFollower(self.warehouse)
        self._followed_to = None
        prepare_tables(self.warehouse)

    def start(self) -> None:
        """Start all ingest jobs and the ticker."""
        for name in (*self._jobs, TICKER):
            self.restart(name)

    def restart(self, name: str) -> StreamingQuery:
        """Restart one ingest job or the ticker from its checkpoint, without affecting the other queries."""
        if query := self._queries.pop(name, None):
            query.stop()
        self.errors.pop(name, None)
        read_replies = partial(
            read_landed, self.warehouse.spark, self._folder, "feed_replies"
        )
        if name == TICKER:
            stream = with_heartbeat(
                read_replies().select("feed", "batch_id", "fetched_at")
            )
            handler = self._keep_time
        else:
            stream = read_replies(self._max_bytes).select(
                "feed", "batch_id", *file_metadata_columns()
            )
            handler = partial(self._ingest, name)
        self._queries[name] = start(
            stream,
            f"service-{name}",
            self.warehouse,
            self._watched(name, handler),
            self._every,
        )
        return self._queries[name]

    def keep_running(self, retry_seconds: float) -> None:
        """Start all queries and restart failed ones every ``retry_seconds`` until the service is stopped."""
        self.start()
        while self._queries:
            time.sleep(retry_seconds)
            self._note_failures()
            for name in self.errors.keys() & self._queries.keys():
                self.restart(name)

    def stop(self) -> None:
        while self._queries:
            self._queries.popitem()[1].stop()

    def run_once(self, *names: str) -> None:
        """Run the named queries to completion (by default the ingest jobs, then the ticker). Requires ``every=None``."""
        for query_group in [names] if names else [self._jobs, [TICKER]]:
            for query in [self.restart(name) for name in query_group]:
                with suppress(StreamingQueryException):
                    query.awaitTermination()
            self._note_failures()

    def raise_errors(self) -> None:
        """Raise ``RuntimeError`` if any job has failed, for callers that treat failures as fatal."""
        if self.errors:
            raise RuntimeError(
                "; ".join(
                    f"{name} failed with {error}" for name, error in self.errors.items()
                )
            )

    def _ingest(self, name: str, replies: DataFrame) -> None:
        def ingest_polls(polls: DataFrame) -> None:
            for version_polls, registry_df in split_by_registry_version(
                polls, self._registry
            ):
                self._jobs[name](version_polls, registry_df, self.warehouse, True)

        incoming_polls = checkpointed(get_polls_per_file(replies))
        IncrementalLoader(
            self._folder, self.warehouse, f"service-{name}", [name]
        ).take_in(incoming_polls, ingest_polls)
        if name in SERVICE_FEEDS:
            self.timetable.record_finishings(name, incoming_polls, self._clock.now())

    def _keep_time(self, replies: DataFrame) -> None:
        if not replies.isEmpty():
            self.timetable.record_landings(replies, self._clock.landing_time())
        self._note_failures()
        if not (
            ticks := self._clock.due_ticks(
                get_last_tick(self.warehouse.table("unified_yields"))
            )
        ):
            return
        try:
            self._refresh(ticks)
        except Exception as error:
            self._fail(REFRESH, error)
        self.timetable.report(
            ticks, self._follower.batches(), dict(self.errors), self._max_age
        )
        # An ingest job that has not failed counts as alive at each tick, even if it received no data.
        for service in SERVICE_FEEDS.keys() - self.errors.keys():
            self.warehouse.record_run(service, tick_at=ticks[-1])

    def _refresh(self, ticks: range) -> None:
        """Append a unified run for each tick, using the polls completed by that tick."""
        # The follower holds the state as of its last tick, so it must be reset to backfill earlier ticks.
        if self._followed_to is not None and ticks.start <= self._followed_to:
            self._follower = WarehouseFollower(self.warehouse)
        self._followed_to = ticks[-1]
        facts = self._follower.step()
        polls = broadcast_if_small(self.timetable.polls())
        joined_dfs = (
            with_service(*table).join(polls, POLL_KEYS, "left")
            for table in facts.by_name().items()
        )
        effective_facts = Facts(
            *(
                df.withColumn("since", tick_index_at_or_after(effective_from(), ticks))
                for df in joined_dfs
            )
        )
        runs = unified.serialize_symbols(
            unified.unify(
                current_facts_by_period(effective_facts, range(len(ticks))),
                by=["period"],
            )
        )
        runs = runs.withColumn("inserted_at", tick_time(F.col("period"), ticks))
        append_ticks(self.warehouse.table("unified_yields"), runs, ticks)
        self.errors.pop(REFRESH, None)
        self.warehouse.record_run(REFRESH, tick_at=ticks[-1])

    def _watched(
        self, name: str, handler: Callable[[DataFrame], None]
    ) -> Callable[[DataFrame, str], None]:
        def process_batch(batch_df: DataFrame, _: str) -> None:
            try:
                handler(batch_df)
            except Exception as error:
                self._fail(name, error)
                raise

        return process_batch

    def _note_failures(self) -> None:
        """Record query failures raised outside the batch handler, such as a broken source or checkpoint."""
        for name, query in list(self._queries.items()):
            if name not in self.errors and (error := query.exception()):
                self._fail(name, error)

    def _fail(self, name: str, error: Exception) -> None:
        self.errors[name] = f"{type(error).__name__}: {error}"
        log.error("The %s job has failed; the others go on.", name, exc_info=error)
        self.warehouse.record_run(name, error=self.errors[name])


def scheduled_unified_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: int = SECONDS_PER_HOUR,
    idle_time: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Import the history, replay polls through the service, advance the clock by ``idle_time`` and return all runs.

    Latency does not matter in a replay, so ticks are processed together after the polls have been ingested.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    replies, registry = (
        read_table(spark, data_dir, name) for name in ("feed_replies", "asset_registry")
    )
    clock = ReplayedClock(warehouse, interval)
    service = Service(
        landing_folder(warehouse, "feed_replies"), registry, clock, every=None
    )
    import_batches(warehouse, read_facts(spark, data_dir).by_name())

    def run_once(*names: str) -> None:
        service.run_once(*names)
        service.raise_errors()

    replay({"feed_replies": replies}, "batch_id", partial(run_once, *JOBS), warehouse)
    run_once(TICKER)
    if (last_landed_at := service.timetable.landing_span()[1]) is not None:
        clock.move_to(last_landed_at + int(idle_time.total_seconds()) + 1)
        run_once(TICKER)
    runs = warehouse.read("unified_yields").withColumnRenamed("inserted_at", "tick_at")
    return unified.deserialize_symbols(runs, "tick_at").drop("row_id")
