"""A single ingest job run: planning which polls to process and committing the results.

A service's poll log records the source replies of each poll. A poll that receives new replies is
reprocessed and fully replaced. Staking and prices are change-gated: a poll is stored only if it differs
from the previous one, so updating an old poll can change the outcome of a later one. These services
therefore quarantine data for polls older than their latest until a backfill run applies it.
"""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from yieldloom import schemas
from yieldloom.feeds.replies import (
    FEEDS,
    SERVICE_FEEDS,
    service_of_reply,
    get_rejected_replies,
)
from yieldloom.functions.times import iso_text, truncate_to_seconds
from yieldloom.operators.batches import flag_repeated_batches
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import Measured, broadcast_if_small
from yieldloom.plans.ledger import LEDGERED_TABLES, get_resume_points
from yieldloom.session import built_once, submit_async, run_together
from yieldloom.sources.tables import StagedLoad, parse_load_label
from yieldloom.sources.warehouse import BATCH_RUN_KEYS, Warehouse, week_of_poll

INGEST = "ingest"
# Ledger columns recorded alongside the hash of a completed staking batch.
LEDGER_DETAILS = {"staking": {"chain": "Bifrost", "status": "F"}}
# Polls skipped for these reasons are retried as soon as possible.
LATE, NO_REGISTRY = "late", "no_registry"
# Reasons for valid polls with nothing to store.
UNCHANGED, EMPTY = "unchanged", "empty"

_DECODE = "decode"
_RECHECK = "recheck"
_LATE_REPLIES = "late_replies"
_REPLY_KEYS = ["batch_id", "reply_id"]
_REPLIES_CHANGED_CONDITION = (
    "(n_replies <> old.n_replies OR ids_digest <> old.ids_digest)"
)
_OUTCOMES_SCHEMA = schemas.build_schema(
    batch_id=schemas.LONG, data_hash=schemas.TEXT, reason=schemas.TEXT
)


class Landed(NamedTuple):
    """Landed replies and a ``polls`` summary with one row per poll, which ingest jobs can share.

    Each summary row holds the poll's earliest reply timestamp and reply count across all feeds, plus a reply
    count and a digest of the reply ids for each service.
    """

    replies: DataFrame
    polls: DataFrame

    @classmethod
    def of(cls, replies: "DataFrame | Landed", *services: str) -> "Landed":
        if isinstance(replies, cls):
            return replies
        deduplicated = replies.groupBy(*_REPLY_KEYS, service_of_reply()).agg(
            F.min("fetched_at").alias("fetched_at")
        )
        return cls(
            replies,
            deduplicated.groupBy("batch_id").agg(*_poll_aggregations(*services)),
        )


class IngestRun:
    """Plans and commits one ingest run. Reprocessing a poll requires all its landed replies in ``replies``.

    If any source reply of an existing poll is missing, as in a streaming micro-batch, its new replies are
    quarantined. The same applies with ``new_polls_only``, used for example when the asset registry is empty.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        service: str,
        replies: DataFrame | Landed,
        backfill: bool = False,
        new_polls_only: bool = False,
    ):
        self.warehouse = warehouse
        self.service = service
        self.name = uuid.uuid4().hex[:16]
        self.new_polls_only = new_polls_only
        self._is_gated = service in LEDGERED_TABLES
        self._log = warehouse.poll_log(service)
        self._sources = warehouse.poll_replies(service)
        landed = Landed.of(replies, service)
        feed = F.col("feed")
        service_filter = (
            feed.isin(*SERVICE_FEEDS[service])
            if service in SERVICE_FEEDS
            else ~feed.isin(*FEEDS)
        )
        self._replies = landed.replies.filter(service_filter)

        service_polls = landed.polls.selectExpr(
            "batch_id", "created_at", "n_landed", f"{service}.*"
        ).filter("n_replies > 0")
        ledger_loads = warehouse.table("batch_ledger").loads() if self._is_gated else []
        self._imports = [
            load
            for load in ledger_loads
            if not parse_load_label(load).startswith(INGEST)
        ]
        self._is_first = not self._imports and not self._log.partitions()
        # On the initial load every poll is pending, so decoding need not wait for the poll summary to be computed.
        self._takes_all = self._is_first and landed is not replies
        self._planning = submit_async(
            warehouse.spark, partial(self._decide, service_polls, backfill)
        )

    def pending(self) -> DataFrame | None:
        """Return the service's replies that need decoding, or None if there are none."""
        if self._takes_all:
            return self._replies
        self._planning.result()
        first_id, last_id, last_settled_id = (
            self._totals[name] for name in ("first", "last", "last_settled")
        )
        if first_id is None:
            return None
        # The range filter is pushed down to the scan, which skips the reply bodies of most non-pending polls.
        in_range = self._replies.filter(F.col("batch_id").between(first_id, last_id))
        if last_settled_id is None or last_settled_id < first_id:
            return in_range
        return in_range.join(
            self._polls_to(_DECODE, _RECHECK).select("batch_id"),
            "batch_id",
            "left_semi",
        )

    def finish(
        self,
        facts: Mapping[str, DataFrame] | None = None,
        order_by: Sequence[str] = (),
        findings: Sequence[DataFrame] = (),
        outcomes: DataFrame | None = None,
        if_empty: str | None = None,
    ) -> None:
        """Commit the pending polls' ``facts`` and rejected records (``findings``), then the ledger, then the poll log.

        For a change-gated service, ``outcomes`` provides each poll's ``data_hash`` or rejection ``reason``.
        A poll with neither gets the reason ``if_empty``; if that is None, it is stored without facts.
        """
        self._planning.result()
        if self._totals[_LATE_REPLIES]:
            self._report_late_replies()
        if self._totals["first"] is not None or self._totals[LATE]:
            log_updates = self._verdicts(outcomes, if_empty).withColumn(
                "run", F.lit(self.name)
            )
            accepted_polls = log_updates.filter(F.isnull("reason"))
            batch_metadata = accepted_polls.select(
                "batch_id",
                "run",
                "created_at",
                iso_text("created_at").alias("fetched_text"),
            )

            def stage_facts(name: str) -> StagedLoad:
                table = self.warehouse.table(name)
                df = facts[name].join(batch_metadata, "batch_id")
                return table.stage(
                    table.numbered(df, INGEST, ["batch_id", *order_by]), INGEST
                )

            def write_quarantine() -> None:
                rejected = union_all([self._about_polls(log_updates), *findings])
                self.warehouse.set_aside(
                    self.service,
                    rejected.join(log_updates.select(BATCH_RUN_KEYS), "batch_id"),
                )

            def stage_log() -> StagedLoad:
                weeks = sorted(self._totals["weeks"])
                return self._log.stage(
                    self._log.upserted(log_updates, "batch_id", weeks), weeks
                )

            ledger_tasks = (
                [partial(self._stage_ledger, accepted_polls)] if self._is_gated else []
            )
            ordered_tasks = [
                *(partial(stage_facts, name) for name in facts or ()),
                self._stage_sources,
                *ledger_tasks,
                stage_log,
            ]
            for staged in run_together(
                self.warehouse.spark, *ordered_tasks, write_quarantine
            )[:-1]:
                staged.commit()
        self.warehouse.record_run(self.service)

    def _ledger(self, entries: DataFrame) -> DataFrame:
        return entries.filter(F.col("feed") == self.service)

    def _with_records(self, polls: DataFrame) -> DataFrame:
        """Full outer join ``polls`` with their stored state from the poll log or an imported ledger, as ``old``."""
        if self._is_first:
            return polls.withColumn(
                "old",
                F.lit(None).cast(
                    schemas.build_schema(schemas.POLL_LOG, row_id=schemas.LONG)
                ),
            )
        logged_polls = self._log.read()
        ledger = self.warehouse.table("batch_ledger").read_loads(self._imports)
        imported = self._ledger(ledger).filter(F.isnull("run")).groupBy("batch_id")
        entries = imported.agg(
            F.max_by("data_hash", "row_id").alias("data_hash"),
            F.max("row_id").alias("row_id"),
        )
        existing_polls = union_all(
            [logged_polls, entries.join(logged_polls, "batch_id", "left_anti")]
        )
        return polls.join(
            existing_polls.select("batch_id", F.struct("*").alias("old")),
            "batch_id",
            "full",
        )

    def _decide(self, polls: DataFrame, backfill: bool) -> None:
        """Plan assuming polls with enough replies are complete, then replan if any source replies are missing."""
        self._plan(
            self._with_records(polls).withColumn(
                "is_whole", F.expr("n_replies >= old.n_replies")
            ),
            backfill,
        )
        if self._totals["changed_runs"]:
            missing_replies = self._old_sources().join(
                self._replies, _REPLY_KEYS, "left_anti"
            )
            if (
                incomplete_polls := Measured.of(
                    missing_replies.groupBy("batch_id").count()
                )
            ).n_rows:
                polls = self._polls.rows.drop("action").join(
                    incomplete_polls.rows, "batch_id", "left"
                )
                self._plan(
                    polls.withColumn(
                        "is_whole", F.expr("is_whole AND count IS NULL")
                    ).drop("count"),
                    backfill,
                )

    def _plan(self, polls: DataFrame, backfill: bool) -> None:
        """Assign an action to each poll and collect the aggregate metrics that later steps need."""
        observation = Observation()
        planned = _with_actions(polls, self._is_gated, backfill, self.new_polls_only)
        self._polls, self._totals = (
            Measured.of(planned.observe(observation, *_totals())),
            observation.get,
        )

    def _old_sources(self) -> DataFrame:
        """Return the recorded source replies of existing polls whose set of replies has changed."""
        changed_runs = set(self._totals["changed_runs"])
        source_replies = self._sources.read_loads(
            [
                load
                for load in self._sources.loads()
                if parse_load_label(load) in changed_runs
            ]
        )
        return source_replies.join(
            self._polls.rows.filter(_REPLIES_CHANGED_CONDITION).select(
                "batch_id", "old.run"
            ),
            BATCH_RUN_KEYS,
            "left_semi",
        )

    def _stage_sources(self) -> StagedLoad:
        source_replies = self._replies
        if not self._is_first:
            source_replies = source_replies.join(
                self._polls_to(_DECODE, _RECHECK, LATE), "batch_id", "left_semi"
            )
        return self._sources.stage(
            source_replies.selectExpr(*_REPLY_KEYS, f"'{self.name}' AS run"), self.name
        )

    def _polls_to(self, *actions: str) -> DataFrame:
        """Return the polls assigned one of ``actions``, with a broadcast hint if the poll table is small."""
        selected_polls = self._polls.rows.filter(F.col("action").isin(*actions))
        return F.broadcast(selected_polls) if self._polls.is_small else selected_polls

    def _verdicts(self, outcomes: DataFrame | None, if_empty: str | None) -> DataFrame:
        """Build the rows to upsert into the poll log. ``reason`` is null for polls whose facts should be stored."""
        if not self._is_gated:
            return self._polls_to(_DECODE).withColumn(
                "reason", F.lit(if_empty).cast("string")
            )
        action = F.col("action")
        first_id = self._totals["first"]
        outcomes = outcomes or schemas.create_empty_df(
            self.warehouse.spark, _OUTCOMES_SCHEMA
        )
        outcomes = (
            outcomes.to(_OUTCOMES_SCHEMA)
            .groupBy("batch_id")
            .agg(*(F.max(name).alias(name) for name in ("data_hash", "reason")))
        )
        affected = self._polls.rows.filter(
            (F.col("batch_id") >= first_id) | (action == LATE)
        )
        polls = affected.join(outcomes, "batch_id", "left")

        is_decoded = action.isin(_DECODE, _RECHECK)
        skip_reason = F.coalesce(
            "reason", F.when(F.isnull("data_hash"), F.lit(if_empty))
        )
        polls = polls.withColumn(
            "reason", F.when(action == LATE, LATE).when(is_decoded, skip_reason)
        )
        # Polls that already have a reason are excluded from change detection, so the previous hash carries forward.
        new_hash = F.when(
            F.isnull("reason"),
            F.coalesce("data_hash", F.lit(hashlib.sha256().hexdigest())),
        )
        polls = polls.withColumn(
            "data_hash", F.when(is_decoded, new_hash).otherwise(F.col("old.data_hash"))
        )
        flagged = flag_repeated_batches(polls, self._hash_before(first_id))
        flagged = flagged.withColumn(
            "reason", F.coalesce("reason", F.when(F.col("repeated"), UNCHANGED))
        )
        outcome_changed = (action == _RECHECK) & ~F.col("reason").eqNullSafe(
            F.col("old.reason")
        )
        return broadcast_if_small(
            flagged.filter(action.isin(_DECODE, LATE) | outcome_changed).drop("old")
        )

    def _hash_before(self, batch_id: int | None) -> str | None:
        """Return the hash of the last ledger entry before ``batch_id``, from which change detection resumes."""
        if batch_id is None or not self.warehouse.table("batch_ledger").has():
            return None
        resume_points = get_resume_points(
            self._ledger(self.warehouse.read("batch_ledger")).filter(
                F.col("batch_id") < batch_id
            )
        )
        return next((row.last_hash for row in resume_points.collect()), None)

    def _stage_ledger(self, accepted_polls: DataFrame) -> StagedLoad:
        """Stage ledger entries. Row ids are batch ids offset past all imported ids, so repaired polls stay in order."""
        constant_columns = {
            "feed": self.service,
            **LEDGER_DETAILS.get(self.service, {}),
        }
        row_id = F.col("batch_id") + (self._totals["last_imported_id"] or 0)
        entries = accepted_polls.withColumns(
            {"row_id": row_id}
            | {name: F.lit(value) for name, value in constant_columns.items()}
        )
        return self.warehouse.table("batch_ledger").stage(
            entries, f"{INGEST}-{self.service}"
        )

    def _report_late_replies(self) -> None:
        """Quarantine late replies under their poll's existing run id, so they are cleared when the poll is replaced."""
        polls = self._polls_to(_LATE_REPLIES).select(
            "batch_id", "old.run", F.lit(LATE).alias("reason")
        )
        quarantined = self.warehouse.read("set_aside").filter(F.col("reason") == LATE)
        seen_keys = (
            self._old_sources()
            .select(_REPLY_KEYS)
            .union(quarantined.select(_REPLY_KEYS))
        )
        late_replies = (
            self._replies.join(polls, "batch_id")
            .join(seen_keys, _REPLY_KEYS, "left_anti")
            .dropDuplicates(_REPLY_KEYS)
        )
        self.warehouse.set_aside(
            self.service, get_rejected_replies(late_replies, "run")
        )

    def _about_polls(self, polls: DataFrame) -> DataFrame:
        """Build quarantine records for the polls that have a ``reason``."""
        skipped_polls = polls.filter(F.isnotnull("reason"))
        return skipped_polls.selectExpr(
            "'poll' AS level", f"'{self.service}' AS feed", "batch_id", "reason"
        )


@built_once
def _poll_aggregations(*services: str) -> list[Column]:
    def aggregate_service(service: str) -> Column:
        service_filter = f"service = '{service}'"
        aggregates = f"count_if({service_filter}) AS n_replies, bit_xor(xxhash64(reply_id)) FILTER (WHERE {service_filter}) AS ids_digest"
        return F.expr(f"struct({aggregates}) AS {service}")

    return [
        truncate_to_seconds(F.min("fetched_at")).alias("created_at"),
        F.count("*").alias("n_landed"),
        *map(aggregate_service, services),
    ]


@built_once
def _totals() -> list[Column]:
    action = F.col("action")
    batch_id = F.col("batch_id")
    is_pending = F.coalesce(action.isin(_DECODE, _RECHECK), F.lit(False))
    return [
        F.min(F.when(is_pending, batch_id)).alias("first"),
        F.max(F.when(is_pending, batch_id)).alias("last"),
        F.max(F.when(~is_pending & F.isnotnull("n_replies"), batch_id)).alias(
            "last_settled"
        ),
        F.count_if(action == LATE).alias(LATE),
        F.count_if(action == _LATE_REPLIES).alias(_LATE_REPLIES),
        F.max("old.row_id").alias("last_imported_id"),
        F.collect_set(F.when(is_pending | (action == LATE), week_of_poll())).alias(
            "weeks"
        ),
        F.collect_set(
            F.when(F.expr(_REPLIES_CHANGED_CONDITION), F.col("old.run"))
        ).alias("changed_runs"),
    ]


def _with_actions(
    polls: DataFrame, is_gated: bool, backfill: bool, new_polls_only: bool
) -> DataFrame:
    """Add each poll's required ``action``, or null if none. The window functions process only one row per poll."""
    is_new = F.isnull("old")
    is_complete = F.col("is_whole")
    action = F.col("action")
    has_new_replies = F.expr(
        f"{_REPLIES_CHANGED_CONDITION} OR n_landed > old.n_landed OR created_at < old.created_at"
    )
    is_stale = is_complete & (
        has_new_replies | F.col("old.reason").isin(LATE, NO_REGISTRY)
    )
    needs_processing = is_new if new_polls_only else is_new | is_stale
    was_compared = F.isnotnull("old.data_hash") | F.isnotnull("old.row_id")
    is_on_time = F.lit(True)
    if is_gated and not backfill:
        high_watermark = F.max(F.when(was_compared, F.col("batch_id"))).over(
            Window.partitionBy()
        )
        is_on_time = F.coalesce(F.col("batch_id") >= high_watermark, F.lit(True))
    polls = polls.withColumn(
        "action",
        F.when(needs_processing & is_on_time, _DECODE)
        .when(is_new, LATE)
        .when(F.expr(_REPLIES_CHANGED_CONDITION), _LATE_REPLIES),
    )
    if is_gated and backfill and not new_polls_only:
        # Change detection depends on the previous hash-compared poll, so recheck the one after each decoded poll.
        preceding_window = Window.orderBy("batch_id").rowsBetween(
            Window.unboundedPreceding, -1
        )
        follows_change = F.last(
            F.when(action == _DECODE, True).when(was_compared, False), True
        ).over(preceding_window)
        needs_recheck = (
            ~action.eqNullSafe(_DECODE) & was_compared & is_complete & follows_change
        )
        polls = polls.withColumn(
            "action", F.when(needs_recheck, _RECHECK).otherwise(action)
        )
    return polls
