"""Warehouse tables maintained by the jobs.

An ingest job writes to several tables, but Parquet has no multi-table transactions. Each job therefore tags its
rows with a ``run`` ID and, as its last step, records that ID for each of its polls in its poll log. Readers
see only imported rows and rows from the logged run. Partial writes from a failed job are never
visible, and a later run replaces a poll atomically across all tables.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom import schemas
from yieldloom.functions.times import SECONDS_PER_DAY
from yieldloom.operators.frames import union_all
from yieldloom.operators.latest import last_per_key
from yieldloom.sources.facts import FACT_TABLES, Facts
from yieldloom.sources.files import Location
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.tables import AppendTable, PartitionOverwriteTable

log = logging.getLogger(__name__)

SERVICE_RUNS_SCHEMA = schemas.build_schema(
    service=schemas.TEXT,
    completed_at=schemas.TIMESTAMP,
    details=schemas.TEXT,
    error=schemas.TEXT,
)
POLL_REPLIES_SCHEMA = schemas.build_schema(
    batch_id=schemas.LONG, reply_id=schemas.LONG, run=schemas.TEXT
)
# Limit rows per file: a merged document fragment can be megabytes, and Spark reads thousands of rows per batch.
WRITE_OPTIONS = {
    name: {"maxRecordsPerFile": 16} for name in ("merged_snapshots", "snapshot_archive")
}
# The ingest jobs that write to each table. ``strays`` only quarantines replies from unknown feeds.
WRITERS = {
    "site_metrics": ("staking",),
    "staking_assets": ("staking",),
    "asset_yields": ("yields",),
    "asset_prices": ("prices",),
    "pool_metrics": ("pools",),
    "batch_ledger": ("staking", "prices"),
    "set_aside": ("staking", "yields", "prices", "pools", "strays"),
}
# The tables that hold a stored poll's rows.
POLL_TABLES = (*FACT_TABLES, "batch_ledger")
POLL_KEYS = ["service", "batch_id"]
BATCH_RUN_KEYS = ["batch_id", "run"]


def with_service(table_name: str, df: DataFrame) -> DataFrame:
    """Add a ``service`` column to rows from one of the ``POLL_TABLES``, identifying which service owns each poll."""
    return df.withColumn(
        "service",
        (
            F.col("feed")
            if table_name == "batch_ledger"
            else F.lit(WRITERS[table_name][0])
        ),
    )


def week_of_poll() -> Column:
    """Convert ``batch_id`` to whole weeks since the Unix epoch."""
    return F.floor(F.col("batch_id") / (7 * SECONDS_PER_DAY))


def filter_completed_rows(df: DataFrame, completed_df: DataFrame) -> DataFrame:
    """Keep imported rows and rows whose ``batch_id`` and ``run`` appear in ``completed_df``."""
    flagged_df = df.join(
        completed_df.withColumn("_finished", F.lit(True)), BATCH_RUN_KEYS, "left"
    )
    return flagged_df.filter(F.isnull("run") | F.col("_finished")).select(*df.columns)


@dataclass(frozen=True)
class Warehouse:
    """A set of tables, each stored at ``<root>/<name>`` unless overridden in ``locations``."""

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory for a one-off run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}")

    def table(self, name: str) -> AppendTable:
        """Return the underlying table for writing. It may hold rows from incomplete runs, which ``read`` excludes."""
        schema = schemas.WAREHOUSE[name]
        storage_schema = (
            schemas.build_schema(schema, run=schemas.TEXT)
            if name in WRITERS
            else schema
        )
        return AppendTable(
            self.spark, self.path(name), storage_schema, **WRITE_OPTIONS.get(name, {})
        )

    def poll_log(self, service: str) -> PartitionOverwriteTable:
        """Return a service's poll log, with one row per processed poll, partitioned by week."""
        return PartitionOverwriteTable(
            self.spark,
            f"{self.path('poll_log')}/{service}",
            schemas.POLL_LOG,
            week_of_poll(),
        )

    def poll_replies(self, service: str) -> AppendTable:
        """Return the lineage table of reply IDs that each run used to build its polls, labelled by run ID."""
        return AppendTable(
            self.spark, f"{self.path('poll_replies')}/{service}", POLL_REPLIES_SCHEMA
        )

    def finished(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Return the ``batch_id`` and ``run`` of completed polls for each table, reading each poll log once."""
        services = {service for name in names for service in WRITERS[name]}
        poll_logs = {
            service: self.poll_log(service).read().select(*BATCH_RUN_KEYS)
            for service in services
        }
        return {
            name: union_all(poll_logs[service] for service in WRITERS[name])
            for name in names
        }

    def read_with_runs(self, *names: str) -> list[DataFrame]:
        """Read the visible rows of the given ingest tables, including ``run``, which is null for imported rows."""
        return [
            filter_completed_rows(self.table(name).read(), polls_df)
            for name, polls_df in self.finished(names).items()
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table, excluding rows from incomplete or superseded runs."""
        return (
            self.read_with_runs(name)[0].drop("run")
            if name in WRITERS
            else self.table(name).read()
        )

    def facts(self) -> Facts:
        return Facts(*(df.drop("run") for df in self.read_with_runs(*FACT_TABLES)))

    def set_aside(self, job: str, rejected_df: DataFrame) -> None:
        """Quarantine a job's rejected records, with their rejection reasons, for inspection."""
        table = self.table("set_aside")
        if row_count := table.append(rejected_df, job):
            log.warning(
                "The %s job set aside %d replies, entries or polls; see %s.",
                job,
                row_count,
                table.path,
            )

    def record_run(
        self, service: str, error: str | None = None, **details: object
    ) -> None:
        """Record the end of a service run, with optional ``details`` and the ``error`` if it failed."""
        now = datetime.now(UTC)
        record = {
            "service": service,
            "completed_at": now.isoformat(),
            "details": json.dumps(details),
            "error": error,
        }
        day_dir = Location(
            self.spark, f"{self.path('service_runs')}/{service}/day-{now.date()}"
        )
        (day_dir / f"{uuid.uuid4().hex}.json").write_text(json.dumps(record))

    def last_runs(self) -> DataFrame:
        """Return each service's latest run, with its ``error`` if it failed, without scanning the full history.

        Only the last two days on which a service ran are read. The earlier day is a fallback in case an
        interrupted write truncated the latest record.
        """
        runs_dir = Location(self.spark, self.path("service_runs"))
        days_by_service = groupby(
            runs_dir.find("*/day-*"), lambda day: day.partition("/")[0]
        )
        recent_paths = [
            f"{runs_dir.path}/{day}"
            for _, days in days_by_service
            for day in list(days)[-2:]
        ]
        if not recent_paths:
            return schemas.create_empty_df(self.spark, SERVICE_RUNS_SCHEMA)
        runs_df = self.spark.read.schema(SERVICE_RUNS_SCHEMA).json(
            recent_paths, mode="DROPMALFORMED"
        )
        return last_per_key(runs_df, ["service"], ["completed_at"])
