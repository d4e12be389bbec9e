"""Track poll arrival and completion times, and derive each service's health at every tick.

A completed poll counts as a service heartbeat, except for empty or rejected price polls. Times are Unix seconds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.feeds.replies import SERVICE_FEEDS, service_of_reply
from yieldloom.functions.documents import literal
from yieldloom.operators.frames import union_all
from yieldloom.operators.latest import STAMP_COLUMNS
from yieldloom.plans.current import SOURCE_TABLES
from yieldloom.plans.ingest_run import UNCHANGED
from yieldloom.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, build_schema
from yieldloom.sources.tables import AppendTable
from yieldloom.sources.warehouse import POLL_KEYS, WRITERS, Warehouse

LANDINGS_SCHEMA = build_schema(service=TEXT, batch_id=LONG, landed_at=LONG)
COMPLETIONS_SCHEMA = build_schema(
    service=TEXT, batch_id=LONG, finished_at=LONG, is_beat=BOOLEAN
)
STATUS_REPORTS_SCHEMA = build_schema(
    tick_at=TIMESTAMP,
    service=TEXT,
    status=TEXT,
    last_heartbeat=TIMESTAMP,
    n_waiting=LONG,
    batch_id=LONG,
    error=TEXT,
)
# Map each fact table to the service its latest batch is reported under, and each chain to its source service.
REPORTED_TABLES = {table: WRITERS[table][0] for table in SOURCE_TABLES.values()}
CHAIN_SERVICES = {"bifrost": "staking", "hydration": "yields", "moonbeam": "pools"}

_TICK_LABEL_PREFIX = "tick_"


def tick_index_at_or_after(time: Column, ticks: range) -> Column:
    """Return the index of the first tick at or after ``time``, extrapolating past the end of ``ticks``."""
    return F.greatest(F.ceil((time - ticks.start) / ticks.step), F.lit(0))


def tick_time(tick_index: Column, ticks: range) -> Column:
    return F.timestamp_seconds(tick_index.cast("long") * ticks.step + ticks.start)


def append_ticks(table: AppendTable, df: DataFrame, ticks: range) -> None:
    """Append the rows for ``ticks``, labeled with the last tick so ``get_last_tick`` does not need to scan them."""
    table.append(df, f"{_TICK_LABEL_PREFIX}{ticks[-1]}")


def get_last_tick(table: AppendTable) -> int | None:
    return max(
        (
            int(label.removeprefix(_TICK_LABEL_PREFIX))
            for label in table.labels(f"{_TICK_LABEL_PREFIX}*")
        ),
        default=None,
    )


class Timetable:
    """Stores poll timings and health reports. Each table has a single writer: the ticker or one ingest job."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        spark = warehouse.spark
        self._landings = AppendTable(
            spark, warehouse.path("poll_landings"), LANDINGS_SCHEMA
        )
        self._finishings = {
            service: AppendTable(
                spark, f"{warehouse.path('heartbeats')}/{service}", COMPLETIONS_SCHEMA
            )
            for service in SERVICE_FEEDS
        }
        self.reports = AppendTable(
            spark, warehouse.path("health_reports"), STATUS_REPORTS_SCHEMA
        )

    def record_landings(self, replies: DataFrame, landed_at: Column) -> None:
        """Record poll arrivals. Only a poll's first arrival and first completion count, so duplicates are harmless."""
        polls = replies.withColumn("service", service_of_reply()).groupBy("batch_id")
        polls = polls.agg(
            F.min("fetched_at").alias("created_at"),
            F.collect_set("service").alias("services"),
        )
        landings = polls.withColumn("landed_at", landed_at).withColumn(
            "service", F.explode("services")
        )
        self._landings.append(landings, "landed")
        self._landings.consolidate()

    def record_finishings(
        self, service: str, polls: DataFrame, finished_at: int | None
    ) -> None:
        """Mark the ``polls`` belonging to ``service`` as completed at ``finished_at``, or on arrival if it is None."""
        logged_polls = (
            self._warehouse.poll_log(service)
            .read()
            .withColumn("service", F.lit(service))
        )
        is_heartbeat = F.coalesce(F.col("reason") == UNCHANGED, F.lit(True)) | F.lit(
            service != "prices"
        )
        completions = logged_polls.withColumns(
            {"finished_at": F.lit(finished_at), "is_beat": is_heartbeat}
        )
        self._finishings[service].append(
            completions.join(polls, POLL_KEYS, "left_semi"), "finished"
        )
        self._finishings[service].consolidate()

    def landing_span(self) -> tuple[int | None, int | None]:
        return self._landings.read().agg(F.min("landed_at"), F.max("landed_at")).first()

    def polls(self) -> DataFrame:
        """Return each poll's ``landed_at``, ``finished_at`` (null if pending) and ``beat_at`` (null if no heartbeat)."""
        events = union_all(
            table.read() for table in (self._landings, *self._finishings.values())
        )
        landed_at = F.coalesce(F.min("landed_at"), F.min("finished_at"))
        is_heartbeat = F.col("is_beat")
        last_heartbeat = F.max(F.when(is_heartbeat, F.col("finished_at")))
        return events.groupBy(POLL_KEYS).agg(
            landed_at.alias("landed_at"),
            F.when(
                F.count(is_heartbeat) > 0, F.greatest(landed_at, F.min("finished_at"))
            ).alias("finished_at"),
            F.when(
                F.bool_or(is_heartbeat), F.greatest(landed_at, last_heartbeat)
            ).alias("beat_at"),
        )

    def report(
        self, ticks: range, batches: DataFrame, errors: dict[str, str], max_age: int
    ) -> None:
        """Append each service's health status for every tick that has not been reported yet.

        ``batches`` holds the ``STAMP_COLUMNS`` of all fact tables. A service's error is shown once it has pending polls.
        """
        polls, spark = self.polls(), self._warehouse.spark

        def to_tick_index(time: Column | str) -> Column:
            return tick_index_at_or_after(
                F.col(time) if isinstance(time, str) else time, ticks
            ).alias("tick")

        service_batches = batches.withColumn(
            "service",
            literal(REPORTED_TABLES, "map<string,string>")[F.col("fact_table")],
        )
        ticks_df = spark.range(len(ticks), numPartitions=1).toDF("tick")
        events = [
            ticks_df.withColumns(
                {
                    "service": F.explode(F.lit(list(SERVICE_FEEDS))),
                    "n_waiting": F.lit(0),
                }
            ),
            polls.select(
                "service", to_tick_index("landed_at"), F.lit(1).alias("n_waiting")
            ),
            polls.dropna(subset="finished_at").select(
                "service", to_tick_index("finished_at"), F.lit(-1).alias("n_waiting")
            ),
            polls.select("service", to_tick_index("beat_at"), "beat_at"),
            service_batches.join(polls, POLL_KEYS, "left").select(
                "service",
                to_tick_index(effective_from()),
                F.struct(*STAMP_COLUMNS).alias("stamp"),
            ),
        ]
        agg_exprs = {
            "n_waiting": F.sum("n_waiting"),
            "beat_at": F.max("beat_at"),
            "stamp": F.max("stamp"),
        }
        per_tick_df = union_all(events).filter(
            (F.col("tick") < len(ticks)) & F.col("service").isin(*SERVICE_FEEDS)
        )
        per_tick_df = per_tick_df.groupBy("service", "tick").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        cumulative_window = Window.partitionBy("service").orderBy("tick")
        tick_at = tick_time(F.col("tick"), ticks)
        report_columns = {
            "tick_at": tick_at,
            "status": F.when(
                F.unix_seconds(tick_at) - F.col("beat_at") < max_age, "ok"
            ).otherwise("failed"),
            "last_heartbeat": F.timestamp_seconds("beat_at"),
            "batch_id": F.col("stamp.batch_id"),
            "error": F.when(
                F.col("n_waiting") > 0,
                literal(errors, "map<string,string>")[F.col("service")],
            ),
        }
        report_df = per_tick_df.withColumns(
            {name: expr.over(cumulative_window) for name, expr in agg_exprs.items()}
        ).withColumns(report_columns)
        if (last_reported_tick := get_last_tick(self.reports)) is not None:
            report_df = report_df.filter(F.unix_seconds("tick_at") > last_reported_tick)
        append_ticks(self.reports, report_df, ticks)

    def reports_with_runs(self) -> DataFrame:
        """Return all stored reports with the service's row count and maximum APY or price in that tick's run."""
        runs = self._warehouse.read("unified_yields").withColumnRenamed(
            "inserted_at", "tick_at"
        )
        yields = runs.select(
            "tick_at",
            literal(CHAIN_SERVICES, "map<string,string>")[F.col("chain")],
            "apy",
        )
        prices = runs.filter(F.isnotnull("price")).select(
            "tick_at", F.lit("prices"), "price"
        )
        run_stats = (
            yields.union(prices)
            .toDF("tick_at", "service", "figure")
            .groupBy("tick_at", "service")
        )
        run_stats = run_stats.agg(
            F.count("*").alias("run_rows"), F.max("figure").alias("run_max")
        )
        return (
            self.reports.read()
            .join(run_stats, ["tick_at", "service"], "left")
            .fillna(0, "run_rows")
        )


def effective_from() -> Column:
    """Return the effective time of a fact joined to its poll, or null (always effective) if it has no ``run``."""
    return F.when(F.isnotnull("run"), F.coalesce("finished_at", "landed_at"))
