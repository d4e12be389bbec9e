"""Keep the fact tables small by archiving old rows that no current result depends on.

A row is retained if its batch is ``recent`` or still ``current``, or if it is the ``last_known`` row for a site
asset or staking symbol. Archiving therefore does not change the unified table or the merged document.

Expired rows are committed to the archive first. Each day's affected loads are then atomically replaced by one
load of the remaining rows. No files are deleted: a table's ``superseded()`` lists the loads that can be removed.
"""

import logging
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom import schemas
from yieldloom.functions.documents import literal
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.operators.latest import in_latest_batch, latest_per_name
from yieldloom.plans.compaction import loads_by_day
from yieldloom.plans.current import common_batches, rows_with_price, rows_with_yield
from yieldloom.plans.history import import_by_day
from yieldloom.session import run_together
from yieldloom.sources.facts import FACT_TABLES, Facts, get_asset_name_column
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.warehouse import BATCH_RUN_KEYS, Warehouse, filter_completed_rows

log = logging.getLogger(__name__)

EXPIRED = "expired"
CUTOFF = datetime(2025, 3, 9, 23, tzinfo=UTC)
# Filters for the rows that can provide an asset's last known value.
VALUE_FILTERS = {"site_metrics": rows_with_yield, "staking_assets": rows_with_price}


class ArchiveResult(NamedTuple):
    """Retained and archived row counts for one table in one run."""

    fact_table: str
    n_kept: int
    n_moved: int


class RetainedData(NamedTuple):
    """The whole ``batches`` and individual ``rows`` to retain in a table, each with its retention reason."""

    batches: DataFrame
    rows: DataFrame | None

    def judge(self, df: DataFrame) -> DataFrame:
        """Label each row with the first matching retention ``reason``, or ``expired`` if none applies."""
        joined_df = df.join(self.batches, "batch_id", "left")
        reason_cols = ["batch_reason"]
        if self.rows is not None:
            joined_df = joined_df.join(self.rows, ["batch_id", "row_id"], "left")
            reason_cols = [*reason_cols, "row_reason"]
        return joined_df.select(
            *df.columns, F.coalesce(*reason_cols, F.lit(EXPIRED)).alias("reason")
        )


def select_retained_data(facts: Facts, cutoff: datetime) -> dict[str, RetainedData]:
    """Select the data to retain per table. A batch is recent if any of its rows was stored at or after ``cutoff``."""
    spark = facts.site_metrics.sparkSession
    batch_timestamps = (
        df.groupBy("batch_id").agg(F.max("created_at").alias("created_at"))
        for df in facts
    )
    batches = Facts(
        *run_together(spark, *(partial(checkpointed, df) for df in batch_timestamps))
    )
    is_latest_common = in_latest_batch(
        common_batches(batches.site_metrics, batches.staking_assets)
    )

    def select_for_table(name: str) -> RetainedData:
        batches_df = getattr(batches, name)
        last_known_df = None
        is_current = in_latest_batch(batches_df)
        if name in VALUE_FILTERS:
            is_current |= is_latest_common
            latest_df = latest_per_name(
                VALUE_FILTERS[name](getattr(facts, name)), get_asset_name_column(name)
            )
            last_known_df = latest_df.selectExpr(
                "batch_id", "row_id", "'last_known' AS row_reason"
            ).distinct()
            last_known_df = broadcast_if_small(last_known_df)
        reason = F.when(F.col("created_at") >= cutoff, "recent").when(
            is_current, "current"
        )
        return RetainedData(
            broadcast_if_small(
                batches_df.select("batch_id", reason.alias("batch_reason")).dropna()
            ),
            last_known_df,
        )

    return Facts(
        *run_together(spark, *(partial(select_for_table, name) for name in FACT_TABLES))
    ).by_name()


def archive_expired(
    live: Warehouse, archive: Warehouse, cutoff: datetime
) -> list[ArchiveResult]:
    """Archive expired rows from all five fact tables. The call is idempotent and resumes an interrupted run.

    Only loads with expired rows are rewritten. Do not run this concurrently with compaction.
    """
    completed_runs = live.finished(FACT_TABLES)
    tables = {name: live.table(name) for name in FACT_TABLES}
    facts = Facts(
        *(
            filter_completed_rows(table.read_loads(table.loads()), completed_runs[name])
            for name, table in tables.items()
        )
    )

    def archive_table(name: str, retained: RetainedData) -> ArchiveResult:
        table = tables[name]
        is_expired = F.col("reason") == EXPIRED
        by_load = retained.judge(getattr(facts, name)).groupBy("load")
        counts = by_load.agg(
            F.count_if(~is_expired).alias("n_kept"),
            F.count_if(is_expired).alias("n_moved"),
        ).collect()
        if affected_loads := {row.load for row in counts if row.n_moved}:
            stored_df = table.read_loads(sorted(affected_loads))
            labeled_df = retained.judge(
                filter_completed_rows(stored_df, completed_runs[name])
            )
            import_by_day(
                archive,
                {
                    name: labeled_df.filter(is_expired).select(
                        schemas.WAREHOUSE[name].names
                    )
                },
            )

            affected_by_day = {
                day: day_loads
                for day, loads in loads_by_day(table).items()
                if (day_loads := sorted(affected_loads & set(loads)))
            }
            load_day = literal(
                {load: day for day in affected_by_day for load in affected_by_day[day]},
                "map<string,long>",
            )[F.col("load")]
            # Preserve rows that are not visible yet, since their run may be about to complete.
            pending_df = stored_df.filter(F.isnotnull("run")).join(
                completed_runs[name], BATCH_RUN_KEYS, "left_anti"
            )
            table.append_days(
                union_all([labeled_df.filter(~is_expired), pending_df]).withColumn(
                    "day", load_day
                ),
                affected_by_day,
            )
        result = ArchiveResult(
            name, sum(row.n_kept for row in counts), sum(row.n_moved for row in counts)
        )
        log.info("Of %s, %d rows stay and %d were moved to the archive.", *result)
        return result

    return run_together(
        live.spark,
        *(
            partial(archive_table, *item)
            for item in select_retained_data(facts, cutoff).items()
        ),
    )


def history_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Apply the retention policy to copies of the fact tables and report each row's location and reason."""
    live = Warehouse.fresh(spark)
    archive = Warehouse.fresh(spark)
    import_by_day(live, read_facts(spark, data_dir).by_name())
    archive_expired(live, archive, cutoff)

    def build_report(name: str, location: str, df: DataFrame) -> DataFrame:
        select_exprs = (
            "row_id",
            "batch_id",
            f"{get_asset_name_column(name)} AS symbol",
            "created_at",
        )
        return df.selectExpr(
            f"'{name}' AS fact_table", *select_exprs, f"'{location}' AS place", "reason"
        )

    retained_dfs = (
        build_report(name, "live", retained.judge(live.read(name)))
        for name, retained in select_retained_data(live.facts(), cutoff).items()
    )
    archived_dfs = (
        build_report(
            name, "archive", archive.read(name).withColumn("reason", F.lit(EXPIRED))
        )
        for name in FACT_TABLES
    )
    return union_all([*retained_dfs, *archived_dfs])
