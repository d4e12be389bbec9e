"""Backfill end-of-day snapshots of the unified table, processing all days at once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions.times import EPOCH, to_epoch_day
from yieldloom.operators.frames import union_all
from yieldloom.plans.states import current_facts_by_period
from yieldloom.plans.unified import COLUMNS, unify
from yieldloom.sources.facts import Facts
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.tables import PartitionOverwriteTable
from yieldloom.sources.warehouse import Warehouse


def active_days(facts: Facts) -> list[int]:
    """Return the sorted epoch days on which any fact was stored."""
    days = union_all(
        df.select(to_epoch_day("created_at").alias("day")) for df in facts
    ).distinct()
    return sorted(day for (day,) in days.collect())


def rebuild_days(
    facts: Facts, warehouse: Warehouse, only: Sequence[date] | None = None
) -> DataFrame:
    """Write one unified snapshot per day, overwriting only those days' partitions, and return the full table."""
    days = active_days(facts) if only is None else [(day - EPOCH).days for day in only]
    dated_facts = Facts(
        *(df.withColumn("since", to_epoch_day("created_at")) for df in facts)
    )
    unified_df = unify(current_facts_by_period(dated_facts, days), by=["period"])
    daily_df = unified_df.select(
        F.date_from_unix_date("period").alias("as_of_day"), *COLUMNS
    )
    table = PartitionOverwriteTable(
        warehouse.spark,
        warehouse.path("unified_history"),
        daily_df.schema,
        F.unix_date("as_of_day"),
    )
    table.replace(daily_df, days)
    return table.read()


def unified_history_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the unified table as of the end of every day with any activity."""
    return rebuild_days(
        read_facts(spark, data_dir), warehouse or Warehouse.fresh(spark)
    )
