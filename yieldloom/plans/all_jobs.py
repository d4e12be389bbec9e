"""Entry point for an end-to-end warehouse update."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from yieldloom.plans import ingest, unified
from yieldloom.plans.history import import_by_day
from yieldloom.plans.incremental import ingest_landed
from yieldloom.plans.recent import read_recent_facts
from yieldloom.plans.upgrade import prepare_tables
from yieldloom.sources.inputs import read_facts, read_table
from yieldloom.sources.warehouse import Warehouse


def run_all(
    responses: DataFrame | str,
    registry: DataFrame,
    warehouse: Warehouse,
    history: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Prepare the tables, backfill any ``history`` by day, ingest all feeds and return a new unified run.

    ``responses`` may be a landing directory, in which case only files of new and changed polls are read.
    Every step skips data that is already stored, so an interrupted run can safely be restarted.
    A failing service does not block other services or the refresh; its error is raised at the end.
    """
    prepare_tables(warehouse)
    import_by_day(warehouse, history or {})
    try:
        (ingest_landed if isinstance(responses, str) else ingest.ingest_all)(
            responses, registry, warehouse
        )
    finally:
        unified_df = unified.refresh(read_recent_facts(warehouse), warehouse)
    return unified_df


def all_jobs_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest all landed feed responses on top of the stored history, then refresh the unified table."""
    responses, registry = (
        read_table(spark, data_dir, name) for name in ("feed_replies", "asset_registry")
    )
    history = read_facts(spark, data_dir).by_name()
    return run_all(
        responses, registry, warehouse or Warehouse.fresh(spark), history
    ).drop("row_id")
