"""Backfill stored polls with late-arriving responses and report the resulting changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.frames import non_finite_to_null, union_all
from yieldloom.plans.ingest import ingest_all
from yieldloom.sources.facts import Facts
from yieldloom.sources.warehouse import Warehouse, with_service

# Table name -> SQL expressions for (entity key, primary rate, primary amount).
COMPARISON_COLUMNS = {
    "site_metrics": ("asset", "apy", "tvl"),
    "staking_assets": ("symbol", "apr", "price"),
    "asset_yields": ("asset_id", "total_apr", "tvl_usd"),
    "asset_prices": ("asset_id", "NULL", "price_usdt"),
    "pool_metrics": ("pool_id", "final_apr", "amount_token0"),
    "batch_ledger": ("CAST(NULL AS STRING)", "NULL", "NULL"),
}


def repair_polls(
    responses: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Backfill all services from the landed ``responses`` and return the before/after ``compare_states`` report.

    Only polls with new responses are replaced, along with any gated polls whose outcome changes as a result.
    The final warehouse state, including the ledger and findings, matches a single run over all responses.
    """
    # Stored files are immutable, so these DataFrames remain a snapshot of the state before the backfill.
    before = warehouse.facts()
    ingest_all(responses, registry, warehouse, backfill=True)
    return compare_states(before, warehouse.facts())


def select_key_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the fact tables and ledger into a common schema: poll, entity name, and finite ``rate`` and ``amount``."""

    def select_table_metrics(table: str, df: DataFrame) -> DataFrame:
        name, rate, amount = COMPARISON_COLUMNS[table]
        metric_exprs = (
            f"CAST({rate} AS DOUBLE) AS rate",
            f"CAST({amount} AS DOUBLE) AS amount",
        )
        select_exprs = (
            "service",
            "batch_id",
            f"'{table}' AS fact_table",
            f"{name} AS name",
            *metric_exprs,
            "created_at",
        )
        return with_service(table, df).selectExpr(*select_exprs)

    return non_finite_to_null(
        union_all(select_table_metrics(*table) for table in tables.items())
    )


def compare_states(before: Facts, after: Facts) -> DataFrame:
    """Return before/after row counts and maximum rate and amount for each table, batch and name in either state."""
    states = {"before": before, "after": after}
    metrics_df = union_all(
        select_key_metrics(facts.by_name()).withColumn("state", F.lit(state))
        for state, facts in states.items()
    )
    count_exprs = (
        F.count_if(F.col("state") == state).alias(f"n_{state}") for state in states
    )
    max_exprs = (
        F.max(F.when(F.col("state") == state, F.col(metric))).alias(f"{metric}_{state}")
        for metric in ("rate", "amount")
        for state in states
    )
    return metrics_df.groupBy("fact_table", "batch_id", "name").agg(
        *count_exprs, *max_exprs
    )
