"""Build the unified table: current yields from all three chains in a common schema, enriched with prices."""

import logging
import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from yieldloom import schemas
from yieldloom.functions.documents import to_strict_json
from yieldloom.functions.markets import site_apy
from yieldloom.functions.numbers import shortest_decimal
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import Measured
from yieldloom.plans.current import current_facts, build_price_lookup
from yieldloom.session import run_together
from yieldloom.sources.facts import Facts
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SourceMapping(NamedTuple):
    """A chain's consumer-facing source name and its mapping from unified columns to source columns."""

    name: str
    labels: dict[str, str]
    measures: dict[str, str]


SOURCES = {
    "hydration": SourceMapping(
        "hydration_data",
        {"symbol": "symbol"},
        {
            "farm_apy": "farm_apr",
            "pool_apy": "pool_apr",
            "apy": "total_apr",
            "tvl": "tvl_usd",
            "volume": "volume_usd",
        },
    ),
    "moonbeam": SourceMapping(
        "pool_data",
        {"symbol": "symbol", "token1_symbol": "token1_symbol", "tx": "tx_count"},
        {
            "farm_apy": "farming_apr",
            "pool_apy": "pools_apr",
            "apy": "final_apr",
            "volume": "volume_usd_24h",
        },
    ),
    "bifrost": SourceMapping(
        "Bifrost_site_table",
        {"symbol": "asset"},
        {"farm_apy": "apy_reward", "pool_apy": "apy_base", "apy": "apy", "tvl": "tvl"},
    ),
}
COLUMNS = (
    "source",
    "row_id",
    "chain",
    "batch_id",
    "symbol",
    "token1_symbol",
    *schemas.UNIFIED_MEASURES,
    "tx",
    "price",
    "created_at",
)


class RunSummary(NamedTuple):
    """Summary of one refresh: its label, appended row count and the latest batch used per source."""

    label: str
    n_rows: int
    batches: dict[str, int | None]


def _normalize_chain_rows(chain: str, df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Map a chain's columns to the unified names and pack its measures into an array of their source type."""
    source = SOURCES[chain]
    measures_sql = ", ".join(
        source.measures.get(name, "NULL") for name in schemas.UNIFIED_MEASURES
    )
    label_exprs = (f"{column} AS {name}" for name, column in source.labels.items())
    lineage_exprs = (
        f"'{source.name}' AS source",
        f"'{chain}' AS chain",
        "row_id",
        "batch_id",
        "created_at",
    )
    return df.selectExpr(
        *by, *lineage_exprs, *label_exprs, f"array({measures_sql}) AS measures"
    )


def unify(current: Facts, by: Sequence[str] = ()) -> DataFrame:
    """Convert current facts to the unified schema and join prices. The ``by`` columns identify separate snapshots.

    APRs are used as APYs without compounding. Pools have two tokens, so they get no price.
    """

    def union_chains() -> DataFrame:
        hydration_df = _normalize_chain_rows("hydration", current.asset_yields, by)
        moonbeam_df = _normalize_chain_rows("moonbeam", current.pool_metrics, by)
        bifrost_df = _normalize_chain_rows(
            "bifrost", current.site_metrics.withColumn("apy", site_apy()), by
        )
        return union_all(
            [
                union_all([hydration_df, moonbeam_df]).withColumn(
                    "measures", F.transform("measures", shortest_decimal)
                ),
                bifrost_df.withColumn(
                    "measures",
                    F.col("measures").cast(ArrayType(schemas.HIGH_PRECISION_AMOUNT)),
                ),
            ]
        ).withColumn(
            "price_key", F.when(F.col("chain") != "moonbeam", F.lower("symbol"))
        )

    yields_df, price_lookup = run_together(
        current.asset_yields.sparkSession,
        lambda: checkpointed(union_chains()),
        lambda: Measured.of(
            build_price_lookup(current.asset_prices, current.staking_assets, by).drop(
                "origin", "row_id"
            )
        ),
    )
    measures = {
        name: F.col("measures")[index]
        for index, name in enumerate(schemas.UNIFIED_MEASURES)
    }
    priced_df = price_lookup.attach_to(
        yields_df, [*by, "price_key"], spread_by=["row_id"]
    )
    return priced_df.withColumns(measures | {"tx": F.col("tx").cast("long")}).select(
        *by, *COLUMNS
    )


def append_run(
    warehouse: Warehouse, current: Facts, label: str | None = None
) -> RunSummary:
    """Unify the current facts and append them to the unified table as one run."""
    label = label or f"run-{uuid.uuid4().hex}"
    unified_df, (price_batch_id,) = run_together(
        warehouse.spark,
        partial(unify, current),
        current.asset_prices.agg(F.max("batch_id")).first,
    )
    observation = Observation()
    max_batch_exprs = (
        F.max(F.when(F.col("chain") == chain, F.col("batch_id"))).alias(chain)
        for chain in SOURCES
    )
    output_df = (
        serialize_symbols(unified_df)
        .withColumn("inserted_at", F.current_timestamp())
        .observe(observation, *max_batch_exprs)
    )
    table = warehouse.table("unified_yields")
    table.create()
    summary = RunSummary(
        label,
        table.append(output_df, label),
        observation.get | {"prices": price_batch_id},
    )
    warehouse.record_run("unified", **summary._asdict())
    log.info(
        "Appended %d unified rows from the batches %s.", summary.n_rows, summary.batches
    )
    return summary


def serialize_symbols(unified_df: DataFrame) -> DataFrame:
    """Serialize each unified row's symbols to a JSON object for storage."""
    pair_json = to_strict_json(F.struct("symbol", "token1_symbol"))
    single_json = to_strict_json(F.struct("symbol"))
    return unified_df.withColumn(
        "symbol", F.when(F.col("chain") == "moonbeam", pair_json).otherwise(single_json)
    )


def deserialize_symbols(stored_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Parse the stored symbol JSON into columns and select ``leading_cols`` followed by the unified columns."""
    parsed_df = stored_df.withColumn(
        "names", F.from_json("symbol", "symbol STRING, token1_symbol STRING")
    ).drop("symbol")
    return parsed_df.select("*", "names.*").select(*leading_cols, *COLUMNS)


def refresh(facts: Facts, warehouse: Warehouse) -> DataFrame:
    """Append a run with the current state of ``facts`` and read it back from storage."""
    summary = append_run(warehouse, current_facts(facts))
    return deserialize_symbols(warehouse.table("unified_yields").read(summary.label))


def unified_yields(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Combine the latest yields of all chains, with prices, and append them to the unified table."""
    return refresh(read_facts(spark, data_dir), warehouse or Warehouse.fresh(spark))
