"""A table of each pool's current state, maintained by upserting snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.operators.frames import split_into_ranges, non_finite_to_null
from yieldloom.operators.latest import last_per_key
from yieldloom.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from yieldloom.sources.inputs import read_table
from yieldloom.sources.tables import PartitionOverwriteTable
from yieldloom.sources.warehouse import Warehouse

CURRENT_POOLS_SCHEMA = build_schema(
    pool_id=TEXT,
    row_id=LONG,
    batch_id=LONG,
    symbol=TEXT,
    token1_symbol=TEXT,
    liquidity=DOUBLE,
    volume_usd_24h=DOUBLE,
    final_apr=DOUBLE,
    created_at=TIMESTAMP,
    first_seen=TIMESTAMP,
)


def current_pools(warehouse: Warehouse) -> PartitionOverwriteTable:
    """Return the table holding the latest snapshot for each lowercased pool id."""
    return PartitionOverwriteTable(
        warehouse.spark, warehouse.path("current_pools"), CURRENT_POOLS_SCHEMA
    )


def upsert_pool_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Upsert snapshots, keeping the latest row per pool so the merge is idempotent and order-independent."""
    updates = non_finite_to_null(snapshots.filter(F.isnotnull("pool_id")))
    updates = updates.withColumns(
        {"pool_id": F.lower("pool_id"), "first_seen": F.col("created_at")}
    )
    current_pools(warehouse).merge(
        updates,
        lambda df: last_per_key(df, ["pool_id"], first_seen=F.min("first_seen")),
    )


def current_pool_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the stored pool history into the current pools table in chunks and return the result."""
    warehouse = warehouse or Warehouse.fresh(spark)
    for chunk in split_into_ranges(
        read_table(spark, data_dir, "pool_metrics"), "row_id"
    ):
        upsert_pool_snapshots(chunk, warehouse)
    return current_pools(warehouse).read()
