"""Partition the fact history by day and run point-in-time batch lookups without scanning other days.

A batch is stored in the load for the UTC day of its first row, so it is never split at midnight. An index holds
the insert timestamps of every batch in every load, using a few rows per batch regardless of its size. A lookup
queries the index and then reads only the loads that contain the matching batch. Loads added later by ingestion,
compaction or retention are indexed once, by the next lookup.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldloom import schemas
from yieldloom.functions.times import to_epoch_day, utc_day
from yieldloom.operators.frames import non_finite_to_null, union_all
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.schemas import LONG, TEXT, TIMESTAMP
from yieldloom.session import run_together
from yieldloom.sources.facts import FACT_TABLES, get_asset_name_column
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.tables import AppendTable
from yieldloom.sources.warehouse import (
    POLL_KEYS,
    Warehouse,
    filter_completed_rows,
    with_service,
)

INDEX_SCHEMA = schemas.build_schema(
    place=TEXT, batch_id=LONG, run=TEXT, created_at=TIMESTAMP
)
INVENTORY_SCHEMA = schemas.build_schema(
    place=TEXT, service=TEXT, batch_id=LONG, run=TEXT, n_stored=LONG
)
LOOKUP_TIMES = tuple(
    datetime(2025, 3, day, hour, tzinfo=UTC) for day, hour in ((5, 0), (8, 1), (10, 0))
)


def import_by_day(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Import history as one load per day, preserving all columns and row IDs. Return the added row count per table.

    The import is idempotent: previously imported rows are skipped, so an import may be rerun, overlap another, or
    complete a partial batch. Deduplication reads only the loads of batches shared with earlier imports.
    """

    def import_table(name: str) -> int:
        table = warehouse.table(name)
        schema = schemas.WAREHOUSE[name]
        df = non_finite_to_null(schemas.conform(tables[name], schema))
        imported_index = refresh_batch_index(warehouse, name).filter(F.isnull("run"))
        grouped = (
            imported_index.select("batch_id", "created_at")
            .union(df.select("batch_id", "created_at"))
            .groupBy("batch_id")
        )
        batch_days = broadcast_if_small(
            grouped.agg(to_epoch_day(F.min("created_at")).alias("day"))
        )
        if overlapping_loads := get_load_locations(
            imported_index.join(df.select("batch_id").distinct(), "batch_id")
        ):
            df = _exclude_stored_rows(
                df, table.read_loads(overlapping_loads).filter(F.isnull("run"))
            )
        row_count = table.append_days(df.join(batch_days, "batch_id"))
        refresh_batch_index(warehouse, name)
        return row_count

    return dict(
        zip(
            tables,
            run_together(
                warehouse.spark, *(partial(import_table, name) for name in tables)
            ),
            strict=True,
        )
    )


def read_batch_as_of(
    warehouse: Warehouse, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Read a table's latest batch as it was at ``as_of`` (default: now), adding the batch's ``day``."""
    as_of_filter = F.lit(True) if as_of is None else F.col("created_at") <= as_of
    index_df = filter_completed_rows(
        refresh_batch_index(warehouse, name), warehouse.finished([name])[name]
    )
    batches = index_df.groupBy("batch_id").agg(
        F.max(F.when(as_of_filter, F.col("created_at"))).alias("newest"),
        F.collect_set(F.when(as_of_filter, F.col("place"))).alias("places"),
        utc_day(F.min("created_at")).alias("day"),
    )
    latest = (
        batches.filter(F.isnotnull("newest"))
        .orderBy(F.desc("newest"), F.desc("batch_id"))
        .drop("newest")
        .first()
    )
    batch_id, loads, day = latest or (None, [], None)
    df = (
        warehouse.table(name)
        .read_loads(loads)
        .filter((F.col("batch_id") == batch_id) & as_of_filter)
    )
    df = filter_completed_rows(df, warehouse.finished([name])[name])
    return df.drop("run", "load").withColumn("day", F.lit(day).cast("date"))


def refresh_batch_index(warehouse: Warehouse, name: str) -> DataFrame:
    """Refresh and return the index of distinct insert timestamps per batch, run and load (``place``)."""
    return _refresh_index(
        warehouse,
        name,
        "batch_index",
        INDEX_SCHEMA,
        lambda df: df.select(INDEX_SCHEMA.names).distinct(),
    )


def poll_inventory(warehouse: Warehouse, name: str) -> DataFrame:
    """Refresh and return the row counts (``n_stored``) per poll, run and load (``place``) of a fact table or the ledger."""

    def count_rows(df: DataFrame) -> DataFrame:
        return (
            with_service(name, df)
            .groupBy("place", *POLL_KEYS, "run")
            .agg(F.count("*").alias("n_stored"))
        )

    # Deduplicate, because concurrent publishes to different targets may index the same load.
    return _refresh_index(
        warehouse, name, "poll_inventory", INVENTORY_SCHEMA, count_rows
    ).distinct()


def _refresh_index(
    warehouse: Warehouse,
    name: str,
    index_name: str,
    schema: StructType,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refresh and return a table's stored per-load summary. Loads are immutable, so only unindexed ones are read."""
    table = warehouse.table(name)
    index = AppendTable(warehouse.spark, f"{warehouse.path(index_name)}/{name}", schema)
    loads = set(table.loads())
    indexed_loads = set(get_load_locations(index.read()))
    if removed_loads := indexed_loads - loads:
        index.consolidate(keep=~F.col("place").isin(*removed_loads))
    if new_loads := loads - indexed_loads:
        index.append(
            summarise(
                table.read_loads(sorted(new_loads)).withColumnRenamed("load", "place")
            ),
            "loads",
        )
        index.consolidate()
    return index.read()


def get_load_locations(index_df: DataFrame) -> list[str]:
    """Return the sorted, distinct load locations referenced by the given index entries."""
    return sorted(
        location for (location,) in index_df.select("place").distinct().collect()
    )


def _exclude_stored_rows(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop rows already in ``stored_df`` with an anti join on batch ID, row ID and content hash."""
    content_hash = F.xxhash64(*df.columns)
    stored_keys = stored_df.select("batch_id", "row_id", content_hash.alias("_content"))
    return (
        df.withColumn("_content", content_hash)
        .join(stored_keys, stored_keys.columns, "left_anti")
        .select(df.columns)
    )


def history_day_lookup(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    lookup_times: Sequence[datetime] = LOOKUP_TIMES,
) -> DataFrame:
    """Import the fact history by day and return each table's current rows as of each of the ``lookup_times``."""
    warehouse = warehouse or Warehouse.fresh(spark)
    import_by_day(warehouse, read_facts(spark, data_dir).by_name())

    def lookup_batch(name: str, as_of: datetime) -> DataFrame:
        lookup_cols = F.lit(as_of).alias("as_of"), F.lit(name).alias("fact_table")
        symbol = F.col(get_asset_name_column(name)).alias("symbol")
        return read_batch_as_of(warehouse, name, as_of).select(
            *lookup_cols, "row_id", "batch_id", symbol, "created_at", "day"
        )

    return union_all(
        run_together(
            spark,
            *(
                partial(lookup_batch, name, as_of)
                for name in FACT_TABLES
                for as_of in lookup_times
            ),
        )
    )
