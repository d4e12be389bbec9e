"""The batch ledger: one entry per completed batch of a change-gated feed, written after its facts.

Feeds write concurrently, so row ids are unique and ordered only within a feed.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.operators.frames import non_finite_to_null, union_all
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.operators.latest import RECENCY_ORDER, last_per_key
from yieldloom.session import run_together
from yieldloom.sources.inputs import read_table
from yieldloom.sources.tables import exclude_stored_batches
from yieldloom.sources.warehouse import Warehouse

# The fact tables whose batches are tracked in the ledger, by feed.
LEDGERED_TABLES = {
    "staking": ("site_metrics", "staking_assets"),
    "prices": ("asset_prices",),
}
HISTORY = "history"


def _get_latest_entries(ledger: DataFrame, *keys: str) -> DataFrame:
    """Return the last inserted entry per key, converting empty hashes to null."""
    return last_per_key(ledger, keys, ["row_id"]).withColumn(
        "data_hash", F.nullif(F.col("data_hash"), F.lit(""))
    )


def get_resume_points(ledger: DataFrame) -> DataFrame:
    """Return the batch id and hash of each feed's latest entry. A missing hash does not fall back to older entries."""
    latest_entries = _get_latest_entries(
        ledger.select("row_id", "feed", "batch_id", "data_hash"), "feed"
    )
    return latest_entries.select(
        "feed", "batch_id", F.col("data_hash").alias("last_hash")
    )


def import_batches(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Append complete historical batches, preserving row ids, and return the number of rows added per table.

    Previously imported batches are skipped, so repeated or overlapping imports are safe.
    """

    def import_table(name: str) -> int:
        table = warehouse.table(name)
        new_rows = (
            exclude_stored_batches(tables[name], table.read().filter(F.isnull("run")))
            if table.has()
            else tables[name]
        )
        return table.append(
            non_finite_to_null(new_rows).sortWithinPartitions("batch_id"), HISTORY
        )

    row_counts = run_together(
        warehouse.spark, *(partial(import_table, name) for name in tables)
    )
    return dict(zip(tables, row_counts, strict=True))


def import_with_ledger(
    warehouse: Warehouse, feed: str, tables: Mapping[str, DataFrame], ledger: DataFrame
) -> None:
    """Import a feed's fact tables, then one ledger entry for each of its batches in ``ledger``.

    Parquet has no multi-table transactions. Entries are written last, so an interruption leaves incomplete
    batches that ``read_completed_batches`` excludes and the next run completes.
    """
    import_batches(warehouse, tables)
    ledger_table = warehouse.table("batch_ledger")
    entries = _get_latest_entries(ledger.filter(F.col("feed") == feed), "batch_id")
    ledger_table.append_numbered(
        ledger_table.new_batches(entries, feed), feed, order=["row_id"]
    )


def read_completed_batches(warehouse: Warehouse, feed: str) -> dict[str, DataFrame]:
    """Read the completed batches of a feed's fact tables, adding the batch's ``data_hash`` to each row."""
    ledger = warehouse.read("batch_ledger").filter(F.col("feed") == feed)
    entries = broadcast_if_small(
        _get_latest_entries(ledger, "batch_id").select("batch_id", "data_hash")
    )
    return {
        name: warehouse.read(name).join(entries, "batch_id")
        for name in LEDGERED_TABLES[feed]
    }


def build_batch_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count, row id range and last insert time of every stored batch."""
    facts = union_all(
        df.select(F.lit(name).alias("fact_table"), *RECENCY_ORDER)
        for name, df in warehouse.facts().by_name().items()
    )
    return facts.groupBy("fact_table", "batch_id").agg(
        F.count("*").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.max("created_at").alias("last_created_at"),
    )


def last_ledger_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash from which each change-gated feed resumes after a restart."""
    return get_resume_points(read_table(spark, data_dir, "batch_ledger"))
