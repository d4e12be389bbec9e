"""Data quality checks for stored batches: negative values, duplicate content and ledger reconciliation."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.functions.numbers import finite_or_null
from yieldloom.operators.batches import (
    serialize_columns,
    fingerprints,
    flag_repeated_batches,
)
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.operators.ordered import OrderedGroups, position
from yieldloom.plans.ledger import LEDGERED_TABLES
from yieldloom.schemas import YIELD_MEASURES
from yieldloom.session import run_together
from yieldloom.sources.inputs import read_facts, read_table
from yieldloom.sources.scratch import new_scratch_path

NON_NEGATIVE_COLUMNS = {"asset_prices": ("price_usdt",), "asset_yields": YIELD_MEASURES}
YIELD_CONTENT_COLUMNS = ("asset_id", "symbol", *YIELD_MEASURES)
ROW_COUNT_COLUMNS = {
    "site_metrics": "site_rows",
    "staking_assets": "staking_rows",
    "asset_prices": "price_rows",
}


def check_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows in each batch with a negative value in any of ``columns``. Null, NaN and +infinity pass."""
    has_negative = reduce(or_, (F.col(name) < 0 for name in columns))
    return df.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_negative).alias("n_failing"),
        F.min(F.when(has_negative, F.col("row_id"))).alias("first_failing_row_id"),
        (F.count_if(has_negative) == 0).alias("accepted"),
    )


def write_validated_batches(
    df: DataFrame, columns: Sequence[str], path: str
) -> DataFrame:
    """Write each whole batch to ``verdict=accepted`` or ``verdict=quarantined`` and return the check results."""
    results_df = broadcast_if_small(check_non_negative(df, columns))
    verdict = (
        F.when(F.col("accepted"), "accepted").otherwise("quarantined").alias("verdict")
    )
    df.join(results_df, "batch_id").select(*df.columns, verdict).write.partitionBy(
        "verdict"
    ).parquet(path)
    return results_df


def compute_batch_hashes(df: DataFrame, content_columns: Sequence[str]) -> DataFrame:
    """Hash the ``content_columns`` of each batch in insertion order, ignoring row IDs and timestamps."""
    # Row IDs are unique, so a block holds at most 2^15 rows of a batch.
    block_id = F.shiftright("row_id", 15)
    numbered_df = (
        OrderedGroups.in_blocks(df, ["batch_id"], ["row_id"], block_id)
        .with_columns(place=position())
        .rows
    )
    return fingerprints(
        numbered_df,
        ["batch_id"],
        F.col("place"),
        serialize_columns(df.schema, content_columns),
    )


def drop_unchanged_batches(df: DataFrame, content_columns: Sequence[str]) -> DataFrame:
    """Drop batches whose ``content_columns`` are unchanged from the previous batch."""
    unchanged_df = (
        flag_repeated_batches(compute_batch_hashes(df, content_columns))
        .filter("repeated")
        .select("batch_id")
    )
    return df.join(broadcast_if_small(unchanged_df), "batch_id", "left_anti")


def reconcile(ledger_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ledger entries and fact table rows per feed and batch, and derive the reconciliation state."""
    entries_df = ledger_df.filter(F.col("feed").isin(*LEDGERED_TABLES)).selectExpr(
        "feed", "batch_id", "1 AS ledger_rows"
    )
    fact_dfs = (
        tables[name].select(
            F.lit(feed).alias("feed"),
            "batch_id",
            F.lit(1).alias(ROW_COUNT_COLUMNS[name]),
        )
        for feed, table_names in LEDGERED_TABLES.items()
        for name in table_names
    )
    count_columns = ("ledger_rows", *ROW_COUNT_COLUMNS.values())
    ledger_rows, site_rows, staking_rows, price_rows = map(F.col, count_columns)
    state = (
        F.when(ledger_rows == 0, "unledgered")
        .when(site_rows + staking_rows + price_rows == 0, "empty")
        .when((site_rows == 0) != (staking_rows == 0), "one_sided")
        .when(ledger_rows > 1, "entered_twice")
        .otherwise("complete")
    )
    by_batch = union_all([entries_df, *fact_dfs]).groupBy("feed", "batch_id")
    return by_batch.agg(
        *(F.count(name).alias(name) for name in count_columns)
    ).withColumn("state", state)


def non_negative_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored price and yield batches, quarantining any batch that contains a negative value."""
    output_dir = output_dir or new_scratch_path(spark, "validated")

    def validate_table(name: str) -> DataFrame:
        results_df = write_validated_batches(
            read_table(spark, data_dir, name),
            NON_NEGATIVE_COLUMNS[name],
            f"{output_dir}/{name}",
        )
        return results_df.select(F.lit(name).alias("fact_table"), "*")

    return union_all(
        run_together(
            spark, *(partial(validate_table, name) for name in NON_NEGATIVE_COLUMNS)
        )
    )


def batch_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SHA-256 content hash for each stored yield batch and find the first batch with the same hash."""
    hashes_df = compute_batch_hashes(
        read_table(spark, data_dir, "asset_yields"), YIELD_CONTENT_COLUMNS
    )
    return hashes_df.withColumn(
        "same_as", F.min("batch_id").over(Window.partitionBy("data_hash"))
    )


def change_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive identical batches in the stored yield history."""
    changed_df = drop_unchanged_batches(
        read_table(spark, data_dir, "asset_yields"), YIELD_CONTENT_COLUMNS
    )
    return changed_df.select(
        "row_id",
        "batch_id",
        "asset_id",
        "symbol",
        finite_or_null("total_apr").alias("total_apr"),
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact tables with the ledger to find partial writes, empty batches and duplicate entries."""
    return reconcile(
        read_table(spark, data_dir, "batch_ledger"),
        read_facts(spark, data_dir).by_name(),
    )
