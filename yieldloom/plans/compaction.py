"""Compact the fact tables' small hourly loads into a few files per past day.

A compacted load replaces its source loads in one atomic commit, so readers always see each row exactly
once. Source loads are not deleted: a table's ``superseded()`` lists them for a retention policy.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions.times import EPOCH, to_epoch_day, utc_day
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.session import run_together
from yieldloom.sources.facts import FACT_TABLES, get_asset_name_column
from yieldloom.sources.tables import MERGED, AppendTable, parse_load_label
from yieldloom.sources.warehouse import Warehouse, filter_completed_rows

log = logging.getLogger(__name__)

TARGET_BYTES = 256 * 2**20


class CompactionResult(NamedTuple):
    """File counts before and after compacting one day of one table."""

    fact_table: str
    day: date
    files_before: int
    files_after: int


def compact_facts(
    warehouse: Warehouse, target_bytes: int = TARGET_BYTES
) -> list[CompactionResult]:
    """Idempotently compact the past days of all five fact tables into files of up to about ``target_bytes``."""
    jobs = (
        partial(list, compact_days(warehouse, name, target_bytes))
        for name in FACT_TABLES
    )
    return [
        result for results in run_together(warehouse.spark, *jobs) for result in results
    ]


def compact_days(
    warehouse: Warehouse, name: str, target_bytes: int = TARGET_BYTES
) -> Iterator[CompactionResult]:
    """Compact one table day by day, oldest first, skipping its latest day because it is still incomplete.

    A batch is assigned to the UTC day of its first row, and a multi-batch load to the latest day of its
    batches. A compacted day is recompacted only if it has received a late-arriving load.
    """
    table = warehouse.table(name)
    loads = loads_by_day(table)
    for day in sorted(loads)[:-1]:
        if not all(parse_load_label(load).startswith(MERGED) for load in loads[day]):
            result = CompactionResult(
                name,
                EPOCH + timedelta(day),
                *_compact_loads(table, loads[day], f"{MERGED}{day}", target_bytes),
            )
            log.info("Merged %s of %s from %d files into %d.", *result)
            yield result


def stored_layout(warehouse: Warehouse) -> DataFrame:
    """Return every fact row with the ``day`` of its batch and whether it is stored in a ``compacted`` file."""

    def read_fact_rows(name: str, finished_df: DataFrame) -> DataFrame:
        table = warehouse.table(name)
        df = filter_completed_rows(
            table.read_loads(table.loads()), finished_df
        ).withColumn("fact_table", F.lit(name))
        symbol = F.col(get_asset_name_column(name)).alias("symbol")
        return df.select(
            "fact_table", "row_id", "batch_id", symbol, "created_at", "load"
        )

    df = union_all(
        read_fact_rows(name, finished_df)
        for name, finished_df in warehouse.finished(FACT_TABLES).items()
    )
    batch_keys = ["fact_table", "batch_id"]
    batch_days = broadcast_if_small(
        df.groupBy(*batch_keys).agg(utc_day(F.min("created_at")).alias("day"))
    )
    is_compacted = F.col("load").contains(f".{MERGED}").alias("compacted")
    return df.join(batch_days, batch_keys).select(*df.columns[:-1], "day", is_compacted)


def loads_by_day(table: AppendTable) -> dict[int, list[str]]:
    """Group a table's loads by epoch day. Compacted loads have the day in their label, so only the rest are scanned."""
    by_day, uncompacted_loads = defaultdict(list), []
    for load in table.loads():
        if parse_load_label(load).startswith(MERGED):
            by_day[int(parse_load_label(load).removeprefix(MERGED))].append(load)
        else:
            uncompacted_loads.append(load)
    batch_loads = (
        table.read_loads(uncompacted_loads)
        .groupBy("batch_id", "load")
        .agg(to_epoch_day(F.min("created_at")).alias("day"))
    )
    batch_days = batch_loads.withColumn(
        "day", F.min("day").over(Window.partitionBy("batch_id"))
    )
    for load, day in batch_days.groupBy("load").agg(F.max("day")).collect():
        by_day[day].append(load)
    return by_day


def _compact_loads(
    table: AppendTable, loads: Sequence[str], label: str, target_bytes: int
) -> tuple[int, int]:
    """Replace ``loads`` with a single load sorted by batch. Return the file counts before and after."""
    source_df = table.read_loads(loads).drop("load")
    n_files = math.ceil(
        sum((table.location / load).size() for load in loads) / target_bytes
    )
    while True:
        compacted_load = table.next_load(label)
        sorted_df = source_df.repartitionByRange(
            n_files, "batch_id", "row_id"
        ).sortWithinPartitions("batch_id", "row_id")
        sorted_df.write.parquet(compacted_load.path, mode="append")
        # Small files are mostly overhead, so their total size can overestimate the output file count.
        n_required_files = math.ceil(compacted_load.size() / target_bytes)
        if n_required_files >= n_files:
            break
        compacted_load.remove()
        n_files = n_required_files
    compacted_df = table.spark.read.schema(table.schema).parquet(compacted_load.path)
    if not _same_batches(source_df, compacted_df):
        compacted_load.remove()
        raise RuntimeError(
            f"The merged files for {table.path} differ from their batches; nothing was replaced."
        )
    table.commit_merge(compacted_load, loads)
    return len(source_df.inputFiles()), len(compacted_df.inputFiles())


def _same_batches(original: DataFrame, copy: DataFrame) -> bool:
    """Return whether every batch has the same row count and sum of row hashes in both DataFrames."""
    row_hash = (
        F.xxhash64(F.to_json(F.struct(*original.columns)))
        .cast("decimal(20,0)")
        .alias("digest")
    )
    signed_dfs = (
        df.select("batch_id", row_hash, F.lit(sign).alias("sign"))
        for df, sign in ((original, 1), (copy, -1))
    )
    comparison = (
        union_all(signed_dfs)
        .groupBy("batch_id")
        .agg(F.expr("sum(sign) = 0 AND sum(sign * digest) = 0 AS is_equal"))
    )
    return comparison.filter("NOT is_equal").isEmpty()
