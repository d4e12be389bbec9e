"""Maintain the last known staking price and site yield per name from streams, and publish them as a change feed.

Name matching ignores case and accents, and all rows tied for latest are kept. A consumer that applies the
inserts and retractions in order gets the same result as the batch jobs would for all data received so far.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from yieldloom.functions.markets import site_apy
from yieldloom.functions.names import normalize_name
from yieldloom.operators.latest import RECENCY_ORDER, latest_per_name
from yieldloom.plans.current import rows_with_price, rows_with_yield
from yieldloom.schemas import LONG, TEXT, TIMESTAMP, build_schema
from yieldloom.sources.changelog import ChangeLog
from yieldloom.sources.warehouse import Warehouse
from yieldloom.streaming.runner import (
    HOURLY,
    parse_increment_number,
    read_landed,
    start,
)

SOURCES = ("site_metrics", "staking_assets")
LAST_KNOWN_SCHEMA = build_schema(
    kind=TEXT,
    row_id=LONG,
    name=TEXT,
    value=DecimalType(21, 6),
    batch_id=LONG,
    created_at=TIMESTAMP,
)


def get_last_known_changelog(warehouse: Warehouse) -> ChangeLog:
    """Return the changelog of last known rows, whose ``kind`` is ``price`` or ``yield``."""
    return ChangeLog(warehouse.spark, warehouse.path("last_known"), LAST_KNOWN_SCHEMA)


def read_last_known_changes(warehouse: Warehouse) -> DataFrame:
    """Return every insert and retraction, with the number of the micro-batch that produced it."""
    changes = get_last_known_changelog(warehouse).feed.read()
    return changes.select(
        "increment_no",
        "kind",
        "row_id",
        "change",
        "name",
        "value",
        "batch_id",
        "created_at",
    )


def start_last_known_stream(
    folders: Mapping[str, str], warehouse: Warehouse, every: str | None = HOURLY
) -> StreamingQuery:
    """Stream site and staking rows from ``folders`` in any order. An older row never replaces a newer one."""
    site, staking = (
        read_landed(warehouse.spark, folders[table], table) for table in SOURCES
    )
    columns = "kind", "name", "value", *RECENCY_ORDER
    yields = (
        rows_with_yield(site)
        .select(F.lit("yield"), "asset", site_apy(), *RECENCY_ORDER)
        .toDF(*columns)
    )
    prices = (
        rows_with_price(staking)
        .select(F.lit("price"), "symbol", "price", *RECENCY_ORDER)
        .toDF(*columns)
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_per_name(df, "name", by=["kind"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        get_last_known_changelog(warehouse).update(
            batch_df,
            [F.col("kind"), normalize_name("name")],
            get_latest_records,
            parse_increment_number(label),
        )

    return start(
        yields.unionByName(prices), "last-known", warehouse, process_batch, every
    )
