"""Streaming feed monitors: batch change detection, reply error rates and price jump alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldloom.feeds.replies import REQUEST_KEY_COLUMNS, is_successful
from yieldloom.functions.numbers import is_positive
from yieldloom.functions.times import to_epoch_day, to_epoch_hour, hour_start
from yieldloom.operators.frames import union_all
from yieldloom.operators.latest import last_per_key
from yieldloom.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, build_schema
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.tables import AppendTable, PartitionOverwriteTable
from yieldloom.sources.warehouse import Warehouse
from yieldloom.streaming.replay import replay_table
from yieldloom.streaming.runner import HOURLY, read_landed, start

DECISIONS_SCHEMA = build_schema(row_id=LONG, feed=TEXT, batch_id=LONG, decision=TEXT)
LAST_HASHES_SCHEMA = build_schema(feed=TEXT, batch_id=LONG, data_hash=TEXT)
ALERTS_SCHEMA = build_schema(
    row_id=LONG,
    asset_id=TEXT,
    batch_id=LONG,
    previous_price=DOUBLE,
    price_usdt=DOUBLE,
    ratio=DOUBLE,
)
LAST_PRICES_SCHEMA = build_schema(asset_id=TEXT, batch_id=LONG, price_usdt=DOUBLE)
REPLY_LOG_SCHEMA = build_schema(
    reply_id=LONG,
    feed=TEXT,
    batch_id=LONG,
    request_key=TEXT,
    status=INT,
    fetched_at=TIMESTAMP,
    hour=LONG,
)
ERROR_RATES_SCHEMA = build_schema(
    feed=TEXT,
    hour_start=TIMESTAMP,
    n_replies=LONG,
    n_failed=LONG,
    failure_rate=DOUBLE,
    n_retries=LONG,
    last_seen=TIMESTAMP,
)


def filter_newer_batches(
    df: DataFrame, state_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Keep rows whose batch is newer than all earlier ones for their key, adding the ``previous`` accepted value.

    Rows are processed in ``row_id`` order, after the single row per key in ``state_df``. Only a key's
    first row in a batch can qualify, so the windows see at most one row per key and poll.
    """
    first_rows = df.groupBy(key_col, "batch_id").agg(
        F.min("row_id").alias("row_id"), F.min_by(value_col, "row_id").alias(value_col)
    )
    arrival_window = Window.partitionBy(key_col).orderBy(F.asc_nulls_first("row_id"))
    max_prior_batch_id = F.max("batch_id").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([first_rows, state_df])
        .withColumn("newest_before", max_prior_batch_id)
        .filter(
            F.isnull("newest_before") | (F.col("batch_id") > F.col("newest_before"))
        )
        .withColumn("previous", F.lag(value_col).over(arrival_window))
        .filter(F.isnotnull("row_id"))
        .select("row_id", key_col, "batch_id", value_col, "previous")
    )


def gate_decisions(warehouse: Warehouse) -> AppendTable:
    """Return the decisions table, with one row per incoming fingerprint."""
    return AppendTable(
        warehouse.spark, warehouse.path("gate_decisions"), DECISIONS_SCHEMA
    )


def decide_batches(fingerprints: DataFrame, label: str, warehouse: Warehouse) -> None:
    """Mark each incoming fingerprint as stored, skipped (same hash as the last stored) or late.

    The state table is updated last, so a micro-batch retried after that already has its decisions written.
    """
    state_table = PartitionOverwriteTable(
        warehouse.spark, warehouse.path("last_hashes"), LAST_HASHES_SCHEMA
    )
    on_time_df = checkpointed(
        filter_newer_batches(fingerprints, state_table.read(), "feed", "data_hash")
    )
    decisions_table = gate_decisions(warehouse)
    if not decisions_table.has(label):
        is_unchanged = (F.col("data_hash") != "") & (
            F.col("data_hash") == F.col("previous")
        )
        on_time_decisions = on_time_df.select(
            "row_id",
            "feed",
            F.when(is_unchanged, "skipped").otherwise("stored").alias("decision"),
        )
        decisions = fingerprints.join(
            on_time_decisions, ["row_id", "feed"], "left"
        ).fillna("late", ["decision"])
        late_df = decisions.filter("decision = 'late'").selectExpr(
            "feed",
            "batch_id",
            "row_id AS entry",
            "decision AS reason",
            "data_hash AS content",
        )
        warehouse.table("set_aside").append_once(late_df, label)
        decisions_table.append(decisions, label)
    state_table.merge(on_time_df, lambda df: last_per_key(df, ["feed"], ["batch_id"]))


def gate_stream(
    folder: str, warehouse: Warehouse, every: str | None = HOURLY
) -> StreamingQuery:
    """Start a stream that decides which batches to store by fingerprint. Late ones are quarantined for backfill."""
    fingerprints = read_landed(warehouse.spark, folder, "batch_ledger").select(
        "row_id", *LAST_HASHES_SCHEMA.names
    )
    return start(
        fingerprints,
        "gate",
        warehouse,
        partial(decide_batches, warehouse=warehouse),
        every,
    )


def price_alerts(warehouse: Warehouse) -> AppendTable:
    """Return the alerts table, with one row per price jump."""
    return AppendTable(warehouse.spark, warehouse.path("price_alerts"), ALERTS_SCHEMA)


def raise_alerts(
    prices: DataFrame,
    label: str,
    warehouse: Warehouse,
    ratio_bounds: tuple[float, float] = (0.9, 1.1),
) -> None:
    """Append an alert for each price whose ratio to the asset's previous price is outside ``ratio_bounds``.

    The state table is updated last, so a micro-batch retried after that has no new prices.
    """
    state_table = PartitionOverwriteTable(
        warehouse.spark, warehouse.path("last_prices"), LAST_PRICES_SCHEMA
    )
    new_prices = checkpointed(
        filter_newer_batches(prices, state_table.read(), "asset_id", "price_usdt")
    )
    previous_price = F.col("previous")
    price_changes = new_prices.withColumns(
        {
            "previous_price": previous_price,
            "ratio": F.col("price_usdt") / previous_price,
        }
    )
    price_alerts(warehouse).append_once(
        price_changes.filter(~F.col("ratio").between(*ratio_bounds)), label
    )
    state_table.merge(
        new_prices, lambda df: last_per_key(df, ["asset_id"], ["batch_id"])
    )


def jump_stream(
    folder: str, warehouse: Warehouse, every: str | None = HOURLY
) -> StreamingQuery:
    """Start a stream that alerts on price jumps between consecutive polls. Duplicates and late polls are ignored."""
    prices = read_landed(warehouse.spark, folder, "asset_prices")
    valid_prices = prices.filter(
        F.isnotnull("asset_id") & is_positive("price_usdt")
    ).select("row_id", *LAST_PRICES_SCHEMA.names)
    return start(
        valid_prices,
        "jumps",
        warehouse,
        partial(raise_alerts, warehouse=warehouse),
        every,
    )


def hourly_error_rates(replies: DataFrame) -> DataFrame:
    """Count replies, failures and retries per feed and arrival hour, after deduplicating replies."""
    distinct_replies = replies.select(
        "reply_id", *REQUEST_KEY_COLUMNS, "status", "fetched_at"
    ).distinct()
    return distinct_replies.groupBy(
        "feed", hour_start(to_epoch_hour("fetched_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("n_replies"),
        F.count_if(~is_successful()).alias("n_failed"),
        (F.count_if(~is_successful()) / F.count("*")).alias("failure_rate"),
        (F.count("*") - F.count_distinct("batch_id", "request_key")).alias("n_retries"),
        F.max("fetched_at").alias("last_seen"),
    )


def error_rates(warehouse: Warehouse) -> PartitionOverwriteTable:
    """Return the error rates table, with one row per feed and hour, partitioned by day."""
    return PartitionOverwriteTable(
        warehouse.spark,
        warehouse.path("error_rates"),
        ERROR_RATES_SCHEMA,
        to_epoch_day("hour_start"),
    )


def update_error_rates(replies: DataFrame, label: str, warehouse: Warehouse) -> None:
    """Log the replies without their bodies and recompute metrics for the affected hours, regardless of age."""
    reply_log = AppendTable(
        warehouse.spark, warehouse.path("reply_log"), REPLY_LOG_SCHEMA
    )
    reply_log.append_once(
        replies.withColumn("hour", to_epoch_hour("fetched_at")), label
    )
    affected_hours = [
        hour for (hour,) in reply_log.read(label).select("hour").distinct().collect()
    ]
    updated_rates = checkpointed(
        hourly_error_rates(reply_log.read().filter(F.col("hour").isin(affected_hours)))
    )
    error_rates(warehouse).merge(
        updated_rates,
        lambda df: last_per_key(df, ["feed", "hour_start"], ["n_replies"]),
    )


def error_rate_stream(
    folder: str, warehouse: Warehouse, every: str | None = HOURLY
) -> StreamingQuery:
    """Start a stream that maintains hourly counts of replies, failures and retries per feed."""
    replies = read_landed(warehouse.spark, folder, "feed_replies").drop("body")
    return start(
        replies,
        "errors",
        warehouse,
        partial(update_error_rates, warehouse=warehouse),
        every,
    )


def stream_change_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the ledger's fingerprints through the gate stream and return its decisions."""
    warehouse = warehouse or Warehouse.fresh(spark)
    replay_table(data_dir, "batch_ledger", "row_id", gate_stream, warehouse)
    return gate_decisions(warehouse).read()


def stream_price_jumps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the price history through the jump stream and return its alerts."""
    warehouse = warehouse or Warehouse.fresh(spark)
    replay_table(data_dir, "asset_prices", "row_id", jump_stream, warehouse)
    return price_alerts(warehouse).read()


def stream_feed_error_rates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the landed replies through the error-rate stream and return its hourly metrics."""
    warehouse = warehouse or Warehouse.fresh(spark)
    replay_table(data_dir, "feed_replies", "reply_id", error_rate_stream, warehouse)
    return error_rates(warehouse).read()
