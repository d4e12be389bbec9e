"""Select the latest records from an append-only history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions.names import normalize_name
from yieldloom.functions.times import to_epoch_hour, utc_day
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.session import get_shuffle_partitions

STAMP_COLUMNS = ("created_at", "batch_id")
RECENCY_ORDER = (*STAMP_COLUMNS, "row_id")


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = RECENCY_ORDER,
    **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key in ``order_by`` order, plus any named aggregates in ``extra_aggs``.

    Only exact duplicates may tie. This uses an aggregation rather than a window, so each task
    partially aggregates its rows before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *extra_aggs)]
    extra_cols = (agg.alias(name) for name, agg in extra_aggs.items())
    if len(order_by) == 1:
        # Separate numeric and timestamp columns can use hash aggregation; a struct forces sort aggregation.
        return df.groupBy(*keys).agg(
            *(F.max_by(name, order_by[0]).alias(name) for name in value_cols),
            *extra_cols
        )
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return (
        df.groupBy(*keys)
        .agg(last_row, *extra_cols)
        .select(*keys, "_last.*", *extra_aggs)
    )


def last_per_hour(df: DataFrame, key: Column, value_col: str) -> DataFrame:
    """Return the most recently stored ``value_col`` per non-null ``key`` and epoch ``hour``."""
    hourly_groups = df.filter(key.isNotNull()).groupBy(
        key.alias("key"), to_epoch_hour("created_at").alias("hour")
    )
    return hourly_groups.agg(
        F.max_by(value_col, F.struct(*RECENCY_ORDER)).alias(value_col)
    )


def last_per_day(df: DataFrame, key: Column, **values: Column) -> DataFrame:
    """Return the named ``values`` of the most recently stored row per non-null ``key`` and UTC ``day``."""
    value_cols = (value.alias(name) for name, value in values.items())
    keyed_df = df.filter(key.isNotNull()).select(
        key.alias("key"),
        utc_day("created_at").alias("day"),
        *RECENCY_ORDER,
        *value_cols
    )
    last_row = F.max_by(F.struct(*values), F.struct(*RECENCY_ORDER))
    return (
        keyed_df.groupBy("key", "day")
        .agg(last_row.alias("_last"))
        .select("key", "day", "_last.*")
    )


def latest_stamp(df: DataFrame) -> DataFrame:
    """Return the latest ``(created_at, batch_id)``, or no rows if ``df`` is empty."""
    return df.select(*STAMP_COLUMNS).orderBy(*map(F.desc, STAMP_COLUMNS)).limit(1)


def latest_batch(df: DataFrame) -> DataFrame:
    """Return all rows of the most recently inserted batch, which need not have the highest ``batch_id``.

    As a scalar subquery, the id is pushed down to the Parquet scan, which skips the row groups of other batches.
    """
    return df.filter(F.col("batch_id") == latest_stamp(df).select("batch_id").scalar())


def in_latest_batch(df: DataFrame) -> Column:
    """Return a filter for the latest batch, collecting its id eagerly. Use when a plan reads the rows several times."""
    return F.col("batch_id").isin(
        [row.batch_id for row in latest_stamp(df).select("batch_id").collect()]
    )


def latest_per_name(df: DataFrame, name_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return all rows with the latest ``(created_at, batch_id)`` per name, ignoring case and accents.

    Only distinct spellings are compared under the slow collation. The join key combines spelling, timestamp
    and batch id, which avoids skew on common names. ``by`` adds grouping columns to keep source tables separate.
    """
    spellings_df = df.groupBy(name_col, *by).agg(
        F.max(F.struct(*STAMP_COLUMNS)).alias("stamp")
    )
    max_stamp = F.max("stamp").over(Window.partitionBy(normalize_name(name_col), *by))
    latest_df = spellings_df.withColumn("newest", max_stamp).filter(
        F.col("stamp") == F.col("newest")
    )
    return df.join(
        broadcast_if_small(latest_df.select(name_col, *by, "stamp.*")),
        [name_col, *by, *STAMP_COLUMNS],
        "left_semi",
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Up to a threshold, Spark applies the limit in each task before the shuffle. Above it, a first
    pass over salted buckets prevents a single task from receiving all rows of a large group.
    """
    spark = df.sparkSession

    def rank_and_limit(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= n
        )

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df,
            *keys,
            F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        )
    return rank_and_limit(df, *keys)
