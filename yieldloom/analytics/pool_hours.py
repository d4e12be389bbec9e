"""Pool volume and fee metrics derived from hourly cumulative totals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.functions.numbers import finite_or_null
from yieldloom.functions.times import utc_day
from yieldloom.operators.frames import non_finite_to_null
from yieldloom.operators.joins import apply_by_size
from yieldloom.operators.latest import last_per_key
from yieldloom.operators.ordered import (
    OrderedGroups,
    Ordering,
    PreviousValue,
    scan_by_size,
)
from yieldloom.operators.trailing import MICROSECOND
from yieldloom.sources.inputs import read_table

TOTAL_COLUMNS = ("volume_usd", "fees_usd")


def _normalize_reports(reports: DataFrame) -> DataFrame:
    return non_finite_to_null(reports).withColumn("pool_id", F.lower("pool_id"))


def _get_latest_per_hour(normalized_df: DataFrame) -> DataFrame:
    return last_per_key(normalized_df, ["pool_id", "period_start"], ["record_id"])


def standing_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per lowercased pool ID and hour, even if it is a correction with null values."""
    return _get_latest_per_hour(_normalize_reports(reports))


def compute_day_changes(
    reports: DataFrame,
    max_lookback: timedelta = timedelta(hours=25),
    min_lookback: timedelta = timedelta(hours=23),
) -> DataFrame:
    """Compute each report's deltas from the pool's latest report in the lookback window, or nulls if there is none.

    The lookback is a range because hours without trades have no report.
    """
    report = F.struct("period_start", *TOTAL_COLUMNS)
    event_micros = F.unix_micros("period_start")
    start_offset = -max_lookback // MICROSECOND
    end_offset = -min_lookback // MICROSECOND

    def match_small_groups(df: DataFrame) -> DataFrame:
        lookback_window = (
            Window.partitionBy("pool_id")
            .orderBy(event_micros)
            .rangeBetween(start_offset, end_offset)
        )
        return _get_latest_per_hour(df).withColumn(
            "match", F.last(report).over(lookback_window)
        )

    def match_large_groups(df: DataFrame) -> DataFrame:
        # As-of lookup: emit each report twice, as a data row and as a probe at the end of its lookback window.
        is_probe = F.col("asks")
        timeline = _get_latest_per_hour(df.drop("key_rows")).withColumn(
            "asks", F.explode(F.lit([False, True]))
        )
        timeline = timeline.withColumn(
            "place", event_micros + F.when(is_probe, end_offset).otherwise(0)
        )
        groups = OrderedGroups.in_ranges(timeline, ["pool_id"], ["place", "asks"])
        asof_df = (
            groups.with_columns(match=PreviousValue(F.when(~is_probe, report)))
            .rows.filter(is_probe)
            .drop("asks", "place")
        )
        is_in_window = (
            F.unix_micros("match.period_start") >= event_micros + start_offset
        )
        return asof_df.withColumn("match", F.when(is_in_window, F.col("match")))

    matched_df = apply_by_size(
        _normalize_reports(reports), ["pool_id"], match_small_groups, match_large_groups
    )
    columns = [F.col("match.period_start").alias("matched_start")]
    for metric in TOTAL_COLUMNS:
        previous = F.col("match")[metric]
        columns += [
            previous.alias(f"{metric}_24h_ago"),
            finite_or_null(F.col(metric) - previous).alias(f"{metric}_24h"),
        ]
    return matched_df.select("pool_id", "period_start", *columns)


def compute_daily_volumes(reports: DataFrame) -> DataFrame:
    """Sum the deltas between consecutive reports per pool and day, skipping reports with missing values.

    A total that drops below half its previous value is treated as a counter reset, so its delta is the
    new value itself. Smaller decreases are treated as corrections and produce negative deltas.
    """
    return scan_by_size(_normalize_reports(reports), ["pool_id"], _sum_daily_deltas)


def _sum_daily_deltas(normalized_df: DataFrame, order_groups: Ordering) -> DataFrame:
    complete_df = (
        _get_latest_per_hour(normalized_df)
        .select("pool_id", "period_start", *TOTAL_COLUMNS)
        .dropna()
    )

    def is_reset(metric: str) -> Column:
        return F.col(metric) < F.col("before")[metric] / 2

    def compute_delta(metric: str) -> Column:
        delta = F.coalesce(F.col(metric) - F.col("before")[metric], F.lit(0.0))
        return F.when(is_reset(metric), F.col(metric)).otherwise(delta)

    return (
        order_groups(complete_df, ["pool_id"], ["period_start"])
        .with_columns(before=PreviousValue(F.struct(*TOTAL_COLUMNS)))
        .rows.groupBy("pool_id", utc_day("period_start").alias("day"))
        .agg(
            F.count("*").alias("n_hours"),
            *(F.sum(compute_delta(metric)).alias(metric) for metric in TOTAL_COLUMNS),
            F.count_if(is_reset("volume_usd")).alias("n_restarts"),
        )
    )


def pool_delta_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's 24-hour volume and fees at every reported hour."""
    return compute_day_changes(read_table(spark, data_dir, "pool_hours"))


def pool_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pool's cumulative totals to daily volume and fees, handling corrections and counter resets."""
    return compute_daily_volumes(read_table(spark, data_dir, "pool_hours"))
