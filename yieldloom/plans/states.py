"""Compute point-in-time facts for many periods, such as days or hours, at once.

A row's ``since`` column is the first period in which it is known. Each state of a source is valid from that
period until a newer state supersedes it, and is replicated only to those periods. The number of passes over
the history is therefore independent of the number of periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions.names import normalize_name
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.operators.latest import STAMP_COLUMNS
from yieldloom.plans.current import rows_with_price, rows_with_yield
from yieldloom.session import run_together
from yieldloom.sources.facts import Facts


def current_facts_by_period(facts: Facts, periods: Sequence[int]) -> Facts:
    """Return the equivalent of ``current_facts`` as of each ``period``, using only the rows known by then."""
    return Facts(
        *run_together(
            facts.site_metrics.sparkSession,
            lambda: _get_latest_per_name(
                rows_with_yield(facts.site_metrics), "asset", periods
            ),
            lambda: _get_latest_per_name(
                rows_with_price(facts.staking_assets), "symbol", periods
            ),
            lambda: _get_latest_batch_by_period(facts.asset_yields, periods),
            lambda: _get_latest_batch_by_period(facts.asset_prices, periods),
            lambda: _get_latest_batch_by_period(facts.pool_metrics, periods),
        )
    )


def _explode_valid_periods(periods: Sequence[int]) -> Column:
    """Explode the ``periods`` within the validity interval ``[since, until)`` into a ``period`` column."""
    valid_periods = F.filter(
        F.lit(list(periods)).cast("array<int>"),
        lambda period: (period >= F.col("since"))
        & (F.isnull("until") | (period < F.col("until"))),
    )
    return F.explode(valid_periods).alias("period")


def _get_latest_batch_by_period(df: DataFrame, periods: Sequence[int]) -> DataFrame:
    # This unpartitioned window only sees one row per period.
    period_window = Window.orderBy("since")
    latest_batches_df = (
        df.groupBy("since", "batch_id")
        .agg(F.max("created_at").alias("created_at"))
        .groupBy("since")
        .agg(F.max(F.struct(*STAMP_COLUMNS)).alias("stamp"))
        .withColumns(
            {
                "stamp": F.max("stamp").over(period_window),
                "until": F.lead("since").over(period_window),
            }
        )
        .select("stamp.batch_id", _explode_valid_periods(periods))
    )
    return df.join(broadcast_if_small(latest_batches_df), "batch_id").filter(
        "since <= period"
    )


def _get_latest_per_name(
    df: DataFrame, name_col: str, periods: Sequence[int]
) -> DataFrame:
    stamps_df = df.groupBy(name_col, "since").agg(
        F.max(F.struct(*STAMP_COLUMNS)).alias("stamp")
    )
    name_window = Window.partitionBy("folded")
    newer_rows_window = name_window.orderBy("age").rangeBetween(
        Window.unboundedPreceding, -1
    )
    intervals_df = (
        stamps_df.withColumn("folded", normalize_name(name_col))
        .withColumn("newest", F.max("stamp").over(name_window.orderBy("since")))
        .filter("stamp = newest")
        .withColumn("age", F.dense_rank().over(name_window.orderBy(F.desc("stamp"))))
        .select(
            name_col,
            "stamp.*",
            "since",
            F.min("since").over(newer_rows_window).alias("until"),
        )
    )
    return df.join(
        broadcast_if_small(intervals_df), [name_col, "since", *STAMP_COLUMNS]
    ).select(*df.columns, _explode_valid_periods(periods))
