"""Mergeable sketches and aggregates that summarise large tables without shuffling raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.functions.numbers import finite_or_null, is_positive_text
from yieldloom.functions.times import utc_day
from yieldloom.operators.frames import union_all
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
APR_COLUMNS = {"asset_yields": "total_apr", "pool_metrics": "final_apr"}


def estimate_daily_quantiles(
    df: DataFrame, column: str, rank_error: float = 0.001
) -> DataFrame:
    """Return the daily exact count and approximate quantiles (within ``rank_error``) of a column's finite values."""
    estimates = F.percentile_approx(
        column, list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        df.filter(finite_or_null(column).isNotNull())
        .groupBy(utc_day("created_at").alias("day"))
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select(
            "day",
            "n_values",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality, first merging the sketch with itself to make the result independent of input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct_activity(positions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily and cumulative distinct counts of active positions and pools.

    Each HyperLogLog sketch has ``2 ** precision`` registers; the default has a relative error of about 0.8%.
    """
    sketch_keys = {
        "positions": F.col("position_id"),
        "pools": F.xxhash64(F.lower("pool_id")),
    }
    daily = (
        positions.filter(is_positive_text(F.col("liquidity")))
        .groupBy(utc_day("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(key, precision).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    # This unpartitioned window processes only one row of sketches per day.
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day",
        "n_rows",
        *(_estimate_cardinality(F.col(name)).alias(name) for name in sketch_keys),
        *(
            _estimate_cardinality(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_keys
        ),
    )


def find_frequent_tokens(
    positions: DataFrame, support_denominator: int = 100
) -> DataFrame:
    """Return the symbols that account for at least ``1 / support_denominator`` of all token occurrences.

    Map-side aggregation combines counts as effectively as it would a sketch, so exact counts are used.
    """
    occurrences = positions.select(
        F.explode(F.array("token0.symbol", "token1.symbol")).alias("symbol")
    ).dropna()
    counts = checkpointed(
        occurrences.groupBy(F.lower("symbol").alias("symbol")).agg(
            F.count("*").alias("mentions")
        )
    )
    total = counts.agg(F.sum("mentions")).scalar()
    return counts.withColumn("total_mentions", total).filter(
        F.col("mentions") * support_denominator >= F.col("total_mentions")
    )


def approx_apr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distribution of APRs across all farmed assets and all pools."""
    return union_all(
        estimate_daily_quantiles(read_table(spark, data_dir, name), column).select(
            F.lit(name).alias("fact_table"), "*"
        )
        for name, column in APR_COLUMNS.items()
    )


def approx_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active positions and pools, per day and cumulatively."""
    return estimate_distinct_activity(read_table(spark, data_dir, "pool_positions"))


def approx_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: tokens that appear in a large share of all liquidity positions."""
    return find_frequent_tokens(read_table(spark, data_dir, "pool_positions"))
