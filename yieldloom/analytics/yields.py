"""Reports on the yield history, within and across chains."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.functions.markets import site_apy
from yieldloom.functions.names import is_site_asset
from yieldloom.functions.numbers import finite_or_null
from yieldloom.functions.times import seconds_between
from yieldloom.operators.batches import compare_with_previous_batch
from yieldloom.operators.frames import non_finite_to_null, union_all
from yieldloom.operators.latest import (
    RECENCY_ORDER,
    top_n_per_group,
    last_per_day,
    last_per_key,
)
from yieldloom.operators.ordered import OrderedGroups, PreviousValue
from yieldloom.operators.trailing import (
    MICROSECOND,
    TrailingAggregate,
    with_trailing_aggregates,
)
from yieldloom.plans.current import current_facts
from yieldloom.plans.unified import unify
from yieldloom.schemas import YIELD_MEASURES
from yieldloom.sources.facts import Facts
from yieldloom.sources.inputs import read_facts, read_table


def build_leaderboard(unified: DataFrame, max_per_chain: int = 10) -> DataFrame:
    """Return each chain's top yields, deduplicated by symbol or pair and ranked within and across chains."""
    with_apy = unified.select(
        "chain", "row_id", "symbol", "token1_symbol", "apy", "tvl", "price"
    ).dropna(subset=["apy"])
    with_tiebreaker = with_apy.withColumn("seniority", F.bitwise_not("row_id"))
    deduplicated = last_per_key(
        with_tiebreaker, ["chain", "symbol", "token1_symbol"], ["apy", "seniority"]
    )
    top_yields = top_n_per_group(
        deduplicated,
        ["chain"],
        [F.desc("apy"), F.asc("row_id")],
        max_per_chain,
        "chain_rank",
    )
    # This unpartitioned window processes only the top few rows of each chain.
    overall_rank = F.row_number().over(Window.orderBy(F.desc("apy"), "chain", "row_id"))
    return top_yields.select(
        "chain", "chain_rank", overall_rank.alias("overall_rank"), *with_apy.columns[1:]
    )


def join_prices_as_of(yields: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each yield row to its symbol's latest price at or before its timestamp, with no staleness limit.

    Price and yield rows are unioned and sorted per symbol, so each yield row matches at most one price
    and there is no join fan-out.
    """
    join_key = F.coalesce(F.lower("symbol"), F.lit("")).alias("key")
    quotes = prices.filter(
        (F.col("symbol") != "") & finite_or_null("price_usdt").isNotNull()
    ).select(
        join_key,
        *RECENCY_ORDER,
        F.lit(False).alias("is_yield"),
        F.struct("row_id", "price_usdt", "created_at").alias("quote")
    )
    yield_rows = yields.select(
        join_key, *RECENCY_ORDER, F.lit(True).alias("is_yield"), "symbol", "tvl_usd"
    )
    prices_first_order = ["created_at", "is_yield", "batch_id", "row_id"]
    timeline = OrderedGroups.by_size(
        union_all([quotes, yield_rows]), ["key"], prices_first_order
    )
    price = F.col("known.price_usdt")
    return (
        timeline.with_columns(known=PreviousValue(F.col("quote")))
        .rows.filter("is_yield")
        .select(
            "row_id",
            "symbol",
            "created_at",
            F.col("known.row_id").alias("price_row_id"),
            price,
            seconds_between("known.created_at", "created_at").alias(
                "price_age_seconds"
            ),
            F.when(price > 0, finite_or_null(F.col("tvl_usd") / price)).alias(
                "tvl_tokens"
            ),
        )
    )


def detect_changes(yields: DataFrame) -> DataFrame:
    """Return the assets that were added, removed or changed between consecutive batches."""
    assets = non_finite_to_null(yields.filter(F.isnotnull("asset_id")))
    tracked_fields = F.struct("symbol", *YIELD_MEASURES)
    compared = compare_with_previous_batch(
        assets, ["asset_id"], tracked_fields, rank=F.col("row_id"), batches=yields
    )
    return compared.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "batch_id",
        "asset_id",
        "previous_batch_id",
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
        .alias("change"),
        F.col("old.total_apr").alias("old_total_apr"),
        F.col("new.total_apr").alias("new_total_apr"),
    )


def _tvl_weight(rate_column: str, tvl_column: str) -> Column:
    """Return a row's weight in a TVL-weighted mean, or null if the rate is null or the TVL is not positive."""
    return F.when(F.isnotnull(rate_column) & (F.col(tvl_column) > 0), F.col(tvl_column))


def compute_rolling_statistics(
    yields: DataFrame, window_duration: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute total APR statistics per asset and batch over a trailing time window ending at each row."""
    columns = ("asset_id", *RECENCY_ORDER, "total_apr", "tvl_usd")
    valid_yields = non_finite_to_null(
        yields.select(*columns).filter(F.isnotnull("asset_id"))
    )
    weight = _tvl_weight("total_apr", "tvl_usd")
    aggregates = {
        "n_points": F.count("total_apr"),
        "mean_apr": F.avg("total_apr"),
        "min_apr": F.min("total_apr"),
        "max_apr": F.max("total_apr"),
        "weighted_sum": F.sum(F.col("total_apr") * weight),
        "weight": F.sum(weight),
    }
    trailing_aggregates = {
        name: TrailingAggregate(aggregate, window_duration - MICROSECOND)
        for name, aggregate in aggregates.items()
    }
    points = last_per_key(valid_yields, ["asset_id", "batch_id"], ["row_id"])
    rolling_stats = with_trailing_aggregates(
        points, ["asset_id"], "created_at", **trailing_aggregates
    )
    weighted_apr = (F.col("weighted_sum") / F.col("weight")).alias("weighted_apr")
    return rolling_stats.select(
        "asset_id",
        "batch_id",
        "created_at",
        "n_points",
        "mean_apr",
        "min_apr",
        "max_apr",
        weighted_apr,
    )


def compute_daily_rollup(facts: Facts) -> DataFrame:
    """Compute daily totals per chain and across all chains, using each asset's or pool's latest row that day."""
    site_metrics = facts.site_metrics.filter(is_site_asset("asset"))
    daily_by_chain = {
        "hydration": last_per_day(
            facts.asset_yields,
            F.col("asset_id"),
            rate=finite_or_null("total_apr"),
            tvl=finite_or_null("tvl_usd"),
            volume=finite_or_null("volume_usd"),
        ),
        "moonbeam": last_per_day(
            facts.pool_metrics,
            F.lower("pool_id"),
            rate=finite_or_null("final_apr"),
            volume=finite_or_null("volume_usd_24h"),
        ),
        "bifrost": last_per_day(
            site_metrics,
            F.lower("asset"),
            rate=site_apy().cast("double"),
            tvl=F.col("tvl").cast("double"),
        ),
    }
    entities = union_all(
        df.withColumn("chain", F.explode(F.lit([chain, "all"])))
        for chain, df in daily_by_chain.items()
    )
    weight = _tvl_weight("rate", "tvl")
    return entities.groupBy("day", "chain").agg(
        F.count("*").alias("n_entities"),
        F.sum("tvl").alias("tvl"),
        F.sum("volume").alias("volume"),
        F.max("rate").alias("max_apy"),
        (F.sum(F.col("rate") * weight) / F.sum(weight)).alias("weighted_apy"),
    )


def compute_staking_farm_spread(
    site_metrics: DataFrame, yields: DataFrame
) -> DataFrame:
    """Compute the latest farm rate minus the latest staking rate per symbol and day, and label the higher one."""
    staking_rate = site_apy().cast("double")
    farm_rate = finite_or_null("total_apr")
    staking_yields = site_metrics.filter(
        (F.col("asset") != "") & is_site_asset("asset") & staking_rate.isNotNull()
    )
    farm_yields = yields.filter((F.col("symbol") != "") & farm_rate.isNotNull())
    spread = F.col("farm_apr") - F.col("staking_apy")
    best_strategy = (
        F.when(spread > 0, "farm").when(spread < 0, "staking").otherwise("equal")
    )
    return (
        last_per_day(staking_yields, F.lower("asset"), staking_apy=staking_rate)
        .join(
            last_per_day(farm_yields, F.lower("symbol"), farm_apr=farm_rate),
            ["key", "day"],
        )
        .withColumnRenamed("key", "symbol_key")
        .withColumns({"spread": spread, "better": best_strategy})
    )


def yield_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chain's top ten current yields, both within and across chains."""
    return build_leaderboard(unify(current_facts(read_facts(spark, data_dir))))


def yield_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each historical yield row with its as-of price and convert its TVL to token units."""
    return join_prices_as_of(
        read_table(spark, data_dir, "asset_yields"),
        read_table(spark, data_dir, "asset_prices"),
    )


def batch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the yield snapshots into a change feed."""
    return detect_changes(read_table(spark, data_dir, "asset_yields"))


def rolling_yield_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each asset's hourly yield with trailing 24-hour statistics."""
    return compute_rolling_statistics(read_table(spark, data_dir, "asset_yields"))


def chain_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise yield, TVL and volume per day and chain for a dashboard."""
    return compute_daily_rollup(read_facts(spark, data_dir))


def cross_chain_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's daily staking and farming yields."""
    return compute_staking_farm_spread(
        read_table(spark, data_dir, "site_metrics"),
        read_table(spark, data_dir, "asset_yields"),
    )
