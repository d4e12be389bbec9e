"""Reports on the price history.

Prices are downsampled to one row per asset and hour or day before any window function runs, so window
partition size is bounded by the time range, regardless of how many rows an asset has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.functions.numbers import finite_or_null, is_positive
from yieldloom.functions.times import hour_start, utc_day
from yieldloom.operators.joins import count_rows_per_key, salted_lookup_join
from yieldloom.operators.latest import STAMP_COLUMNS, last_per_hour, last_per_key
from yieldloom.operators.medians import with_median_and_mad
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed


def _get_hourly_prices_by_symbol(df: DataFrame, price_column: str) -> DataFrame:
    return last_per_hour(
        df.filter(is_positive(price_column) & (F.col("symbol") != "")),
        F.lower("symbol"),
        price_column,
    )


def compute_daily_candles(prices: DataFrame) -> DataFrame:
    """Compute daily OHLC candles per asset, with day-over-day return and drawdown from the peak close."""
    valid_prices = prices.drop("symbol").filter(
        F.isnotnull("asset_id") & is_positive("price_usdt")
    )
    candles = (
        last_per_key(valid_prices, ["asset_id", "batch_id"], ["row_id"])
        .groupBy("asset_id", utc_day("created_at").alias("day"))
        .agg(
            F.min_by("price_usdt", F.struct(*STAMP_COLUMNS)).alias("open"),
            F.max("price_usdt").alias("high"),
            F.min("price_usdt").alias("low"),
            F.max_by("price_usdt", F.struct(*STAMP_COLUMNS)).alias("close"),
            F.count("*").alias("n_prices"),
        )
    )
    asset_window = Window.partitionBy("asset_id").orderBy("day")
    previous_close = F.when(
        F.lag("day").over(asset_window) == F.date_sub("day", 1),
        F.lag("close").over(asset_window),
    )
    peak = F.max("close").over(asset_window.rowsBetween(Window.unboundedPreceding, 0))
    return candles.withColumns(
        {
            "day_return": F.col("close") / previous_close - 1,
            "drawdown": 1 - F.col("close") / peak,
        }
    )


def forward_fill_hourly(prices: DataFrame) -> DataFrame:
    """Forward-fill end-of-hour prices for every hour between each asset's first and last price."""
    hourly_prices = last_per_hour(
        prices.filter(is_positive("price_usdt")), F.col("asset_id"), "price_usdt"
    )
    next_hour = F.lead("hour").over(Window.partitionBy("key").orderBy("hour"))
    fill_hours = F.sequence("hour", F.coalesce(F.col("next_hour") - 1, "hour"))
    return (
        hourly_prices.withColumn("next_hour", next_hour)
        .select(
            "key", "price_usdt", F.posexplode(fill_hours).alias("hours_stale", "filled")
        )
        .withColumn("hour_start", hour_start(F.col("filled")))
        .select(
            F.col("key").alias("asset_id"), "hour_start", "price_usdt", "hours_stale"
        )
    )


def compute_source_divergence(
    prices: DataFrame, staking: DataFrame, gap_threshold: float = 0.05
) -> DataFrame:
    """Summarise the relative difference between staking and primary prices per symbol, for hours that have both."""
    joined = _get_hourly_prices_by_symbol(prices, "price_usdt").join(
        _get_hourly_prices_by_symbol(staking, "price"), ["key", "hour"]
    )
    gaps = joined.withColumn(
        "gap", F.abs(F.col("price").cast("double") / F.col("price_usdt") - 1)
    )
    return gaps.groupBy(F.col("key").alias("price_key")).agg(
        F.count("*").alias("n_hours"),
        F.avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
        F.count_if(F.col("gap") > gap_threshold).alias("n_wide"),
        hour_start(F.max_by("hour", F.struct("gap", -F.col("hour")))).alias(
            "worst_hour"
        ),
    )


def detect_outliers(
    prices: DataFrame,
    min_rows: int = 5,
    max_mads: float = 6.0,
    max_relative_deviation: float = 0.05,
) -> DataFrame:
    """Return prices that deviate from the asset's daily median beyond both ``max_mads`` MADs and ``max_relative_deviation``."""
    valid_prices = prices.filter(
        F.isnotnull("asset_id") & finite_or_null("price_usdt").isNotNull()
    )
    daily = valid_prices.select(
        "row_id", "asset_id", utc_day("created_at").alias("day"), "price_usdt"
    )
    deviation = F.abs(F.col("price_usdt") - F.col("median"))
    is_outlier = (deviation > max_mads * F.col("mad")) & (
        deviation > max_relative_deviation * F.abs("median")
    )
    return (
        with_median_and_mad(daily, ["asset_id", "day"], "price_usdt", "row_id")
        .filter((F.col("key_rows") >= min_rows) & is_outlier)
        .select(*daily.columns, F.col("median").alias("median_price"), "mad")
    )


def compute_pair_correlations(
    pools: DataFrame, prices: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of hourly log returns for symbol pairs that share a pool."""
    symbol0 = F.lower("symbol")
    symbol1 = F.lower("token1_symbol")
    pairs = checkpointed(
        pools.filter((symbol0 != "") & (symbol1 != "") & (symbol0 != symbol1))
        .select(
            F.least(symbol0, symbol1).alias("symbol_a"),
            F.greatest(symbol0, symbol1).alias("symbol_b"),
        )
        .distinct()
    )
    symbol_window = Window.partitionBy("key").orderBy("hour")
    previous_price = F.when(
        F.lag("hour").over(symbol_window) == F.col("hour") - 1,
        F.lag("price_usdt").over(symbol_window),
    )
    hourly_prices = _get_hourly_prices_by_symbol(prices, "price_usdt")
    returns = hourly_prices.select(
        "key", "hour", F.log(F.col("price_usdt") / previous_price).alias("change")
    ).dropna()

    # Tokens that appear in many pairs skew the join keys, so both joins are salted.
    with_returns_a = salted_lookup_join(
        pairs,
        returns.toDF("symbol_a", "hour", "a"),
        ["symbol_a"],
        ["symbol_b"],
        how="inner",
    )
    returns_b = returns.toDF("symbol_b", "hour", "b")
    paired_returns = salted_lookup_join(
        with_returns_a,
        returns_b,
        ["symbol_b", "hour"],
        ["symbol_a"],
        "inner",
        count_rows_per_key(pairs, ["symbol_b"]),
    )
    is_defined = (
        (F.count("*") >= min_hours)
        & (F.min("a") < F.max("a"))
        & (F.min("b") < F.max("b"))
    )
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlations = paired_returns.groupBy(*pairs.columns).agg(
        F.count("*").alias("n_hours"), F.when(is_defined, pearson).alias("correlation")
    )
    return pairs.join(correlations, pairs.columns, "left").fillna(0, ["n_hours"])


def price_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price snapshots into daily candles per asset, with return and drawdown."""
    return compute_daily_candles(read_table(spark, data_dir, "asset_prices"))


def price_hourly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to hourly intervals, forward-filling gaps from skipped polls and outages."""
    return forward_fill_hourly(read_table(spark, data_dir, "asset_prices"))


def price_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the divergence between the fallback and primary price sources for each symbol."""
    return compute_source_divergence(
        read_table(spark, data_dir, "asset_prices"),
        read_table(spark, data_dir, "staking_assets"),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored prices that are outliers relative to the asset's daily median."""
    return detect_outliers(read_table(spark, data_dir, "asset_prices"))


def pool_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the return correlation between each pool's two tokens as a risk indicator."""
    return compute_pair_correlations(
        read_table(spark, data_dir, "pool_metrics"),
        read_table(spark, data_dir, "asset_prices"),
    )
