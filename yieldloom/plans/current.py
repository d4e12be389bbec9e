"""Select the current state of each source and join across sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions.markets import site_apy
from yieldloom.functions.names import normalize_name, is_site_asset
from yieldloom.functions.numbers import finite_or_null, shortest_decimal
from yieldloom.operators.frames import non_finite_to_null, union_all
from yieldloom.operators.joins import salted_many_to_many_join
from yieldloom.operators.latest import (
    STAMP_COLUMNS,
    in_latest_batch,
    last_per_key,
    latest_batch,
    latest_per_name,
    latest_stamp,
)
from yieldloom.schemas import HIGH_PRECISION_AMOUNT, YIELD_MEASURES
from yieldloom.session import run_together
from yieldloom.sources.facts import Facts, get_asset_name_column
from yieldloom.sources.inputs import PRICE_TABLES, read_facts, read_table

SITE_VALUE_COLUMNS = ("asset", "tvl", "apy", "apy_base", "apy_reward")
YIELD_VALUE_COLUMNS = ("asset_id", "symbol", *YIELD_MEASURES)
# Maps the source names used in published metadata to their fact tables.
SOURCE_TABLES = {
    "bifrost": "site_metrics",
    "moonbeam": "pool_metrics",
    "hydration": "asset_yields",
    "hydration_price": "asset_prices",
}
SOURCE_STAMP_COLUMNS = [
    f"{column}_{source}"
    for source in SOURCE_TABLES
    for column in ("batch_id", "created_at")
]
METADATA_COLUMNS = [*SOURCE_STAMP_COLUMNS, "combined_created_at"]


def rows_with_yield(site: DataFrame) -> DataFrame:
    """Filter site rows to assets with at least one non-null APY column."""
    has_apy = F.isnotnull("apy") | F.isnotnull("apy_base") | F.isnotnull("apy_reward")
    return site.filter(is_site_asset("asset") & has_apy)


def rows_with_price(staking: DataFrame) -> DataFrame:
    """Filter staking rows to those with a non-null symbol and price."""
    return staking.filter(F.isnotnull("symbol") & F.isnotnull("price"))


def current_facts(facts: Facts) -> Facts:
    """Return the current rows of each fact table.

    Farm yields, prices and pools are full snapshots, so only their latest batch is used. The staking
    site sometimes omits assets, so its tables use each asset's latest row with a yield or price.
    """
    site, staking = run_together(
        facts.site_metrics.sparkSession,
        lambda: latest_per_name(rows_with_yield(facts.site_metrics), "asset"),
        lambda: latest_per_name(rows_with_price(facts.staking_assets), "symbol"),
    )
    return Facts(
        site_metrics=site,
        staking_assets=staking,
        asset_yields=latest_batch(facts.asset_yields),
        asset_prices=latest_batch(facts.asset_prices),
        pool_metrics=latest_batch(facts.pool_metrics),
    )


def build_price_lookup(
    primary: DataFrame, fallback: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one price per lowercase symbol (``price_key``) from the current price and staking rows.

    Uses the last primary row, or else the first fallback row. ``group_cols`` gives each group its own lookup.
    """
    price_key = F.lower("symbol").alias("price_key")
    has_symbol = F.col("symbol") != ""
    candidates = union_all(
        [
            primary.filter(
                has_symbol & finite_or_null("price_usdt").isNotNull()
            ).select(
                *group_cols,
                price_key,
                F.lit(True).alias("is_primary"),
                F.col("row_id").alias("rank"),
                "row_id",
                "price_usdt",
            ),
            fallback.filter(has_symbol).select(
                *group_cols,
                price_key,
                F.lit(False).alias("is_primary"),
                F.bitwise_not("row_id").alias("rank"),
                "row_id",
                "price",
            ),
        ]
    )
    return last_per_key(
        candidates, [*group_cols, "price_key"], ["is_primary", "rank"]
    ).select(
        *group_cols,
        "price_key",
        F.coalesce(
            shortest_decimal(F.col("price_usdt")),
            F.col("price").cast(HIGH_PRECISION_AMOUNT),
        ).alias("price"),
        F.when(F.col("is_primary"), "primary").otherwise("fallback").alias("origin"),
        "row_id",
    )


def current_prices(prices: DataFrame, staking: DataFrame) -> DataFrame:
    """Build the current price lookup from the full price and staking histories."""
    return build_price_lookup(
        latest_batch(prices), latest_per_name(rows_with_price(staking), "symbol")
    )


def common_batches(site: DataFrame, staking: DataFrame) -> DataFrame:
    """Return the site batches that also have staking rows, each with its latest ``created_at``."""
    site_batches = site.groupBy("batch_id").agg(F.max("created_at").alias("created_at"))
    return site_batches.join(staking.groupBy("batch_id").count(), "batch_id").select(
        *STAMP_COLUMNS
    )


def _select_site_columns(site: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    join_key = normalize_name("asset").alias("name")
    row_id = F.col("row_id").alias("site_row_id")
    return site.select(*group_cols, join_key, row_id, "batch_id", *SITE_VALUE_COLUMNS)


def join_site_with_staking(
    site: DataFrame, staking: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join one site batch to all matching staking prices on the normalized asset name."""
    prices = staking.select(
        *group_cols,
        normalize_name("symbol").alias("name"),
        F.col("row_id").alias("staking_row_id"),
        "price",
    )
    joined_df = salted_many_to_many_join(
        _select_site_columns(site, group_cols),
        prices,
        [*group_cols, "name"],
        "site_row_id",
        "staking_row_id",
        "left",
    )
    return joined_df.select(
        *group_cols,
        "site_row_id",
        "staking_row_id",
        "batch_id",
        *SITE_VALUE_COLUMNS,
        "price",
    )


def join_site_with_farms(
    site: DataFrame, yields: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join one site batch and one yield batch on the normalized name, within each ``group_cols`` group."""
    join_key = normalize_name("symbol").alias("name")
    row_id = F.col("row_id").alias("yield_row_id")
    farm_yields = non_finite_to_null(yields).select(
        *group_cols, join_key, row_id, *YIELD_VALUE_COLUMNS
    )
    joined_df = salted_many_to_many_join(
        _select_site_columns(site, group_cols),
        farm_yields,
        [*group_cols, "name"],
        "site_row_id",
        "yield_row_id",
    )
    return joined_df.select(
        *group_cols,
        "site_row_id",
        "yield_row_id",
        *SITE_VALUE_COLUMNS,
        *YIELD_VALUE_COLUMNS,
    )


def metadata(facts: Facts) -> DataFrame:
    """Return exactly one row with each source's latest batch ID and timestamp, plus the latest timestamp overall."""
    latest_batches = union_all(
        latest_stamp(getattr(facts, table)).toDF(
            *(f"{column}_{source}" for column in STAMP_COLUMNS)
        )
        for source, table in SOURCE_TABLES.items()
    )
    max_created_at = F.greatest(*(f"created_at_{source}" for source in SOURCE_TABLES))
    return latest_batches.agg(
        *(F.max(name).alias(name) for name in SOURCE_STAMP_COLUMNS)
    ).withColumn("combined_created_at", max_created_at)


def latest_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current snapshot of each fact table: the rows of its most recently inserted batch."""
    return union_all(
        latest_batch(df).select(
            F.lit(name).alias("fact_table"),
            "row_id",
            "batch_id",
            F.col(get_asset_name_column(name)).alias("symbol"),
            "created_at",
        )
        for name, df in read_facts(spark, data_dir).by_name().items()
    )


def latest_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staking symbol's latest non-null price, regardless of age. All ties are kept."""
    latest_df = latest_per_name(
        rows_with_price(read_table(spark, data_dir, "staking_assets")), "symbol"
    )
    return latest_df.select("row_id", "symbol", "price", "batch_id", "created_at")


def latest_yield_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site asset's latest row with a non-null yield, regardless of age. All ties are kept."""
    latest_df = latest_per_name(
        rows_with_yield(read_table(spark, data_dir, "site_metrics")), "asset"
    )
    total_apy = site_apy().alias("total_apy")
    return latest_df.select(
        "row_id",
        "asset",
        "apy_base",
        "apy_reward",
        total_apy,
        "tvl",
        "batch_id",
        "created_at",
    )


def price_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per symbol from the latest price batch, falling back to its latest staking price."""
    return current_prices(
        *(read_table(spark, data_dir, name, required=False) for name in PRICE_TABLES)
    )


def site_staking_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join site rows to staking prices for the latest batch present in both tables."""
    site, staking = (
        read_table(spark, data_dir, name) for name in ("site_metrics", "staking_assets")
    )
    batch_filter = in_latest_batch(common_batches(site, staking))
    return join_site_with_staking(
        site.filter(batch_filter), staking.filter(batch_filter)
    )


def cross_protocol_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each asset's current staking yield to its current farm yield."""
    tables = (
        read_table(spark, data_dir, name) for name in ("site_metrics", "asset_yields")
    )
    return join_site_with_farms(*(df.filter(in_latest_batch(df)) for df in tables))


def source_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's current batch and the latest insert timestamp across those batches."""
    return metadata(read_facts(spark, data_dir))
