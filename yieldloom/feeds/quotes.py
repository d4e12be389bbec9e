"""Prices derived from swap quotes: the amount of the quote asset received for one unit of an asset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions.numbers import parse_double
from yieldloom.operators.latest import last_per_key
from yieldloom.session import run_together
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed, new_scratch_path
from yieldloom.sources.tables import write_and_count

log = logging.getLogger(__name__)

# Asset id and decimals of the USD stablecoin in which all prices are quoted.
QUOTE_ASSET = "10"
QUOTE_DECIMALS = 6


def validate_quotes(
    quotes: DataFrame, quote_asset: str = QUOTE_ASSET, decimals: int = QUOTE_DECIMALS
) -> DataFrame:
    """Return the latest quote attempt per batch and asset, with its ``price`` and any rejection ``reason``."""
    is_quote_asset = F.col("asset_id") == quote_asset
    price = F.when(is_quote_asset, 1.0).otherwise(
        parse_double(F.col("amount_out")) / 10.0**decimals
    )
    rejection_reason = (
        F.when(F.isnotnull("failure") & ~is_quote_asset, "failed")
        .when(F.isnull("price"), "unreadable_amount")
        .when(F.col("price") <= 0, "not_positive")
    )
    latest_quotes = last_per_key(quotes, ["batch_id", "asset_id"], ["quote_id"])
    return latest_quotes.withColumn("price", price).withColumn(
        "reason", rejection_reason
    )


def get_valid_prices(validated_quotes: DataFrame) -> DataFrame:
    """Return the valid quotes in the same schema as decoded price replies."""
    valid_quotes = validated_quotes.filter(F.isnull("reason"))
    return valid_quotes.selectExpr(
        "batch_id", "asset_id", "price AS price_usdt", "CAST(NULL AS STRING) AS fault"
    )


def get_rejected_quotes(validated_quotes: DataFrame) -> DataFrame:
    """Return rejected quotes as quarantine records, each with its failure message or raw amount."""
    return validated_quotes.filter(F.isnotnull("reason")).selectExpr(
        "'entry' AS level",
        "'quotes' AS feed",
        "batch_id",
        "quote_id AS reply_id",
        "asset_id AS entry",
        "reason",
        "coalesce(failure, amount_out) AS content",
    )


def publish_prices(validated_quotes: DataFrame, output_dir: str) -> DataFrame:
    """Write ``{assetId, price}`` records partitioned by batch and a table of dropped quotes; return the prices."""
    validated_quotes = checkpointed(validated_quotes)
    prices = validated_quotes.filter(F.isnull("reason")).select(
        "batch_id", "asset_id", "price", "quoted_at"
    )
    records = prices.select(
        "batch_id", F.col("asset_id").alias("assetId"), "price"
    ).hint("rebalance", "batch_id")
    _, n_dropped = run_together(
        validated_quotes.sparkSession,
        lambda: records.write.partitionBy("batch_id").json(f"{output_dir}/prices"),
        lambda: write_and_count(
            validated_quotes.filter(F.isnotnull("reason")), f"{output_dir}/dropped"
        ),
    )
    log.info("Dropped %d quotes; see %s/dropped.", n_dropped, output_dir)
    return prices


def quote_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quote_asset: str = QUOTE_ASSET,
    decimals: int = QUOTE_DECIMALS,
) -> DataFrame:
    """Convert swap quotes into one price per asset and batch; the quote asset itself is priced at 1."""
    validated_quotes = validate_quotes(
        read_table(spark, data_dir, "swap_quotes"), quote_asset, decimals
    )
    return publish_prices(
        validated_quotes, output_dir or new_scratch_path(spark, "quotes")
    )
