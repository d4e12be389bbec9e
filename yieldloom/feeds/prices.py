"""Decoder for the price feed: a list of ``{assetId, price}`` records denominated in the quote asset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.feeds.replies import (
    EXTREMES,
    filter_by_feed,
    parse_replies,
    payload,
    restored,
)
from yieldloom.functions.numbers import parse_double
from yieldloom.operators.joins import salted_lookup_join
from yieldloom.operators.latest import last_per_key
from yieldloom.sources.inputs import read_table
from yieldloom.sources.registry import numeric_asset_id, known_symbol

# NaN and +infinity denote an unknown price; unlike other non-numeric values, they do not invalidate the poll.
UNKNOWN_PRICE_PATTERN = r"(?i)\A\s*(?:[+-]?nan|\+?inf(?:inity)?)\s*\z"


def quoted_prices(parsed: DataFrame) -> DataFrame:
    """Return the last ``price_usdt`` per poll and asset id, with any validation error in ``fault``.

    Records missing ``assetId`` or ``price`` are collapsed into one row per poll with a null asset id.
    """
    price_array = payload("prices", "struct<assetId: variant, price: variant>")
    is_complete = F.isnotnull("record.assetId") & F.isnotnull("record.price")
    records = (
        filter_by_feed(parsed, "prices")
        .select(
            "batch_id",
            "request_key",
            EXTREMES,
            F.posexplode(price_array).alias("index", "record"),
        )
        .select(
            "batch_id",
            "request_key",
            "index",
            F.when(is_complete, F.col("record.assetId").try_cast("string")).alias(
                "asset_id"
            ),
            F.col("record.price").try_cast("string").alias("text"),
            is_complete.alias("complete"),
            EXTREMES,
        )
        .transform(restored, "asset_id")
    )
    latest_records = last_per_key(
        records,
        ["batch_id", "asset_id"],
        ["request_key", "index"],
        complete=F.bool_and("complete"),
    )
    price = F.col("price_usdt")
    validation_error = (
        F.when(~F.col("complete"), "incomplete_record")
        .when(price < 0, "negative_price")
        .when(
            price.isNull() & ~F.col("text").rlike(UNKNOWN_PRICE_PATTERN),
            "unreadable_price",
        )
    )
    prices = latest_records.withColumn("price_usdt", parse_double(F.col("text")))
    return prices.select(
        "batch_id", "asset_id", "price_usdt", validation_error.alias("fault")
    )


def get_registered_prices(
    prices: DataFrame, registry: DataFrame, id_bound: int | None = None
) -> DataFrame:
    """Join non-zero prices to every matching registry row, optionally keeping only ids below ``id_bound``."""
    registry_rows = registry.select(
        "line_no", "asset_id", known_symbol().alias("symbol")
    )
    if id_bound is not None:
        registry_rows = registry_rows.filter(numeric_asset_id() < id_bound)
    non_zero_prices = prices.filter(~F.col("price_usdt").eqNullSafe(0.0))
    return salted_lookup_join(
        registry_rows, non_zero_prices, ["asset_id"], spread_by=["line_no"], how="inner"
    )


def find_rejected_polls(prices: DataFrame, registered_prices: DataFrame) -> DataFrame:
    """Return a rejection ``reason`` per poll with an incomplete record or an invalid price for a registered asset."""
    candidates = prices.filter("fault = 'incomplete_record'").unionByName(
        registered_prices.select(*prices.columns)
    )
    return (
        candidates.filter(F.isnotnull("fault"))
        .groupBy("batch_id")
        .agg(F.min("fault").alias("reason"))
    )


def price_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode price replies into one price per asset and poll, including unregistered assets and flagging errors."""
    prices = quoted_prices(
        parse_replies(read_table(spark, data_dir, "feed_replies"), "prices")
    )
    return prices.filter(F.isnotnull("asset_id"))
