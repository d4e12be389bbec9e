"""Decode the farm feeds: a farm APR, a TVL series and a volume series for each asset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.feeds.replies import (
    EXTREMES,
    good_body,
    filter_by_feed,
    parse_replies,
    payload,
    restored,
)
from yieldloom.functions import documents
from yieldloom.functions.markets import SWAP_FEE, fee_apr
from yieldloom.functions.numbers import parse_double, round_to_cents
from yieldloom.operators.latest import last_per_key
from yieldloom.schemas import QUARANTINE, YIELD_MEASURES
from yieldloom.session import built_once
from yieldloom.sources.inputs import read_table
from yieldloom.sources.registry import (
    NO_SYMBOL,
    numeric_asset_id,
    get_latest_symbol_per_id,
)

ASSET_KEY = ("batch_id", "asset_id")
# Inclusive range of asset ids that are farmed on chain; pass it as ``id_range`` to keep only those.
FARMED_ID_RANGE = (1, 35)


def get_farm_entries(
    parsed: DataFrame, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return the last entry per poll and asset. Failed entries have a null ``farm_apr`` and keep their ``content``."""
    reply_cols = ("batch_id", "request_key", "reply_id", EXTREMES)
    entries = (
        filter_by_feed(parsed, "farm_apr")
        .select(*reply_cols, _entries())
        .selectExpr(
            *reply_cols,
            "index + 1 AS pos",
            "entry.key AS asset_id",
            "entry.value AS content",
        )
        .transform(restored, "asset_id", "content")
    )
    if id_range:
        entries = entries.filter(numeric_asset_id().between(*id_range))
    # Strip the quotes that Spark adds when it reads an unquoted non-finite number as a string.
    raw_content = F.regexp_replace(
        "content", rf'\A"({documents.NON_FINITE_PATTERN})"\z', "$1"
    )
    deduped = last_per_key(entries, ASSET_KEY, ["request_key"])
    return deduped.withColumns(
        {"farm_apr": parse_double(F.col("content")), "content": raw_content}
    )


@built_once
def _entries() -> Column:
    """Explode a body into one row per ``entry``, with its ``index`` in source order."""
    return F.posexplode(documents.ordered_members(good_body(), "string")).alias(
        "index", "entry"
    )


def asset_statistics(parsed: DataFrame) -> DataFrame:
    """Return the first TVL data point and the last volume data point for each poll and asset.

    Points are selected by array position, not by timestamp. A metric is null if it is missing or invalid.
    """

    def get_series_value(feed: str, field: str, position: int) -> Column:
        series = payload(feed, f"struct<{field}: string>")
        return F.when(
            F.col("feed") == feed, F.try_element_at(series, F.lit(position))[field]
        ).alias(field)

    points = filter_by_feed(parsed, "tvl", "volume").select(
        "batch_id",
        F.col("request_key").alias("asset_id"),
        get_series_value("tvl", "tvl_usd", 1),
        get_series_value("volume", "volume_usd", -1),
    )
    metrics = (
        F.max(parse_double(F.col(name))).alias(name)
        for name in ("tvl_usd", "volume_usd")
    )
    return points.groupBy(*ASSET_KEY).agg(*metrics)


def build_yield_rows(
    farms: DataFrame, statistics: DataFrame, registry: DataFrame, fee: float = SWAP_FEE
) -> DataFrame:
    """Look up the symbol and compute the fee APR and total APR of every farmed asset.

    A missing TVL or volume defaults to 0. The total is computed before rounding.
    """
    valid_farms = farms.filter(F.isnotnull("farm_apr"))
    # An asset has at most one row per poll here, so neither join has a hot key.
    joined = valid_farms.join(statistics, list(ASSET_KEY), "left").join(
        get_latest_symbol_per_id(registry), "asset_id", "left"
    )
    return (
        joined.fillna(0.0, ["tvl_usd", "volume_usd"])
        .withColumn("pool_apr", fee_apr(F.col("tvl_usd"), F.col("volume_usd"), fee))
        .withColumn("total_apr", F.col("farm_apr") + F.col("pool_apr"))
        .select(
            "batch_id",
            "request_key",
            "pos",
            "asset_id",
            F.when(F.isnull("n_lines"), NO_SYMBOL)
            .otherwise(F.col("symbol"))
            .alias("symbol"),
            *(round_to_cents(name).alias(name) for name in YIELD_MEASURES),
        )
    )


def get_failed_farms(parsed: DataFrame, farms: DataFrame) -> DataFrame:
    """Return quarantine rows for entries without a valid APR, with reason ``farm_error`` if they report an error."""
    objects = payload("farm_apr", "struct<error: variant>")
    error_asset_ids = F.map_keys(
        F.map_filter(objects, lambda _, entry: entry["error"].isNotNull())
    )
    errors = filter_by_feed(parsed, "farm_apr").select(
        "reply_id", EXTREMES, F.explode(error_asset_ids).alias("asset_id")
    )
    errors = restored(errors, "asset_id")
    failed = farms.filter(F.isnull("farm_apr"))
    with_reason = failed.join(
        errors.withColumn("reason", F.lit("farm_error")),
        ["reply_id", "asset_id"],
        "left",
    )
    quarantine_cols = {
        "level": F.lit("entry"),
        "feed": F.lit("farm_apr"),
        "entry": F.col("asset_id"),
    }
    return (
        with_reason.fillna("not_a_number", ["reason"])
        .withColumns(quarantine_cols)
        .select(*QUARANTINE.names)
    )


def farm_apr_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the farm replies into one APR per asset and poll, keeping the raw content of failed entries."""
    farms = get_farm_entries(
        parse_replies(read_table(spark, data_dir, "feed_replies"), "farm_apr")
    )
    return farms.select(
        *ASSET_KEY,
        "farm_apr",
        F.when(F.isnull("farm_apr"), F.col("content")).alias("failure"),
    )


def asset_stats_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the TVL and volume replies per asset and poll, distinguishing a failed fetch (null) from a true zero."""
    return asset_statistics(
        parse_replies(read_table(spark, data_dir, "feed_replies"), "tvl", "volume")
    )
