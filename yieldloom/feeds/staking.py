"""Decode the staking feed: the terms and price of each staking token."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.feeds.replies import (
    EXTREMES,
    get_rejected_entries,
    filter_by_feed,
    parse_replies,
    payload,
    get_poll_times,
    restored,
    with_poll_time,
)
from yieldloom.functions.names import missing_to_null
from yieldloom.functions.numbers import parse_rounded
from yieldloom.schemas import STAKING_ASSETS, TEXT
from yieldloom.session import built_once
from yieldloom.sources.inputs import read_table

# Maps each column to its source field and the default used when that field is absent.
FIELDS = {
    "contract_address": ("contractAddress", ""),
    "symbol": ("symbol", ""),
    "slug": ("slug", ""),
    "base_slug": ("baseSlug", ""),
    "unstaking_time": ("unstakingTime", "0"),
    "users": ("users", "0"),
    "apr": ("apr", "0"),
    "fee": ("fee", "10"),
    "price": ("price", "0"),
    "exchange_ratio": ("exchangeRatio", "1"),
    "supply": ("supply", "0"),
}


def staking_rows(parsed: DataFrame) -> DataFrame:
    """Return one typed row per token, with its position ``pos``. Defaults do not apply to explicit nulls."""
    tokens = payload("staking", "map<string,string>")
    typed = (
        filter_by_feed(parsed, "staking")
        .select(
            "batch_id",
            "request_key",
            EXTREMES,
            F.posexplode(tokens).alias("index", "entry"),
        )
        .filter(F.isnotnull("entry"))
        .withColumn(
            "entry",
            F.transform_values("entry", lambda _, value: missing_to_null(value)),
        )
        .withColumns(
            {"pos": F.col("index") + 1}
            | {name: _get_text_or_default(*spec) for name, spec in FIELDS.items()}
        )
        .select("batch_id", "request_key", "pos", *map(_cast_column, FIELDS), EXTREMES)
    )
    return restored(
        typed, *(name for name in FIELDS if STAKING_ASSETS[name].dataType == TEXT)
    )


@built_once
def _get_text_or_default(field: str, default: str) -> Column:
    return F.when(F.map_contains_key("entry", field), F.col("entry")[field]).otherwise(
        default
    )


@built_once
def _cast_column(name: str) -> Column:
    data_type = STAKING_ASSETS[name].dataType
    return (
        F.col(name)
        if data_type == TEXT
        else parse_rounded(F.col(name), data_type).alias(name)
    )


def get_malformed_tokens(parsed: DataFrame) -> DataFrame:
    """Return quarantine rows for token entries that are not JSON objects."""
    tokens = payload("staking", "struct<>")
    entries = filter_by_feed(parsed, "staking").select(
        "batch_id", "request_key", F.posexplode(tokens).alias("index", "entry")
    )
    errors = entries.filter(F.isnull("entry")).withColumns(
        {"pos": F.col("index") + 1, "reason": F.lit("no_object")}
    )
    return get_rejected_entries(parsed, "staking", errors)


def staking_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all raw staking replies into typed rows, with defaults for absent fields."""
    replies = read_table(spark, data_dir, "feed_replies")
    return with_poll_time(
        staking_rows(parse_replies(replies, "staking")), get_poll_times(replies)
    )
