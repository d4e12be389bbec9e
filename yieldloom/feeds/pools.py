"""Decoders for the exchange feeds: pools, liquidity positions, fee APR and farming APR."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.feeds.replies import (
    EXTREMES,
    OVERSIZED,
    REQUEST_KEY_COLUMNS,
    get_rejected_entries,
    good_body,
    filter_by_feed,
    oversized_payload,
    parse_replies,
    payload,
    get_poll_times,
    reports_success,
    restored,
    with_poll_time,
)
from yieldloom.functions import documents
from yieldloom.functions.markets import (
    POOL_STATE_COLUMNS,
    TOKEN_AMOUNT_COLUMNS,
    with_token_amounts,
)
from yieldloom.functions.numbers import finite_or_null, parse_double, parse_int
from yieldloom.operators.joins import (
    find_hot_keys,
    count_rows_per_key,
    salted_lookup_join,
)
from yieldloom.session import built_once
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.warehouse import Warehouse

# Numbers arrive as strings and may be very long, so leaf fields are read as strings and validated afterwards.
TOKEN_SCHEMA = "struct<id: string, symbol: string, name: string, decimals: string>"
POOL_SCHEMA = f"""struct<
    id: variant, token0: {TOKEN_SCHEMA}, token1: {TOKEN_SCHEMA},
    liquidity: string, sqrtPrice: string, tick: string, txCount: string, volumeUSD: string, feesUSD: string,
    poolHourData: array<struct<volumeUSD: string, feesUSD: string>>
>"""
TICK_SCHEMA = "struct<tickIdx: string>"
POSITION_SCHEMA = f"struct<id: string, tickLower: {TICK_SCHEMA}, tickUpper: {TICK_SCHEMA}, liquidity: string>"
FARM_SCHEMA = "struct<apr: string, tokenRewards: map<string,variant>>"

REQUIRED_COLUMNS = (
    "pool_id",
    "token0_decimals",
    "token1_decimals",
    "liquidity",
    "sqrt_price",
    "tick",
    "tx_count",
    "volume_usd_current",
    "fees_usd_current",
)
TEXT_COLUMNS = (
    "pool_id",
    "token0_id",
    "symbol",
    "token0_name",
    "token1_id",
    "token1_symbol",
    "token1_name",
)
HISTORY_COLUMNS = ("volume_usd_24h_ago", "fees_usd_24h_ago")
POSITION_COLUMNS = (
    "tick_lower",
    "tick_upper",
    "liquidity",
    "sqrt_price",
    "token0_decimals",
    "token1_decimals",
)


def pool_entries(parsed: DataFrame) -> DataFrame:
    """Return one typed row per pool, with its 1-based index in ``pos`` and its first invalid column in ``flaw``."""
    reply_columns = "batch_id", "request_key", EXTREMES
    entries = filter_by_feed(parsed, "pools").select(
        *reply_columns,
        F.posexplode(payload("pools", POOL_SCHEMA)).alias("index", "pool"),
    )
    typed_entries = restored(
        entries.select(*reply_columns, *_pool_columns()), *TEXT_COLUMNS
    )
    invalid_column = F.coalesce(
        _first_null_column(*REQUIRED_COLUMNS),
        F.when(F.col("has_history"), _first_null_column(*HISTORY_COLUMNS)),
    )
    return typed_entries.withColumn("flaw", invalid_column).drop("has_history")


@built_once
def _pool_columns() -> tuple[Column, ...]:
    stats_24h_ago = F.get("pool.poolHourData", 0)
    return (
        (F.col("index") + 1).alias("pos"),
        F.when(
            documents.is_text(F.col("pool.id")), F.col("pool.id").try_cast("string")
        ).alias("pool_id"),
        F.col("pool.token0.id").alias("token0_id"),
        F.col("pool.token0.symbol").alias("symbol"),
        F.col("pool.token0.name").alias("token0_name"),
        parse_int(F.col("pool.token0.decimals")).alias("token0_decimals"),
        F.col("pool.token1.id").alias("token1_id"),
        F.col("pool.token1.symbol").alias("token1_symbol"),
        F.col("pool.token1.name").alias("token1_name"),
        parse_int(F.col("pool.token1.decimals")).alias("token1_decimals"),
        parse_double(F.col("pool.liquidity")).alias("liquidity"),
        parse_double(F.col("pool.sqrtPrice")).alias("sqrt_price"),
        parse_int(F.col("pool.tick")).alias("tick"),
        parse_int(F.col("pool.txCount")).alias("tx_count"),
        parse_double(F.col("pool.volumeUSD")).alias("volume_usd_current"),
        parse_double(stats_24h_ago["volumeUSD"]).alias("volume_usd_24h_ago"),
        parse_double(F.col("pool.feesUSD")).alias("fees_usd_current"),
        parse_double(stats_24h_ago["feesUSD"]).alias("fees_usd_24h_ago"),
        (F.size("pool.poolHourData") > 0).alias("has_history"),
    )


@built_once
def _first_null_column(*names: str) -> Column:
    """Return the name of the first null column among ``names``."""
    return F.coalesce(*(F.when(F.isnull(name), name) for name in names))


def get_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the pools or positions that passed validation."""
    return entries.filter(F.isnull("flaw")).drop("flaw")


def get_malformed_entries(
    parsed: DataFrame, feed: str, entries: DataFrame
) -> DataFrame:
    """Return malformed pools or positions to quarantine individually; the rest of their poll is still stored."""
    malformed_entries = entries.filter(F.isnotnull("flaw")).withColumn(
        "reason", F.expr("'bad_' || flaw")
    )
    return get_rejected_entries(parsed, feed, malformed_entries)


def position_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per position, with its ``flaw`` if any. Pool state comes from each reply's first position."""
    exploded_positions = F.posexplode(payload("positions", POSITION_SCHEMA)).alias(
        "index", "entry"
    )
    replies = filter_by_feed(parsed, "positions").withColumns(_pool_state_columns())
    entries = replies.select(
        "batch_id", "request_key", EXTREMES, *POOL_STATE_COLUMNS, exploded_positions
    )
    typed_entries = restored(
        entries.select("batch_id", "request_key", EXTREMES, *_position_columns()),
        "position_id",
    )
    return typed_entries.withColumn("flaw", _first_null_column(*POSITION_COLUMNS))


@built_once
def _pool_state_columns() -> dict[str, Column]:
    first_position = F.coalesce(
        F.try_variant_get("document", "$.data.positions[0]", "variant"),
        F.get(oversized_payload("positions", F.col(OVERSIZED)), 0),
    )

    def get_pool_field(path: str) -> Column:
        return documents.text_at(first_position, f"$.pool.{path}")

    return {
        "sqrt_price": parse_double(get_pool_field("sqrtPrice")),
        "token0_decimals": parse_int(get_pool_field("token0.decimals")),
        "token1_decimals": parse_int(get_pool_field("token1.decimals")),
    }


@built_once
def _position_columns() -> tuple[Column, ...]:
    return (
        (F.col("index") + 1).alias("pos"),
        F.col("entry.id").alias("position_id"),
        parse_int(F.col("entry.tickLower.tickIdx")).alias("tick_lower"),
        parse_int(F.col("entry.tickUpper.tickIdx")).alias("tick_upper"),
        parse_double(F.col("entry.liquidity")).alias("liquidity"),
        *map(F.col, POOL_STATE_COLUMNS),
        F.isnotnull("entry").alias("is_object"),
    )


def build_position_rows(entries: DataFrame) -> DataFrame:
    """The entries that are objects at all, with null for whatever cannot be read."""
    return entries.filter("is_object").drop("is_object", "flaw")


def pool_aprs(parsed: DataFrame) -> DataFrame:
    """Return fee APR, farming APR and rewards per poll and case-sensitive pool id.

    If a pool appears on several pages of a feed, the last page takes precedence.
    """

    def explode_entries(feed: str, entries_by_pool: Column) -> DataFrame:
        exploded_entries = F.explode(
            F.when(reports_success(feed), entries_by_pool)
        ).alias("pool_id", "entry")
        return filter_by_feed(parsed, feed).select(
            *REQUEST_KEY_COLUMNS, EXTREMES, exploded_entries
        )

    def get_last_page_value(feed: str, column_name: str) -> Column:
        return F.max_by(
            column_name, F.when(F.col("feed") == feed, F.col("request_key"))
        )

    fee_aprs = explode_entries("pool_apr", payload("pool_apr", "string")).withColumn(
        "apr", parse_double(F.col("entry"))
    )
    farming_aprs = explode_entries("farming_apr", _parse_marked_farms()).withColumns(
        {
            "apr": parse_double(F.col("entry.apr")),
            "rewards": documents.unmarked_json("entry.tokenRewards"),
            "n_rewards": F.size("entry.tokenRewards"),
        }
    )
    return (
        fee_aprs.drop("entry")
        .unionByName(farming_aprs.drop("entry"), allowMissingColumns=True)
        .transform(restored, "pool_id", "rewards")
        .groupBy("batch_id", "pool_id")
        .agg(
            get_last_page_value("pool_apr", "apr").alias("pools_apr"),
            get_last_page_value("farming_apr", "apr").alias("farming_apr"),
            F.coalesce(
                get_last_page_value("farming_apr", "rewards"), F.lit("{}")
            ).alias("token_rewards"),
            F.greatest(get_last_page_value("farming_apr", "n_rewards"), F.lit(0)).alias(
                "reward_tokens"
            ),
        )
    )


@built_once
def _parse_marked_farms() -> Column:
    """Re-parse a reply's farms so that unquoted non-finite numbers in their rewards are preserved."""
    parsed_whole = documents.members(
        F.try_parse_json(documents.mark_non_finite(good_body())),
        "$.result.pools",
        FARM_SCHEMA,
    )
    parsed_per_entry = oversized_payload(
        "farming_apr", documents.mark_non_finite(F.col(OVERSIZED))
    )
    return F.coalesce(
        parsed_per_entry.try_cast(f"map<string,{FARM_SCHEMA}>"), parsed_whole
    )


def build_pool_rows(
    pools: DataFrame, positions: DataFrame, aprs: DataFrame
) -> DataFrame:
    """Enrich valid pools with reserves, APRs and 24-hour changes from the same poll.

    The join keys differ: positions are requested by lowercase pool id, whereas the APR feeds keep the original case.
    """
    reserves = (
        with_token_amounts(positions)
        .groupBy("batch_id", F.col("request_key").alias("pool_key"))
        .agg(
            *(
                F.sum(F.when(F.col("liquidity") > 0, F.col(name))).alias(name)
                for name in TOKEN_AMOUNT_COLUMNS
            )
        )
    )
    salt_columns = ["request_key", "pos"]
    apr_join_keys = ["batch_id", "pool_id"]
    reserve_join_keys = ["batch_id", "pool_key"]
    keyed_pools = pools.withColumn("pool_key", F.lower("pool_id"))
    # One skew check covers both joins: an id can be a hot key only if its lowercase form is.
    if (
        hot_keys := find_hot_keys(count_rows_per_key(keyed_pools, reserve_join_keys))
    ) is None:
        joined = keyed_pools.join(aprs, apr_join_keys, "left").join(
            reserves, reserve_join_keys, "left"
        )
    else:
        joined = salted_lookup_join(
            salted_lookup_join(keyed_pools, aprs, apr_join_keys, salt_columns),
            reserves,
            reserve_join_keys,
            salt_columns,
            sizes=hot_keys,
        )
    lookup_columns = (*TOKEN_AMOUNT_COLUMNS, "pools_apr", "farming_apr")
    zero_filled_columns = {
        name: finite_or_null(F.coalesce(name, F.lit(0.0))) for name in lookup_columns
    }
    derived_columns = {
        "final_apr": finite_or_null(F.col("pools_apr") + F.col("farming_apr")),
        "volume_usd_24h": finite_or_null(
            F.col("volume_usd_current") - F.col("volume_usd_24h_ago")
        ),
        "fees_usd_24h": finite_or_null(
            F.col("fees_usd_current") - F.col("fees_usd_24h_ago")
        ),
        "token_rewards": F.coalesce("token_rewards", F.lit("{}")),
    }
    return (
        joined.withColumns(zero_filled_columns)
        .withColumns(derived_columns)
        .drop("pool_key", "reward_tokens")
    )


def pool_decode(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten all raw pool replies into typed rows, quarantining malformed pools individually."""
    replies = read_table(spark, data_dir, "feed_replies")
    parsed = parse_replies(replies, "pools")
    warehouse = warehouse or Warehouse.fresh(spark)
    entries = checkpointed(pool_entries(parsed))
    unreported_entries = warehouse.table("set_aside").new_batches(
        entries, "pool_decode"
    )
    warehouse.set_aside(
        "pool_decode", get_malformed_entries(parsed, "pools", unreported_entries)
    )
    return with_poll_time(get_valid_entries(entries), get_poll_times(replies))


def position_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all raw position replies into rows of tick bounds, liquidity and pool state."""
    return build_position_rows(
        position_entries(
            parse_replies(read_table(spark, data_dir, "feed_replies"), "positions")
        )
    )


def pool_apr_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both APR feeds into one row of fee APR, farming APR and rewards per pool and poll."""
    return pool_aprs(
        parse_replies(
            read_table(spark, data_dir, "feed_replies"), "pool_apr", "farming_apr"
        )
    )
