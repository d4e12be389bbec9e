"""Reports on stored liquidity pools and the token graph they form."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions import documents
from yieldloom.functions.markets import DAYS_PER_YEAR, exchange_rate
from yieldloom.functions.numbers import finite_or_null, is_positive, parse_double
from yieldloom.operators.graph import connected_components, propagate_from_seeds
from yieldloom.operators.joins import Measured, count_rows_per_key, salted_lookup_join
from yieldloom.operators.latest import last_per_day, latest_batch
from yieldloom.plans.current import price_precedence
from yieldloom.session import run_together
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed


def compute_pool_values(pools: DataFrame, price_lookup: DataFrame) -> DataFrame:
    """Compute each pool row's TVL from its reserves and token prices, and its fee APR relative to that TVL."""
    id_cols = ("row_id", "pool_id", "symbol", "token1_symbol")
    pools, prices = run_together(
        pools.sparkSession,
        lambda: checkpointed(
            pools.select(*id_cols, "amount_token0", "amount_token1", "fees_usd_24h")
        ),
        lambda: Measured.of(
            price_lookup.select("price_key", F.col("price").cast("double"))
        ),
    )
    priced_df = keyed_df = pools.withColumns(
        {"key0": F.lower("symbol"), "key1": F.lower("token1_symbol")}
    )
    for join_key, price_col in (("key0", "price0"), ("key1", "price1")):
        priced_df = prices.renamed(join_key, price_col).attach_to(
            priced_df,
            [join_key],
            ["row_id"],
            sizes=count_rows_per_key(keyed_df, [join_key]),
        )
    tvl = finite_or_null(
        F.col("amount_token0") * F.col("price0")
        + F.col("amount_token1") * F.col("price1")
    )
    fee_apr = F.when(
        tvl > 0, finite_or_null(F.col("fees_usd_24h") * DAYS_PER_YEAR / tvl * 100)
    )
    return priced_df.select(
        *id_cols, "price0", "price1", tvl.alias("tvl_usd"), fee_apr.alias("fee_apr")
    )


def summarize_rewards(pools: DataFrame) -> DataFrame:
    """Aggregate pool count and mean and max APR by day and reward token, using each pool's latest row per day."""
    documents.allow_duplicate_keys(pools.sparkSession)
    # Older rows store the reward map as single-quoted JSON.
    rewards = documents.members(
        documents.parse(F.col("text"), single_quotes=True), kind="string"
    )
    return (
        last_per_day(pools, F.lower("pool_id"), text=F.col("token_rewards"))
        .select("day", F.explode(rewards).alias("reward_token", "rate"))
        .withColumn("rate", parse_double(F.col("rate")))
        .groupBy("day", "reward_token")
        .agg(
            F.count("rate").alias("n_pools"),
            F.avg("rate").alias("mean_apr"),
            F.max("rate").alias("max_apr"),
        )
        .filter(F.col("n_pools") > 0)
    )


def _get_token_pairs(pools: DataFrame, *extra_cols: Column | str) -> DataFrame:
    token_cols = (F.lower("token0_id").alias("a"), F.lower("token1_id").alias("b"))
    return checkpointed(pools.select(*token_cols, "liquidity", *extra_cols))


def _filter_tradable(pairs: DataFrame) -> DataFrame:
    return pairs.dropna(subset=["a", "b"]).filter(is_positive("liquidity"))


def find_token_components(pools: DataFrame) -> DataFrame:
    """Label each token with the smallest token ID in its connected component, using pools with liquidity as edges."""
    pairs = _get_token_pairs(pools)
    tokens = (
        pairs.select(F.explode(F.array("a", "b")).alias("node")).dropna().distinct()
    )
    return connected_components(tokens, _filter_tradable(pairs)).withColumnRenamed(
        "node", "token_id"
    )


def compute_routed_prices(pools: DataFrame, price_lookup: DataFrame) -> DataFrame:
    """Price each token from the lookup table, falling back to the shortest path through pools to a priced token.

    Ties are broken by highest pool liquidity.
    """
    rate = exchange_rate(
        F.col("sqrt_price"), F.col("token0_decimals"), F.col("token1_decimals")
    )
    rate = F.when(is_positive("sqrt_price"), rate)
    pairs = _get_token_pairs(
        pools, "row_id", "symbol", "token1_symbol", rate.alias("rate")
    )

    def to_directed_edges(df: DataFrame) -> DataFrame:
        stack_expr = "stack(2, a, b, symbol, true, b, a, token1_symbol, false) AS (origin, target, name, is_token0)"
        return df.selectExpr("row_id", "liquidity", "rate", stack_expr)

    tokens = checkpointed(
        to_directed_edges(pairs)
        .filter(F.isnotnull("origin"))
        .groupBy(F.col("origin").alias("node"))
        .agg(F.max_by("name", F.struct("row_id", "is_token0")).alias("symbol"))
    )
    seeds = salted_lookup_join(
        tokens.withColumn("price_key", F.lower("symbol")),
        price_lookup.filter("price > 0"),
        ["price_key"],
        ["node"],
        how="inner",
    )
    edges = to_directed_edges(
        _filter_tradable(pairs).filter(F.isnotnull("rate"))
    ).select(
        "origin",
        "target",
        "is_token0",
        "rate",
        F.col("row_id").alias("link_id"),
        F.struct("liquidity", F.bitwise_not("row_id").alias("seniority")).alias(
            "preference"
        ),
    )
    target_price = F.when(F.col("is_token0"), F.try_divide("value", "rate")).otherwise(
        F.col("value") * F.col("rate")
    )
    routed_df = propagate_from_seeds(
        seeds.select("node", F.col("price").cast("double").alias("value")),
        edges,
        target_price,
    )
    return tokens.join(routed_df, "node", "left").select(
        F.col("node").alias("token_id"),
        "symbol",
        "hops",
        F.col("link_id").alias("via_row_id"),
        finite_or_null("value").alias("price"),
    )


def _read_current_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_batch(read_table(spark, data_dir, "pool_metrics"))


def pool_tvl_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current pool's TVL at current prices, since the unified table has no TVL for pools."""
    return compute_pool_values(
        _read_current_pools(spark, data_dir), price_precedence(spark, data_dir)
    )


def reward_token_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily pool counts and APRs for each farming reward token."""
    return summarize_rewards(read_table(spark, data_dir, "pool_metrics"))


def token_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of tokens that can be swapped for one another through the current pools."""
    return find_token_components(_read_current_pools(spark, data_dir))


def token_route_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price tokens that no feed covers by propagating known prices through pool exchange rates."""
    return compute_routed_prices(
        _read_current_pools(spark, data_dir), price_precedence(spark, data_dir)
    )
