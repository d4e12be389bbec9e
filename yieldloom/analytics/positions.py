"""Reports on the exports of concentrated-liquidity positions.

Rows with the same batch id and position id are duplicates. Mixed-case pool ids are normalized to lowercase.
Positions can be heavily skewed by pool, so only pools classified as small are processed in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.functions.markets import (
    TICK_BOUND_COLUMNS,
    POOL_STATE_COLUMNS,
    TOKEN_AMOUNT_COLUMNS,
    with_token_amounts,
)
from yieldloom.functions.numbers import (
    UP_TO_38_DIGITS_PATTERN,
    finite_or_null,
    parse_digits,
    parse_double,
    is_positive_text,
)
from yieldloom.operators.batches import compare_with_previous_batch
from yieldloom.operators.joins import (
    apply_by_size,
    broadcast_if_small,
    count_rows_per_key,
)
from yieldloom.operators.latest import top_n_per_group
from yieldloom.operators.ordered import (
    Ordering,
    PreviousValue,
    RunningSum,
    scan_by_size,
)
from yieldloom.schemas import INTEGER_AMOUNT
from yieldloom.sources.inputs import read_table

POOL_KEY = ["batch_id", "pool_id"]
# Per-request limits of the exchange's API.
POOLS_PER_REQUEST = 55
POSITIONS_PER_REQUEST = 1_000
# Liquidity is split into five eight-digit limbs for exact multi-precision summation.
LIMBS = [f"limb{index}" for index in range(5)]
LIMB_DIGITS = 8


def _normalize_pool_id(positions: DataFrame) -> DataFrame:
    return positions.withColumn("pool_id", F.lower("pool_id"))


def _decimals() -> list[Column]:
    return [
        F.col(f"{token}.decimals").alias(f"{token}_decimals")
        for token in ("token0", "token1")
    ]


def get_active_positions(positions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the keys and given columns of positions with positive liquidity, deduplicated per batch."""
    active = _normalize_pool_id(positions).filter(is_positive_text(F.col("liquidity")))
    return active.select(*POOL_KEY, "position_id", *columns).distinct()


def compute_position_amounts(positions: DataFrame) -> DataFrame:
    """Compute each active position's token amounts at its own row's price; both are null unless both are finite."""
    numeric_columns = (
        F.col("liquidity").try_cast("double"),
        parse_double(F.col("sqrt_price")).alias("sqrt_price"),
    )
    amounts = with_token_amounts(
        get_active_positions(
            positions, *numeric_columns, *TICK_BOUND_COLUMNS, *_decimals()
        )
    )
    is_valid = (
        finite_or_null("amount_token0").isNotNull()
        & finite_or_null("amount_token1").isNotNull()
    )
    amount_columns = (
        F.when(is_valid, F.col(name)).alias(name) for name in TOKEN_AMOUNT_COLUMNS
    )
    return amounts.select("batch_id", "position_id", "pool_id", *amount_columns)


def compute_reserves(positions: DataFrame) -> DataFrame:
    """Sum token amounts per batch and pool, at the price reported by the active position with the lowest id.

    Both amounts are 0 if the pool has no active positions or that position is missing the pool state.
    """
    is_active = (
        is_positive_text(F.col("liquidity"))
        & F.isnotnull("tick_lower")
        & F.isnotnull("tick_upper")
    )
    # Null out excluded positions but keep their pool key, so pools with no active positions get a row of zeros.
    active_position = F.when(
        is_active,
        F.struct(
            "position_id", "liquidity", *TICK_BOUND_COLUMNS, "sqrt_price", *_decimals()
        ),
    )
    masked_positions = _normalize_pool_id(positions).select(
        *POOL_KEY, F.inline_outer(F.array(active_position))
    )
    # sqrt_price strings are long and slow to parse, so defer parsing until the pool's first position is known.
    pool_state = F.struct(
        parse_double(F.col("sqrt_price")).alias("sqrt_price"), *POOL_STATE_COLUMNS[1:]
    )

    def sum_token_amounts(priced: DataFrame) -> DataFrame:
        typed = priced.select(
            *POOL_KEY,
            "position_id",
            F.col("liquidity").try_cast("double"),
            *TICK_BOUND_COLUMNS,
            "state.*",
        )
        sums = (
            finite_or_null(F.coalesce(F.sum(name), F.lit(0.0))).alias(name)
            for name in TOKEN_AMOUNT_COLUMNS
        )
        return (
            with_token_amounts(typed)
            .groupBy(*POOL_KEY)
            .agg(F.count("position_id").alias("n_active"), *sums)
        )

    def aggregate_small_pools(df: DataFrame) -> DataFrame:
        pool_window = Window.partitionBy(*POOL_KEY).orderBy("position_id")
        deduplicated = df.withColumn(
            "before", F.lag("position_id").over(pool_window)
        ).filter("(position_id = before) IS NOT TRUE")
        first_state = F.when(
            F.isnull("before") & F.isnotnull("position_id"), pool_state
        )
        cumulative_window = pool_window.rowsBetween(Window.unboundedPreceding, 0)
        return sum_token_amounts(
            deduplicated.withColumn(
                "state", F.first(first_state, ignorenulls=True).over(cumulative_window)
            )
        )

    def aggregate_large_pools(df: DataFrame) -> DataFrame:
        candidate_states = df.groupBy(*POOL_KEY, *POOL_STATE_COLUMNS).agg(
            F.min("position_id").alias("position_id")
        )
        pool_states = candidate_states.groupBy(*POOL_KEY).agg(
            F.min_by(pool_state, "position_id").alias("state")
        )
        return sum_token_amounts(
            df.drop(*POOL_STATE_COLUMNS)
            .distinct()
            .join(broadcast_if_small(pool_states), POOL_KEY)
        )

    return apply_by_size(
        masked_positions,
        POOL_KEY,
        aggregate_small_pools,
        aggregate_large_pools,
        count_rows_per_key(_normalize_pool_id(positions), POOL_KEY),
    )


def apply_fetch_limits(
    positions: DataFrame,
    max_pools: int = POOLS_PER_REQUEST,
    max_positions: int = POSITIONS_PER_REQUEST,
) -> DataFrame:
    """Limit each batch to its first pools and active positions by id, keeping each pool's untruncated count."""
    pools = _normalize_pool_id(positions).select(*POOL_KEY).distinct()
    top_pools = broadcast_if_small(
        top_n_per_group(pools, ["batch_id"], [F.asc("pool_id")], max_pools, "pool_rank")
    )
    active = get_active_positions(
        _normalize_pool_id(positions).join(top_pools, POOL_KEY), "pool_rank"
    )
    active_counts = active.groupBy(*POOL_KEY).agg(F.count("*").alias("n_active"))
    top_positions = top_n_per_group(
        active, POOL_KEY, [F.asc("position_id")], max_positions, "position_rank"
    )
    return top_positions.join(active_counts, POOL_KEY).select(
        "batch_id", "position_id", "pool_id", "pool_rank", "position_rank", "n_active"
    )


def compute_depth_curves(positions: DataFrame) -> DataFrame:
    """Compute the position count and exact active liquidity between consecutive tick bounds, per batch and pool."""
    liquidity = F.col("liquidity")
    is_valid = (
        liquidity.rlike(UP_TO_38_DIGITS_PATTERN)
        & liquidity.rlike("[1-9]")
        & (F.col("tick_lower") != F.col("tick_upper"))
    )
    ranges = (
        _normalize_pool_id(positions)
        .filter(is_valid)
        .select(*POOL_KEY, "position_id", *TICK_BOUND_COLUMNS, "liquidity")
    )
    return scan_by_size(
        ranges,
        POOL_KEY,
        _accumulate_tick_liquidity,
        count_rows_per_key(_normalize_pool_id(positions), POOL_KEY),
    )


def _accumulate_tick_liquidity(ranges: DataFrame, ordering: Ordering) -> DataFrame:
    """Compute running sums of the position and liquidity deltas at each tick, using ``ordering`` to group rows.

    Summing limbs is faster than summing wide decimals, and lets a tick interval whose liquidity overflows
    38 digits be null without affecting subsequent intervals.
    """
    digits = F.lpad("liquidity", len(LIMBS) * LIMB_DIGITS, "0")
    limbs = {
        limb: F.substring(digits, n * LIMB_DIGITS + 1, LIMB_DIGITS).cast("int")
        for n, limb in enumerate(LIMBS)
    }
    measures = {"n_positions": F.lit(1), **limbs}
    # In descending tick order, add a position at its upper bound and subtract it at its lower bound.
    signed_bounds = "stack(2, greatest(tick_lower, tick_upper), 1, least(tick_lower, tick_upper), -1) AS (tick, sign)"
    tick_deltas = (
        ranges.distinct()
        .withColumns(measures)
        .selectExpr(*POOL_KEY, *measures, signed_bounds)
        .groupBy(*POOL_KEY, "tick")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in measures))
        .withColumn("descent", -F.col("tick").cast("long"))
    )
    cumulative = ordering(tick_deltas, POOL_KEY, ["descent"]).with_columns(
        next_tick=PreviousValue(F.col("tick")),
        **{f"{name}_below": RunningSum(F.col(name)) for name in measures},
    )
    totals_above = {name: F.col(f"{name}_below") - F.col(name) for name in measures}
    active_liquidity = totals_above[LIMBS[0]].cast(INTEGER_AMOUNT)
    for limb in LIMBS[1:]:
        active_liquidity = F.try_add(
            F.try_multiply(active_liquidity, F.lit(10**LIMB_DIGITS)), totals_above[limb]
        )
    return cumulative.rows.select(
        *POOL_KEY,
        "tick",
        "next_tick",
        totals_above["n_positions"].alias("n_positions"),
        active_liquidity.alias("active_liquidity"),
    )


def detect_size_changes(positions: DataFrame) -> DataFrame:
    """Find liquidity changes since the previous batch. Missing rows count as 0; unparseable values are unknown."""
    size = F.struct(parse_digits(F.col("liquidity")).alias("size"))
    compared = compare_with_previous_batch(
        _normalize_pool_id(positions),
        ["position_id", "pool_id"],
        size,
        F.lit(0),
        positions,
    )

    def get_size(side: str) -> Column:
        return F.when(F.isnull(side), 0).otherwise(F.col(side)["size"])

    old, new = get_size("old"), get_size("new")
    change_type = (
        F.when(old == 0, "opened")
        .when(new == 0, "closed")
        .when(new > old, "increased")
        .otherwise("decreased")
    )
    return compared.filter(old != new).select(
        *POOL_KEY,
        "position_id",
        change_type.alias("change"),
        old.alias("old_liquidity"),
        new.alias("new_liquidity"),
    )


def compute_in_range_stats(positions: DataFrame) -> DataFrame:
    """Compute each position's in-range frequency, number of range exits and latest in-range status."""
    in_range = (F.col("pool_tick") >= F.least(*TICK_BOUND_COLUMNS)) & (
        F.col("pool_tick") < F.greatest(*TICK_BOUND_COLUMNS)
    )
    valid_positions = positions.dropna(subset=[*TICK_BOUND_COLUMNS, "pool_tick"])
    observations = get_active_positions(
        valid_positions.withColumn("in_range", in_range), "in_range"
    )
    # Each position has one row per batch at this point.
    was_in_range = F.lag("in_range").over(
        Window.partitionBy("position_id", "pool_id").orderBy("batch_id")
    )
    return (
        observations.withColumn("left_range", was_in_range & ~F.col("in_range"))
        .groupBy("pool_id", "position_id")
        .agg(
            F.count("*").alias("n_observed"),
            F.count_if("in_range").alias("n_in_range"),
            (F.count_if("in_range") / F.count("*")).alias("in_range_share"),
            F.count_if("left_range").alias("n_exits"),
            F.max_by("in_range", "batch_id").alias("last_in_range"),
        )
    )


def position_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token amounts held by each active position at its pool's price."""
    return compute_position_amounts(read_table(spark, data_dir, "pool_positions"))


def pool_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's reserves per batch by summing the token amounts of its active positions."""
    return compute_reserves(read_table(spark, data_dir, "pool_positions"))


def capped_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions a collector would fetch without pagination, to show truncation by the API limits."""
    return apply_fetch_limits(read_table(spark, data_dir, "pool_positions"))


def liquidity_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each pool's depth curve: the active liquidity between consecutive tick bounds."""
    return compute_depth_curves(read_table(spark, data_dir, "pool_positions"))


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect positions that were opened, resized or closed between consecutive batches."""
    return detect_size_changes(read_table(spark, data_dir, "pool_positions"))


def position_range_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each position was in range and therefore earning fees."""
    return compute_in_range_stats(read_table(spark, data_dir, "pool_positions"))
