"""Yield and concentrated-liquidity formulas. Rates are in percent."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fraction of each swap that the farmed pools pay to their liquidity providers.
SWAP_FEE = 0.0025
DAYS_PER_YEAR = 365
# Adjacent ticks differ by this price ratio; pools report the square root of the price scaled by 2^96.
TICK_RATIO = 1.0001
SQRT_PRICE_SCALE = 2.0**96

TICK_BOUND_COLUMNS = ("tick_lower", "tick_upper")
POOL_STATE_COLUMNS = ("sqrt_price", "token0_decimals", "token1_decimals")
TOKEN_AMOUNT_COLUMNS = ("amount_token0", "amount_token1")


def fee_apr(tvl: Column, daily_volume: Column, fee_rate: float = SWAP_FEE) -> Column:
    """Annualize daily swap fees as a percentage of TVL. Return 0 if TVL is zero or negative."""
    return F.when(tvl <= 0, 0.0).otherwise(
        F.try_divide(daily_volume * fee_rate * DAYS_PER_YEAR, tvl) * 100
    )


def site_apy() -> Column:
    """Return the total APY reported by the site, falling back to base APY plus reward APY."""
    return F.coalesce(F.col("apy"), F.col("apy_base") + F.col("apy_reward"))


def tick_to_sqrt_price(tick: Column) -> Column:
    """Return the square root of the price at a tick."""
    return F.sqrt(F.pow(TICK_RATIO, tick))


def with_token_amounts(positions_df: DataFrame) -> DataFrame:
    """Add ``TOKEN_AMOUNT_COLUMNS`` with the decimal-adjusted token amounts of each liquidity position.

    Requires ``liquidity``, ``TICK_BOUND_COLUMNS`` (in either order) and ``POOL_STATE_COLUMNS``. Both amounts
    are null if any tick bound or pool state value is null. A position holds only token 0 when the price is
    below its range and only token 1 when it is above. Arithmetic outside the double range produces a
    non-finite amount, which propagates to any sum that includes it.
    """
    sqrt_lower = F.col("_low")
    sqrt_upper = F.col("_high")
    liquidity = F.col("liquidity")
    sqrt_price = F.least(
        F.greatest(F.col("sqrt_price") / SQRT_PRICE_SCALE, sqrt_lower), sqrt_upper
    )
    raw_amounts = (
        F.try_divide(liquidity * (sqrt_upper - sqrt_price), sqrt_price * sqrt_upper),
        liquidity * (sqrt_price - sqrt_lower),
    )
    has_inputs = reduce(
        and_, map(F.isnotnull, (*TICK_BOUND_COLUMNS, *POOL_STATE_COLUMNS))
    )
    amounts = {
        name: F.when(
            has_inputs,
            F.coalesce(F.try_divide(amount, F.pow(10.0, decimals)), F.lit(math.nan)),
        )
        for name, amount, decimals in zip(
            TOKEN_AMOUNT_COLUMNS, raw_amounts, POOL_STATE_COLUMNS[1:], strict=True
        )
    }
    sqrt_bounds = {
        "_low": tick_to_sqrt_price(F.least(*TICK_BOUND_COLUMNS)),
        "_high": tick_to_sqrt_price(F.greatest(*TICK_BOUND_COLUMNS)),
    }
    return positions_df.withColumns(sqrt_bounds).withColumns(amounts).drop(*sqrt_bounds)


def exchange_rate(sqrt_price: Column, decimals0: Column, decimals1: Column) -> Column:
    """Return the price of a pool's token 0 in units of token 1, before fees."""
    unscaled_sqrt_price = sqrt_price / SQRT_PRICE_SCALE
    return (
        unscaled_sqrt_price
        * unscaled_sqrt_price
        * F.pow(10.0, decimals0.cast("long") - decimals1)
    )
