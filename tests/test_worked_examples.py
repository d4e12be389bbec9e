"""Tests that check reports on small inputs against hand-calculated results."""

import math
from decimal import Decimal

import pytest

from tests.helpers import at, values
from tests.odd_tables import write_tables
from yieldloom.analytics.pool_hours import pool_daily_volume, pool_delta_24h
from yieldloom.analytics.positions import liquidity_depth, pool_reserves
from yieldloom.analytics.prices import price_daily_candles
from yieldloom.analytics.validators import validator_daily_health
from yieldloom.plans.current import (
    cross_protocol_join,
    price_precedence,
    site_staking_join,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables containing only the given rows and return its output rows, sorted."""

    def run_job(job, **tables):
        result_df = job(
            spark, write_tables(tmp_path, lambda name: tables.get(name, []))
        )
        return values(result_df, *result_df.columns)

    return run_job


def make_fact_rows(columns, *rows):
    """Build fact rows from ``(batch_id, *columns)`` tuples, with row IDs from 1 and ``created_at`` at the batch hour."""
    names = ["batch_id", *columns.split()]
    return [
        dict(zip(names, row, strict=True), row_id=n, created_at=at(row[0]))
        for n, row in enumerate(rows, 1)
    ]


def make_pool_hour_rows(*rows):
    return [
        {
            "record_id": n,
            "pool_id": pool,
            "period_start": at(hour),
            "volume_usd": volume,
            "fees_usd": fees,
        }
        for n, (pool, hour, volume, fees) in enumerate(rows)
    ]


def make_position_rows(*rows, **pool):
    names = ("position_id", "pool_id", "tick_lower", "tick_upper", "liquidity")
    return [dict(zip(names, row, strict=True), batch_id=1) | pool for row in rows]


def test_price_precedence_prefers_last_primary_then_first_fallback_in_latest_batch(run):
    primary = make_fact_rows(
        "symbol price_usdt",
        (1, "OLD", 9.0),
        (2, "DOT", 4.0),
        (2, "dot", 0.1),
        (2, "KSM", math.nan),
    )
    fallback = make_fact_rows(
        "symbol price",
        (1, "KSM", 1),
        (2, "ksm", 20),
        (2, "KSM", 30),
        (2, "DOT", 7),
        (3, "KSM", None),
    )
    expected = [("dot", Decimal("0.1"), "primary", 3), ("ksm", 20, "fallback", 2)]
    assert (
        run(price_precedence, asset_prices=primary, staking_assets=fallback) == expected
    )


def test_site_staking_join_uses_latest_common_batch(run):
    site = make_fact_rows("asset", (1, "Dót"), (1, "DOT "), (1, None), (2, "DOT"))
    staking = make_fact_rows(
        "symbol price", (1, "DOT", 4), (1, "dot", 5), (1, None, 6), (3, "DOT", 7)
    )
    pairs = [
        (*row[:2], row[-1])
        for row in run(site_staking_join, site_metrics=site, staking_assets=staking)
    ]
    assert pairs == [(1, 1, 4), (1, 2, 5), (2, None, None), (3, None, None)]


def test_cross_protocol_join_uses_latest_batch_of_each_side(run):
    site = make_fact_rows("asset", (1, "KSM"), (2, "DOT"), (2, "GLMR"))
    farms = make_fact_rows("symbol", (2, "GLMR"), (5, "dót"), (5, "KSM"), (5, "DOT"))
    assert [
        row[:2]
        for row in run(cross_protocol_join, site_metrics=site, asset_yields=farms)
    ] == [(2, 2), (2, 4)]


def test_24h_delta_uses_latest_report_23_to_25_hours_earlier(run):
    reports = make_pool_hour_rows(
        ("p", 0, 100, 1),
        ("p", 1, 999, 9),
        ("P", 1, 120, 2),
        ("p", 24, 150, 1),
        ("p", 26, 200, 5),
    )
    actual = run(
        pool_delta_24h,
        pool_hours=[*reports, reports[-1] | {"record_id": 9, "period_start": at(27)}],
    )
    expected_matches = [
        ("p", at(24), at(1), 120, 30, 2, -1),
        ("p", at(26), at(1), 120, 80, 2, 3),
    ]
    assert [row for row in actual if row[2]] == expected_matches and len(actual) == 5


def test_daily_volume_handles_counter_reset_small_decrease_and_gap(run):
    reports = make_pool_hour_rows(
        ("p", 0, 100, 10),
        ("p", 1, 160, 16),
        ("p", 2, math.nan, 0),
        ("p", 24, 80, 8),
        ("p", 30, 30, 9),
    )
    expected = [("p", at(0).date(), 2, 60, 6, 0), ("p", at(24).date(), 2, -50, -7, 1)]
    assert run(pool_daily_volume, pool_hours=reports) == expected


def test_reserves_sum_positions_below_within_and_above_current_price(run):
    pool = {
        "sqrt_price": str(2**96),
        "token0": {"decimals": 1},
        "token1": {"decimals": 2},
    }
    rows = [
        (1, "P", 2, -2, "10001"),
        (2, "p", 0, 2, "20002"),
        (3, "p", -2, 0, "30003"),
        (4, "p", 0, 2, "0"),
    ]
    # The sqrt price is 1, and 1.0001 two ticks away, so each 10,001 of liquidity holds one base unit per side.
    expected = [(1, "p", 3, pytest.approx(0.3), pytest.approx(0.04)), (1, "q", 0, 0, 0)]
    assert (
        run(
            pool_reserves,
            pool_positions=make_position_rows(
                *rows, rows[0], (5, "q", None, 2, "9"), **pool
            ),
        )
        == expected
    )


def test_liquidity_depth_changes_at_tick_bounds(run):
    rows = [
        (1, "p", 0, 20, "5"),
        (2, "P", 30, 10, "7"),
        (3, "p", 5, 5, "9"),
        (4, "p", 0, 9, "1e3"),
    ]
    depth = [
        row[2:]
        for row in run(
            liquidity_depth, pool_positions=make_position_rows(*rows, rows[0])
        )
    ]
    assert depth == [(0, 10, 1, 5), (10, 20, 2, 12), (20, 30, 1, 7), (30, None, 0, 0)]


def test_candles_handle_corrected_price_and_missing_day(run):
    prices = [(1, 2.0), (2, 99.0), (2, 5.0), (3, 0.0), (4, 4.0), (25, 3.0), (73, 8.0)]
    candles = run(
        price_daily_candles,
        asset_prices=make_fact_rows(
            "price_usdt asset_id", *((*row, "a") for row in prices)
        ),
    )
    expected = [
        (2, 5, 2, 4, 3, None, 0),
        (3, 3, 3, 3, 1, -0.25, 0.25),
        (8, 8, 8, 8, 1, None, 0),
    ]
    assert [row[2:] for row in candles] == expected


def test_validator_health_parses_loosely_typed_fields(run):
    site = make_fact_rows(
        "asset extra",
        (1, "ETH", '{"total_node": 99, "online_node": 0}'),
        (1, "eth", '{"total_node": 10, "online_node": "9"}'),
        (
            2,
            "ETH",
            '{"total_node": 30.0, "online_node": 21, "slash_num": 5, "id": 7.0, "mevApy": "1,204.5%"}',
        ),
        (3, "ETH", "[1]"),
        (
            49,
            "ETH",
            '{"total_node": -1, "online_node": 3, "slash_num": 3, "id": 7, "stakingApy": true}',
        ),
    )
    assert run(validator_daily_health, site_metrics=site) == [
        ("eth", at(0).date(), 2, 0.75, None, 30, 5, None, None, 1204.5, None),
        ("eth", at(48).date(), 1, None, "7", None, 3, -2, None, None, None),
    ]
