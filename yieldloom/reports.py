"""Job registry for the ``report`` command. Each job takes a session and a data directory and returns a DataFrame."""

from yieldloom.analytics import (
    forecast,
    pool_hours,
    pools,
    positions,
    prices,
    segments,
    sketches,
    staking,
    yields,
)
from yieldloom.analytics.validators import validator_daily_health
from yieldloom.feeds.pools import pool_apr_decode, pool_decode, position_decode
from yieldloom.feeds.prices import price_decode
from yieldloom.feeds.quotes import quote_prices
from yieldloom.feeds.site import (
    deep_clean_json,
    site_field_types,
    site_flatten,
    site_schema_drift,
)
from yieldloom.feeds.staking import staking_decode
from yieldloom.feeds.yields import asset_stats_decode, farm_apr_decode
from yieldloom.plans import current, exports, ledger, upgrade
from yieldloom.quality import batches, health, replies

REPORTS = {
    job.__name__: job
    for job in (
        site_flatten,
        site_field_types,
        site_schema_drift,
        deep_clean_json,
        staking_decode,
        farm_apr_decode,
        asset_stats_decode,
        price_decode,
        quote_prices,
        pool_decode,
        pool_apr_decode,
        position_decode,
        current.latest_batch_rows,
        current.latest_price_per_symbol,
        current.latest_yield_per_asset,
        current.price_precedence,
        current.site_staking_join,
        current.cross_protocol_join,
        current.source_metadata,
        exports.asset_day_documents,
        ledger.last_ledger_hash,
        upgrade.unified_dedup,
        replies.reply_quarantine,
        replies.required_keys_check,
        batches.non_negative_gate,
        batches.batch_fingerprint,
        batches.change_gate,
        batches.ledger_reconciliation,
        health.feed_outages,
        yields.yield_leaderboard,
        yields.yield_price_asof,
        yields.batch_diff,
        yields.rolling_yield_stats,
        yields.chain_daily_rollup,
        yields.cross_chain_spread,
        prices.price_daily_candles,
        prices.price_hourly_fill,
        prices.price_source_divergence,
        prices.price_outliers,
        prices.pool_pair_correlation,
        staking.staking_terms_history,
        staking.staking_growth_fit,
        staking.holders_by_network,
        validator_daily_health,
        pools.pool_tvl_usd,
        pools.reward_token_summary,
        pools.token_components,
        pools.token_route_prices,
        pool_hours.pool_delta_24h,
        pool_hours.pool_daily_volume,
        positions.position_amounts,
        positions.pool_reserves,
        positions.capped_positions,
        positions.liquidity_depth,
        positions.position_changes,
        positions.position_range_share,
        sketches.approx_apr_quantiles,
        sketches.approx_distinct_positions,
        sketches.approx_heavy_tokens,
        forecast.yield_forecast,
        segments.pool_segments,
    )
}
