"""Compare each JSON job with a row-by-row Python reference implementation on sample, edge-case and empty tables."""

import json

import pytest

from tests import by_hand
from tests.helpers import assert_tables_equal, run_sql
from yieldloom.analytics.pools import reward_token_summary, token_route_prices
from yieldloom.analytics.staking import holders_by_network
from yieldloom.analytics.validators import validator_daily_health
from yieldloom.feeds import pools, prices, site, site_columns, staking, yields
from yieldloom.plain_sql import statement
from yieldloom.plans import ingest
from yieldloom.quality import replies
from yieldloom.streaming import ingest as streams

REPLY_JOBS = [
    site.site_flatten,
    site.site_field_types,
    site.site_schema_drift,
    site.deep_clean_json,
    site_columns.site_typed_columns,
    staking.staking_decode,
    yields.farm_apr_decode,
    yields.asset_stats_decode,
    prices.price_decode,
    pools.pool_apr_decode,
    pools.pool_decode,
    pools.position_decode,
    replies.reply_quarantine,
    replies.required_keys_check,
    ingest.staking_ingest,
    ingest.yield_ingest,
    ingest.price_ingest,
    ingest.pool_ingest,
    ingest.set_aside_listing,
    streams.stream_staking_ingest,
    streams.stream_yield_ingest,
    streams.stream_price_ingest,
    streams.stream_pool_ingest,
]
STORED_JSON_REPORTS = [holders_by_network, reward_token_summary, validator_daily_health]
JSON_COLUMNS = {"holders_list", "extra", "token_rewards", "clean_body"}


def comparable(row):
    """Normalize a row's free-text or JSON columns for comparison."""
    if text_columns := row.keys() & {"failure", "text_value"}:
        return row | {name: by_hand.normalize_text(row[name]) for name in text_columns}
    json_values = {
        name: row[name] for name in JSON_COLUMNS & row.keys() if row[name] is not None
    }
    return row | {
        name: by_hand.to_canonical_json(json.loads(text))
        for name, text in json_values.items()
    }


@pytest.mark.parametrize("job", REPLY_JOBS, ids=lambda job: job.__name__)
def test_reply_job_matches_reference(data_dir, job, result):
    expected = getattr(
        by_hand.ReferenceReplyJobs(data_dir), job.__name__.removeprefix("stream_")
    )()
    assert_tables_equal(map(comparable, result), expected)


@pytest.mark.parametrize("job", STORED_JSON_REPORTS, ids=lambda job: job.__name__)
def test_stored_json_report_matches_reference(data_dir, job, result):
    assert_tables_equal(result, getattr(by_hand, job.__name__)(data_dir))


def test_token_route_prices_match_reference(spark, data_dir):
    current_pools, price_lookup = (
        run_sql(statement(name), data_dir)
        for name in ("latest_pool_batch", "price_precedence")
    )
    assert_tables_equal(
        token_route_prices(spark, data_dir),
        by_hand.token_route_prices(current_pools, price_lookup),
    )
