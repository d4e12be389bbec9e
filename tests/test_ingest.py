"""Tests for ingest job output, quarantined records and resume behavior."""

import json
import math

import pytest

from tests import by_hand
from tests.helpers import (
    assert_tables_equal,
    make_df,
    to_records,
    replies,
    make_reply,
    run_sql,
    stopping_at,
    values,
)
from tests.odd_tables import write_tables
from yieldloom.feeds.yields import FARMED_ID_RANGE
from yieldloom.plain_sql import statement
from yieldloom.plans import ingest
from yieldloom.plans.all_jobs import all_jobs_run, run_all
from yieldloom.plans.ledger import build_batch_inventory, last_ledger_hash
from yieldloom.sources.inputs import read_table
from yieldloom.sources.registry import PRICED_ID_BOUND
from yieldloom.sources.warehouse import Warehouse


def set_aside(warehouse):
    return values(warehouse.read("set_aside"), "batch_id", "reason")


def make_site_polls(spark, apy_by_batch):
    return replies(
        spark,
        *(
            make_reply("site", n, {"DOT": {"apy": apy}}, reply_id=n)
            for n, apy in apy_by_batch.items()
        ),
    )


def make_price_poll(batch_id, **prices):
    payload = [
        {"assetId": name.removeprefix("id"), "price": price}
        for name, price in prices.items()
    ]
    return make_reply("prices", batch_id, payload)


@pytest.fixture
def registry(spark):
    assets = [("2", "TWO"), ("1", "ONE"), ("40", "N/A")]
    rows = (
        {"line_no": n, "asset_id": asset_id, "symbol": symbol}
        for n, (asset_id, symbol) in enumerate(assets)
    )
    return make_df(spark, "asset_registry", rows)


def test_ingest_resumes_from_last_hash(spark, warehouse):
    ingest.ingest_staking(make_site_polls(spark, {2: 5}), warehouse)
    for _ in range(2):
        ingest.ingest_staking(
            make_site_polls(spark, {1: 9, 2: 5, 3: 5, 4: 6, 5: 5, 6: 5}), warehouse
        )
    assert values(warehouse.read("site_metrics"), "batch_id", "apy") == [
        (2, 5),
        (4, 6),
        (5, 5),
    ]
    assert set_aside(warehouse) == [(1, "late"), (3, "unchanged"), (6, "unchanged")]
    first, second, third = values(
        warehouse.read("batch_ledger"), "row_id", "data_hash", "chain", "status"
    )
    assert first[1:] == third[1:] != second[1:]
    assert len(bytes.fromhex(first[1])) == 32 and first[2:] == ("Bifrost", "F")


def test_backfill_stores_late_poll_and_next_poll_previously_skipped_as_unchanged(
    spark, warehouse
):
    ingest.ingest_staking(make_site_polls(spark, {1: 5, 3: 5, 4: 7}), warehouse)
    for _ in range(2):
        ingest.ingest_staking(
            make_site_polls(spark, {1: 5, 2: 6, 3: 5, 4: 7}), warehouse, backfill=True
        )
    ingest.ingest_staking(make_site_polls(spark, {5: 7}), warehouse)
    assert values(warehouse.read("site_metrics"), "batch_id", "apy") == [
        (1, 5),
        (2, 6),
        (3, 5),
        (4, 7),
    ]
    assert values(warehouse.read("batch_ledger"), "batch_id") == [1, 2, 3, 4]
    assert values(last_ledger_hash(spark, warehouse.root), "batch_id") == [4]
    assert set_aside(warehouse) == [(5, "unchanged")]


def test_change_detection_considers_asset_order_but_ignores_field_order(
    spark, warehouse
):
    bodies = [
        '{"A":{"apy":1,"x":1,"y":2},"B":2}',
        '{ "A": {"y": 2, "x": 1.0, "apy": "1"}, "B": 2 }',
        '{"B":2,"A":{"apy":1,"x":1,"y":2}}',
    ]
    ingest.ingest_staking(
        replies(spark, *(make_reply("site", n, body) for n, body in enumerate(bodies))),
        warehouse,
    )
    stored_rows = values(warehouse.read("site_metrics"), "row_id", "batch_id", "asset")
    assert [row[1:] for row in stored_rows] == [(0, "A"), (0, "B"), (2, "B"), (2, "A")]


def test_failed_site_feed_does_not_block_staking_feed(spark, warehouse):
    staking_reply = make_reply(
        "staking",
        1,
        {"supportedAssets": [{"symbol": "A"}, {"symbol": "B", "fee": None}]},
    )
    failed_replies = (
        make_reply("site", batch_id, "{}", status=503) for batch_id in (1, 2)
    )
    ingest.ingest_staking(replies(spark, staking_reply, *failed_replies), warehouse)
    assert values(
        warehouse.read("staking_assets"), "symbol", "fee", "exchange_ratio"
    ) == [("A", 10, 1), ("B", None, 1)]
    assert values(warehouse.read("batch_ledger"), "batch_id") == [1, 2]
    assert set_aside(warehouse) == [(1, "bad_status"), (2, "bad_status")]


def test_rejected_poll_does_not_update_last_hash(spark, warehouse, registry):
    replies_df = replies(
        spark,
        make_price_poll(1, id1=1.5, id2=2.5),
        make_price_poll(2, id1=1.5, id2=-1),
        make_price_poll(3, id1="soon"),
        make_reply("prices", 4, [{"assetId": "77"}, {"assetId": "1", "price": 3}]),
        make_price_poll(5, id1=0),
        make_price_poll(6, id2="2.5", id1=1.5, id77=-1),
        make_price_poll(7, id1="NaN"),
    )
    for _ in range(2):
        ingest.ingest_prices(replies_df, registry, warehouse)
    stored_rows = values(
        warehouse.read("asset_prices"), "row_id", "batch_id", "symbol", "price_usdt"
    )
    assert [row[1:] for row in stored_rows] == [
        (1, "TWO", 2.5),
        (1, "ONE", 1.5),
        (7, "ONE", None),
    ]
    reasons = [
        "negative_price",
        "unreadable_price",
        "incomplete_record",
        "empty",
        "unchanged",
    ]
    assert set_aside(warehouse) == list(enumerate(reasons, 2))


def test_asset_id_bounds_are_applied_when_provided(spark, warehouse, registry):
    replies_df = replies(
        spark,
        make_price_poll(1, id1=1, id40=-1),
        make_reply("farm_apr", 2, {"0": 1, "1": 1, "35": 1, "36": 1}),
    )
    ingest.ingest_prices(replies_df, registry, warehouse, PRICED_ID_BOUND)
    ingest.ingest_yields(replies_df, registry, warehouse, FARMED_ID_RANGE)
    assert values(warehouse.read("asset_prices"), "asset_id") == ["1"]
    assert values(warehouse.read("asset_yields"), "asset_id") == ["1", "35"]


def test_ingest_yields_matches_worked_example(spark, warehouse, registry):
    replies_df = replies(
        spark,
        make_reply(
            "farm_apr", 1, {"1": 10, "2": {"error": "timeout"}, "40": 2.675, "77": 1}
        ),
        make_reply("tvl", 1, [{"tvl_usd": 10_000}, {"tvl_usd": 1}], request_key="1"),
        make_reply(
            "volume", 1, [{"volume_usd": 1}, {"volume_usd": 500}], request_key="1"
        ),
    )
    ingest.ingest_yields(replies_df, registry.limit(0), warehouse)
    assert not warehouse.table("asset_yields").has()
    for _ in range(2):
        ingest.ingest_yields(replies_df, registry, warehouse)
    yields_df = warehouse.read("asset_yields")
    expected = [("1", "ONE", 4.56, 14.56), ("40", None, 0, 2.67), ("77", "N/A", 0, 1)]
    assert values(yields_df, "asset_id", "symbol", "pool_apr", "total_apr") == expected
    assert set(values(yields_df, "fetched_text")) == {"2025-03-07T01:00:00"}
    assert values(warehouse.read("set_aside"), "entry", "content") == [
        ("2", '{"error":"timeout"}')
    ]


def test_malformed_pool_is_quarantined_without_dropping_valid_pools(spark, warehouse):
    token = {"id": "0x1", "symbol": "A", "name": "Alpha", "decimals": "6"}
    metrics = dict.fromkeys(
        ["liquidity", "sqrtPrice", "tick", "txCount", "feesUSD"], "10"
    ) | {"volumeUSD": "1000"}
    pool = {
        "id": "0xP",
        "token0": token,
        "token1": token,
        "poolHourData": [{"volumeUSD": 800, "feesUSD": 8}],
    } | metrics
    farming_payload = {
        "code": 200,
        "result": {"pools": {"0xP": {"apr": 3, "tokenRewards": {"A": 3}}}},
    }
    pools_payload = {
        "data": {"pools": [pool, pool | {"tick": "n/a"}, pool | {"id": "0xp"}]}
    }
    for _ in range(2):
        ingest.ingest_pools(
            replies(
                spark,
                make_reply("pools", 1, pools_payload),
                make_reply("farming_apr", 1, farming_payload),
            ),
            warehouse,
        )
    stored_rows = sorted(
        to_records(warehouse.read("pool_metrics")), key=lambda row: row["row_id"]
    )
    assert [(row["pos"], json.loads(row["token_rewards"])) for row in stored_rows] == [
        (1, {"A": 3}),
        (3, {}),
    ]
    assert (stored_rows[0]["volume_usd_24h"], stored_rows[0]["fees_usd_24h"]) == (
        200,
        2,
    )
    assert None not in stored_rows[0].values()
    assert values(warehouse.read("set_aside"), "batch_id", "entry", "reason") == [
        (1, "2", "bad_tick")
    ]
    assert json.loads(*values(warehouse.read("set_aside"), "content")) == pool | {
        "tick": "n/a"
    }


def test_quote_ingest_stores_changed_prices_and_quarantines_dropped_quotes(
    spark, data_dir, warehouse
):
    quotes = run_sql(statement("quote_prices"), data_dir)
    expected = []
    previous_rows = None
    assets = by_hand.ReferenceReplyJobs(data_dir).lines()
    attempts = by_hand.table(data_dir, "swap_quotes")
    for batch_id in sorted({quote["batch_id"] for quote in quotes}):
        quotes_by_asset = {
            quote["asset_id"]: quote
            for quote in quotes
            if quote["batch_id"] == batch_id
        }
        rows = [
            asset | {"price_usdt": quotes_by_asset[asset["asset_id"]]["price"]}
            for asset in assets
            if asset["asset_id"] in quotes_by_asset
        ]
        if rows and rows != previous_rows:
            previous_rows, first_quoted_at = rows, min(
                quote["quoted_at"]
                for quote in attempts
                if quote["batch_id"] == batch_id
            )
            expected += [
                {"batch_id": batch_id}
                | row
                | {"created_at": first_quoted_at.replace(microsecond=0)}
                for row in rows
            ]
    assert_tables_equal(ingest.quote_price_ingest(spark, data_dir, warehouse), expected)
    dropped_keys = set(values(attempts, "batch_id", "asset_id")) - set(
        values(quotes, "batch_id", "asset_id")
    )
    assert values(
        warehouse.read("set_aside").filter("feed = 'quotes'"), "batch_id", "entry"
    ) == sorted(dropped_keys)


@pytest.mark.parametrize(
    ("service", "bound"),
    [("staking", 32), ("yields", 24), ("prices", 32), ("pools", 32)],
)
def test_spark_job_count_is_bounded_and_lower_without_new_data(
    spark, sample_dir, warehouse, service, bound
):
    replies_df, registry_df = (
        read_table(spark, sample_dir, name)
        for name in ("feed_replies", "asset_registry")
    )
    sc, job_counts = spark.sparkContext, []
    for job_group in (f"{service}-first", f"{service}-again"):
        sc.setJobGroup(job_group, job_group)
        ingest.JOBS[service](replies_df, registry_df, warehouse, False)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[1] <= 8 < job_counts[0] <= bound


def unified_after_ingest(
    data_dir, output_dir, max_batch_id=math.inf, pending_price_batches=()
):
    """Return the expected unified rows for the stored history plus reference facts up to `max_batch_id`."""
    reference = by_hand.ReferenceReplyJobs(
        data_dir, lambda row: row["batch_id"] <= max_batch_id
    )
    stored_batch_ids = {row["batch_id"] for row in reference.staking_ingest()}
    new_facts = {
        "site_metrics": [
            row
            for row in reference.site_flatten()
            if row["batch_id"] in stored_batch_ids
        ],
        "staking_assets": [
            row
            for row in reference.staking_decode()
            if row["batch_id"] in stored_batch_ids
        ],
        "asset_yields": reference.yield_ingest(),
        "asset_prices": [
            row
            for row in reference.price_ingest()
            if row["batch_id"] not in pending_price_batches
        ],
        "pool_metrics": [
            a | b
            for a, b in zip(
                reference.pool_decode(), reference.pool_ingest(), strict=True
            )
        ],
    }

    def read_with_new_facts(name):
        return by_hand.table(data_dir, name) + [
            {"row_id": n} | row for n, row in enumerate(new_facts.get(name, []), 10**15)
        ]

    return run_sql(
        f"SELECT * EXCLUDE (row_id) FROM ({statement('unified_yields')})",
        write_tables(output_dir, read_with_new_facts),
    )


def test_full_pipeline_matches_combined_reference_jobs(spark, data_dir, tmp_path):
    assert_tables_equal(
        all_jobs_run(spark, data_dir), unified_after_ingest(data_dir, tmp_path)
    )


def test_service_failure_does_not_block_other_services_or_refresh(
    spark, warehouse, registry
):
    replies_df = replies(
        spark,
        make_price_poll(1, id1=2),
        make_reply("farm_apr", 2, {"1": 5}),
        make_reply("site", 3, {"A": {"apy": 7}}),
    )
    with stopping_at("asset_prices"):
        run_all(replies_df, registry, warehouse)
    assert values(warehouse.read("unified_yields"), "apy", "price") == [
        (5, None),
        (7, None),
    ]
    assert values(run_all(replies_df, registry, warehouse), "apy", "price") == [
        (5, 2),
        (7, None),
    ]


@pytest.mark.parametrize("after", [False, True])
def test_full_pipeline_recovers_from_crashes(spark, sample_dir, warehouse, after):
    baseline = Warehouse.fresh(spark)
    expected_df = all_jobs_run(spark, sample_dir, baseline)
    for table in ("staking_assets", "set_aside", "batch_ledger", "unified_yields"):
        with stopping_at(table, after):
            all_jobs_run(spark, sample_dir, warehouse)
    assert_tables_equal(all_jobs_run(spark, sample_dir, warehouse), expected_df)
    assert_tables_equal(
        *(
            build_batch_inventory(wh).drop("first_row_id", "last_row_id")
            for wh in (warehouse, baseline)
        )
    )
    for name in ("batch_ledger", "set_aside"):
        assert_tables_equal(
            warehouse.read(name).drop("row_id"), baseline.read(name).drop("row_id")
        )
    assert values(warehouse.last_runs(), "service") == [
        "pools",
        "prices",
        "staking",
        "unified",
        "yields",
    ]
