"""Streaming tests for out-of-order data, late corrections and failures partway through a micro-batch."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.helpers import (
    assert_tables_equal,
    at,
    make_df,
    replies,
    make_reply,
    run_sql,
    stopping_at,
    values,
)
from yieldloom.operators.frames import split_into_ranges
from yieldloom.plain_sql import statement
from yieldloom.plans import ingest
from yieldloom.plans.ledger import import_batches
from yieldloom.plans.unified import refresh, deserialize_symbols
from yieldloom.sources.facts import FACT_TABLES
from yieldloom.sources.inputs import read_facts, read_table
from yieldloom.streaming import monitors
from yieldloom.streaming.ingest import (
    pool_stream,
    price_stream,
    staking_stream,
    yield_stream,
)
from yieldloom.streaming.pool_hours import get_hourly_history_table, pool_hours_stream
from yieldloom.streaming.replay import landing_folder
from yieldloom.streaming.unified import (
    follow_warehouse,
    stream_unified_refresh,
    start_unified_stream,
)


@pytest.fixture
def disturb(spark, sample_dir, warehouse):
    """Stream a table in chunks, injecting a failure at the given write for each chunk and then restarting."""

    def run_with_failures(start_stream, table, order_expr, *failures):
        landing_dir = landing_folder(warehouse, table)
        df = read_table(spark, sample_dir, table).withColumn(
            "arrival", F.expr(order_expr)
        )
        for chunk_df, failure in zip(
            split_into_ranges(df, "arrival", len(failures)), failures, strict=True
        ):
            chunk_df.write.parquet(landing_dir, mode="append")
            with failure:
                start_stream(landing_dir, warehouse, every=None).awaitTermination()
            start_stream(landing_dir, warehouse, every=None).awaitTermination()

    return run_with_failures


@pytest.fixture
def registry(spark, sample_dir):
    return read_table(spark, sample_dir, "asset_registry")


def test_staking_stream_recovers_from_failures(disturb, warehouse, sample_dir):
    failures = stopping_at("staking_assets"), stopping_at("batch_ledger", after=True)
    disturb(staking_stream, "feed_replies", "batch_id", *failures)
    assert_tables_equal(
        ingest.read_stored_staking(warehouse),
        by_hand.ReferenceReplyJobs(sample_dir).staking_ingest(),
    )


def test_price_stream_recovers_from_failures(disturb, warehouse, sample_dir, registry):
    failures = stopping_at("batch_ledger", after=True), stopping_at("batch_ledger")
    disturb(
        partial(price_stream, registry=registry), "feed_replies", "batch_id", *failures
    )
    assert_tables_equal(
        ingest.read_stored_prices(warehouse),
        by_hand.ReferenceReplyJobs(sample_dir).price_ingest(),
    )
    assert "late" not in values(warehouse.read("set_aside"), "reason")


def test_pool_stream_handles_out_of_order_polls(disturb, warehouse, sample_dir):
    failures = stopping_at("pool_metrics", after=True), stopping_at("pool_metrics")
    disturb(pool_stream, "feed_replies", "hash(batch_id)", *failures)
    assert_tables_equal(
        ingest.read_stored_pools(warehouse),
        by_hand.ReferenceReplyJobs(sample_dir).pool_ingest(),
    )


@pytest.mark.parametrize("order", ["reply_id", "hash(reply_id)"])
def test_yield_stream_handles_replies_in_any_order(
    disturb, warehouse, sample_dir, registry, order
):
    failures = stopping_at("asset_yields", after=True), stopping_at("asset_yields")
    disturb(partial(yield_stream, registry=registry), "feed_replies", order, *failures)
    assert_tables_equal(
        ingest.read_stored_yields(warehouse),
        by_hand.ReferenceReplyJobs(sample_dir).yield_ingest(),
    )
    row_ids = values(warehouse.read("asset_yields"), "row_id")
    assert len(set(row_ids)) == len(row_ids)


def test_late_replies_update_or_retract_poll(spark, warehouse):
    landing_dir = landing_folder(warehouse, "feed_replies")
    registry = make_df(
        spark, "asset_registry", [{"line_no": 1, "asset_id": "1", "symbol": "ONE"}]
    )
    steps = [
        (make_reply("farm_apr", 1, {"1": 5}), [(at(1), 0.0)]),
        (
            make_reply("tvl", 1, [{"tvl_usd": 9}], request_key="1", fetched_at=at(0)),
            [(at(0), 9.0)],
        ),
        (make_reply("farm_apr", 1, None, status=500, fetched_at=at(9_000)), []),
    ]
    for reply_id, (reply, expected) in enumerate(steps):
        replies(spark, reply, first_id=reply_id).write.parquet(
            landing_dir, mode="append"
        )
        yield_stream(landing_dir, warehouse, registry, every=None).awaitTermination()
        assert (
            values(warehouse.read("asset_yields"), "created_at", "tvl_usd") == expected
        )
    assert values(warehouse.read("set_aside"), "reply_id", "reason") == [
        (0, "superseded"),
        (2, "bad_status"),
    ]


def test_streamed_poll_overwrites_previously_appended_rows(spark, warehouse):
    landing_dir = landing_folder(warehouse, "feed_replies")
    registry = make_df(spark, "asset_registry", [{"line_no": 1, "asset_id": "1"}])
    appended_df = replies(
        spark, make_reply("farm_apr", 1, {"1": 5}), make_reply("farm_apr", 2, {"1": 5})
    )
    ingest.ingest_yields(appended_df, registry, warehouse)
    appended_df.union(
        replies(spark, make_reply("farm_apr", 2, {"1": 6}), first_id=3)
    ).write.parquet(landing_dir)
    yield_stream(landing_dir, warehouse, registry, every=None).awaitTermination()
    assert values(warehouse.read("asset_yields"), "batch_id", "farm_apr") == [
        (1, 5.0),
        (2, 6.0),
    ]


def test_gate_stream_recovers_from_failures(disturb, warehouse, sample_dir):
    failures = (
        stopping_at("gate_decisions"),
        stopping_at("last_hashes"),
        stopping_at("last_hashes", after=True),
    )
    disturb(monitors.gate_stream, "batch_ledger", "row_id", *failures)
    decisions = monitors.gate_decisions(warehouse).read()
    assert_tables_equal(decisions, run_sql(statement("gate_decisions"), sample_dir))
    late_df = decisions.filter("decision = 'late'")
    assert values(warehouse.read("set_aside"), "feed", "batch_id") == values(
        late_df, "feed", "batch_id"
    )


def test_price_alerts_are_emitted_exactly_once(disturb, warehouse, sample_dir):
    failures = (
        stopping_at("price_alerts"),
        stopping_at("last_prices"),
        stopping_at("last_prices", after=True),
    )
    disturb(monitors.jump_stream, "asset_prices", "row_id", *failures)
    assert_tables_equal(
        monitors.price_alerts(warehouse).read(),
        run_sql(statement("price_jumps"), sample_dir),
    )


def test_error_rates_count_each_reply_once(disturb, warehouse, sample_dir):
    failures = stopping_at("error_rates"), stopping_at("error_rates", after=True)
    disturb(monitors.error_rate_stream, "feed_replies", "hash(reply_id)", *failures)
    disturb(
        monitors.error_rate_stream, "feed_replies", "reply_id", stopping_at("reply_log")
    )
    assert_tables_equal(
        monitors.error_rates(warehouse).read(),
        run_sql(statement("hourly_error_rates"), sample_dir),
    )


def test_older_report_never_overwrites_newer_report(disturb, warehouse, sample_dir):
    failures = stopping_at("pool_hours"), stopping_at("pool_hours", after=True)
    disturb(pool_hours_stream, "pool_hours", "hash(record_id)", *failures)
    assert_tables_equal(
        get_hourly_history_table(warehouse).read(),
        run_sql(statement("standing_pool_hours"), sample_dir),
    )


def test_running_stream_picks_up_new_files(spark, odd_dir, warehouse):
    landing_dir = landing_folder(warehouse, "pool_hours")
    query = pool_hours_stream(landing_dir, warehouse, every="1 second")
    try:
        for chunk_df in split_into_ranges(
            read_table(spark, odd_dir, "pool_hours"), "record_id", 2
        ):
            chunk_df.write.parquet(landing_dir, mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        get_hourly_history_table(warehouse).read(),
        run_sql(statement("standing_pool_hours"), odd_dir),
    )


def test_unified_stream_handles_out_of_order_facts_without_duplicate_runs(
    spark, odd_dir, warehouse
):
    landing_dirs = {name: landing_folder(warehouse, name) for name in FACT_TABLES}
    for predicate, fail_after in (
        ("hash(row_id) < 0", True),
        ("hash(row_id) >= 0", False),
    ):
        for name, df in read_facts(spark, odd_dir).by_name().items():
            df.filter(predicate).write.parquet(landing_dirs[name], mode="append")
        with stopping_at("unified_yields", fail_after):
            start_unified_stream(landing_dirs, warehouse, every=None).awaitTermination()
        start_unified_stream(landing_dirs, warehouse, every=None).awaitTermination()
    unified_table = warehouse.table("unified_yields")
    assert_tables_equal(
        deserialize_symbols(unified_table.read_last()),
        run_sql(statement("unified_yields"), odd_dir),
    )
    assert unified_table.labels("*") == [
        f"unified-{run_index}" for run_index in range(4)
    ]


def test_unified_stream_over_warehouse_matches_batch_refresh(
    spark, sample_dir, warehouse, registry
):
    import_batches(warehouse, read_facts(spark, sample_dir).by_name())
    follow_warehouse(warehouse, every=None).awaitTermination()
    landing_dir = landing_folder(warehouse, "feed_replies")
    read_table(spark, sample_dir, "feed_replies").write.parquet(landing_dir)
    for start_stream in (yield_stream, price_stream):
        start_stream(landing_dir, warehouse, registry, every=None).awaitTermination()
    follow_warehouse(warehouse, every=None).awaitTermination()
    streamed_df = deserialize_symbols(warehouse.table("unified_yields").read_last())
    assert_tables_equal(streamed_df, refresh(warehouse.facts(), warehouse))


@pytest.mark.parametrize(
    "job",
    [monitors.stream_change_gate, stream_unified_refresh],
    ids=lambda job: job.__name__,
)
def test_replay_is_idempotent_after_failure(spark, odd_dir, warehouse, job):
    table = "gate_decisions" if job is monitors.stream_change_gate else "unified_yields"
    with stopping_at(table):
        job(spark, odd_dir, warehouse)
    for _ in range(2):
        assert_tables_equal(
            job(spark, odd_dir, warehouse), run_sql(statement(table), odd_dir)
        )
