"""Test scheduled runs and failure isolation between the service's ingest and refresh jobs."""

import json
import time
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.helpers import (
    assert_tables_equal,
    at,
    facts,
    make_df,
    to_records,
    replies,
    make_reply,
    stopping_at,
    values,
)
from tests.odd_tables import write_tables
from tests.test_ingest import unified_after_ingest
from yieldloom.plans import ingest
from yieldloom.plans.ledger import import_batches
from yieldloom.quality.health import check_service_freshness
from yieldloom.streaming.clocks import LiveClock
from yieldloom.streaming.editions import Editions
from yieldloom.streaming.replay import write_to_landing
from yieldloom.streaming.service import TICKER, Service, scheduled_unified_runs
from yieldloom.streaming.unified import WarehouseFollower, follow_warehouse


def test_each_tick_includes_exactly_the_polls_received_so_far(
    spark, sample_dir, tmp_path
):
    batch_times = dict(sorted(by_hand.ReferenceReplyJobs(sample_dir).times.items()))
    arrival_times = dict(
        zip(batch_times, accumulate(batch_times.values(), max), strict=True)
    )
    rows = to_records(scheduled_unified_runs(spark, sample_dir))
    ticks = sorted({row["tick_at"] for row in rows})
    start = min(arrival_times.values()).replace(minute=0, second=0)
    n_ticks = (max(arrival_times.values()) - start) // timedelta(hours=1) + 4
    assert ticks == [start + timedelta(hours=hour) for hour in range(n_ticks)]
    for tick in ticks[::3]:
        last_batch = max(
            (
                batch_id
                for batch_id, arrived_at in arrival_times.items()
                if arrived_at <= tick
            ),
            default=0,
        )
        tick_rows = by_hand.select_columns(
            [row for row in rows if row["tick_at"] == tick], *list(rows[0])[1:]
        )
        assert_tables_equal(
            tick_rows, unified_after_ingest(sample_dir, tmp_path, last_batch)
        )


def test_replay_handles_tick_boundaries_out_of_order_polls_and_restarts(
    spark, warehouse, tmp_path
):
    fetch_hours = {1: 0.5, 2: 2, 3: 2, 4: 1.5}
    polls = [
        make_reply(
            "site", n, {"AB"[n // 4]: {"apy": n}}, reply_id=n, fetched_at=at(hour)
        )
        for n, hour in fetch_hours.items()
    ]
    data_dir = write_tables(
        tmp_path, lambda name: polls if name == "feed_replies" else []
    )
    with stopping_at("unified_yields", after=True):
        scheduled_unified_runs(spark, data_dir, warehouse)
    expected = [
        (at(1), 1),
        *((at(hour), apy) for hour in range(2, 6) for apy in (3, 4)),
    ]
    for _ in range(2):
        assert (
            values(scheduled_unified_runs(spark, data_dir, warehouse), "tick_at", "apy")
            == expected
        )


def test_empty_input_produces_no_ticks(spark, empty_dir):
    assert to_records(scheduled_unified_runs(spark, empty_dir)) == []


def test_live_service_ticks_on_startup_and_when_idle_and_reloads_asset_registry(
    spark, warehouse, tmp_path
):
    now = [0]
    landing_dir = str(tmp_path / "landing")
    registry_path = tmp_path / "assets.csv"
    registry_versions = Editions.of_csv(spark, str(registry_path))
    clock = LiveClock(warehouse, 100, lambda: now[0])

    def run_service_at(clock, seconds):
        now[0] = seconds
        Service(landing_dir, registry_versions, clock, every=None).run_once()
        return len(warehouse.table("unified_yields").loads())

    run_counts = []
    for batch_id, symbol in ((1, "OLD"), (2, "NEW")):
        registry_path.write_text(f"ID,Symbol\n1,{symbol}\n")
        replies(
            spark, make_reply("farm_apr", batch_id, {"1": 5}), first_id=batch_id
        ).write.parquet(landing_dir, mode="append")
        run_counts.append(run_service_at(clock, batch_id))
    run_counts += [
        run_service_at(clock, 100),
        run_service_at(LiveClock(warehouse, 100, lambda: now[0]), 101),
    ]
    assert run_counts == [1, 1, 2, 3]
    symbols = values(warehouse.read("unified_yields"), "inserted_at", "symbol")
    assert [json.loads(text)["symbol"] for _, text in symbols] == ["OLD", "NEW", "NEW"]
    assert set(
        values(check_service_freshness(warehouse, datetime.now(UTC)), "status")
    ) == {"ok"}


def test_live_feed_fails_in_isolation_and_catches_up_after_restart(
    spark, warehouse, tmp_path
):
    now = [0]
    injected_errors = ["the price store is unreachable"]
    landing_dir = str(tmp_path / "landing")

    def ingest_prices_or_fail(*args):
        if injected_errors:
            raise OSError(injected_errors[0])
        ingest.JOBS["prices"](*args)

    def wait_until(condition):
        deadline = time.monotonic() + 300
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(1)

    def get_report_at(seconds, n_finished):
        wait_until(lambda: service.timetable.polls().dropna().count() == n_finished)
        now[0] = seconds
        wait_until(lambda: service.timetable.reports.has(f"tick_{seconds}"))
        reports = service.timetable.reports_with_runs().filter(
            f"unix_seconds(tick_at) = {seconds}"
        )
        job_reports = reports.filter("service IN ('prices', 'yields')")
        return values(job_reports, "service", "status", "n_waiting", "run_max", "error")

    registry = make_df(
        spark, "asset_registry", [{"line_no": 1, "asset_id": "1", "symbol": "DOT"}]
    )
    jobs = {"yields": ingest.JOBS["yields"], "prices": ingest_prices_or_fail}
    service = Service(
        landing_dir,
        registry,
        LiveClock(warehouse, 100, lambda: now[0]),
        "1 second",
        max_age=150,
        jobs=jobs,
    )
    price_replies = (
        make_reply("prices", batch_id, [{"assetId": "1", "price": batch_id}])
        for batch_id in (1, 2)
    )
    write_to_landing(replies(spark, *price_replies), landing_dir, "first")
    service.start()
    try:
        wait_until(lambda: service.errors)
        write_to_landing(
            replies(spark, make_reply("farm_apr", 3, {"1": 5}), first_id=3),
            landing_dir,
            "second",
        )
        error = "OSError: the price store is unreachable"
        assert get_report_at(100, 1) == [
            ("prices", "failed", 2, None, error),
            ("yields", "ok", 0, 5, None),
        ]
        assert values(warehouse.last_runs().dropna(), "service", "error") == [
            ("prices", error)
        ]
        injected_errors.clear()
        service.restart("prices")
        assert get_report_at(200, 3) == [
            ("prices", "ok", 0, 2, None),
            ("yields", "failed", 0, 5, None),
        ]
    finally:
        service.stop()
    assert values(warehouse.read("asset_prices"), "batch_id") == [1, 2]


def test_failed_refresh_is_reported_and_does_not_block_later_ticks(
    spark, warehouse, tmp_path
):
    now = [0]
    registry = make_df(spark, "asset_registry", [])
    service = Service(
        str(tmp_path / "landing"),
        registry,
        LiveClock(warehouse, 100, lambda: now[0]),
        every=None,
    )
    import_batches(
        warehouse, {"asset_yields": facts(spark, "asset_yields", [{"total_apr": 5.0}])}
    )
    with stopping_at("unified_yields"):
        service.restart(TICKER).awaitTermination()
        assert (
            list(service.errors)
            == values(warehouse.last_runs().dropna(), "service")
            == ["unified"]
        )
        service.raise_errors()
    now[0] = 100
    service.run_once(TICKER)
    reports = service.timetable.reports_with_runs().filter("service = 'yields'")
    assert (values(reports, "batch_id", "run_rows"), service.errors) == (
        [(1, 0), (1, 1)],
        {},
    )


def test_follower_refreshes_on_interval_without_new_facts(spark, warehouse):
    import_batches(
        warehouse, {"asset_yields": facts(spark, "asset_yields", [{"total_apr": 5.0}])}
    )
    query = follow_warehouse(warehouse, every="1 second")
    deadline = time.monotonic() + 120
    try:
        while (
            len(warehouse.table("unified_yields").loads()) < 2
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        query.stop()
    assert values(warehouse.read("unified_yields"), "apy")[:2] == [5, 5]


def test_follower_ignores_uncommitted_loads_and_drops_superseded_polls(
    spark, warehouse
):
    follower = WarehouseFollower(warehouse)
    reply_rows = [make_reply("site", 1, {"A": {"apy": 1}})]

    def refresh_and_get_apys(label):
        follower.refresh(label)
        return values(warehouse.table("unified_yields").read(label), "apy")

    ingest.ingest_staking(replies(spark, *reply_rows), warehouse)
    reply_rows.append(make_reply("site", 2, {"B": {"apy": 2}}))
    for table in ("site_metrics", "batch_ledger"):
        with stopping_at(table):
            ingest.ingest_staking(replies(spark, *reply_rows), warehouse)
    assert refresh_and_get_apys("stopped") == [1]
    ingest.ingest_staking(replies(spark, *reply_rows), warehouse)
    assert refresh_and_get_apys("finished") == [1, 2]
    ingest.ingest_staking(
        replies(spark, *reply_rows, make_reply("site", 2, {"C": {"apy": 3}})), warehouse
    )
    assert refresh_and_get_apys("replaced") == [1, 3]


@pytest.mark.parametrize("is_merged", [False, True])
def test_follower_first_step_prunes_imported_rows_that_cannot_affect_output(
    spark, warehouse, is_merged
):
    site = [{"batch_id": n, "asset": "A", "apy": n} for n in range(1, 21)] + [
        {"asset": "GONE", "apy": 0}
    ]
    farms = [{"batch_id": n, "total_apr": float(n)} for n in range(1, 21)]
    history = {"site_metrics": site, "asset_yields": farms}
    import_batches(
        warehouse, {table: facts(spark, table, rows) for table, rows in history.items()}
    )
    # The farm poll appends to an old batch, which makes it the latest batch.
    polls = replies(
        spark,
        make_reply("site", 21, {"A": {"apy": 21}}),
        make_reply("farm_apr", 5, {"1": 99}, fetched_at=at(22)),
    )
    ingest.ingest_all(
        polls,
        make_df(spark, "asset_registry", [{"line_no": 1, "asset_id": "1"}]),
        warehouse,
    )
    for table in history if is_merged else ():
        warehouse.table(table).consolidate(keep=F.lit(True))

    initial_facts = WarehouseFollower(warehouse).step()
    site, farms = (
        getattr(initial_facts, table).withColumn("is_polled", F.isnotnull("run"))
        for table in history
    )
    assert values(site, "asset", "apy", "is_polled") == [
        ("A", 20, False),
        ("A", 21, True),
        ("GONE", 0, False),
    ]
    assert values(farms, "batch_id", "total_apr", "is_polled") == [
        (5, 5.0, False),
        (5, 99.0, True),
        (20, 20.0, False),
    ]
