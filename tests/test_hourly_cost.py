"""Tests that publishing and health checks, which run hourly, avoid full history scans."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import (
    facts,
    make_df,
    replies,
    make_reply,
    corrupt_file,
    stopping_at,
    values,
)
from yieldloom.plans.history import INVENTORY_SCHEMA, import_by_day
from yieldloom.plans.ingest import ingest_prices
from yieldloom.plans.publishing import publish_polls
from yieldloom.quality.health import check_service_freshness
from yieldloom.sources.tables import AppendTable
from yieldloom.sources.targets import FolderTarget

PRICES = "asset_prices"


@pytest.fixture
def target(spark, tmp_path):
    return FolderTarget(spark, str(tmp_path / "target"))


def publish_and_get_changes(warehouse, target):
    return values(
        publish_polls(warehouse, target, [PRICES]).filter("action <> 'keep'"),
        "batch_id",
        "action",
        "n_rows",
    )


def make_price_reply(batch_id, price, reply_id):
    return make_reply(
        "prices", batch_id, [{"assetId": "1", "price": price}], reply_id=reply_id
    )


def test_publish_reads_only_loads_of_changed_polls(spark, warehouse, target):
    registry = make_df(
        spark, "asset_registry", [{"line_no": 1, "asset_id": "1", "symbol": "ONE"}]
    )
    history = [(24 * day, float(day)) for day in range(1, 21)]
    import_by_day(
        warehouse,
        {
            PRICES: facts(
                spark, PRICES, [{"batch_id": b, "price_usdt": p} for b, p in history]
            )
        },
    )
    reply_rows = [
        make_price_reply(30, 1, 1),
        make_price_reply(250, 2, 2),
        make_price_reply(400, 3, 3),
    ]
    ingest_prices(replies(spark, *reply_rows), registry, warehouse)
    assert [action for _, action, _ in publish_and_get_changes(warehouse, target)] == [
        "add"
    ] * 23

    published_files = list(Path(warehouse.path(PRICES)).rglob("*.parquet"))
    reply_rows += [
        make_price_reply(30, 5, 4),
        make_price_reply(400, -1, 5),
        make_price_reply(500, 7, 6),
    ]
    ingest_prices(replies(spark, *reply_rows), registry, warehouse, backfill=True)
    for path in published_files:
        corrupt_file(path)
    assert len(published_files) > 20
    assert publish_and_get_changes(warehouse, target) == [
        (30, "replace", 1),
        (400, "withdraw", 0),
        (500, "add", 1),
    ]
    assert values(target.read(PRICES), "batch_id", "price_usdt") == sorted(
        [*history, (30, 5), (250, 2), (500, 7)]
    )


def test_inventory_tolerates_crashes_compaction_and_duplicate_entries(
    spark, warehouse, target
):
    prices_df = facts(
        spark,
        PRICES,
        [
            {"batch_id": batch_id, "price_usdt": float(n)}
            for n, batch_id in enumerate([1, 30, 1])
        ],
    )
    import_by_day(warehouse, {PRICES: prices_df.filter("price_usdt < 2")})
    with stopping_at("poll_inventory"):
        publish_and_get_changes(warehouse, target)
    assert publish_and_get_changes(warehouse, target) == [(1, "add", 1), (30, "add", 1)]

    inventory = AppendTable(
        spark, f"{warehouse.path('poll_inventory')}/{PRICES}", INVENTORY_SCHEMA
    )
    inventory.append(inventory.read(), "loads")
    import_by_day(warehouse, {PRICES: prices_df})
    assert publish_and_get_changes(warehouse, target) == [(1, "replace", 2)]

    table = warehouse.table(PRICES)
    table.append_days(table.read().selectExpr("*", "0 AS day"), {0: table.loads()})
    assert publish_and_get_changes(warehouse, target) == []
    assert values(target.read(PRICES), "batch_id", "price_usdt") == [
        (1, 0),
        (1, 2),
        (30, 1),
    ]


def test_health_check_reads_only_latest_run_partitions_per_service(
    warehouse, monkeypatch
):
    def record_run_on_day(service, day, **run_kwargs):
        fake_datetime = SimpleNamespace(
            now=lambda tz: datetime(2025, 3, day, 12, tzinfo=tz)
        )
        monkeypatch.setattr("yieldloom.sources.warehouse.datetime", fake_datetime)
        warehouse.record_run(service, **run_kwargs)

    assert warehouse.last_runs().isEmpty()
    record_run_on_day("pools", 1, error="unreadable")
    for day in range(1, 31):
        record_run_on_day("prices", day)
    # Truncate the latest run record to simulate a crash mid-write.
    [latest_file] = Path(warehouse.path("service_runs")).glob(
        "prices/day-2025-03-30/*.json"
    )
    for path in latest_file.parent.iterdir():
        path.unlink()
    latest_file.write_text('{"serv')

    runs_df = warehouse.last_runs()
    assert len(runs_df.inputFiles()) == 3
    assert values(runs_df, "service", "error") == [
        ("pools", "unreadable"),
        ("prices", None),
    ]
    report_df = check_service_freshness(
        warehouse, datetime(2025, 3, 29, 13, tzinfo=UTC)
    )
    assert values(report_df.filter("status = 'ok'"), "feed", "age_seconds") == [
        ("prices_job", 3_600)
    ]
