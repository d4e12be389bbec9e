"""Tests for compacting hourly loads into daily loads."""

from pathlib import Path

import pytest

from tests.helpers import (
    assert_tables_equal,
    at,
    facts,
    to_records,
    replies,
    make_reply,
    stopping_at,
    values,
)
from yieldloom.plans import compaction
from yieldloom.plans.compaction import CompactionResult, compact_facts, stored_layout
from yieldloom.plans.ingest import ingest_staking
from yieldloom.plans.ledger import import_batches


@pytest.fixture
def prices(spark, warehouse):
    """Import prices for two closed days and one open day, with one load per batch. Batch 23 spans midnight."""
    rows = [
        {"batch_id": hour, "price_usdt": hour / 2} for hour in (1, 1, 23, 25, 26, 49)
    ]
    prices_df = facts(
        spark, "asset_prices", [*rows, {"batch_id": 23, "created_at": at(24)}]
    ).coalesce(1)
    for hour in (1, 23, 25, 26, 49):
        import_batches(
            warehouse, {"asset_prices": prices_df.filter(prices_df.batch_id == hour)}
        )
    return prices_df


def test_rows_appear_exactly_once_after_interruption_replay_and_late_batch(
    spark, warehouse, prices
):
    original_rows = to_records(warehouse.read("asset_prices"))
    for stop_after in (False, True):
        with stopping_at("asset_prices", stop_after):
            compact_facts(warehouse)
        assert_tables_equal(warehouse.read("asset_prices"), original_rows)
    assert [compact_facts(warehouse) for _ in range(2)] == [
        [CompactionResult("asset_prices", at(24).date(), 2, 1)],
        [],
    ]
    assert import_batches(warehouse, {"asset_prices": prices}) == {"asset_prices": 0}
    assert_tables_equal(warehouse.read("asset_prices"), original_rows)

    import_batches(
        warehouse,
        {"asset_prices": facts(spark, "asset_prices", [{"batch_id": 2}]).coalesce(1)},
    )
    assert compact_facts(warehouse) == [
        CompactionResult("asset_prices", at(0).date(), 2, 1)
    ]
    expected_layout = [
        (hour, at(hour).date(), hour < 48) for hour in (1, 1, 2, 23, 23, 25, 26, 49)
    ]
    assert (
        values(stored_layout(warehouse), "batch_id", "day", "compacted")
        == expected_layout
    )
    assert len(warehouse.table("asset_prices").superseded()) == 6


def test_small_target_size_produces_multiple_files(warehouse, prices):
    assert all(
        result.files_after > 1
        for result in compact_facts(warehouse, target_bytes=1_000)
    )


def test_failed_validation_preserves_original_loads(warehouse, prices, monkeypatch):
    original_compare = compaction._same_batches
    monkeypatch.setattr(
        compaction,
        "_same_batches",
        lambda source_df, compacted_df: original_compare(
            source_df, compacted_df.fillna("spoilt")
        ),
    )
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        compact_facts(warehouse)
    assert warehouse.table("asset_prices").labels("*") == ["history"] * 5


def test_backfill_repairs_compacted_batch(spark, warehouse):
    polls = [
        make_reply("site", hour, {"A": {"apy": apy}})
        for hour, apy in ((1, 1), (25, 2), (1, 3))
    ]
    for n_landed in (1, 2):
        ingest_staking(replies(spark, *polls[:n_landed]), warehouse)
    assert len(compact_facts(warehouse)) == 1
    ingest_staking(replies(spark, *polls), warehouse, backfill=True)
    assert values(warehouse.read("site_metrics"), "batch_id", "apy") == [
        (1, 3),
        (25, 2),
    ]


def test_listing_thousands_of_loads_makes_few_jvm_calls(spark, warehouse, monkeypatch):
    table = warehouse.table("asset_prices")
    for load_no in range(3_000):
        (load_dir := Path(table.path, f"load={load_no:09d}.history.x")).mkdir(
            parents=True
        )
        (load_dir / "_COMMITTED").touch()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, *args: calls.append(command[0])
        or original_send(command, *args),
    )
    assert len(table.loads()) == 3_000 and calls.count("c") < 10
