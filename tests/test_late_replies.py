"""Tests for late-arriving replies to stored polls and for interrupted runs."""

import pytest

from tests.helpers import (
    assert_tables_equal,
    make_df,
    replies,
    make_reply,
    stopping_at,
    values,
)
from yieldloom.plans import ingest
from yieldloom.plans.document import append_if_changed, flatten_documents
from yieldloom.plans.repair import repair_polls
from yieldloom.plans.unified import refresh
from yieldloom.sources.inputs import read_table
from yieldloom.sources.warehouse import WRITERS, Warehouse


def site(batch_id, apy, reply_id):
    return make_reply("site", batch_id, {"DOT": {"apy": apy}}, reply_id=reply_id)


def test_repair_after_partial_ingest_matches_full_ingest(spark, sample_dir, warehouse):
    replies_df, registry = (
        read_table(spark, sample_dir, name)
        for name in ("feed_replies", "asset_registry")
    )
    baseline = Warehouse.fresh(spark)
    ingest.ingest_all(replies_df, registry, baseline)
    ingest.ingest_all(replies_df.filter("hash(reply_id) > 0"), registry, warehouse)
    with stopping_at("poll_log"):
        repair_polls(replies_df, registry, warehouse)
    change_dfs = [
        repair_polls(replies_df, registry, warehouse).filter("n_before <> n_after")
        for _ in range(2)
    ]
    assert [len(set(values(df, "fact_table"))) for df in change_dfs] == [5, 0]
    for name in WRITERS:
        assert_tables_equal(
            warehouse.read(name).drop("row_id"), baseline.read(name).drop("row_id")
        )


def test_late_reply_to_old_poll_is_deferred_until_backfill_reruns_change_detection(
    spark, warehouse
):
    initial_replies = [
        site(batch_id, apy, batch_id) for batch_id, apy in enumerate([1, 2, 3, 3, 4], 1)
    ]
    ingest.ingest_staking(replies(spark, *initial_replies), warehouse)
    [unaffected_row_id] = values(
        warehouse.read("site_metrics").filter("batch_id = 1"), "row_id"
    )

    replies_df = replies(spark, *initial_replies, site(2, 3, 6), site(5, 9, 7))
    for _ in range(2):
        ingest.ingest_staking(replies_df, warehouse)
    assert values(warehouse.read("site_metrics"), "batch_id", "apy") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (5, 9),
    ]
    expected_quarantined = [
        (2, 6, "late"),
        (4, None, "unchanged"),
        (5, 5, "superseded"),
    ]
    assert (
        values(warehouse.read("set_aside"), "batch_id", "reply_id", "reason")
        == expected_quarantined
    )

    ingest.ingest_staking(replies_df, warehouse, backfill=True)
    assert values(warehouse.read("site_metrics"), "batch_id", "apy") == [
        (1, 1),
        (2, 3),
        (5, 9),
    ]
    assert values(warehouse.read("site_metrics").filter("batch_id = 1"), "row_id") == [
        unaffected_row_id
    ]
    assert [
        batch_id
        for _, batch_id in values(warehouse.read("batch_ledger"), "row_id", "batch_id")
    ] == [1, 2, 5]
    expected_quarantined[:1] = [(2, 2, "superseded"), (3, None, "unchanged")]
    assert (
        values(warehouse.read("set_aside"), "batch_id", "reply_id", "reason")
        == expected_quarantined
    )


def test_late_reply_is_quarantined_even_with_lower_reply_id(spark, warehouse):
    initial_replies = [site(1, 1, 5), site(2, 2, 6)]
    for reply_rows in (
        initial_replies,
        *[
            [
                *initial_replies,
                make_reply("staking", 1, {"supportedAssets": []}, reply_id=4),
            ]
        ]
        * 2,
    ):
        ingest.ingest_staking(replies(spark, *reply_rows), warehouse)
    assert values(warehouse.read("set_aside"), "batch_id", "reply_id", "reason") == [
        (1, 4, "late")
    ]


def test_quarantines_exactly_the_replies_missing_from_stored_poll(spark, warehouse):
    for reply_ids in ([3, 5, 7], [4], [5], [3, 6, 7], [1, 2, 8, 9]):
        ingest.ingest_staking(
            replies(
                spark, *(site(1, n, n) | {"request_key": str(n)} for n in reply_ids)
            ),
            warehouse,
        )
    assert values(warehouse.read("site_metrics"), "apy") == [3, 5, 7]
    assert values(warehouse.read("set_aside"), "reply_id", "reason") == [
        (n, "late") for n in (1, 2, 4, 6, 8, 9)
    ]


def test_applying_late_reply_requires_complete_poll_and_registry(spark, warehouse):
    registry = make_df(spark, "asset_registry", [{"line_no": 1, "asset_id": "1"}])
    farm_reply = make_reply("farm_apr", 1, {"1": 5})
    tvl_reply = make_reply("tvl", 1, [{"tvl_usd": 9}], request_key="1")
    for replies_df, input_registry, expected in (
        (replies(spark, farm_reply), registry, ([0], [])),
        (replies(spark, tvl_reply, first_id=2), registry, ([0], ["late"])),
        (replies(spark, farm_reply, tvl_reply), registry.limit(0), ([0], ["late"])),
        (replies(spark, farm_reply, tvl_reply), registry, ([9], [])),
    ):
        ingest.ingest_yields(replies_df, input_registry, warehouse)
        stored_tvl = values(warehouse.read("asset_yields"), "tvl_usd")
        assert (stored_tvl, values(warehouse.read("set_aside"), "reason")) == expected


@pytest.mark.parametrize("stop", ["staking_assets", "batch_ledger"])
def test_uncommitted_batch_is_not_visible_to_downstream_readers(spark, warehouse, stop):
    staking_payload = {"supportedAssets": [{"symbol": "DOT"}]}
    reply_rows = [
        site(1, 5, 1),
        make_reply("staking", 1, staking_payload),
        site(2, 6, 3),
        make_reply("staking", 2, staking_payload),
    ]
    ingest.ingest_staking(replies(spark, *reply_rows[:2]), warehouse)
    with stopping_at(stop):
        ingest.ingest_staking(replies(spark, *reply_rows), warehouse)
    assert values(warehouse.table("site_metrics").read(), "apy") == [5, 6]
    assert values(refresh(warehouse.facts(), warehouse), "batch_id", "apy") == [(1, 5)]
    append_if_changed(warehouse.facts(), warehouse)
    assert values(
        flatten_documents(warehouse.read("merged_snapshots")).filter("field = 'apy'"),
        "number_value",
    ) == [5]
