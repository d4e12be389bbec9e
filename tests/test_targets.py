"""Tests for publishing polls and full documents to folder and SQL targets."""

import json
from pathlib import Path

import pytest

from tests.helpers import (
    assert_tables_equal,
    facts,
    make_df,
    replies,
    make_reply,
    stopping_at,
    values,
)
from yieldloom.plans.ingest import ingest_prices, ingest_staking
from yieldloom.plans.ledger import import_batches
from yieldloom.plans.publishing import (
    publish_document,
    publish_polls,
    read_published_records,
)
from yieldloom.sources.jdbc import JdbcStore
from yieldloom.sources.targets import DOCUMENTS, MANIFEST, FolderTarget, SqlTarget
from yieldloom.sources.warehouse import Warehouse

TABLES = ("site_metrics", "asset_prices", "batch_ledger")


@pytest.fixture(params=["folder", "sql"])
def target(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTarget(spark, str(tmp_path / "target"))
    return SqlTarget(request.getfixturevalue("store"), {"asset_prices": "prices"})


def fail_publish_at_last_step(target, table, publish):
    if isinstance(target, FolderTarget):
        with stopping_at(table):
            publish()
        return
    original_execute = JdbcStore._execute

    def failing_execute(self, *statements):
        original_execute(
            self,
            *statements,
            *(["DELETE FROM no_such_table"] if "INSERT" in statements[-1] else []),
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="NO_SUCH_TABLE"
    ):
        patch.setattr(JdbcStore, "_execute", failing_execute)
        publish()


def test_incremental_publish_after_backfill_matches_full_publish(
    spark, warehouse, target
):
    registry = make_df(spark, "asset_registry", [{"line_no": 1, "asset_id": "1"}])
    polls = [(1, 1), (2, 2), (3, 3), (4, 3), (5, 5), (6, -1)], [(3, -1), (5, 6), (7, 7)]
    initial, late = (
        [
            make_reply("prices", n, [{"assetId": "1", "price": price}])
            for n, price in group
        ]
        for group in polls
    )
    ingest_staking(
        replies(spark, make_reply("site", 3, {"DOT": {"apy": 1}})), warehouse
    )
    ingest_prices(replies(spark, *initial), registry, warehouse)
    assert set(values(publish_polls(warehouse, target, TABLES), "action")) == {"add"}
    before_backfill = {name: warehouse.read(name) for name in TABLES}

    ingest_prices(replies(spark, *initial, *late), registry, warehouse, backfill=True)
    plan_df = publish_polls(warehouse, target, TABLES, dry_run=True)
    fail_publish_at_last_step(
        target, MANIFEST, lambda: publish_polls(warehouse, target, TABLES)
    )
    for name in TABLES:
        assert_tables_equal(target.read(name), before_backfill[name])

    assert_tables_equal(publish_polls(warehouse, target, TABLES), plan_df)
    actions = {1: "keep", 2: "keep", 3: "withdraw", 4: "add", 5: "replace", 7: "add"}
    expected = [
        *(("prices", *poll) for poll in actions.items()),
        ("staking", 3, "keep"),
    ]
    assert values(plan_df, "service", "batch_id", "action") == expected
    assert set(values(publish_polls(warehouse, target, TABLES), "action")) == {"keep"}
    for name in TABLES:
        assert_tables_equal(target.read(name), warehouse.read(name))
    if isinstance(target, FolderTarget):
        assert values(target.table("asset_prices").read_last(), "batch_id") == [4, 5, 7]


def test_publishes_each_changed_document_as_single_payload(spark, target):
    def make_facts(*prices):
        warehouse = Warehouse.fresh(spark)
        rows = [
            {"asset_id": f'币\n"{n}', "price_usdt": price}
            for n, price in enumerate(prices)
        ]
        import_batches(warehouse, {"asset_prices": facts(spark, "asset_prices", rows)})
        return warehouse.facts()

    def read_payload(payload):
        if isinstance(target, SqlTarget):
            return payload
        [part_file] = Path(target.payload_path(payload)).glob("part-*")
        return part_file.read_text()

    empty = make_facts()
    priced = make_facts(1.5, float("nan"))
    fail_publish_at_last_step(
        target, DOCUMENTS, lambda: publish_document(empty, target)
    )
    assert read_published_records(target).isEmpty()
    assert [
        publish_document(snapshot, target)
        for snapshot in (priced, priced, empty, priced)
    ] == [1, None, 2, 3]

    _, payloads, hashes = zip(
        *values(target.read(DOCUMENTS), "doc_no", "payload", "data_hash"), strict=True
    )
    assert hashes[0] == hashes[2] != hashes[1]
    document = json.loads(read_payload(payloads[0]), parse_constant=pytest.fail)
    assert len(document) == 14 and "币" in read_payload(payloads[0])
    assert [record["price_usdt"] for record in document["hydration_price_data"]] == [
        1.5,
        None,
    ]
    published_df = read_published_records(target).filter(
        "doc_no < 3 AND doc_key = 'hydration_price_data'"
    )
    expected = [
        (1, 1, '币\n"0', 1.5, 1),
        (1, 2, '币\n"1', None, 2),
        (2, 0, None, None, None),
    ]
    assert values(published_df, "doc_no", "pos", "name", "value", "n_nulls") == expected
