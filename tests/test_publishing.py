"""Test the storage format of the unified table, merged document and exports, and legacy schema upgrades."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.helpers import (
    assert_tables_equal,
    at,
    facts,
    to_records,
    run_sql,
    stopping_at,
    values,
)
from yieldloom import schemas
from yieldloom.feeds.quotes import quote_prices
from yieldloom.plain_sql import statement
from yieldloom.plans.archive import (
    archive_days,
    daily_summary,
    export_document,
    snapshot_archive,
)
from yieldloom.plans.backfill import rebuild_days
from yieldloom.plans.document import append_if_changed, write_document
from yieldloom.plans.exports import asset_day_documents
from yieldloom.plans.unified import refresh
from yieldloom.plans.upgrade import prepare_tables, get_schema_version, schema_upgrade
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.warehouse import Warehouse


def parse_strict_json(text):
    return json.loads(text, parse_constant=pytest.fail)


@pytest.fixture
def only(spark, empty_dir):
    """Return a factory for fact tables that contain only the given rows."""
    empty_facts = read_facts(spark, empty_dir)
    return lambda **tables: empty_facts._replace(
        **{name: facts(spark, name, rows) for name, rows in tables.items()}
    )


def test_each_refresh_is_appended_with_json_symbols(warehouse, only):
    tables = only(
        asset_yields=[{"symbol": "é", "batch_id": 4}],
        pool_metrics=[{"symbol": "A"}],
        asset_prices=[{"batch_id": 3}],
    )
    for _ in range(2):
        assert refresh(tables, warehouse).count() == 2
    stored = warehouse.read("unified_yields")
    assert (
        values(stored, "symbol")
        == ['{"symbol":"A","token1_symbol":null}'] * 2 + ['{"symbol":"é"}'] * 2
    )
    assert len(set(values(stored, "inserted_at"))) == 2
    [report] = map(json.loads, values(warehouse.last_runs(), "details"))
    assert report["n_rows"] == 2
    assert report["batches"] == {
        "hydration": 4,
        "moonbeam": 1,
        "bifrost": None,
        "prices": 3,
    }


def test_backfill_overwrites_only_selected_days(warehouse, only):
    def make_history(rate):
        return only(
            asset_yields=[{"batch_id": hour, "total_apr": rate} for hour in (1, 25, 49)]
        )

    rebuild_days(make_history(1.0), warehouse)
    rebuilt = rebuild_days(make_history(2.0), warehouse, only=[at(25).date()])
    assert values(rebuilt, "batch_id", "apy") == [(1, 1), (25, 2), (49, 1)]


def assemble_document(fragments):
    return parse_strict_json(
        "".join(
            text for *_, text in values(fragments, "section", "first_pos", "fragment")
        )
    )


def test_document_has_all_keys_when_sources_are_empty(warehouse, only):
    append_if_changed(only(), warehouse)
    assert (
        list(assemble_document(warehouse.read("merged_snapshots")).values())
        == [None] * 9 + [[]] * 5
    )


def test_document_is_appended_only_if_changed_regardless_of_fragment_size(
    warehouse, only
):
    def make_tables(price):
        return only(asset_prices=[{"symbol": "币"}, {"price_usdt": price}])

    updates = [(1.0, 1), (1.0, 10), (float("nan"), 10), (None, 1), (1.0, 1)]
    appended = [
        append_if_changed(make_tables(price), warehouse, fragment_size)
        for price, fragment_size in updates
    ]
    assert appended == [True, False, True, False, True]
    assert values(
        warehouse.read("merged_snapshots").filter(F.col("fragment").contains("币")),
        "snapshot_id",
    ) == [1, 2, 3]


def test_snapshot_id_sequence_continues_after_schema_upgrade(spark, warehouse, only):
    spark.range(1, 6).withColumn("payload", F.lit("{}")).coalesce(1).write.parquet(
        warehouse.path("merged_snapshots")
    )
    prepare_tables(warehouse)
    assert append_if_changed(only(), warehouse)
    assert values(
        warehouse.read("merged_snapshots").filter("section = 0"), "snapshot_id"
    ) == [1, 2, 3, 4, 5, 6]


def test_large_document_round_trips_and_partial_documents_are_invalid(
    warehouse, only, tmp_path
):
    append_if_changed(
        only(asset_prices=[{"asset_id": f"{n}\n"} for n in range(10_001)]), warehouse
    )
    fragments = warehouse.read("merged_snapshots")
    assert {by_hand.load(text) for text in values(fragments, "fragment")} == {
        by_hand.INVALID
    }
    data_hash = write_document(fragments, str(tmp_path / "text"))
    document = parse_strict_json(
        "".join(part.read_text() for part in sorted(tmp_path.glob("text/part-*")))
    )
    assert document == assemble_document(fragments) and len(document) == 14
    assert [record["asset_id"] for record in document["hydration_price_data"]] == [
        f"{n}\n" for n in range(10_001)
    ]
    assert (
        set(values(fragments, "data_hash")) == {data_hash}
        and len(bytes.fromhex(data_hash)) == 32
    )
    with pytest.raises(ValueError, match="not the one document"):
        write_document(fragments.filter("first_pos = 0"), str(tmp_path / "partial"))


def test_archive_provides_document_for_every_day(warehouse, only, tmp_path):
    history = only(
        site_metrics=[
            {"batch_id": 1, "asset": "A"},
            {"batch_id": 2, "asset": "B", "apy": 5},
        ],
        # The second row arrives a day late and completes batch 2; the third does not change the document.
        staking_assets=[
            {"batch_id": 1},
            {"batch_id": 2, "created_at": at(25)},
            {"batch_id": 73},
        ],
        asset_prices=[
            {"batch_id": 23, "asset_id": "7"},
            {"batch_id": 23, "symbol": "B", "created_at": at(24)},
        ],
    )
    days = [at(24 * day).date() for day in range(5)]
    archive_days(history, warehouse, before=days[1])
    with stopping_at("snapshot_archive"):
        archive_days(history, warehouse)
    for _ in range(2):
        archive_days(history, warehouse)

    rows = to_records(daily_summary(warehouse.read("snapshot_archive"), days[-1]))
    assert values(rows, "as_of_day", "stored_on") == [
        (day, min(day, days[1])) for day in days for _ in range(14)
    ]
    summaries = {
        (row["as_of_day"], row["doc_key"]): tuple(row.values())[4:] for row in rows
    }
    assert [summaries[day, "bifrost_data"] for day in days[:2]] == [
        (None, 1, 5, "A", "A"),
        (None, 1, 4, "B", "B"),
    ]
    assert [summaries[day, "hydration_price_data"][1:] for day in days[:2]] == [
        (1, 2, "7", "7"),
        (2, 4, "7", None),
    ]
    assert summaries[days[4], "moonbeam_data"] == (None, 0, 0, None, None)
    assert summaries[days[4], "combined_created_at"] == (
        "2025-03-08T00:00:00",
        None,
        None,
        None,
        None,
    )

    exported_hash = export_document(warehouse, days[2], str(tmp_path / "text"))
    assert {row["data_hash"] for row in rows if row["as_of_day"] > days[0]} == {
        exported_hash
    }
    with pytest.raises(LookupError):
        export_document(warehouse, at(-1).date(), str(tmp_path / "none"))


def test_latest_archived_day_matches_current_document(spark, data_dir):
    rows = to_records(snapshot_archive(spark, data_dir))
    expected = run_sql(statement("merged_snapshot"), data_dir)
    last_day = max(values(rows, "as_of_day"), default=None)
    assert len(rows) == 14 * len(set(values(rows, "as_of_day"))) and bool(rows) == (
        len(expected) > 9
    )
    for row in (row for row in rows if row["as_of_day"] == last_day):
        expected_for_key = [
            record for record in expected if record["doc_key"] == row["doc_key"]
        ]
        if row["n_records"] is None:
            assert [row["text_value"]] == values(expected_for_key, "text_value")
        else:
            assert row["n_records"] == len(set(values(expected_for_key, "pos")))
            assert row["n_nulls"] == values(
                expected_for_key, "text_value", "number_value"
            ).count((None, None))


def test_asset_day_documents_round_trip(spark, data_dir):
    expected = defaultdict(list)
    for row in run_sql(statement("finite_yields") + " ORDER BY row_id", data_dir):
        record = {
            name: row[name] for name in ("batch_id", "symbol", "total_apr", "tvl_usd")
        }
        record["created_at"] = f"{row['created_at']:%Y-%m-%dT%H:%M:%S}"
        expected[row["asset_id"], row["created_at"].date()].append(record)
    for asset, day, document, *summary in (
        row.values() for row in to_records(asset_day_documents(spark, data_dir))
    ):
        rows = expected.pop((asset, day))
        assert parse_strict_json(document) == {
            "asset_id": asset,
            "day": day.isoformat(),
            "records": rows,
        }
        rates = [row["total_apr"] for row in rows]
        assert summary == [
            len(rows),
            rates.count(None),
            rows[0]["batch_id"],
            rates[-1],
            rows[-1]["created_at"],
        ]
    assert not expected


def test_every_quoted_asset_is_published_or_reported_as_dropped(
    spark, odd_dir, tmp_path
):
    prices = quote_prices(spark, odd_dir, str(tmp_path))
    published = spark.read.json(f"{tmp_path}/prices")
    assert values(published, "batch_id", "assetId", "price") == values(
        prices, "batch_id", "asset_id", "price"
    )
    dropped = spark.read.parquet(f"{tmp_path}/dropped")
    assert set(values(dropped, "reason")) <= {
        "failed",
        "unreadable_amount",
        "not_positive",
    }
    requested = run_sql("SELECT DISTINCT batch_id, asset_id FROM swap_quotes", odd_dir)
    assert_tables_equal(
        prices.select("batch_id", "asset_id").union(
            dropped.select("batch_id", "asset_id")
        ),
        requested,
    )


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_schema_upgrade_resumes(spark, odd_dir, warehouse, after):
    with stopping_at("unified_yields", after):
        schema_upgrade(spark, odd_dir, warehouse)
    assert get_schema_version(warehouse, "unified_yields") == 2
    for _ in range(2):
        prepare_tables(warehouse, {"unified_yields": "/no/longer/needed"})
    assert get_schema_version(warehouse, "unified_yields") == 3
    assert_tables_equal(
        warehouse.read("unified_yields"), run_sql(statement("schema_upgrade"), odd_dir)
    )


def test_schema_upgrade_is_idempotent(spark, odd_dir, warehouse):
    upgraded = schema_upgrade(spark, odd_dir).withColumns(
        {"chain": F.lit("moonbeam"), "price": F.col("apy")}
    )
    upgraded.write.parquet(warehouse.path("unified_yields"))
    prepare_tables(warehouse)
    assert_tables_equal(warehouse.read("unified_yields"), upgraded)


def test_legacy_relational_schemas_are_detected_and_upgraded(spark, warehouse):
    legacy_tables = {
        "site_metrics": "7 auto_id, 1 batch_id, 'DOT' Asset, 2.5 apyBase, 42 id, 3 slash_num",
        "staking_assets": "7 id, 1 batch_id, 'dot' baseSlug",
        "pool_metrics": "7 id, 1 batch_id, 'DOT' token0_symbol, 'noon' timestamp",
        "batch_ledger": "7 id, 1 batch_id",
        "merged_snapshots": "7 id, '{}' payload",
    }
    for name, columns in legacy_tables.items():
        spark.sql(f"SELECT {columns}").write.parquet(warehouse.path(name))
    for _ in range(2):
        prepare_tables(warehouse)
    site_rows = values(
        warehouse.read("site_metrics"), "row_id", "asset", "apy_base", "extra"
    )
    assert site_rows == [(7, "DOT", Decimal("2.5"), '{"id":"42","slash_num":3}')]
    assert values(warehouse.read("staking_assets"), "row_id", "base_slug") == [
        (7, "dot")
    ]
    assert values(warehouse.read("pool_metrics"), "symbol", "fetched_text") == [
        ("DOT", "noon")
    ]
    assert values(warehouse.read("batch_ledger"), "feed", "data_hash") == [
        ("prices", None)
    ]
    assert values(
        warehouse.read("merged_snapshots"), "snapshot_id", "section", "fragment"
    ) == [(7, 0, "{}")]


def test_missing_tables_are_created_at_configured_paths(spark, tmp_path):
    prepare_tables(
        Warehouse(spark, str(tmp_path), {"asset_prices": f"{tmp_path}/elsewhere"})
    )
    created = {path.parent.name for path in tmp_path.glob("*/_schema.json")}
    assert created == set(schemas.WAREHOUSE) - {"asset_prices"} | {"elsewhere"}
