"""Tests for table storage, scratch directories, the asset registry CSV and SQL statements."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, facts, make_df, stopping_at, values
from yieldloom.operators.frames import split_into_ranges
from yieldloom.operators.latest import last_per_key
from yieldloom.plans.current import price_precedence
from yieldloom.plans.ledger import (
    build_batch_inventory,
    read_completed_batches,
    import_batches,
    import_with_ledger,
)
from yieldloom.plans.pool_state import (
    current_pool_upsert,
    current_pools,
    upsert_pool_snapshots,
)
from yieldloom.schemas import LONG, build_schema
from yieldloom.sources.files import ManagedFolder
from yieldloom.sources.inputs import read_table, table_path
from yieldloom.sources.registry import read_registry_csv, write_registry_csv
from yieldloom.sources.scratch import new_scratch_path, get_checkpoint_dir
from yieldloom.sources.statements import run_statement
from yieldloom.sources.tables import AppendTable, PartitionOverwriteTable

PAIRS_SCHEMA = build_schema(row_id=LONG, batch_id=LONG)


def make_pairs_df(spark, *rows):
    return make_df(
        spark,
        PAIRS_SCHEMA,
        ({"row_id": row_id, "batch_id": batch_id} for row_id, batch_id in rows),
    )


def test_empty_append_writes_no_files(spark, tmp_path):
    table = AppendTable(spark, tmp_path, PAIRS_SCHEMA)
    assert table.append(make_pairs_df(spark), "load") == 0
    assert not list(tmp_path.iterdir())
    assert table.read().schema == PAIRS_SCHEMA


def test_load_without_commit_marker_is_ignored(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "pairs", PAIRS_SCHEMA)
    table.append(make_pairs_df(spark, (1, 1)), "first")
    with stopping_at("pairs"):
        table.append(make_pairs_df(spark, (2, 2)), "second")
    assert values(table.read(), "row_id") == [1]
    assert [
        table.append_once(make_pairs_df(spark, (2, 2)), "second") for _ in range(2)
    ] == [1, 0]
    assert values(table.read(), "row_id") == [1, 2]


def test_new_row_ids_exceed_existing_ids(spark, tmp_path):
    table = AppendTable(spark, tmp_path, PAIRS_SCHEMA)
    table.append_numbered(
        spark.range(500).toDF("batch_id").repartition(5), "new", ["batch_id"]
    )
    table.append(make_pairs_df(spark, (10**15, 500)), "imported")
    table.append_numbered(
        spark.range(501, 900).toDF("batch_id").repartition(5), "new", ["batch_id"]
    )
    assert [
        batch_id for _, batch_id in values(table.read(), "row_id", "batch_id")
    ] == list(range(900))
    assert table.read().select("row_id").distinct().count() == 900


def test_overwrite_replaces_only_affected_partitions(spark, tmp_path):
    table = PartitionOverwriteTable(spark, tmp_path, PAIRS_SCHEMA, F.col("batch_id"))
    table.replace(make_pairs_df(spark, (1, -1), (2, 2), (3, 3)), [-1, 2, 3])
    table.merge(
        make_pairs_df(spark, (9, 2)),
        lambda df: last_per_key(df, ["batch_id"], ["row_id"]),
    )
    table.replace(make_pairs_df(spark), [3])
    assert values(table.read(), "batch_id", "row_id") == [(-1, 1), (2, 9)]
    assert table.superseded() == []
    table.replace(make_pairs_df(spark), [-1])
    assert [Path(path).name[:14] for path in table.superseded()] == ["load=000000001"]


def test_overlapping_imports_store_each_batch_once(spark, warehouse):
    prices = facts(
        spark,
        "asset_prices",
        [{"batch_id": b, "price_usdt": math.inf} for b in (1, 2, 2, 3)],
    )
    added = [
        import_batches(warehouse, {"asset_prices": df})
        for df in (prices.filter("batch_id < 3"), prices, prices)
    ]
    assert [counts["asset_prices"] for counts in added] == [3, 1, 0]
    assert values(
        build_batch_inventory(warehouse), "batch_id", "n_rows", "last_row_id"
    ) == [(1, 1, 1), (2, 2, 3), (3, 1, 4)]
    assert values(warehouse.read("asset_prices"), "price_usdt") == [None] * 4


@pytest.mark.parametrize("stop", ["staking_assets", "batch_ledger"])
def test_batch_is_visible_only_after_ledger_commit(spark, warehouse, stop):
    rows = [{"batch_id": 1}, {"batch_id": 2}]
    tables = {
        name: facts(spark, name, rows) for name in ("site_metrics", "staking_assets")
    }
    entries = [
        {"feed": "staking", "batch_id": b, "data_hash": h}
        for b, h in ((1, "old"), (1, "new"), (3, ""))
    ]
    ledger = facts(spark, "batch_ledger", entries)
    with stopping_at(stop):
        import_with_ledger(warehouse, "staking", tables, ledger)
    assert warehouse.read("site_metrics").count() == 2
    assert all(
        df.isEmpty() for df in read_completed_batches(warehouse, "staking").values()
    )

    for _ in range(2):
        import_with_ledger(warehouse, "staking", tables, ledger)
    for rows in read_completed_batches(warehouse, "staking").values():
        assert values(rows, "batch_id", "data_hash") == [(1, "new")]
    assert values(warehouse.read("batch_ledger"), "batch_id", "data_hash") == [
        (1, "new"),
        (3, None),
    ]


def test_pool_upsert_handles_out_of_order_batches_replays_and_failure(
    spark, odd_dir, warehouse
):
    first, second, third = split_into_ranges(
        read_table(spark, odd_dir, "pool_metrics"), "row_id"
    )
    upsert_pool_snapshots(third, warehouse)
    before_df = current_pools(warehouse).read()
    with stopping_at("current_pools"):
        upsert_pool_snapshots(first, warehouse)
    assert_tables_equal(current_pools(warehouse).read(), before_df)
    for batch_df in (first, third, second):
        upsert_pool_snapshots(batch_df, warehouse)
    assert_tables_equal(
        current_pools(warehouse).read(), current_pool_upsert(spark, odd_dir)
    )


def test_price_precedence_tolerates_missing_fallback_table(spark, tmp_path):
    prices = facts(spark, "asset_prices", [{"symbol": "A", "price_usdt": 2.0}])
    prices.write.parquet(table_path(tmp_path, "asset_prices"))
    assert values(price_precedence(spark, tmp_path), "price_key", "price") == [("a", 2)]
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path, "staking_assets")


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_cluster_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text('a ,"\\\n\r\t\0#é币﻿', min_size=1) | st.text(min_size=1),
        min_size=30,
    )
)
def test_registry_csv_round_trips_arbitrary_text(spark, texts):
    rows = (
        {"line_no": n, "asset_id": text, "symbol": text}
        for n, text in enumerate(texts, 1)
    )
    registry = make_df(spark, "asset_registry", rows)
    path = new_scratch_path(spark, "csv")
    write_registry_csv(registry, path)
    assert_tables_equal(read_registry_csv(spark, path), registry)


def test_csv_files_are_read_in_name_order_with_any_line_ending(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"ID,Symbol\r\n9,X \r\n")
    (tmp_path / "b.csv").write_bytes(b"ID,Symbol\n3,N/A\n1,Y\n2,Z")
    expected = [(1, "9", "X "), (2, "3", "N/A"), (3, "1", "Y"), (4, "2", "Z")]
    assert (
        values(read_registry_csv(spark, str(tmp_path)), "line_no", "asset_id", "symbol")
        == expected
    )


@pytest.mark.parametrize("name", ["absent.csv", "other.csv"])
def test_unreadable_registry_is_logged_and_returns_empty(spark, tmp_path, caplog, name):
    (tmp_path / "other.csv").write_text("Name,Age\nx,1\n")
    assert read_registry_csv(spark, str(tmp_path / name)).isEmpty()
    assert "cannot be read" in caplog.text


def test_bound_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    tables = {
        "quoted": facts(spark, "asset_prices", [{"symbol": "x"}, {"symbol": payload}])
    }
    result_df = run_statement(
        spark,
        "SELECT * FROM quoted WHERE symbol = :wanted",
        tables,
        {"wanted": payload},
    )
    assert values(result_df, "symbol") == [payload]
    assert not spark.catalog.tableExists("quoted")
