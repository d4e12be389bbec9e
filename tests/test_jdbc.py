"""Tests for JDBC import and publishing, using the embedded Derby database bundled with Spark."""

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, at, facts, make_df, stopping_at, values
from yieldloom.cli import main
from yieldloom.plans import unified
from yieldloom.plans.document import append_if_changed
from yieldloom.plans.ledger import import_batches
from yieldloom.plans.relational import import_tables, publish_table
from yieldloom.schemas import AMOUNT, INT, LONG, TEXT, TIMESTAMP, build_schema
from yieldloom.sources.jdbc import JdbcStore
from yieldloom.sources.warehouse import Warehouse


@pytest.fixture
def prices(spark):
    symbols = ["A", None, "it's", "币 ", ""]
    rows = [
        {"batch_id": batch_id, "symbol": symbol, "price_usdt": 0.1}
        for batch_id in (1, 2, 3)
        for symbol in symbols
    ]
    return facts(spark, "asset_prices", rows)


def table_names(store):
    tables_df = store.distinct("SYS.SYSTABLES", ["tablename", "tabletype"])
    return values(tables_df.filter("tabletype = 'T'"), "tablename")


def test_partitioned_read_returns_all_rows(spark, store):
    df = spark.range(-50, 1_000).select(F.nullif(F.col("id"), F.lit(7)).alias("n"))
    store.create("numbers", like=df)
    assert store.read("numbers", "n").isEmpty()
    assert store.append(df, "numbers") == 1_050
    assert_tables_equal(store.read("numbers", "n"), df)
    assert (
        store.read("numbers", "n").select(F.spark_partition_id()).distinct().count()
        == 8
    )


def test_only_missing_batches_are_published(warehouse, store, prices):
    published_counts = []
    for input_df in (prices.filter("batch_id = 2"), prices, prices):
        import_batches(warehouse, {"asset_prices": input_df})
        published_counts.append(
            publish_table(warehouse, "asset_prices", store, "prices")
        )
    assert published_counts == [5, 10, 0]
    assert_tables_equal(store.read("prices", "row_id"), warehouse.read("asset_prices"))


def test_publishing_unified_yields_and_snapshots_is_idempotent(
    spark, warehouse, store, prices
):
    yields_df = facts(spark, "asset_yields", [{"symbol": "a", "total_apr": 4.5}])
    import_batches(warehouse, {"asset_prices": prices, "asset_yields": yields_df})
    unified.refresh(warehouse.facts(), warehouse)
    append_if_changed(warehouse.facts(), warehouse)
    for name, partition_column, n_rows in (
        ("unified_yields", "row_id", 1),
        ("merged_snapshots", "snapshot_id", 7),
    ):
        assert [publish_table(warehouse, name, store, name) for _ in range(2)] == [
            n_rows,
            0,
        ]
        dfs = (store.read(name, partition_column), warehouse.read(name))
        assert_tables_equal(*(df.drop("created_at", "inserted_at") for df in dfs))


@pytest.mark.parametrize("n_doubled", [1, 3])
def test_task_retry_does_not_write_duplicates_to_target_table(
    store, prices, monkeypatch, n_doubled
):
    original_write = JdbcStore._write
    injected_retries = iter(range(1, n_doubled + 1))

    def write_with_task_retry(self, df, table, **options):
        original_write(self, df, table, **options)
        if not df.isEmpty() and next(injected_retries, None):
            original_write(self, df.limit(2), table)

    store.create("prices", like=prices)
    monkeypatch.setattr(JdbcStore, "_write", write_with_task_retry)
    if n_doubled == 1:
        store.append(prices, "prices")
    else:
        with pytest.raises(RuntimeError, match="nothing was added"):
            store.append(prices, "prices")
    assert_tables_equal(
        store.read("prices", "row_id"), prices if n_doubled == 1 else []
    )
    assert table_names(store) == ["PRICES"]


def test_legacy_schema_import_is_idempotent_after_crash(spark, warehouse, store):
    batch_metadata = {"batch_id": 5, "created_at": at(1)}
    legacy_tables = {
        "site": make_df(
            spark,
            build_schema(
                auto_id=INT,
                batch_id=INT,
                Asset=TEXT,
                apyBase=AMOUNT,
                id=TEXT,
                created_at=TIMESTAMP,
            ),
            [
                {"auto_id": 4, "Asset": "DOT", "apyBase": 2, "id": "node"}
                | batch_metadata
            ],
        ),
        "site_batches": make_df(
            spark,
            build_schema(id=INT, batch_id=INT, chain=TEXT, created_at=TIMESTAMP),
            [{"id": 1, "chain": "main"} | batch_metadata],
        ),
        "price_batches": make_df(
            spark,
            build_schema(id=INT, batch_id=LONG, data_hash=TEXT, created_at=TIMESTAMP),
            [{"id": 1, "data_hash": "h"} | batch_metadata],
        ),
    }
    for table, df in legacy_tables.items():
        df.write.jdbc(store.options["url"], table)
    sources = {
        "site_metrics": ["site"],
        "batch_ledger": ["site_batches", "price_batches"],
    }
    with stopping_at("batch_ledger", after=True):
        import_tables(store, warehouse, sources)
    for _ in range(2):
        import_tables(store, warehouse, sources)
    site_rows = values(
        warehouse.read("site_metrics"),
        "row_id",
        "asset",
        "apy_base",
        "extra",
        "created_at",
    )
    assert site_rows == [(4, "DOT", 2, '{"id":"node"}', at(1))]
    assert values(warehouse.read("batch_ledger"), "feed", "data_hash") == [
        ("prices", "h"),
        ("staking", None),
    ]


def test_cli_publish_and_import_round_trip(spark, warehouse, store, prices, tmp_path):
    (tmp_path / "connection.json").write_text(json.dumps(store.options))
    common_args = [
        "asset_prices=prices",
        "--connection",
        str(tmp_path / "connection.json"),
    ]
    import_batches(warehouse, {"asset_prices": prices})
    target_warehouse = Warehouse.fresh(spark)
    main(["publish", *common_args, "--warehouse", warehouse.root])
    main(["import", *common_args, "--warehouse", target_warehouse.root])
    assert_tables_equal(
        target_warehouse.read("asset_prices"), warehouse.read("asset_prices")
    )
