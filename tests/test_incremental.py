"""Tests for incremental ingestion from a landing folder and draining a backlog in bounded increments."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.helpers import (
    assert_tables_equal,
    make_df,
    replies,
    make_reply,
    corrupt_file,
    stopping_at,
    values,
)
from yieldloom.plans.incremental import ingest_landed, get_poll_outcomes
from yieldloom.plans.ingest import ingest_all
from yieldloom.schemas import FEED_REPLIES
from yieldloom.sources.warehouse import WRITERS, Warehouse
from yieldloom.streaming.backlog import drain_backlog


@pytest.fixture
def registry(spark):
    return make_df(
        spark, "asset_registry", [{"line_no": 1, "asset_id": "1", "symbol": "ONE"}]
    )


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing zone").mkdir()
    return tmp_path / "landing zone"


def make_price_reply(batch_id, price, reply_id, **columns):
    return make_reply(
        "prices",
        batch_id,
        [{"assetId": "1", "price": price}],
        reply_id=reply_id,
        **columns,
    )


def write_landing_file(path, *rows, time=None):
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(FEED_REPLIES)), path
    )
    if time:
        os.utime(path, (time, time))


def test_incremental_ingest_reads_only_files_of_affected_polls(
    warehouse, registry, folder
):
    for batch_id in range(1, 1_001):
        write_landing_file(
            folder / f"{batch_id}.parquet",
            make_price_reply(batch_id, batch_id, batch_id),
        )
    assert ingest_landed(str(folder), registry, warehouse).count() == 1_000
    for batch_id in set(range(1, 1_001)) - {500, 501}:
        corrupt_file(folder / f"{batch_id}.parquet")

    write_landing_file(
        folder / "new [1].parquet",
        make_price_reply(1_001, 7, 1_001),
        make_price_reply(500, 501, 1_002),
        make_price_reply(500, 500, 500),
        time=1,
    )
    increment_df = ingest_landed(str(folder), registry, warehouse)
    outcomes_df = get_poll_outcomes(warehouse, increment_df).where(
        "batch_id IN (499, 500, 501, 502, 1001)"
    )
    assert values(outcomes_df, "batch_id", "n_new", "outcome", "max_amount") == [
        (499, 0, "stored", 499),
        (500, 1, "stored", 501),
        (501, 0, "unchanged", None),
        (502, 0, "stored", 502),
        (1_001, 1, "stored", 7),
    ]

    loads_before = warehouse.table("asset_prices").loads()
    for path in folder.iterdir():
        corrupt_file(path)
    assert ingest_landed(str(folder), registry, warehouse).isEmpty()
    assert warehouse.table("asset_prices").loads() == loads_before


def test_ingest_is_exactly_once_despite_crash_empty_file_and_empty_registry(
    warehouse, registry, folder
):
    assert ingest_landed(f"{folder}/absent", registry, warehouse).isEmpty()
    write_landing_file(folder / "empty.parquet")
    write_landing_file(folder / "a.parquet", make_price_reply(1, 5, 1))
    with stopping_at("landed_files"):
        ingest_landed(str(folder), registry.limit(0), warehouse)
    ingest_landed(str(folder), registry.limit(0), warehouse)
    corrupt_file(folder / "empty.parquet")
    write_landing_file(
        folder / "b.parquet", make_price_reply(2, -1, 2), make_price_reply(3, 5, 3)
    )
    outcomes_df = get_poll_outcomes(
        warehouse, ingest_landed(str(folder), registry, warehouse)
    )
    expected = [(1, "stored", 1), (2, "rejected", 0), (3, "unchanged", 0)]
    assert values(outcomes_df, "batch_id", "outcome", "n_facts") == expected


def test_late_reply_is_quarantined_when_poll_source_files_were_deleted(
    warehouse, registry, folder
):
    write_landing_file(folder / "a.parquet", make_price_reply(1, 5, 2))
    ingest_landed(str(folder), registry, warehouse)
    (folder / "a.parquet").unlink()
    write_landing_file(
        folder / "b.parquet", make_price_reply(1, 6, 1), make_price_reply(1, 7, 3)
    )
    ingest_landed(str(folder), registry, warehouse)
    assert values(warehouse.read("asset_prices"), "price_usdt") == [5]
    assert values(warehouse.read("set_aside"), "reply_id", "reason") == [
        (1, "late"),
        (3, "late"),
    ]


def test_drain_backlog_applies_byte_limit_across_crash_and_split_polls(
    spark, warehouse, registry, folder
):
    rows_per_file = [
        [make_price_reply(1, 1, 1), make_price_reply(2, 2, 2, status=500)],
        [make_price_reply(3, 2, 3)],
        [
            make_price_reply(2, 2, 4),
            *(make_price_reply(4, n, n) for n in range(10, 900)),
        ],
        [make_price_reply(1, -1, 900), make_price_reply(3, 2, 3)],
    ]
    for index, rows in enumerate(rows_per_file):
        write_landing_file(folder / f"{9 - index}.parquet", *rows, time=1_000 + index)
    file_sizes = [
        (folder / f"{9 - index}.parquet").stat().st_size for index in range(4)
    ]
    max_bytes = file_sizes[0] + file_sizes[1]
    assert file_sizes[2] > max_bytes

    with stopping_at("landed_files", after=True):
        drain_backlog(str(folder), warehouse, registry, max_bytes)
    increments_df = drain_backlog(str(folder), warehouse, registry, max_bytes)
    assert values(increments_df, *increments_df.columns) == [
        (1, 2, max_bytes),
        (2, 1, file_sizes[2]),
        (3, 1, file_sizes[3]),
    ]
    baseline = Warehouse.fresh(spark)
    ingest_all(
        replies(spark, *(row for rows in rows_per_file for row in rows)),
        registry,
        baseline,
    )
    assert values(warehouse.read("asset_prices"), "batch_id") == [2, 4]
    for name in WRITERS:
        assert_tables_equal(
            warehouse.read(name).drop("row_id"), baseline.read(name).drop("row_id")
        )
