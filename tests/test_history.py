"""Tests for day-partitioned history, as-of lookups and retention."""

from pathlib import Path

import pytest

from tests.helpers import (
    assert_tables_equal,
    at,
    facts,
    make_df,
    replies,
    make_reply,
    run_sql,
    corrupt_file,
    stopping_at,
    values,
)
from yieldloom.functions.times import EPOCH
from yieldloom.plain_sql import statement
from yieldloom.plans.compaction import compact_days
from yieldloom.plans.document import merged_snapshot
from yieldloom.plans.history import read_batch_as_of, import_by_day
from yieldloom.plans.ingest import ingest_yields
from yieldloom.plans.retention import archive_expired
from yieldloom.plans.unified import unified_yields
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.warehouse import Warehouse

TABLE = "asset_yields"


def import_rows(warehouse, rows):
    return import_by_day(warehouse, {TABLE: facts(warehouse.spark, TABLE, rows)})[TABLE]


def ingest(warehouse, *batches):
    registry = make_df(
        warehouse.spark, "asset_registry", [{"line_no": 1, "asset_id": "1"}]
    )
    replies_df = replies(
        warehouse.spark,
        *(
            make_reply("farm_apr", batch_id, {"1": 5}, reply_id=batch_id)
            for batch_id in batches
        ),
    )
    ingest_yields(replies_df, registry, warehouse)


def test_as_of_lookup_reads_only_the_matching_day_partition(warehouse):
    # Each batch spans midnight, from 23:00 to 01:00. Batch IDs decrease over time.
    rows = [
        {"batch_id": -day, "created_at": at(24 * day + hour)}
        for day in range(200)
        for hour in (23, 25)
    ]
    assert import_rows(warehouse, rows) == 400
    table = warehouse.table(TABLE)
    lookup_days = {day: at(24 * day).date() for day in (70, 199)}
    assert len(table.loads()) == 200
    for file in Path(table.path).glob("load=*/part-*"):
        if not any(
            f"merged{(day - EPOCH).days}." in str(file) for day in lookup_days.values()
        ):
            corrupt_file(file)
    assert values(read_batch_as_of(warehouse, TABLE), "row_id", "day") == [
        (399, lookup_days[199]),
        (400, lookup_days[199]),
    ]
    assert values(read_batch_as_of(warehouse, TABLE, at(24 * 71)), "row_id", "day") == [
        (141, lookup_days[70])
    ]
    assert values(read_batch_as_of(warehouse, TABLE, at(24 * 71 + 1)), "row_id") == [
        141,
        142,
    ]
    assert read_batch_as_of(warehouse, TABLE, at(22)).isEmpty()


def test_as_of_lookup_reflects_reimports_late_rows_ingestion_and_compaction(warehouse):
    rows = [{"batch_id": 1}, {"batch_id": 30}, {"batch_id": 1, "created_at": at(40)}]
    with stopping_at(TABLE, after=True):
        import_rows(warehouse, rows[:2])
    assert [
        import_rows(warehouse, input_rows) for input_rows in (rows[:2], rows, rows)
    ] == [1, 1, 0]
    assert values(read_batch_as_of(warehouse, TABLE), "row_id", "day") == [
        (1, at().date()),
        (3, at().date()),
    ]

    ingest(warehouse, 50)
    with stopping_at("poll_log"):
        ingest(warehouse, 51)
    assert len(list(compact_days(warehouse, TABLE))) == 0
    assert values(read_batch_as_of(warehouse, TABLE), "batch_id") == [50]
    ingest(warehouse, 80)
    assert len(list(compact_days(warehouse, TABLE))) == 1
    assert [
        values(read_batch_as_of(warehouse, TABLE, at(hour)), "batch_id")
        for hour in (39, 79, 80)
    ] == [[30], [50], [80]]


def test_retention_preserves_current_results_and_recovers_from_crashes(
    spark, odd_dir, tmp_path
):
    live, archive = (
        Warehouse(spark, str(tmp_path / name)) for name in ("live", "cold")
    )
    source_dfs = read_facts(spark, odd_dir).by_name()
    row_counts = import_by_day(live, source_dfs)
    for crash_point in ("cold", "live"):
        with stopping_at(crash_point, after=True):
            archive_expired(live, archive, at(10_000))
    archive_expired(live, archive, at(10_000))
    for name, n_retained, n_archived in archive_expired(live, archive, at(10_000)):
        assert n_archived == 0 < n_retained < row_counts[name]
        assert values(live.read(name).union(archive.read(name)), "row_id") == values(
            source_dfs[name], "row_id"
        )
    for job in (unified_yields, merged_snapshot):
        assert_tables_equal(
            job(spark, live.root), run_sql(statement(job.__name__), odd_dir)
        )


@pytest.mark.parametrize(("cutoff", "kept"), [(2, [2, 3]), (9, [3])])
def test_ingest_resumes_after_last_load_expires(spark, warehouse, cutoff, kept):
    ingest(warehouse, 2, 3)
    ingest(warehouse, 1)
    retention_counts = archive_expired(warehouse, Warehouse.fresh(spark), at(cutoff))
    assert (TABLE, len(kept), 3 - len(kept)) in retention_counts
    ingest(warehouse, 1, 2, 3, 4)
    assert [
        batch_id for _, batch_id in values(warehouse.read(TABLE), "row_id", "batch_id")
    ] == [*kept, 4]
