"""Test incremental refreshes that read only the batches needed for the current output."""

from pathlib import Path

from tests.helpers import (
    assert_tables_equal,
    at,
    facts,
    replies,
    make_reply,
    run_sql,
    corrupt_file,
    stopping_at,
    values,
)
from yieldloom.functions.times import EPOCH
from yieldloom.plain_sql import statement
from yieldloom.plans import unified
from yieldloom.plans.compaction import compact_days
from yieldloom.plans.document import merged_snapshot
from yieldloom.plans.history import import_by_day
from yieldloom.plans.ingest import ingest_staking
from yieldloom.plans.recent import read_recent_facts
from yieldloom.sources.inputs import read_facts

SITE_TABLE = "site_metrics"


def collect_recent_site_rows(warehouse):
    return values(read_recent_facts(warehouse).site_metrics, "asset", "apy")


def corrupt_days_except(warehouse, *days):
    excluded_labels = [f"merged{(at(24 * day).date() - EPOCH).days}." for day in days]
    for file in Path(warehouse.path(SITE_TABLE)).glob("load=*merged*/part-*"):
        if not any(label in str(file) for label in excluded_labels):
            corrupt_file(file)


def test_recent_facts_produce_same_unified_table_and_document_as_full_history(
    spark, warehouse, odd_dir, tmp_path
):
    row_counts = import_by_day(warehouse, read_facts(spark, odd_dir).by_name())
    read_recent_facts(warehouse)
    for name, df in read_recent_facts(warehouse).by_name().items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert sum(df.count() for df in read_facts(spark, str(tmp_path))) < sum(
        row_counts.values()
    )
    for job in (unified.unified_yields, merged_snapshot):
        assert_tables_equal(
            job(spark, str(tmp_path)), run_sql(statement(job.__name__), odd_dir)
        )


def test_new_and_corrected_polls_read_only_anchor_day_partitions(spark, warehouse):
    history = [{"batch_id": 24 * day, "asset": "A", "apy": day} for day in range(30)]
    import_by_day(
        warehouse,
        {
            SITE_TABLE: facts(
                spark,
                SITE_TABLE,
                [*history, {"batch_id": 24 * 7, "asset": "GONE", "apy": 1}],
            )
        },
    )
    reply_rows = [make_reply("site", 1_000, {"A": {"apy": 50}})]
    ingest_staking(replies(spark, *reply_rows), warehouse)
    assert collect_recent_site_rows(warehouse) == [("A", 7), ("A", 50), ("GONE", 1)]

    corrupt_days_except(warehouse, 7)
    ingest_staking(
        replies(
            spark,
            *reply_rows,
            make_reply("site", 1_000, {"a": {"apy": 60}, "B": {"apy": 2}}),
        ),
        warehouse,
    )
    unified_df = unified.refresh(read_recent_facts(warehouse), warehouse)
    assert values(unified_df, "symbol", "apy") == [("B", 2), ("GONE", 1), ("a", 60)]


def test_asset_removed_by_correction_falls_back_to_previous_row_even_after_compaction(
    spark, warehouse
):
    reply_rows = [make_reply("site", 1, {"A": {"apy": 1}})]
    ingest_staking(replies(spark, *reply_rows), warehouse)
    reply_rows.append(make_reply("site", 50, {"A": {"apy": 2}}))
    ingest_staking(replies(spark, *reply_rows), warehouse)
    assert collect_recent_site_rows(warehouse) == [("A", 2)]

    ingest_staking(
        replies(spark, *reply_rows, make_reply("site", 50, {"B": {"apy": 3}})),
        warehouse,
    )
    with stopping_at("anchors"):
        collect_recent_site_rows(warehouse)
    assert collect_recent_site_rows(warehouse) == [("A", 1), ("B", 3)]
    assert len(list(compact_days(warehouse, SITE_TABLE))) == 1
    assert collect_recent_site_rows(warehouse) == [("A", 1), ("B", 3)]
