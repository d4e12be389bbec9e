"""Tests for keyed state stored as a changelog."""

from pyspark.sql import functions as F

from tests.helpers import at, facts, run_sql, stopping_at, values
from yieldloom.plain_sql import statement
from yieldloom.schemas import LONG, build_schema
from yieldloom.sources.changelog import ChangeLog
from yieldloom.sources.inputs import read_table
from yieldloom.streaming.last_known import (
    SOURCES,
    get_last_known_changelog,
    read_last_known_changes,
    start_last_known_stream,
)
from yieldloom.streaming.replay import write_to_landing, landing_folder


def test_increment_writes_only_affected_keys_and_snapshots_preserve_state(
    spark, tmp_path
):
    changelog = ChangeLog(
        spark, str(tmp_path), build_schema(key=LONG, value=LONG), max_tail=1
    )

    def apply_increment(increment_no, n_keys):
        updates_df = spark.range(n_keys).select(
            F.col("id").alias("key"), F.lit(increment_no).cast("long").alias("value")
        )
        changelog.update(
            updates_df,
            [F.col("key")],
            lambda df: df.groupBy("key").agg(F.max("value").alias("value")),
            increment_no,
        )
        return sum(file.stat().st_size for file in tmp_path.rglob("part-*"))

    sizes = [
        apply_increment(*increment)
        for increment in ((1, 50_000), (2, 2), (3, 1), (3, 1), (4, 1), (5, 1))
    ]
    assert len(list(tmp_path.glob("snapshots/load=*"))) == 1
    assert sizes[3] == sizes[2] and sizes[-1] - sizes[1] < sizes[0] / 10
    assert values(changelog.read().groupBy("value").count(), "value", "count") == [
        (1, 49_998),
        (2, 1),
        (5, 1),
    ]
    assert values(
        changelog.feed.read().filter("increment_no = 3"), "value", "change"
    ) == [(2, "retract"), (3, "insert")]


def test_stream_normalizes_symbols_keeps_ties_and_ignores_older_rows(spark, warehouse):
    landing_dirs = {table: landing_folder(warehouse, table) for table in SOURCES}
    increments = [
        [(1, "Dot", 5), (2, "ksm", 5)],
        [(3, "DÖT", 6), (4, "KSM", 5)],
        [(5, "dot", 4)],
    ]
    for index, rows in enumerate(increments):
        records = [
            {"row_id": n, "symbol": symbol, "price": n, "created_at": at(hour)}
            for n, symbol, hour in rows
        ]
        write_to_landing(
            facts(spark, "staking_assets", records),
            landing_dirs["staking_assets"],
            f"part_{index}",
        )
        start_last_known_stream(landing_dirs, warehouse, every=None).awaitTermination()
    expected = [
        (1, 1, "insert"),
        (1, 2, "insert"),
        (2, 1, "retract"),
        (2, 3, "insert"),
        (2, 4, "insert"),
    ]
    assert (
        values(read_last_known_changes(warehouse), "increment_no", "row_id", "change")
        == expected
    )


def test_stream_matches_batch_with_out_of_order_rows_and_restarts(
    spark, odd_dir, warehouse
):
    landing_dirs = {table: landing_folder(warehouse, table) for table in SOURCES}
    for stop_after in (False, True):
        for table in SOURCES:
            write_to_landing(
                read_table(spark, odd_dir, table).filter(
                    (F.hash("row_id") < 0) == stop_after
                ),
                landing_dirs[table],
                str(stop_after),
            )
        with stopping_at("changes", stop_after):
            start_last_known_stream(
                landing_dirs, warehouse, every=None
            ).awaitTermination()
        start_last_known_stream(landing_dirs, warehouse, every=None).awaitTermination()
    batch_jobs = {"price": "latest_price_per_symbol", "yield": "latest_yield_per_asset"}
    expected = [
        (kind, row["row_id"])
        for kind, job in batch_jobs.items()
        for row in run_sql(statement(job), odd_dir)
    ]
    assert values(
        get_last_known_changelog(warehouse).read(), "kind", "row_id"
    ) == sorted(expected)
    changes = values(read_last_known_changes(warehouse), "kind", "row_id", "change")
    assert len(set(changes)) == len(changes)
