"""Test physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, make_df, values
from yieldloom.analytics.pool_hours import pool_daily_volume, pool_delta_24h
from yieldloom.analytics.positions import (
    compute_depth_curves,
    liquidity_depth,
    pool_reserves,
    position_amounts,
    position_changes,
)
from yieldloom.analytics.yields import yield_price_asof
from yieldloom.feeds.pools import pool_entries, position_decode
from yieldloom.feeds.replies import (
    SERVICE_FEEDS,
    stage_for_ingest,
    mark_retries,
    filter_by_feed,
)
from yieldloom.feeds.site import deep_clean_json, site_field_types, site_flatten
from yieldloom.feeds.staking import staking_decode
from yieldloom.operators.latest import top_n_per_group, latest_batch
from yieldloom.reports import REPORTS
from yieldloom.session import ROWS_PER_TASK
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import materialize_to_parquet


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, odd_dir, plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        plan(REPORTS[name](spark, odd_dir)),
    )


def test_latest_batch_filter_is_pushed_down_to_scan(spark, sample_dir, plan):
    plan_text = plan(
        latest_batch(read_table(spark, sample_dir, "pool_metrics")).select("pool_id")
    )
    assert "EqualTo(batch_id,ScalarSubquery" in plan_text
    assert "ReadSchema: struct<batch_id:bigint,pool_id:string>" in plan_text
    assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    "job",
    [site_flatten, site_field_types, deep_clean_json, staking_decode, position_decode],
)
def test_decoder_pushes_down_feed_filter_and_validates_each_body_once(
    spark, sample_dir, plan, job
):
    plan_text = plan(job(spark, sample_dir))
    assert "EqualTo(feed," in plan_text
    assert (
        plan_text.count("from_json(ArrayType(VariantType")
        <= len(re.findall(r"ReadSchema: .*body:string", plan_text))
        <= 2
    )


def test_only_bodies_of_retried_requests_are_shuffled(
    spark, sample_dir, plan, tmp_path
):
    single_file_df = read_table(spark, sample_dir, "feed_replies")
    marked, expected = map(
        mark_retries,
        [
            materialize_to_parquet(
                single_file_df.repartition(2), str(tmp_path / "replies")
            ),
            single_file_df,
        ],
    )
    plan_text = plan(marked)
    assert_tables_equal(marked.select(*expected.columns), expected)
    assert len(re.findall(r"ReadSchema: .*body:string", plan_text)) == 2
    plan_lines = plan_text.split("\n\n")[0].split("Union")[1].splitlines()
    no_retry_branch, retry_branch = (
        "".join(line for line in plan_lines if line.startswith("   :") == is_first)
        for is_first in (True, False)
    )
    assert "LeftAnti" in no_retry_branch and not re.search(
        r"\b(Exchange|Sort)", no_retry_branch
    )
    assert re.search(r"\bExchange.*BroadcastHashJoin Inner.*Scan parquet", retry_branch)


def test_decoder_prunes_feed_partitions_and_body_column_during_ingest(
    spark, sample_dir, plan, tmp_path
):
    replies_df = filter_by_feed(
        read_table(spark, sample_dir, "feed_replies"), *SERVICE_FEEDS["pools"]
    )
    plan_text = plan(
        pool_entries(stage_for_ingest(replies_df, "pools", str(tmp_path / "replies")))
    )
    assert (
        re.search(r"PartitionFilters: .*= pools", plan_text)
        and "body:string" not in plan_text
    )


@pytest.mark.parametrize(
    "job",
    [
        position_amounts,
        position_changes,
        position_decode,
        pool_reserves,
        liquidity_depth,
        pool_delta_24h,
        pool_daily_volume,
        yield_price_asof,
    ],
)
def test_large_tables_are_shuffled_once(spark, sample_dir, plan, job):
    assert (
        len(
            re.findall(r"^\(\d+\) Exchange", plan(job(spark, sample_dir)), re.MULTILINE)
        )
        == 1
    )


@pytest.mark.parametrize(("n_pools", "n_crowded"), [(500, 0), (3_000, 0), (3_000, 50)])
def test_depth_curve_partition_size_stays_bounded_as_pool_count_grows(
    spark, n_pools, n_crowded
):
    session = spark.newSession()
    session.conf.set("spark.yieldloom.rowsPerPartition", "100")
    session.conf.set(ROWS_PER_TASK, "10")
    pool_sizes = {f"pool-{n}": 1 for n in range(n_pools)} | {"crowded": n_crowded}
    pools = (pool for pool, size in pool_sizes.items() for _ in range(size))
    base_position = {"batch_id": 1, "tick_lower": 0, "tick_upper": 5, "liquidity": "7"}
    positions = (
        base_position | {"position_id": n, "pool_id": pool}
        for n, pool in enumerate(pools)
    )
    curves = compute_depth_curves(make_df(session, "pool_positions", positions))
    assert (
        max(values(curves.groupBy(F.spark_partition_id()).count(), "count")) <= 2 * 150
    )
    curve_steps = (
        ((pool, 0, 5, size, 7 * size), (pool, 5, None, 0, 0))
        for pool, size in pool_sizes.items()
        if size
    )
    expected = sorted(row for pair in curve_steps for row in pair)
    assert (
        values(
            curves, "pool_id", "tick", "next_tick", "n_positions", "active_liquidity"
        )
        == expected
    )


def test_window_group_limit_applies_before_shuffle(spark, sample_dir, plan):
    positions = read_table(spark, sample_dir, "pool_positions")
    assert "1000, Partial" in plan(
        top_n_per_group(positions, ["pool_id"], [F.asc("position_id")], 1_000, "rank")
    )
