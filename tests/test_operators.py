"""Test generic operators against naive reference implementations, with and without data skew."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, at, make_df, to_records, run_sql, values
from yieldloom.analytics.positions import apply_fetch_limits
from yieldloom.operators.batches import flag_repeated_batches
from yieldloom.operators.graph import (
    BucketedLinks,
    connected_components,
    propagate_from_seeds,
)
from yieldloom.operators.joins import (
    Measured,
    apply_by_size,
    broadcast_if_small,
    find_hot_keys,
    count_rows_per_key,
    salted_lookup_join,
    salted_many_to_many_join,
)
from yieldloom.operators.latest import top_n_per_group
from yieldloom.operators.medians import with_median_and_mad
from yieldloom.operators.ordered import (
    BLOCK_COLUMN,
    OrderedGroups,
    PreviousValue,
    RunningSum,
    position,
)
from yieldloom.operators.trailing import TrailingAggregate, with_trailing_aggregates
from yieldloom.plain_sql import statement
from yieldloom.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from yieldloom.session import BROADCAST_BYTES
from yieldloom.sources.inputs import read_table


@pytest.fixture(params=["roomy", "tiny"])
def task_size(request):
    if request.param == "tiny":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame of 600 rows, a third of which share one hot key."""
    rng = random.Random(0)
    rows = (
        {
            "id": n,
            "key": "hot" if n < 200 else f"k{rng.randrange(150)}",
            "x": rng.choice([None, 1.0, 2.0, 7.5, -3.0]),
        }
        for n in range(600)
    )
    return make_df(spark, build_schema(id=LONG, key=TEXT, x=DOUBLE), rows)


def with_null_keys(df):
    return df.withColumn("key", F.when(F.isnotnull("x"), F.col("key")))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_joins_match_plain_join(skewed, task_size, how):
    df = with_null_keys(skewed)
    lookup_df = df.filter("x > 2").groupBy("key").count()
    assert_tables_equal(
        salted_lookup_join(df, lookup_df, ["key"], ["id"], how),
        df.join(lookup_df, "key", how),
    )
    assert_tables_equal(
        Measured.of(lookup_df).attach_to(df, ["key"], ["id"], how),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_many_to_many_join_matches_plain_join(skewed, task_size, how):
    left = with_null_keys(skewed).filter("id > 190")
    right = with_null_keys(skewed).toDF("other", "key", "y")
    right = right.filter("other < 400")
    assert_tables_equal(
        salted_many_to_many_join(left, right, ["key"], "id", "other", how),
        left.join(right, "key", how),
    )


def test_salting_distributes_hot_key_across_partitions(spark, skewed, tiny_tasks):
    hot_df = skewed.filter("key = 'hot'")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lookup_result = salted_lookup_join(
            hot_df, count_rows_per_key(skewed, ["key"]), ["key"], ["id"]
        )
        many_to_many_result = salted_many_to_many_join(
            hot_df, skewed.toDF("other", "key", "y"), ["key"], "id", "other"
        )
        for joined in (lookup_result, many_to_many_result):
            partition_sizes = values(
                joined.groupBy(F.spark_partition_id()).count(), "count"
            )
            assert max(partition_sizes) < sum(partition_sizes) / 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_find_hot_keys_returns_keys_exceeding_task_size(skewed, request):
    assert find_hot_keys(count_rows_per_key(skewed, ["key"])) is None
    request.getfixturevalue("tiny_tasks")
    assert_tables_equal(
        find_hot_keys(count_rows_per_key(skewed, ["key"])),
        count_rows_per_key(skewed, ["key"]).filter("key_rows > 3"),
    )


def test_broadcast_respects_row_threshold(skewed, tiny_tasks, capsys):
    for size, is_broadcast in ((3, True), (4, False)):
        joined = skewed.join(broadcast_if_small(skewed.sparkSession.range(size)), "id")
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert joined.count() == size


@pytest.mark.parametrize("shape", ["text", "struct(text)", "array(text)"])
def test_broadcast_respects_byte_threshold(spark, shape):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "1000")
    for length, is_small in ((10, True), (500, False)):
        df = (
            session.range(3)
            .withColumn("text", F.lit("x" * length))
            .selectExpr("id", f"{shape} AS value")
        )
        assert Measured.of(df).is_small == is_small


def test_apply_by_size_routes_groups_without_splitting_them(skewed, tiny_tasks):
    def make_count_transform(is_hot):
        return lambda df: df.groupBy("key").count().withColumn("is_hot", F.lit(is_hot))

    expected = skewed.groupBy("key").count().withColumn("is_hot", F.col("count") > 3)
    assert_tables_equal(
        apply_by_size(
            skewed, ["key"], make_count_transform(False), make_count_transform(True)
        ),
        expected,
    )


@pytest.mark.parametrize("cut", ["by_size", "in_ranges", "in_blocks"])
def test_ordered_groups_match_window_functions(skewed, task_size, cut):
    block_exprs = [F.shiftright("id", 1)] if cut == "in_blocks" else []
    groups = getattr(OrderedGroups, cut)(skewed, ["key"], ["id"], *block_exprs)
    result = groups.with_columns(place=position(), before=PreviousValue(F.col("x")))
    result = result.with_columns(total=RunningSum(F.col("place")))
    window = Window.partitionBy("key").orderBy("id")
    previous_value = F.last("x", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumns(
        {"place": F.row_number().over(window), "before": previous_value}
    )
    expected = expected.withColumn("total", F.sum("place").over(window))
    assert_tables_equal(result.rows.select(*expected.columns), expected)


def test_large_group_is_split_into_balanced_blocks(skewed, tiny_tasks):
    blocked = OrderedGroups.by_size(skewed, ["key"], ["id"]).blocked
    assert (
        max(
            values(blocked.filter("key = 'hot'").groupBy(BLOCK_COLUMN).count(), "count")
        )
        < 200 / 3
    )


def test_median_and_mad_are_exact(skewed, task_size):
    df = skewed.withColumn("x", F.coalesce("x", F.sqrt("id")))
    result = to_records(with_median_and_mad(df, ["key"], "x", "id"))
    assert len(result) == 600
    for row in result:
        group = [other["x"] for other in result if other["key"] == row["key"]]
        median = statistics.median(group)
        mad = statistics.median(abs(x - median) for x in group)
        assert (row["key_rows"], row["median"], row["mad"]) == (len(group), median, mad)


@pytest.mark.parametrize("count", [2, 1_500])
def test_top_n_per_group_returns_ranked_rows(spark, count):
    df = spark.range(30_000).withColumn("key", F.col("id") < 10)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], count, "rank")
    expected = [(n, 10 - n) for n in range(10)][-count:] + [
        (n, 30_000 - n) for n in range(30_000 - count, 30_000)
    ]
    assert values(top_df, "id", "rank") == expected


def test_fetch_limits_cap_pools_and_positions_but_not_active_count(spark, odd_dir):
    positions = read_table(spark, odd_dir, "pool_positions")
    reference_rows = run_sql(statement("capped_positions"), odd_dir)
    expected = [
        row
        for row in reference_rows
        if row["pool_rank"] <= 2 and row["position_rank"] <= 3
    ]
    assert max(row["n_active"] for row in expected) > 3
    assert_tables_equal(
        apply_fetch_limits(positions, max_pools=2, max_positions=3), expected
    )


def test_trailing_windows_cross_time_bucket_boundaries(spark):
    hours = random.Random(0).sample(range(-300, 300), 400)
    df = make_df(
        spark,
        build_schema(key=TEXT, hour=LONG, time=TIMESTAMP),
        ({"key": "a", "hour": h, "time": at(h)} for h in hours),
    )
    trailing_count = TrailingAggregate(
        F.count("*"), oldest=timedelta(hours=3), newest=timedelta(hours=1)
    )
    expected = [
        (hour, sum(1 <= hour - other <= 3 for other in hours)) for hour in sorted(hours)
    ]
    assert (
        values(
            with_trailing_aggregates(df, ["key"], "time", seen=trailing_count),
            "hour",
            "seen",
        )
        == expected
    )


def test_flags_only_consecutive_duplicate_batches(spark):
    hashes = (
        {"batch_id": n, "data_hash": value}
        for n, value in enumerate(["A", "A", "B", None, "B", "A"])
    )
    batches = make_df(spark, build_schema(batch_id=LONG, data_hash=TEXT), hashes)
    assert values(flag_repeated_batches(batches).filter("repeated"), "batch_id") == [
        1,
        4,
    ]
    assert values(
        flag_repeated_batches(batches, last_hash="A").filter("repeated"), "batch_id"
    ) == [0, 1, 4]


def test_connected_components_of_long_path_star_and_isolated_node(spark):
    path_edges = spark.range(1_999).selectExpr("id AS a", "id + 1 AS b")
    star_edges = spark.range(2_000, 3_000).selectExpr("id AS a", "2500L AS b")
    components = connected_components(
        spark.range(3_001).toDF("node"), path_edges.union(star_edges)
    )
    expected = [(0, 2_000, 2_000), (2_000, 1_000, 1_000), (3_000, 1, 1)]
    node_counts = components.groupBy("component", "component_size").count()
    assert values(node_counts, *node_counts.columns) == expected


def test_propagation_follows_shortest_path_in_cycle(spark):
    cycle = spark.range(9).selectExpr(
        "id AS link_id", "id AS preference", "id AS a", "pmod(id + 1, 9) AS b"
    )
    links = cycle.selectExpr(
        "link_id", "preference", "stack(2, a, b, b, a) AS (origin, target)"
    )
    reached = propagate_from_seeds(
        spark.range(1).selectExpr("id AS node", "1D AS value"),
        links,
        F.col("value") * 2,
    )
    assert values(reached, "node", "hops", "value") == [
        (n, min(n, 9 - n), 2.0 ** min(n, 9 - n)) for n in range(9)
    ]


def test_propagation_continues_along_chain_after_hub_links_are_pruned(spark, task_size):
    pairs = spark.range(1, 60).selectExpr("if(id <= 50, 0, id - 1) AS a", "id AS b")
    links = pairs.selectExpr(
        "b AS link_id", "b AS preference", "stack(2, a, b, b, a) AS (origin, target)"
    )
    reached = propagate_from_seeds(
        spark.range(1).selectExpr("id AS node", "0D AS value"),
        links,
        F.col("value") + 1,
    )
    assert values(reached, "node", "value") == [
        (n, max(n - 49, n > 0)) for n in range(60)
    ]


def test_bucketed_links_prune_partitions_to_frontier_bucket(spark, tmp_path, capsys):
    chain = spark.range(500_000).selectExpr(
        "stack(2, id, id + 1, id + 1, id) AS (origin, target)"
    )
    bucketed_links = BucketedLinks.at(chain, 500_001, str(tmp_path / "links"))
    frontier_links = bucketed_links.around(
        Measured.of(spark.range(777, 778).toDF("node"))
    )
    assert values(frontier_links.filter("origin = 777"), "target") == [776, 778]
    assert frontier_links.count() < chain.count() / 10
    frontier_links.explain("formatted")
    assert (
        "bucket"
        in capsys.readouterr().out.partition("PartitionFilters")[2].splitlines()[0]
    )
