"""Validate sketches and models against exact results and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, facts, to_records, run_sql, values
from yieldloom.analytics import segments, sketches
from yieldloom.analytics.forecast import forecast_last_day, yield_forecast
from yieldloom.plain_sql import statement
from yieldloom.sources.inputs import read_table


def assert_quantiles(row, samples):
    assert row["n_values"] == len(samples)
    for name, quantile in sketches.QUANTILES.items():
        assert (samples < row[name]).sum() <= (quantile + 0.005) * len(samples) + 1
        assert (samples <= row[name]).sum() >= (quantile - 0.005) * len(samples) - 1


def test_apr_quantiles_are_within_rank_error(spark, data_dir):
    result = {
        (row["fact_table"], row["day"]): row
        for row in to_records(sketches.approx_apr_quantiles(spark, data_dir))
    }
    for table, column in sketches.APR_COLUMNS.items():
        query = f"FROM {table} SELECT created_at::DATE AS day, list({column}) rates WHERE isfinite({column}) GROUP BY 1"
        for daily_row in run_sql(query, data_dir):
            assert_quantiles(
                result.pop((table, daily_row["day"])), np.array(daily_row["rates"])
            )
    assert not result


def test_quantiles_stay_accurate_when_merging_many_sketches(spark):
    df = spark.range(300_000, numPartitions=60).selectExpr(
        "timestamp_seconds(0) AS created_at", "sqrt(id) AS rate"
    )
    [row] = to_records(sketches.estimate_daily_quantiles(df, "rate"))
    assert_quantiles(row, np.sqrt(np.arange(300_000)))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    active_positions_sql = f"""
        SELECT fetched_at::DATE AS day, position_id AS positions, lower(pool_id) AS pools FROM pool_positions
        SEMI JOIN (FROM ({statement("typed_positions")}) WHERE size > 0) USING (batch_id, position_id)
    """
    rows = run_sql(active_positions_sql, data_dir)
    result = to_records(sketches.approx_distinct_positions(spark, data_dir))
    assert values(result, "day") == sorted({row["day"] for row in rows})
    for estimate in result:
        daily_rows = [row for row in rows if row["day"] == estimate["day"]]
        cumulative_rows = [row for row in rows if row["day"] <= estimate["day"]]
        assert estimate["n_rows"] == len(daily_rows)
        for name in ("positions", "pools"):
            for column, source_rows in (
                (name, daily_rows),
                (f"{name}_to_date", cumulative_rows),
            ):
                assert estimate[column] == pytest.approx(
                    len({row[name] for row in source_rows}), rel=0.05, abs=2
                )


@pytest.mark.parametrize("size", [1_000, 2_000, 50_000])
def test_distinct_counts_are_independent_of_duplicates_partitioning_and_order(
    spark, size
):
    columns = (
        "id AS position_id",
        "string(id) AS pool_id",
        "'1' AS liquidity",
        "timestamp_seconds(0) AS fetched_at",
    )
    unique_df = spark.range(size, numPartitions=1).selectExpr(*columns)
    for input_df in (
        unique_df.union(unique_df).repartition(7),
        unique_df.sortWithinPartitions(F.hash("position_id")),
    ):
        estimates_df = sketches.estimate_distinct_activity(input_df)
        assert values(estimates_df, "n_rows") == [input_df.count()]
        assert_tables_equal(
            estimates_df.drop("n_rows"),
            sketches.estimate_distinct_activity(unique_df).drop("n_rows"),
        )


def test_forecast_covers_last_day(spark, data_dir):
    forecast_df = yield_forecast(spark, data_dir)
    assert_tables_equal(
        forecast_df.drop("predicted_apr"),
        run_sql(statement("forecast_baseline"), data_dir),
    )
    assert np.isfinite(values(forecast_df, "predicted_apr")).all()


def test_forecast_beats_baseline_on_held_out_day(spark, sample_dir):
    holdout = pd.DataFrame(to_records(yield_forecast(spark, sample_dir)))
    assert np.linalg.norm(holdout.predicted_apr - holdout.actual_apr) < np.linalg.norm(
        holdout.baseline_apr - holdout.actual_apr
    )


def test_forecast_has_no_leakage_from_current_or_future_hours(spark, sample_dir):
    yields_df = read_table(spark, sample_dir, "asset_yields")
    forecast_df = forecast_last_day(yields_df)
    cutoff = sorted(set(values(forecast_df, "hour_start")))[12]
    perturbed_apr = F.when(
        F.col("created_at") >= cutoff, F.col("total_apr") * 50
    ).otherwise(F.col("total_apr"))
    perturbed_forecast_df = forecast_last_day(
        yields_df.withColumn("total_apr", perturbed_apr).repartition(5)
    )
    forecasts_to_cutoff = (
        df.where(F.col("hour_start") <= cutoff)
        for df in (forecast_df, perturbed_forecast_df)
    )
    expected, actual = (
        values(df, "asset_id", "hour_start", "predicted_apr")
        for df in forecasts_to_cutoff
    )
    assert expected == actual


def assert_converged_and_compact(result):
    pools = pd.DataFrame(to_records(result))
    features = pools[list(segments.FEATURE_SOURCES)]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = points.groupby(pools.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(pools)), pools.segment]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert assigned_distances.sum() <= (points.to_numpy() ** 2).sum() / 2


def test_pool_features_match_sql_reference(spark, data_dir):
    assert_tables_equal(
        segments.pool_segments(spark, data_dir).drop("segment"),
        run_sql(statement("pool_levels"), data_dir),
    )


def test_segments_are_converged_and_compact(spark, sample_dir):
    assert_converged_and_compact(segments.pool_segments(spark, sample_dir))


def test_segments_are_independent_of_partitioning_at_scale(spark):
    uniform_features = (
        F.abs(F.hash("id", F.lit(name)) / 2**31).alias(name)
        for name in segments.FEATURE_SOURCES
    )
    features_df = spark.range(20_000).select(
        F.col("id").cast("string").alias("pool_id"), *uniform_features
    )
    features_df = features_df.withColumn(
        "fee_level", F.col("fee_level") + 2 * F.col("volume_level")
    )
    segmented_df = segments.assign_segments(features_df)
    assert_converged_and_compact(segmented_df)
    assert_tables_equal(
        segments.assign_segments(features_df.repartition(3)), segmented_df
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_identical_pools_share_a_segment(spark, distinct):
    rates = [float(rate) for rate in range(distinct)] * 5
    pools_df = facts(
        spark,
        "pool_metrics",
        [{"pool_id": str(n), "pools_apr": rate} for n, rate in enumerate(rates)],
    )
    assignments_df = (
        segments.assign_segments(segments.pool_levels(pools_df))
        .select("fee_level", "segment")
        .distinct()
    )
    assert values(assignments_df, "segment") == list(range(distinct))


def test_small_outlier_clusters_get_separate_segments(spark):
    noise = {
        name: F.abs(F.hash("id", F.lit(name)) / 2**31) / 100
        for name in segments.FEATURE_SOURCES
    }
    cluster_conditions = zip(
        segments.FEATURE_SOURCES,
        ("id % 2 = 0 AND id >= 8", "id < 4", "id BETWEEN 4 AND 7"),
        strict=True,
    )
    columns = (
        (noise[name] + F.expr(f"if({condition}, 9, 0)")).alias(name)
        for name, condition in cluster_conditions
    )
    segmented_df = segments.assign_segments(
        spark.range(60_000).select(
            F.col("id").cast("string").alias("pool_id"), *columns
        )
    )
    assert values(segmented_df.groupBy("segment").count(), "count") == [
        4,
        4,
        29_996,
        29_996,
    ]
