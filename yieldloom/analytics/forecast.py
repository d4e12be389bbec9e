"""A one-hour-ahead forecast of each asset's total APR.

The baseline is the average of the previous hour's APR and the trailing 24-hour mean. A single ridge
regression, shared by all assets, predicts the baseline's residual from the offsets between recent moving
averages and the baseline. With no training data, the forecast therefore falls back to the baseline.
Training takes a single aggregation over the history.
"""

from datetime import timedelta
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions.numbers import finite_or_null
from yieldloom.functions.times import to_epoch_day, hour_start
from yieldloom.operators.latest import last_per_hour
from yieldloom.operators.trailing import TrailingAggregate, with_trailing_aggregates
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed

# Window length in hours for each moving average. Windows end before the hour being predicted.
LEVEL_HOURS = {"previous_apr": 1, "recent_apr": 3, "daily_apr": 24}
FEATURES = ("previous_apr", "recent_apr")


def build_examples(yields: DataFrame) -> DataFrame:
    """Return the actual APR per asset and hour, with moving averages and a baseline computed from earlier hours."""
    hourly_df = last_per_hour(
        yields.filter(finite_or_null("total_apr").isNotNull()),
        F.col("asset_id"),
        "total_apr",
    ).select(
        F.col("key").alias("asset_id"),
        hour_start(F.col("hour")).alias("hour_start"),
        F.col("total_apr").alias("actual_apr"),
    )
    moving_averages = {
        name: TrailingAggregate(
            F.avg("actual_apr"),
            oldest=timedelta(hours=hours),
            newest=timedelta(hours=1),
        )
        for name, hours in LEVEL_HOURS.items()
    }
    features_df = with_trailing_aggregates(
        hourly_df, ["asset_id"], "hour_start", **moving_averages
    )
    return features_df.withColumn(
        "baseline_apr", (F.col("previous_apr") + F.col("daily_apr")) / 2
    )


def _baseline_offset(col_name: str) -> Column:
    return F.col(col_name) - F.col("baseline_apr")


def fit_weights(train_df: DataFrame, reg_param: float = 1.0) -> list[float]:
    """Fit ridge regression weights for ``FEATURES``. Offsets are scaled and clipped so outliers do not dominate."""
    scale = 1 + F.abs("baseline_apr")
    clipped = {
        c: F.greatest(F.least(_baseline_offset(c) / scale, F.lit(1.0)), F.lit(-1.0))
        for c in (*FEATURES, "actual_apr")
    }
    product_sums = (
        F.coalesce(F.sum(clipped[a] * clipped[b]), F.lit(0.0))
        for a, b in product(FEATURES, clipped)
    )
    moments = np.reshape(
        train_df.agg(*product_sums).first(), (len(FEATURES), len(clipped))
    )
    weights = np.linalg.solve(
        moments[:, :-1] + reg_param * np.eye(len(FEATURES)), moments[:, -1]
    )
    # Round for reproducibility: the last digits depend on floating-point summation order.
    return weights.round(6).tolist()


def forecast_last_day(yields: DataFrame) -> DataFrame:
    """Predict hourly APR for the last day using a model trained only on earlier days."""
    examples = checkpointed(build_examples(yields))
    day = to_epoch_day("hour_start")
    last_day = F.lit(examples.agg(F.max(day)).first()[0])
    valid_df = examples.filter(F.isnotnull("previous_apr"))
    weights = fit_weights(valid_df.filter(day < last_day))
    corrections = (
        _baseline_offset(name) * weight
        for name, weight in zip(FEATURES, weights, strict=True)
    )
    prediction = sum(corrections, F.col("baseline_apr"))
    return valid_df.filter(day == last_day).select(
        "asset_id",
        "hour_start",
        "actual_apr",
        "previous_apr",
        "baseline_apr",
        F.coalesce(finite_or_null(prediction), "previous_apr").alias("predicted_apr"),
    )


def yield_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each asset's total APR one hour ahead, with the last day held out as the test set."""
    return forecast_last_day(read_table(spark, data_dir, "asset_yields"))
