"""Aggregates over trailing time windows."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
# Time bucket length as a multiple of the longest lookback, so about one row in sixteen is replicated to the next bucket.
SPAN_FACTOR = 16


class TrailingAggregate(NamedTuple):
    """An aggregate over the inclusive range ``[t - oldest, t - newest]``, where ``t`` is the current row's time."""

    aggregate: Column
    oldest: timedelta
    newest: timedelta = timedelta(0)


def with_trailing_aggregates(
    rows: DataFrame, keys: Sequence[str], time: str, **aggregates: TrailingAggregate
) -> DataFrame:
    """Add trailing window aggregates per key.

    Each key's history is partitioned into time buckets. Rows near the end of a bucket are replicated
    to the next, so a window partition covers one bucket plus that overlap, however long the history is.
    """
    lookback_micros = max(spec.oldest for spec in aggregates.values()) // MICROSECOND
    bucket_micros = lookback_micros * SPAN_FACTOR
    epoch_micros = F.unix_micros(time)
    offset = F.pmod(epoch_micros, F.lit(bucket_micros))
    bucket_start = epoch_micros - offset
    buckets = F.when(
        offset + lookback_micros >= bucket_micros,
        F.array(bucket_start, bucket_start + bucket_micros),
    ).otherwise(F.array(bucket_start))
    time_window = Window.partitionBy(*keys, "_span").orderBy("_instant")
    aggregate_cols = {
        name: aggregate.over(
            time_window.rangeBetween(-oldest // MICROSECOND, -newest // MICROSECOND)
        )
        for name, (aggregate, oldest, newest) in aggregates.items()
    }
    return (
        rows.select(
            "*", epoch_micros.alias("_instant"), F.explode(buckets).alias("_span")
        )
        .withColumns(aggregate_cols)
        .filter(F.col("_span") == bucket_start)
        .drop("_instant", "_span")
    )
