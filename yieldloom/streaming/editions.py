"""Versioning for an asset registry that changes while a stream is running."""

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.sources.registry import read_registry_csv

log = logging.getLogger(__name__)


class Editions(NamedTuple):
    """A versioned registry. ``name`` gives the version in effect at a poll's ``created_at``, and ``load`` reads it.

    An unreadable version is loaded as an empty DataFrame.
    """

    name: Column
    load: Callable[[str], DataFrame]

    @classmethod
    def of_csv(cls, spark: SparkSession, path: str) -> "Editions":
        """Create a registry backed by a CSV that is edited in place and therefore reloaded for every micro-batch."""
        return cls(F.lit(path), lambda csv_path: read_registry_csv(spark, csv_path))


def split_by_registry_version(
    replies_df: DataFrame, registry: DataFrame | Editions
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split replies into contiguous ``batch_id`` ranges and yield each with the registry version in effect for it."""
    if isinstance(registry, DataFrame):
        yield replies_df, registry
        return
    polls_df = (
        replies_df.groupBy("batch_id")
        .agg(F.min("fetched_at").alias("created_at"))
        .withColumn("name", registry.name)
    )
    # The window covers one row per poll in the micro-batch; only version changes are collected to the driver.
    changes_df = polls_df.withColumn(
        "before", F.lag("name").over(Window.orderBy("batch_id"))
    ).filter("NOT name <=> before")
    boundaries = sorted(changes_df.select("batch_id", "name").collect())
    for (start_batch_id, version), next_boundary in zip(
        boundaries, [*boundaries[1:], None], strict=False
    ):
        registry_df = registry.load(version)
        remaining_df = replies_df.filter(F.col("batch_id") >= start_batch_id)
        if registry_df.isEmpty():
            log.error(
                "The asset list %s is unreadable or empty. Its polls, from %d on, are set aside.",
                version,
                start_batch_id,
            )
        yield (
            remaining_df.filter(F.col("batch_id") < next_boundary.batch_id)
            if next_boundary
            else remaining_df
        ), registry_df
