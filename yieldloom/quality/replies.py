"""Data quality checks for landed replies, run before ingestion."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.feeds.replies import (
    FEEDS,
    REQUEST_KEY_COLUMNS,
    SUPERSEDED,
    get_valid_replies,
    mark_retries,
    parse_replies,
    payload,
    problem,
    with_document,
)
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed, new_scratch_path

# Keys that must be present in every record, by feed.
REQUIRED_KEYS = {"prices": ("assetId", "price"), "staking": ("symbol", "apr", "price")}


def find_unusable_replies(replies_df: DataFrame) -> DataFrame:
    """Return each distinct reply that ingestion skips, with its ``reason`` and number of ``copies``."""
    reason = F.when(F.col(SUPERSEDED), SUPERSEDED).otherwise(problem(*FEEDS))
    # Drop null reasons with explode: a plain filter would be pushed down and parse each body once per rule.
    non_null_reason = F.explode(F.array_compact(F.array(reason))).alias("reason")
    return with_document(mark_retries(replies_df)).select(
        *replies_df.columns, "copies", non_null_reason
    )


def check_required_keys(parsed_df: DataFrame) -> DataFrame:
    """For each valid reply, count records that are not objects with all required keys and flag whether its poll passes.

    A key with a null value counts as present. An empty record list passes; a missing list fails.
    """

    def flag_invalid_records(feed: str, keys: tuple[str, ...]) -> Column:
        records = payload(
            feed, f"struct<{', '.join(f'{key}: variant' for key in keys)}>"
        )
        return F.transform(
            records, lambda record: reduce(or_, (record[key].isNull() for key in keys))
        )

    failure_flags = F.coalesce(
        *(
            F.when(F.col("feed") == feed, flag_invalid_records(feed, keys))
            for feed, keys in REQUIRED_KEYS.items()
        )
    )
    results_df = checkpointed(
        get_valid_replies(parsed_df)
        .withColumn("failed", failure_flags)
        .select(
            "reply_id",
            "feed",
            "batch_id",
            F.array_size("failed").cast("long").alias("n_records"),
            F.array_size(F.array_remove("failed", False))
            .cast("long")
            .alias("n_failing"),
        )
        .withColumn("valid", F.col("n_failing").eqNullSafe(0))
    )
    polls_df = results_df.groupBy("feed", "batch_id").agg(
        F.bool_and("valid").alias("batch_valid")
    )
    return results_df.join(broadcast_if_small(polls_df), ["feed", "batch_id"]).select(
        *results_df.columns, "batch_valid"
    )


def reply_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unusable replies, including their bodies, to a quarantine table and return the rejection reasons."""
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    rejected_df = find_unusable_replies(read_table(spark, data_dir, "feed_replies"))
    rejected_df.write.parquet(output_dir)
    return (
        spark.read.schema(rejected_df.schema)
        .parquet(output_dir)
        .select("reply_id", *REQUEST_KEY_COLUMNS, "reason", "copies")
    )


def required_keys_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every record of a price or staking poll is an object with all required keys."""
    return check_required_keys(
        parse_replies(read_table(spark, data_dir, "feed_replies"), *REQUIRED_KEYS)
    )
