"""Feed freshness checks and outage detection."""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.feeds.replies import FEEDS, SERVICE_FEEDS, is_successful
from yieldloom.functions.times import seconds_between, truncate_to_seconds
from yieldloom.sources.files import Location
from yieldloom.sources.inputs import read_table
from yieldloom.sources.scratch import checkpointed, new_scratch_path
from yieldloom.sources.warehouse import Warehouse

# Feeds are polled hourly, so two hours without a reply means a poll was missed.
MAX_AGE_SECONDS = 7_200


def check_feed_freshness(
    replies_df: DataFrame,
    as_of: datetime | None = None,
    max_age: int = MAX_AGE_SECONDS,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Check that each expected feed's latest reply, successful or not, is less than ``max_age`` seconds old.

    ``as_of`` defaults to the time of the latest reply in the table.
    """
    reference_time = F.lit(as_of) if as_of else F.max("fetched_at")
    last_seen = [
        F.max(F.when(F.col("feed") == feed, F.col("fetched_at"))) for feed in feeds
    ]
    # A global aggregate always returns a row, so every expected feed is reported even if the table is empty.
    summary_df = replies_df.agg(
        F.map_from_arrays(F.lit(list(feeds)), F.array(*last_seen)).alias("seen"),
        reference_time.alias("now"),
    )
    age = seconds_between("last_seen", "now")
    return (
        summary_df.select(F.explode("seen").alias("feed", "last_seen"), "now")
        .withColumns(
            {
                "age_seconds": age,
                "status": F.when(age < max_age, "ok").otherwise("failed"),
            }
        )
        .drop("now")
    )


def check_service_freshness(
    warehouse: Warehouse, as_of: datetime, max_age: int = MAX_AGE_SECONDS
) -> DataFrame:
    """Check the freshness of each hourly job's latest run. A run that ended in an error fails the check."""
    runs_df = (
        warehouse.last_runs()
        .filter(F.isnull("error"))
        .selectExpr("service AS feed", "completed_at AS fetched_at")
    )
    report_df = check_feed_freshness(
        runs_df, as_of, max_age, [*SERVICE_FEEDS, "unified"]
    )
    return report_df.withColumn("feed", F.concat("feed", F.lit("_job")))


def report_to_json(report_df: DataFrame, **extra_fields: object) -> str:
    """Serialize a freshness report for a health probe. Stale feeds are flagged, but the overall status stays "ok"."""
    checks = dict(sorted(report_df.select("feed", "status").collect()))
    return json.dumps({"status": "ok", "checks": checks, **extra_fields}, indent=2)


def find_outages(replies_df: DataFrame, min_gap: int = MAX_AGE_SECONDS) -> DataFrame:
    """Find gaps of at least ``min_gap`` seconds between each feed's successful (HTTP 200) polls.

    ``gap_end`` is null if the outage is still ongoing at the table's last poll.
    """
    poll_status_df = replies_df.groupBy("batch_id", "feed").agg(
        F.min("fetched_at").alias("first"), F.bool_or(is_successful()).alias("ok")
    )
    poll_time = truncate_to_seconds(F.min("first").over(Window.partitionBy("batch_id")))
    polls_df = checkpointed(poll_status_df.withColumn("gap_start", poll_time))
    last_poll_time = polls_df.agg(F.max("gap_start")).scalar()
    # Each feed has at most one row per poll at this point.
    next_success_time = F.lead("gap_start").over(
        Window.partitionBy("feed").orderBy("gap_start")
    )
    return (
        polls_df.filter("ok")
        .select("feed", "gap_start", next_success_time.alias("gap_end"))
        .withColumn(
            "gap_seconds",
            seconds_between("gap_start", F.coalesce("gap_end", last_poll_time)),
        )
        .filter(F.col("gap_seconds") >= max(min_gap, 1))
    )


def feed_health_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    max_age: int = MAX_AGE_SECONDS,
    feed: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Report the freshness of one feed or all expected feeds, and also write the report to a JSON file."""
    replies_df = read_table(spark, data_dir, "feed_replies")
    report_df = checkpointed(
        check_feed_freshness(replies_df, as_of, max_age, [feed] if feed else FEEDS)
    )
    report_file = Location(
        spark, report_path or f"{new_scratch_path(spark, 'health')}/report.json"
    )
    report_file.write_text(report_to_json(report_df), replace=True)
    return report_df


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period in which a feed had no successful reply for at least the staleness threshold."""
    return find_outages(read_table(spark, data_dir, "feed_replies"))
