"""Archive end-of-day snapshots of the merged document."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.functions.times import SECONDS_PER_DAY, EPOCH, to_epoch_day, utc_day
from yieldloom.plans.backfill import active_days
from yieldloom.plans.document import (
    append_documents,
    build_document_fragments,
    flatten_documents,
    get_latest_document,
    write_document,
)
from yieldloom.sources.facts import Facts
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.warehouse import Warehouse

ARCHIVE_TABLE = "snapshot_archive"


def archive_days(
    facts: Facts, warehouse: Warehouse, before: date = date.max
) -> list[date]:
    """Archive a document for each day after the last archived day, skipping consecutive duplicates.

    Each day is archived only once, so use ``before`` to exclude an incomplete day. All documents are
    built from shared scans of the history and committed atomically. Their ``created_at`` is the start
    of their UTC day. Returns the days on which any fact was stored.
    """
    table = warehouse.table(ARCHIVE_TABLE)
    days = active_days(facts)
    table.create()
    latest = get_latest_document(table)
    if pending_days := [
        day
        for day in days
        if (latest is None or day > latest.day) and day < (before - EPOCH).days
    ]:
        dated_facts = Facts(
            *(df.withColumn("since", to_epoch_day("created_at")) for df in facts)
        )
        fragments = build_document_fragments(dated_facts, pending_days)
        append_documents(
            table,
            fragments.withColumn(
                "created_at", F.timestamp_seconds(F.col("period") * SECONDS_PER_DAY)
            ),
        )
    return [EPOCH + timedelta(day) for day in days]


def export_document(warehouse: Warehouse, day: date, path: str) -> str:
    """Export the document as of ``day`` to a new directory with ``write_document`` and return its hash."""
    snapshots = warehouse.read(ARCHIVE_TABLE).filter(utc_day("created_at") <= day)
    (snapshot_id,) = snapshots.agg(F.max("snapshot_id")).first()
    if snapshot_id is None:
        raise LookupError(f"The archive has no document for {day}.")
    return write_document(snapshots.filter(F.col("snapshot_id") == snapshot_id), path)


def daily_summary(archive: DataFrame, end_date: date) -> DataFrame:
    """Summarise the document as of each day through ``end_date``: one row per key, with its text or array statistics."""
    snapshots = archive.filter("section = 0").select(
        "snapshot_id", utc_day("created_at").alias("stored_on"), "data_hash"
    )
    # The unpartitioned window only processes one row per document.
    last_day = F.least(
        F.lead("stored_on").over(Window.orderBy("snapshot_id")) - 1, F.lit(end_date)
    )
    validity_ranges = snapshots.withColumn("last_day", last_day).filter(
        "stored_on <= last_day"
    )
    days = validity_ranges.withColumn(
        "as_of_day", F.explode(F.sequence("stored_on", "last_day"))
    )

    def restrict_to_arrays(agg_expr: str) -> str:
        return f"CASE WHEN max(section) > 0 THEN {agg_expr} END"

    # The first field of each record holds its name.
    name_pos = "CASE WHEN member = 0 THEN pos END"
    agg_exprs = {
        "text_value": "max(CASE WHEN section = 0 THEN text_value END)",
        "n_records": restrict_to_arrays("max(pos)"),
        "n_nulls": restrict_to_arrays(
            "count_if(pos > 0 AND text_value IS NULL AND number_value IS NULL)"
        ),
        "first_name": restrict_to_arrays(f"min_by(text_value, {name_pos})"),
        "last_name": restrict_to_arrays(f"max_by(text_value, {name_pos})"),
    }
    grouped = flatten_documents(archive).groupBy("snapshot_id", "doc_key")
    summary = grouped.agg(
        *(F.expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items())
    )
    return summary.join(days, "snapshot_id").select(
        "as_of_day", "doc_key", "stored_on", "data_hash", *agg_exprs
    )


def snapshot_archive(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive each day's merged document, then summarise the archive through the day after the latest facts."""
    warehouse = warehouse or Warehouse.fresh(spark)
    days = archive_days(read_facts(spark, data_dir), warehouse)
    return daily_summary(
        warehouse.read(ARCHIVE_TABLE), max(days, default=EPOCH) + timedelta(1)
    )
