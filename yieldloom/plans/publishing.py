"""Incrementally sync a target with the warehouse, including polls repaired or withdrawn after publication.

Each poll has a version that changes whenever it is reingested. Publishing compares these versions with the
target's manifest (one row per poll and table) and transfers only the polls that differ. An inventory of the
warehouse's loads provides each poll's row count and location, so unrelated loads are never read.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.operators.ordered import (
    OrderedGroups,
    PreviousValue,
    RunningSum,
    position,
)
from yieldloom.plans.document import (
    ARRAY_FIELD_MAPS,
    FRAGMENT_ORDER,
    build_current_fragments,
    compute_document_hashes,
)
from yieldloom.plans.history import poll_inventory
from yieldloom.session import run_together
from yieldloom.sources.facts import Facts
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.targets import (
    DOCUMENTS,
    MANIFEST_KEYS,
    TARGET_SCHEMAS,
    MANIFEST,
    Target,
)
from yieldloom.sources.warehouse import (
    POLL_KEYS,
    POLL_TABLES,
    WRITERS,
    Warehouse,
    with_service,
)

log = logging.getLogger(__name__)

# The name field and primary metric field for each array in the merged document.
SUMMARY_FIELDS = {
    "bifrost_data": ("Asset", "apy"),
    "moonbeam_data": ("token0_symbol", "final_apr"),
    "hydration_data": ("asset_id", "total_apr"),
    "hydration_price_data": ("asset_id", "price_usdt"),
    "bifrost_hydration_data": ("Asset", "Bifrost_apy"),
}


def publish_polls(
    warehouse: Warehouse,
    target: Target,
    tables: Sequence[str] = POLL_TABLES,
    dry_run: bool = False,
) -> DataFrame:
    """Add, replace and withdraw whole polls in the target's ``tables``, creating any missing tables.

    Each poll is updated atomically. Returns every currently or previously published poll with its ``action``
    (``add``, ``replace``, ``withdraw`` or ``keep``) and current ``n_rows``. Archived rows are not withdrawn.
    A ``dry_run`` reports the actions without applying them, but still updates the inventory.
    """
    for table in (*tables, MANIFEST):
        target.create(table)
    # Read the poll logs first so that every run they reference is already in the tables.
    poll_logs = {
        service: warehouse.poll_log(service).read()
        for table in tables
        for service in WRITERS[table]
    }
    inventories = run_together(
        warehouse.spark,
        *(partial(poll_inventory, warehouse, table) for table in tables)
    )
    inventory_df = union_all(
        _with_target_table(df, target, table)
        for table, df in zip(tables, inventories, strict=True)
    )
    log_dfs = (
        _with_target_table(
            poll_logs[service].withColumn("service", F.lit(service)), target, table
        )
        for table in tables
        for service in WRITERS[table]
    )
    imported_df = inventory_df.filter(F.isnull("run")).select(
        *MANIFEST_KEYS, "n_stored"
    )
    versions = union_all(
        [*(df.select(*MANIFEST_KEYS, "run") for df in log_dfs), imported_df]
    ).groupBy(MANIFEST_KEYS)
    versions = versions.agg(
        F.max("run").alias("run"),
        F.coalesce(F.sum("n_stored"), F.lit(0)).alias("n_imported"),
    )

    manifest_df = target.read(MANIFEST).select(
        *MANIFEST_KEYS, F.struct("run", "n_imported", "n_rows").alias("held")
    )
    is_stale = F.expr(
        "held IS NULL OR NOT run <=> held.run OR n_imported > held.n_imported"
    )
    diff_df = checkpointed(
        versions.join(manifest_df, MANIFEST_KEYS, "left").withColumn(
            "is_stale", is_stale
        )
    )
    stale_df = diff_df.filter("is_stale")
    min_batch_id, max_batch_id = stale_df.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    if min_batch_id is None:
        return _summarize_poll_actions(
            diff_df.withColumn("n_rows", F.col("held.n_rows"))
        )

    stale_keys_df = broadcast_if_small(
        stale_df.select(*MANIFEST_KEYS, F.col("run").alias("wanted_run"))
    )
    # The range predicate is pushed down, so the scans skip most of the other polls in the same loads.
    should_publish = F.col("batch_id").between(min_batch_id, max_batch_id) & F.expr(
        "run IS NULL OR run = wanted_run"
    )
    pending_df = inventory_df.join(stale_keys_df, MANIFEST_KEYS).filter(should_publish)
    stats_df = pending_df.groupBy(MANIFEST_KEYS).agg(
        F.sum("n_stored").alias("n_stored"), F.collect_set("place").alias("places")
    )
    n_rows = F.when(F.col("is_stale"), F.coalesce("n_stored", F.lit(0))).otherwise(
        F.col("held.n_rows")
    )
    diff_df = checkpointed(
        diff_df.join(stats_df, MANIFEST_KEYS, "left").withColumn("n_rows", n_rows)
    )
    if not dry_run:
        grouped_locations = diff_df.select(
            "target_table", F.explode("places").alias("place")
        ).groupBy("target_table")
        loads_by_table = dict(
            grouped_locations.agg(F.sort_array(F.collect_set("place"))).collect()
        )

        def read_changed_rows(table: str) -> DataFrame:
            df = with_service(
                table,
                warehouse.table(table).read_loads(
                    loads_by_table.get(target.name(table), [])
                ),
            )
            return (
                _with_target_table(df, target, table)
                .join(stale_keys_df, MANIFEST_KEYS)
                .filter(should_publish)
                .select(TARGET_SCHEMAS[table].names)
            )

        manifest_updates_df = diff_df.filter("is_stale").select(
            TARGET_SCHEMAS[MANIFEST].names
        )
        target.replace_polls(
            manifest_updates_df, {table: read_changed_rows(table) for table in tables}
        )
        log.info(
            "Published the changed polls from %d to %d.", min_batch_id, max_batch_id
        )
    return _summarize_poll_actions(diff_df)


def _with_target_table(df: DataFrame, target: Target, table: str) -> DataFrame:
    return df.withColumn("target_table", F.lit(target.name(table)))


def _summarize_poll_actions(diff_df: DataFrame) -> DataFrame:
    had_rows = F.coalesce(F.sum("held.n_rows"), F.lit(0)) > 0
    has_rows = F.sum("n_rows") > 0
    matched_action = F.when(F.bool_or("is_stale"), "replace").otherwise("keep")
    action = (
        F.when(had_rows & has_rows, matched_action)
        .when(has_rows, "add")
        .when(had_rows, "withdraw")
    )
    return (
        diff_df.groupBy(POLL_KEYS)
        .agg(action.alias("action"), F.sum("n_rows").alias("n_rows"))
        .dropna(subset="action")
    )


def publish_document(facts: Facts, target: Target) -> int | None:
    """Publish the merged document for ``facts`` as one row with the full payload and return its ``doc_no``.

    Publishes nothing and returns None if the hash matches the target's latest document.
    """
    target.create(DOCUMENTS)
    fragments_df = build_current_fragments(facts)
    (data_hash,) = compute_document_hashes(fragments_df).first()
    last_doc_no, last_hash = (
        target.read(DOCUMENTS)
        .agg(F.max("doc_no"), F.max_by("data_hash", "doc_no"))
        .first()
    )
    if data_hash == last_hash:
        log.info("The merged document has not changed since it was last published.")
        return None
    doc_no = (last_doc_no or 0) + 1
    metadata = {
        "doc_no": F.lit(doc_no),
        "data_hash": F.lit(data_hash),
        "created_at": F.current_timestamp(),
    }
    metadata_df = (
        fragments_df.sparkSession.range(1, numPartitions=1)
        .withColumns(metadata)
        .drop("id")
    )
    target.add_document(
        metadata_df,
        fragments_df.select(F.struct(*FRAGMENT_ORDER).alias("place"), "fragment"),
    )
    return doc_no


def read_published_records(target: Target) -> DataFrame:
    """Parse each record's position, name, primary metric and null count from the published payloads.

    An empty array yields one row with ``pos`` 0. Payloads are read line by line, so no task holds a whole document.
    """
    line = F.col("line")
    line_number = F.col("number")
    is_boundary = F.col("line").rlike(r'\A(?:,"|\])')
    lines = OrderedGroups.by_size(
        target.payload_lines(), ["doc_no"], ["block", "place"]
    )
    lines = lines.with_columns(
        number=position(), section=RunningSum(is_boundary.cast("int"))
    )
    combined_created_at = F.get_json_object(
        F.concat(line, F.lit("}")), "$.combined_created_at"
    )
    lines = lines.with_columns(
        opening=PreviousValue(F.when(is_boundary, line_number)),
        time=PreviousValue(F.when(line_number == 1, combined_created_at)),
    )
    parsed_record = F.from_json(
        F.when(~is_boundary, F.ltrim(line, F.lit(","))),
        "map<string,string>",
        {"mode": "FAILFAST"},
    )
    # A line that opens an array also closes the previous one, and is its placeholder row if it was empty.
    records_df = lines.rows.filter(
        F.isnotnull("opening") & (~is_boundary | (line_number == F.col("opening") + 1))
    ).select(
        "doc_no",
        (F.col("section") - 1 - is_boundary.cast("int")).cast("int").alias("array"),
        F.when(is_boundary, 0).otherwise(line_number - F.col("opening")).alias("pos"),
        parsed_record.alias("record"),
        "time",
    )
    array_index = F.col("array")
    record = F.col("record")
    name, metric = (
        record[
            F.lit([SUMMARY_FIELDS[key][field_index] for key in ARRAY_FIELD_MAPS])[
                array_index
            ]
        ]
        for field_index in (0, 1)
    )
    return records_df.join(
        broadcast_if_small(target.read(DOCUMENTS).select("doc_no", "data_hash")),
        "doc_no",
    ).select(
        "doc_no",
        F.lit(list(ARRAY_FIELD_MAPS))[array_index].alias("doc_key"),
        "pos",
        name.alias("name"),
        metric.cast("double").alias("value"),
        F.array_size(F.filter(F.map_values(record), F.isnull))
        .cast("long")
        .alias("n_nulls"),
        F.col("time").alias("combined_created_at"),
        "data_hash",
    )
