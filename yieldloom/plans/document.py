"""Build the merged snapshot: the latest state of every source as one nested JSON document.

The document has nine metadata keys and five arrays of records, and is written with one record per line.
It is stored as text fragments so that no task holds the entire document in memory. Concatenating them in
``section`` and ``first_pos`` order reconstructs it; no fragment is valid JSON on its own. Section 0 is the
metadata, sections 1 to 5 are the arrays, each opened by its line 0, and section 6 closes the document.

The hash is a fingerprint of the lines and their positions. It is independent of fragment boundaries and
can be computed in parallel across tasks.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions import documents
from yieldloom.functions.times import to_epoch_day, iso_text
from yieldloom.operators.batches import fingerprints
from yieldloom.operators.frames import union_all
from yieldloom.operators.latest import STAMP_COLUMNS
from yieldloom.operators.ordered import OrderedGroups, position
from yieldloom.plans.current import (
    SOURCE_TABLES,
    YIELD_VALUE_COLUMNS,
    join_site_with_farms,
    join_site_with_staking,
)
from yieldloom.session import run_together
from yieldloom.sources.facts import Facts
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.tables import AppendTable
from yieldloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FRAGMENT_RECORDS = 10_000
FRAGMENT_ORDER = ("section", "first_pos")

# Mappings from the JSON field names that consumers expect to their source columns.
SITE_RATES = {
    "tvl": "tvl",
    "apy": "apy",
    "apyBase": "apy_base",
    "apyReward": "apy_reward",
}
STAKING_FIELD_MAP = {"Asset": "asset", **SITE_RATES, "price": "price"}
YIELD_FIELD_MAP = {name: name for name in YIELD_VALUE_COLUMNS}
PRICE_FIELD_MAP = {
    "asset_id": "asset_id",
    "symbol": "symbol",
    "price_usdt": "price_usdt",
}
POOL_FIELD_MAP = {
    "token0_symbol": "symbol",
    "amount_token0": "amount_token0",
    "token1_symbol": "token1_symbol",
    "amount_token1": "amount_token1",
    "volume_usd_current": "volume_usd_current",
    "volume_usd_24h": "volume_usd_24h",
    "pools_apr": "pools_apr",
    "farming_apr": "farming_apr",
    "final_apr": "final_apr",
}
CROSS_CHAIN_FIELD_MAP = {
    "Asset": "asset",
    **{f"Bifrost_{field}": column for field, column in SITE_RATES.items()},
    **{f"Hydration_{field}": column for field, column in YIELD_FIELD_MAP.items()},
}
ARRAY_FIELD_MAPS = {
    "bifrost_data": STAKING_FIELD_MAP,
    "moonbeam_data": POOL_FIELD_MAP,
    "hydration_data": YIELD_FIELD_MAP,
    "hydration_price_data": PRICE_FIELD_MAP,
    "bifrost_hydration_data": CROSS_CHAIN_FIELD_MAP,
}
TEXT_COLUMNS = ("asset", "asset_id", "symbol", "token1_symbol")
TEXT_FIELDS = sorted(
    {
        name
        for field_map in ARRAY_FIELD_MAPS.values()
        for name in field_map
        if field_map[name] in TEXT_COLUMNS
    }
)
SECTION_NUMBERS = {key: number for number, key in enumerate(ARRAY_FIELD_MAPS, 1)}
# Source key for batches present in both the site and staking tables.
_COMMON = "common"


def build_document_fragments(
    facts: Facts, periods: Sequence[int], records_per_fragment: int = FRAGMENT_RECORDS
) -> DataFrame:
    """Build the fragments of one document per ``period`` from the rows with ``since <= period``."""
    spark = facts.site_metrics.sparkSession
    batches_by_period = _get_latest_batches_by_period(facts, periods)

    def select_latest(table: str, source: str | None = None) -> DataFrame:
        return _select_batch_rows(
            getattr(facts, table),
            {
                period: batches.get(source or table)
                for period, batches in batches_by_period.items()
            },
        )

    def serialize_section(
        key: str,
        df: DataFrame,
        primary_sort: str = "batch_id",
        secondary_sort: str = "row_id",
    ) -> DataFrame:
        columns = (
            "period",
            F.lit(SECTION_NUMBERS[key]),
            primary_sort,
            secondary_sort,
            documents.record_to_json(df.schema, ARRAY_FIELD_MAPS[key]),
        )
        return df.select(*columns).toDF("period", "section", "major", "minor", "record")

    site_staking_df, site_farms_df = run_together(
        spark,
        lambda: join_site_with_staking(
            select_latest("site_metrics", _COMMON),
            select_latest("staking_assets", _COMMON),
            ["period"],
        ),
        lambda: join_site_with_farms(
            select_latest("site_metrics"), select_latest("asset_yields"), ["period"]
        ),
    )
    records = union_all(
        [
            serialize_section(
                "bifrost_data", site_staking_df, "site_row_id", "staking_row_id"
            ),
            serialize_section("moonbeam_data", select_latest("pool_metrics")),
            serialize_section("hydration_data", select_latest("asset_yields")),
            serialize_section("hydration_price_data", select_latest("asset_prices")),
            serialize_section(
                "bifrost_hydration_data", site_farms_df, "site_row_id", "yield_row_id"
            ),
        ]
    )
    numbered = OrderedGroups.by_size(
        records, ["period", "section"], ["major", "minor"]
    ).with_columns(pos=position())
    record_lines = numbered.rows.selectExpr(
        "period", "section", "pos", "if(pos > 1, ',', '') || record AS line"
    )
    headers = [
        line
        for period, batches in batches_by_period.items()
        for line in _build_section_headers(period, batches)
    ]
    headers_expr = F.inline(
        documents.literal(
            headers,
            "array<struct<period: long, section: int, pos: long, line: string>>",
        )
    )
    lines = record_lines.unionByName(
        spark.range(1, numPartitions=1).select(headers_expr)
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("pos", "line")))["line"]
    grouped = lines.groupBy(
        "period",
        "section",
        F.floor(F.greatest(F.col("pos") - 1, F.lit(0)) / records_per_fragment),
    )
    fragments = grouped.agg(
        F.min("pos").alias("first_pos"),
        F.array_join(sorted_lines, "\n").alias("fragment"),
    )
    return checkpointed(fragments.select("period", *FRAGMENT_ORDER, "fragment"))


def build_current_fragments(
    facts: Facts, records_per_fragment: int = FRAGMENT_RECORDS
) -> DataFrame:
    """Build the fragments of the current document from all of ``facts``."""
    return build_document_fragments(
        Facts(*(df.withColumn("since", F.lit(0)) for df in facts)),
        [0],
        records_per_fragment,
    )


def compute_document_hashes(fragments: DataFrame, *keys: str) -> DataFrame:
    """Compute each document's ``data_hash`` from its text. ``keys`` are the columns that identify a document."""
    return fingerprints(
        _explode_lines(fragments),
        keys,
        F.concat_ws(".", "section", "pos"),
        F.col("line"),
    ).drop("n_rows")


def get_latest_document(table: AppendTable) -> Row | None:
    """Return the ``snapshot_id``, ``data_hash`` and epoch ``day`` of the latest stored document, if any."""
    snapshots = table.read_last().select(
        "snapshot_id", "data_hash", to_epoch_day("created_at").alias("day")
    )
    return snapshots.orderBy(F.desc("snapshot_id")).first()


def append_documents(table: AppendTable, fragments: DataFrame) -> int:
    """Append the periods' documents in one commit, skipping consecutive duplicates. Return the number appended."""
    latest = get_latest_document(table)
    new_snapshots = []
    snapshot_id, last_hash = (
        (latest.snapshot_id, latest.data_hash) if latest else (0, None)
    )
    for period, data_hash in sorted(
        compute_document_hashes(fragments, "period").collect()
    ):
        if data_hash != last_hash:
            snapshot_id = snapshot_id + 1
            last_hash = data_hash
            new_snapshots.append(
                {"of": period, "snapshot_id": snapshot_id, "data_hash": data_hash}
            )
    if new_snapshots:
        snapshot_array = documents.literal(
            new_snapshots,
            "array<struct<of: long, snapshot_id: long, data_hash: string>>",
        )
        matching_snapshot = F.inline(
            F.filter(snapshot_array, lambda snapshot: snapshot["of"] == F.col("period"))
        )
        table.append(fragments.select("*", matching_snapshot), "snapshot")
    return len(new_snapshots)


def append_if_changed(
    facts: Facts, warehouse: Warehouse, records_per_fragment: int = FRAGMENT_RECORDS
) -> bool:
    """Append the current document if it differs from the last stored one. Return whether it was appended."""
    table = warehouse.table("merged_snapshots")
    table.create()
    fragments = build_current_fragments(facts, records_per_fragment)
    changed = bool(
        append_documents(
            table, fragments.withColumn("created_at", F.current_timestamp())
        )
    )
    if not changed:
        log.info("The merged document has not changed since it was last stored.")
    warehouse.record_run("merged", stored=changed)
    return changed


def write_document(fragments: DataFrame, path: str) -> str:
    """Validate one document's fragments against its stored hash, write its text, and return the hash.

    Writes part files to a new directory. Concatenating them in filename order reconstructs the document.
    """
    hashes = compute_document_hashes(
        fragments.withColumnRenamed("data_hash", "stored"), "stored"
    ).collect()
    if len(hashes) != 1 or hashes[0].stored != hashes[0].data_hash:
        raise ValueError(
            "The stored fragments are not the one document that their hash stands for."
        )
    fragments.orderBy(*FRAGMENT_ORDER).select("fragment").write.text(path)
    return hashes[0].data_hash


def flatten_documents(fragments: DataFrame) -> DataFrame:
    """Flatten stored documents to one row per value, where ``member`` is the field's index within its record.

    Metadata has ``pos`` 0 and an empty ``field``. Every array also has a row with ``pos`` 0 and a null field.
    """
    is_metadata = F.col("section") == 0
    value = F.col("value")
    record_json = F.when(is_metadata, F.expr("line || '}'")).when(
        F.col("pos") > 0, F.ltrim("line", F.lit(","))
    )
    fields = F.posexplode_outer(
        F.from_json(record_json, "map<string,string>", {"mode": "FAILFAST"})
    )
    is_text = is_metadata | F.col("key").isin(TEXT_FIELDS)
    lines = _explode_lines(fragments.filter(F.col("section") <= len(ARRAY_FIELD_MAPS)))
    return lines.select(
        "snapshot_id", "section", "pos", fields.alias("member", "key", "value")
    ).select(
        "snapshot_id",
        "section",
        F.when(is_metadata, F.col("key"))
        .otherwise(F.get(F.lit(list(ARRAY_FIELD_MAPS)), F.col("section") - 1))
        .alias("doc_key"),
        "pos",
        "member",
        F.when(is_metadata, "").otherwise(F.col("key")).alias("field"),
        F.when(is_text, value).alias("text_value"),
        F.when(~is_text, value).cast("double").alias("number_value"),
    )


def _explode_lines(fragments: DataFrame) -> DataFrame:
    """Explode fragments into one row per ``line``, with its ``pos`` within the section."""
    other_cols = [name for name in fragments.columns if name != "fragment"]
    lines = fragments.select(
        *other_cols, F.posexplode(F.split("fragment", "\n")).alias("pos", "line")
    )
    return lines.withColumn("pos", F.col("pos") + F.col("first_pos"))


def _get_latest_batches_by_period(
    facts: Facts, periods: Sequence[int]
) -> dict[int, dict[str, Row]]:
    """Return the latest batch's ``batch_id`` and ``time`` per period, for each source table and ``_COMMON``.

    Uses one column-pruned pass over the history and collects at most one row per source and period.
    """
    batches = {
        name: df.groupBy("batch_id", "since").agg(
            F.max("created_at").alias("created_at")
        )
        for name, df in facts.by_name().items()
    }
    staking_batches = (
        batches.pop("staking_assets")
        .groupBy("batch_id")
        .agg(F.min("since").alias("staked"))
    )
    common_batches = batches["site_metrics"].join(staking_batches, "batch_id")
    batches[_COMMON] = common_batches.withColumn("since", F.greatest("since", "staked"))
    candidates = union_all(
        df.withColumn("source", F.lit(source)) for source, df in batches.items()
    )
    latest_df = candidates.groupBy("source", "since").agg(
        F.max(F.struct(*STAMP_COLUMNS)).alias("stamp")
    )
    created_at = F.col("stamp.created_at")
    batch_metadata = latest_df.select(
        F.unix_micros(created_at),
        "stamp.batch_id",
        "source",
        "since",
        iso_text(created_at).alias("time"),
    )
    sorted_batches = sorted(batch_metadata.collect())
    return {
        period: {
            batch.source: batch for batch in sorted_batches if batch.since <= period
        }
        for period in periods
    }


def _select_batch_rows(
    df: DataFrame, batch_by_period: dict[int, Row | None]
) -> DataFrame:
    """Select each period's batch rows as of that ``period``. Batch IDs are literals to allow predicate pushdown."""
    periods_by_batch = defaultdict(list)
    for period, batch in batch_by_period.items():
        if batch:
            periods_by_batch[batch.batch_id].append(period)
    period_array = documents.literal(periods_by_batch, "map<string, array<long>>")[
        F.col("batch_id").cast("string")
    ]
    filtered_df = df.filter(F.col("batch_id").isin(list(periods_by_batch)))
    return filtered_df.withColumn("period", F.explode(period_array)).filter(
        "since <= period"
    )


def _build_section_headers(period: int, latest_batches: dict[str, Row]) -> list[dict]:
    """Build line 0 of every section: the metadata, the opening of each array, and the closing brackets."""
    metadata = {}
    for source, table in SOURCE_TABLES.items():
        batch = latest_batches.get(table)
        metadata |= {
            f"batch_id_{source}": batch and str(batch.batch_id),
            f"created_at_{source}": batch and batch.time,
        }
    timestamps = [
        latest_batches[table].time
        for table in SOURCE_TABLES.values()
        if table in latest_batches
    ]
    header = json.dumps(
        metadata | {"combined_created_at": max(timestamps, default=None)},
        separators=(",", ":"),
    )
    first_prefix, *other_prefixes = (f',"{key}":[' for key in ARRAY_FIELD_MAPS)
    lines = [
        header.removesuffix("}"),
        first_prefix,
        *(f"]{prefix}" for prefix in other_prefixes),
        "]}",
    ]
    return [
        {"period": period, "section": section, "pos": 0, "line": line}
        for section, line in enumerate(lines)
    ]


def merged_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the latest state of all sources into one JSON document, store it if changed, and return it flattened."""
    warehouse = warehouse or Warehouse.fresh(spark)
    append_if_changed(read_facts(spark, data_dir), warehouse)
    flattened_df = flatten_documents(
        warehouse.table("merged_snapshots").read_last()
    ).filter(F.isnotnull("field"))
    return flattened_df.select("doc_key", "pos", "field", "text_value", "number_value")
