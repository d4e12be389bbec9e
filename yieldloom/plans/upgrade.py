"""Create the warehouse tables and migrate legacy tables to the current schemas.

A legacy table is a plain set of Parquet files, either directly in the table's directory or at a given
path. It is never modified. Each pending migration writes a new copy and then records its version, and the
final copy is appended to the live table, so an interrupted upgrade resumes where it left off.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom import schemas
from yieldloom.feeds import site, staking
from yieldloom.functions.numbers import lenient_decimal, shortest_decimal
from yieldloom.operators.frames import non_finite_to_null
from yieldloom.sources.inputs import read_table, table_path
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPGRADE = "upgrade"


class Migration(NamedTuple):
    """One schema migration step. ``apply`` is a no-op for rows that already have the new schema."""

    description: str
    apply: Callable[[DataFrame], DataFrame]


def _add_column_if_missing(
    name: str, default: object, kind: str, rows: DataFrame
) -> DataFrame:
    return (
        rows
        if name in rows.columns
        else rows.withColumn(name, F.lit(default).cast(kind))
    )


def _rename_columns(renames: Mapping[str, str], rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {old: new for old, new in renames.items() if new not in rows.columns}
    )


def _measures_to_decimals(rows: DataFrame) -> DataFrame:
    converters = {schemas.TEXT: lenient_decimal, schemas.DOUBLE: shortest_decimal}
    fields_to_convert = (
        f
        for f in rows.schema
        if f.name in (*schemas.UNIFIED_MEASURES, "price") and f.dataType in converters
    )
    return rows.withColumns(
        {
            field.name: converters[field.dataType](F.col(field.name))
            for field in fields_to_convert
        }
    )


def _sparse_columns_to_json(rows: DataFrame) -> DataFrame:
    """Pack the site's sparse node columns into the ``extra`` JSON column, casting the numeric node ``id`` to string."""
    sparse_cols = sorted(set(rows.columns) - set(schemas.SITE_METRICS.names))
    if not sparse_cols or "extra" in rows.columns:
        return rows
    extra_struct = F.struct(
        *(
            F.col(name).cast("string").alias(name) if name == "id" else name
            for name in sparse_cols
        )
    )
    return rows.withColumn(
        "extra", F.nullif(F.to_json(extra_struct), F.lit("{}"))
    ).drop(*sparse_cols)


def _add_feed_column(rows: DataFrame) -> DataFrame:
    """Infer ``feed`` from ``chain``: each feed had its own legacy ledger, and only the staking one had a chain."""
    if "feed" in rows.columns:
        return rows
    feed = F.when(F.isnull("chain"), "prices").otherwise("staking")
    return _add_column_if_missing("chain", None, "string", rows).withColumn(
        "feed", feed
    )


def _as_fragments(rows: DataFrame) -> DataFrame:
    """Convert each legacy document stored as a full payload into a single fragment."""
    renamed_df = _rename_columns({"id": "snapshot_id", "payload": "fragment"}, rows)
    return _add_column_if_missing(
        "first_pos", 0, "long", _add_column_if_missing("section", 0, "int", renamed_df)
    )


def _build_rename_migration(renames: Mapping[str, str]) -> Migration:
    return Migration("use the current column names", partial(_rename_columns, renames))


_SITE_COLUMN_RENAMES = {
    "auto_id": "row_id",
    "Asset": "asset",
    "Value": "scalar_value",
    "holdersList": "holders_list",
}

# Migrations per table, oldest first. A table is at version n once its first n migrations are applied.
MIGRATIONS = {
    "unified_yields": (
        Migration(
            "add the chain",
            lambda rows: _add_column_if_missing(
                "chain", "hydration", "string", _rename_columns({"id": "row_id"}, rows)
            ),
        ),
        Migration(
            "add the price",
            partial(_add_column_if_missing, "price", None, "decimal(38,18)"),
        ),
        Migration("store the measures as decimals", _measures_to_decimals),
    ),
    "site_metrics": (
        _build_rename_migration(_SITE_COLUMN_RENAMES | site.NUMBER_FIELDS),
        Migration("keep rare fields as JSON", _sparse_columns_to_json),
    ),
    "staking_assets": (
        _build_rename_migration(
            {"id": "row_id"}
            | {field: name for name, (field, _) in staking.FIELDS.items()}
        ),
    ),
    "asset_yields": (
        _build_rename_migration({"id": "row_id", "timestamp": "fetched_text"}),
    ),
    "asset_prices": (_build_rename_migration({"id": "row_id"}),),
    "pool_metrics": (
        _build_rename_migration(
            {"id": "row_id", "timestamp": "fetched_text", "token0_symbol": "symbol"}
        ),
    ),
    "batch_ledger": (
        _build_rename_migration({"id": "row_id"}),
        Migration(
            "add the hash", partial(_add_column_if_missing, "data_hash", None, "string")
        ),
        Migration("name the feed", _add_feed_column),
    ),
    "merged_snapshots": (Migration("store documents in fragments", _as_fragments),),
}


def _list_version_records(warehouse: Warehouse, name: str) -> list[str]:
    """List a table's version records, named ``<version>.<copy>``, oldest first."""
    return (warehouse.table(name).location / "_versions").find("[0-9]*")


def get_schema_version(warehouse: Warehouse, name: str) -> int:
    """Return the number of migrations applied to a table's legacy rows."""
    records = _list_version_records(warehouse, name)
    return int(records[-1].split(".")[0]) if records else 0


def upgrade_table(
    warehouse: Warehouse, name: str, read_legacy: Callable[[], DataFrame]
) -> None:
    """Apply a table's pending migrations. Legacy rows are read only if the first migration is still pending."""
    table = warehouse.table(name)
    migrations = MIGRATIONS[name]
    current_version = get_schema_version(warehouse, name)
    staging_path = (
        f"{table.path}/_copies/{_list_version_records(warehouse, name)[-1]}"
        if current_version
        else None
    )
    for version, migration in enumerate(
        migrations[current_version:], start=current_version + 1
    ):
        version_record = f"{version:04d}.{uuid.uuid4().hex[:12]}"
        migrated_df = migration.apply(
            warehouse.spark.read.parquet(staging_path)
            if staging_path
            else read_legacy()
        )
        if version < len(migrations):
            staging_path = f"{table.path}/_copies/{version_record}"
            migrated_df.write.parquet(staging_path)
        else:
            table.append_once(non_finite_to_null(migrated_df), UPGRADE)
        (table.location / "_versions" / version_record).write_text(
            migration.description
        )
        log.info("Table %s is at version %d: %s.", name, version, migration.description)


def prepare_tables(
    warehouse: Warehouse, legacy_paths: Mapping[str, str] | None = None
) -> None:
    """Create missing tables and migrate legacy ones. The call is idempotent."""

    def make_reader(path: str) -> Callable[[], DataFrame]:
        return partial(warehouse.spark.read.parquet, path, mergeSchema=True)

    for name in schemas.WAREHOUSE:
        warehouse.table(name).create()
    for name in MIGRATIONS:
        if legacy_paths and name in legacy_paths:
            upgrade_table(warehouse, name, make_reader(legacy_paths[name]))
        elif warehouse.table(name).location.find("*.parquet"):
            upgrade_table(
                warehouse, name, make_reader(f"{warehouse.path(name)}/*.parquet")
            )


def deduplicate_runs(unified_df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in row ID and insert time, keeping the lowest ID and counting ``copies``."""
    dedup_cols = [
        name for name in unified_df.columns if name not in ("row_id", "inserted_at")
    ]
    deduplicated_df = unified_df.groupBy(*dedup_cols).agg(
        F.min("row_id").alias("row_id"),
        F.min_by("inserted_at", "row_id").alias("inserted_at"),
        F.count("*").alias("copies"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
    )
    return deduplicated_df.select(
        *unified_df.columns, "copies", "first_inserted_at", "last_inserted_at"
    )


def schema_upgrade(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Migrate a text dump of the legacy unified table to the current schema and return the result."""
    warehouse = warehouse or Warehouse.fresh(spark)
    prepare_tables(warehouse, {"unified_yields": table_path(data_dir, "legacy_yields")})
    return warehouse.read("unified_yields")


def unified_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the legacy unified table without the duplicate snapshots appended by later runs."""
    output_dir = output_dir or new_scratch_path(spark, "deduplicated")
    deduplicated_df = deduplicate_runs(read_table(spark, data_dir, "legacy_yields"))
    deduplicated_df.write.parquet(output_dir)
    stored_df = spark.read.schema(deduplicated_df.schema).parquet(output_dir)
    return stored_df.select(
        "row_id",
        "source",
        "batch_id",
        "symbol",
        "copies",
        "first_inserted_at",
        "last_inserted_at",
    )
