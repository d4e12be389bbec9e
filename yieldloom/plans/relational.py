"""Moving history in from an SQL store, and publishing tables to one for the applications that read it."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.plans.publishing import publish_polls
from yieldloom.plans.upgrade import prepare_tables, upgrade_table
from yieldloom.sources.jdbc import JdbcStore
from yieldloom.sources.targets import SqlTarget, truncate_timestamps
from yieldloom.sources.warehouse import POLL_TABLES, Warehouse

log = logging.getLogger(__name__)

# What the old layouts call their running number. A site table with ``auto_id`` uses ``id`` for a node.
ROW_ID_COLUMNS = ("row_id", "auto_id", "snapshot_id", "id")
# For the tables that only ever grow, the column that tells one run or document from another.
DELIVERY_KEYS = {"unified_yields": "inserted_at", "merged_snapshots": "snapshot_id"}


def _read_legacy_tables(store: JdbcStore, tables: Sequence[str]) -> DataFrame:
    def read(table: str) -> DataFrame:
        columns = {name.lower(): name for name in store.columns(table)}
        numbers = [columns[name] for name in ROW_ID_COLUMNS if name in columns]
        if not numbers:
            raise ValueError(
                f"Table {table} has none of the columns {ROW_ID_COLUMNS} to order its rows."
            )
        return store.read(table, split_by=numbers[0])

    return union_all(map(read, tables))


def import_tables(
    store: JdbcStore, warehouse: Warehouse, sources: Mapping[str, Sequence[str]]
) -> None:
    """Bring over SQL store tables in any old layout. ``sources`` lists them for each warehouse table.

    This is a one-off move: a stopped import resumes, and a table that has been moved is not read again.
    """
    for name, tables in sources.items():
        upgrade_table(warehouse, name, partial(_read_legacy_tables, store, tables))
    prepare_tables(warehouse)


def publish_table(
    warehouse: Warehouse, name: str, store: JdbcStore, target: str
) -> int:
    """Bring one ``target`` table up to date, creating it if need be; return the number of rows written.

    Polls, runs and documents become visible together, so readers never see half of one, and a repeated call
    writes nothing. To change the tables of a poll all at once, use ``publish_polls``.
    """
    if name in POLL_TABLES:
        actions = publish_polls(warehouse, SqlTarget(store, {name: target}), [name])
        return actions.filter("action <> 'keep'").agg(F.sum("n_rows")).first()[0] or 0
    rows = truncate_timestamps(warehouse.read(name))
    key = DELIVERY_KEYS[name]
    store.create(target, like=rows)
    published = broadcast_if_small(store.distinct(target, [key]))
    count = store.append(
        rows.join(published, rows[key].eqNullSafe(published[key]), "left_anti"), target
    )
    log.info("Published %d rows of %s to %s.", count, name, target)
    return count
