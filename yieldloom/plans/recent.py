"""Find the batches needed by the unified table and the merged document without a full history scan.

The latest batches come from the batch index, but an asset's last known yield or price can be in a batch of any
age. The parts containing those rows, called anchors, are therefore persisted between runs, so each search reads
only the anchors and any new parts. A part is the set of rows sharing a load, batch and run.

A repair can withdraw an anchor, though its replacement usually covers the same assets. The full history is
rescanned only if an asset is left without a row at least as recent as the withdrawn one.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from yieldloom import schemas
from yieldloom.functions.names import normalize_name
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.operators.latest import STAMP_COLUMNS, latest_per_name, latest_stamp
from yieldloom.plans.current import common_batches, rows_with_price, rows_with_yield
from yieldloom.plans.history import refresh_batch_index, get_load_locations
from yieldloom.schemas import LONG, TEXT
from yieldloom.session import run_together
from yieldloom.sources.facts import FACT_TABLES, Facts, get_asset_name_column
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.tables import AppendTable
from yieldloom.sources.warehouse import BATCH_RUN_KEYS, Warehouse, filter_completed_rows

_PART_KEYS = ["place", "batch_id", "run"]
_SEARCH_RESULTS_SCHEMA = schemas.build_schema(
    place=TEXT, batch_id=LONG, run=TEXT, search_no=LONG, is_anchor=BooleanType()
)
# Tables that track each asset's last known value, mapped to the filter for rows that have a value.
_VALUE_FILTERS = {"site_metrics": rows_with_yield, "staking_assets": rows_with_price}


def read_recent_facts(warehouse: Warehouse) -> Facts:
    """Read the whole batches needed to build the same unified table and merged document as the full history.

    These are each table's latest batch, the latest batch common to site and staking, and any batch with an asset's
    last known yield or price. The first call scans the history; later calls read only new loads and these batches' loads.
    """
    run_parallel = partial(run_together, warehouse.spark)
    completed_runs = warehouse.finished(FACT_TABLES)
    histories = Facts(
        *run_parallel(
            *(
                partial(_FactHistory, warehouse, name, completed_runs[name])
                for name in FACT_TABLES
            )
        )
    )
    latest_common_df = latest_stamp(
        common_batches(histories.site_metrics.parts, histories.staking_assets.parts)
    )

    def read_required_batches(history: _FactHistory) -> DataFrame:
        batch_dfs = [
            latest_stamp(history.parts),
            *(
                [latest_common_df, history.anchors()]
                if history.name in _VALUE_FILTERS
                else []
            ),
        ]
        parts_df = history.parts.join(
            union_all(df.select("batch_id") for df in batch_dfs),
            "batch_id",
            "left_semi",
        )
        return history.rows(parts_df).select(schemas.WAREHOUSE[history.name].names)

    return Facts(
        *run_parallel(
            *(partial(read_required_batches, history) for history in histories)
        )
    )


class _FactHistory:
    """An index of a fact table's completed ``parts`` and their latest ``created_at``. Imported parts have no run."""

    def __init__(self, warehouse: Warehouse, name: str, completed_runs_df: DataFrame):
        self.name = name
        self._table = warehouse.table(name)
        self._verdicts = AppendTable(
            warehouse.spark,
            f"{warehouse.path('anchors')}/{name}",
            _SEARCH_RESULTS_SCHEMA,
        )
        batch_index_df = filter_completed_rows(
            refresh_batch_index(warehouse, name), completed_runs_df
        ).fillna("", ["run"])
        self.parts = checkpointed(
            batch_index_df.groupBy(_PART_KEYS).agg(
                F.max("created_at").alias("created_at")
            )
        )

    def rows(self, parts_df: DataFrame) -> DataFrame:
        """Read the rows of the given parts, pruning files by load and row groups by batch ID."""
        parts_df = broadcast_if_small(parts_df.select(_PART_KEYS))
        loads, batch_ids = parts_df.agg(
            F.collect_set("place"), F.collect_set("batch_id")
        ).first()
        df = (
            self._table.read_loads(sorted(loads))
            .withColumnRenamed("load", "place")
            .fillna("", ["run"])
        )
        return df.filter(
            f"batch_id IN ({', '.join(map(str, batch_ids)) or 'NULL'})"
        ).join(parts_df, _PART_KEYS, "left_semi")

    def anchors(self) -> DataFrame:
        """Return the parts containing an asset's last known value, persisting only changes in anchor status."""
        anchor_log_df = self._verdicts.read()
        was_anchor = F.max(F.struct("search_no", "is_anchor"))["is_anchor"].alias(
            "was_anchor"
        )
        parts_df = checkpointed(
            self.parts.join(
                anchor_log_df.groupBy(_PART_KEYS).agg(was_anchor), _PART_KEYS, "full"
            )
        )
        candidates_df = parts_df.filter(
            "created_at IS NOT NULL AND was_anchor IS NOT FALSE"
        )
        missing_anchors_df = parts_df.filter("created_at IS NULL AND was_anchor")
        if missing_anchors_df.union(parts_df.filter(F.isnull("was_anchor"))).isEmpty():
            return candidates_df
        # A batch that only moved to another load appears as a new part, so it is not treated as withdrawn.
        if self._leaves_gap(
            missing_anchors_df.join(
                self.parts.select(BATCH_RUN_KEYS), BATCH_RUN_KEYS, "left_anti"
            ),
            candidates_df,
        ):
            candidates_df = self.parts

        latest_df = latest_per_name(
            self._informative(candidates_df), get_asset_name_column(self.name)
        )
        anchors_df = checkpointed(
            latest_df.select(*_PART_KEYS, F.lit(True).alias("is_anchor")).distinct()
        )
        changes_df = (
            parts_df.join(anchors_df, _PART_KEYS, "left")
            .fillna(False, ["is_anchor"])
            .filter("NOT is_anchor <=> was_anchor")
        )
        last_search_no = anchor_log_df.agg(F.max("search_no")).first()[0] or 0
        self._verdicts.append(
            changes_df.withColumn("search_no", F.lit(last_search_no + 1)), "search"
        )
        self._verdicts.consolidate()
        return anchors_df

    def _informative(self, parts_df: DataFrame) -> DataFrame:
        return _VALUE_FILTERS[self.name](self.rows(parts_df))

    def _leaves_gap(self, withdrawn_df: DataFrame, candidates_df: DataFrame) -> bool:
        """Return whether any asset in the withdrawn anchors may lack a candidate row that is at least as recent."""
        loads = set(get_load_locations(withdrawn_df))
        if not loads or not loads.issubset(self._table.loads()):
            return bool(loads)
        name_col = get_asset_name_column(self.name)
        parts_by_status = {"lost": withdrawn_df, "kept": candidates_df}
        stamps_df = union_all(
            self._informative(parts_by_status[status]).select(
                name_col, F.struct(*STAMP_COLUMNS).alias(status)
            )
            for status in parts_by_status
        )
        latest_df = stamps_df.groupBy(normalize_name(name_col)).agg(
            *(F.max(status).alias(status) for status in parts_by_status)
        )
        return not latest_df.filter("kept IS NULL OR lost > kept").isEmpty()
