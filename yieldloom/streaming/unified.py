"""Refresh the unified table incrementally on a schedule, without rescanning the full history.

The state between refreshes holds only what later runs may need: the latest row per site asset and
staking symbol, and metadata for each batch in each storage location. The latest batch of a snapshot
table is then read from only those locations. A late-arriving row can make any earlier batch the latest.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldloom import schemas
from yieldloom.functions.names import normalize_name
from yieldloom.operators.frames import union_all
from yieldloom.operators.latest import RECENCY_ORDER, STAMP_COLUMNS, latest_per_name
from yieldloom.plans import unified
from yieldloom.plans.current import rows_with_price, rows_with_yield
from yieldloom.schemas import AMOUNT, LONG, TEXT, TIMESTAMP
from yieldloom.sources.changelog import ChangeLog
from yieldloom.sources.facts import FACT_TABLES, Facts, get_asset_name_column
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.landing import read_files
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.warehouse import Warehouse, filter_completed_rows
from yieldloom.streaming.replay import landing_folder, replay
from yieldloom.streaming.runner import (
    HOURLY,
    parse_increment_number,
    create_heartbeat_stream,
    read_landed,
    start,
    with_heartbeat,
)

SNAPSHOT_TABLES = ("asset_yields", "asset_prices", "pool_metrics")
STATE_SCHEMA = schemas.build_schema(
    fact_table=TEXT,
    name=TEXT,
    place=TEXT,
    run=TEXT,
    row_id=LONG,
    batch_id=LONG,
    created_at=TIMESTAMP,
    apy=AMOUNT,
    apy_base=AMOUNT,
    apy_reward=AMOUNT,
    tvl=AMOUNT,
    price=AMOUNT,
)


def _build_state_candidates(facts: Facts) -> DataFrame:
    """Project all five tables to the state schema: rows with a ``name``, and batch metadata with ``place`` and ``run``."""
    site_df = rows_with_yield(facts.site_metrics)
    staking_df = rows_with_price(facts.staking_assets)
    projections = [
        (
            "site_metrics",
            site_df.select(
                F.col("asset").alias("name"),
                *RECENCY_ORDER,
                "apy",
                "apy_base",
                "apy_reward",
                "tvl",
            ),
        ),
        (
            "staking_assets",
            staking_df.select(F.col("symbol").alias("name"), *RECENCY_ORDER, "price"),
        ),
        *(
            (table, df.select("place", "run", *STAMP_COLUMNS))
            for table, df in facts.by_name().items()
        ),
    ]
    return union_all(
        df.withColumn("fact_table", F.lit(table)) for table, df in projections
    )


def _prune_candidates(candidates_df: DataFrame) -> DataFrame:
    """For each table, keep the latest row per name and the latest timestamp per location, run and batch."""
    grouped_batches = _select_batch_metadata(candidates_df).groupBy(
        "fact_table", "place", "run", "batch_id"
    )
    latest_df = latest_per_name(
        candidates_df.filter(F.isnotnull("name")), "name", by=["fact_table"]
    )
    return union_all(
        [latest_df, grouped_batches.agg(F.max("created_at").alias("created_at"))]
    )


def _deduplicate_candidates(candidates_df: DataFrame) -> DataFrame:
    """Prune and deduplicate candidates so that reprocessing a micro-batch after a restart is idempotent."""
    return _prune_candidates(candidates_df).distinct()


def _select_batch_metadata(state_df: DataFrame) -> DataFrame:
    return state_df.filter(F.isnotnull("place")).select(
        "fact_table", "place", "run", *STAMP_COLUMNS
    )


def _current(
    state_df: DataFrame,
    read_locations: Callable[[str, list[str]], DataFrame],
    also: DataFrame | None = None,
) -> Facts:
    """Return the current facts according to ``state_df``, plus the rows of any snapshot batches listed in ``also``."""
    # One row per batch and storage location.
    latest_batch_id = F.max(F.struct(*STAMP_COLUMNS)).over(
        Window.partitionBy("fact_table")
    )["batch_id"]
    batches_df = (
        _select_batch_metadata(state_df)
        .withColumn("latest", latest_batch_id)
        .filter("batch_id = latest")
        .drop("latest")
    )
    batches_df = batches_df if also is None else batches_df.unionByName(also)
    locations_df = batches_df.groupBy("fact_table").agg(
        F.collect_set("batch_id"), F.collect_set("place")
    )
    batches_by_table = {row.fact_table: row for row in locations_df.collect()}

    def read_current_rows(table: str) -> DataFrame:
        if table not in SNAPSHOT_TABLES:
            latest_df = state_df.filter(
                (F.col("fact_table") == table) & F.isnull("place")
            )
            return latest_df.withColumnRenamed("name", get_asset_name_column(table))
        if table not in batches_by_table:
            return schemas.create_empty_df(state_df.sparkSession, schemas.INPUTS[table])
        _, batch_ids, locations = batches_by_table[table]
        return read_locations(table, locations).filter(
            F.col("batch_id").isin(batch_ids)
        )

    return Facts(*map(read_current_rows, FACT_TABLES))


def start_unified_stream(
    landing_dirs: Mapping[str, str], warehouse: Warehouse, every: str | None = HOURLY
) -> StreamingQuery:
    """Start a stream that appends a unified run from all facts in ``landing_dirs``, at startup and after each interval.

    Each micro-batch writes state only for the names and files it contains.
    """
    spark = warehouse.spark
    state_log = ChangeLog(spark, warehouse.path("unified_state"), STATE_SCHEMA)

    def process_micro_batch(micro_batch_df: DataFrame, label: str) -> None:
        if not warehouse.table("unified_yields").has(label):
            if not micro_batch_df.isEmpty():
                keys = [
                    F.col("fact_table"),
                    normalize_name(F.coalesce("name", "place")),
                ]
                state_log.update(
                    micro_batch_df,
                    keys,
                    _deduplicate_candidates,
                    parse_increment_number(label),
                )
            current_facts = _current(
                state_log.read(),
                lambda table, files: read_files(spark, schemas.INPUTS[table], files),
            )
            unified.append_run(warehouse, current_facts, label)

    lineage_columns = {
        "place": F.col("_metadata.file_path"),
        "run": F.lit(None).cast("string"),
    }
    streams = Facts(
        *(
            read_landed(spark, landing_dirs[table], table).withColumns(lineage_columns)
            for table in FACT_TABLES
        )
    )
    return start(
        with_heartbeat(_build_state_candidates(streams)),
        "unified",
        warehouse,
        process_micro_batch,
        every,
    )


class WarehouseFollower:
    """Incrementally reads the warehouse's committed fact loads, excluding incomplete polls.

    The full history is scanned once at startup, and again after a poll is replaced or loads are compacted.
    All other steps read only the loads that became visible since the previous step. Imported rows are treated
    as preceding all polls, so those superseded by other imported rows are pruned during the full scan.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._state = self._polls = None
        self._finished: dict[str, DataFrame] = {}
        self._seen: set[str] = set()

    def refresh(self, label: str) -> None:
        """Append a unified run under ``label`` unless one already exists."""
        if not self._warehouse.table("unified_yields").has(label):
            self._catch_up()
            unified.append_run(
                self._warehouse, _current(self._state, self._read_loads), label
            )

    def step(self) -> Facts:
        """Advance the state and return every row that may have been current since the previous step.

        Only new rows have ``run`` populated.
        """
        previous_state_df, new_facts, was_rebuilt = self._catch_up()
        new_metadata_df = _select_batch_metadata(self._state).subtract(
            _select_batch_metadata(previous_state_df)
        )
        updated_batches_df = _select_batch_metadata(previous_state_df).join(
            new_metadata_df, ["fact_table", "batch_id"], "left_semi"
        )
        previous_facts = _current(
            previous_state_df,
            self._read_imported if was_rebuilt else self._read_loads,
            also=updated_batches_df,
        )
        return Facts(
            *(
                union_all([previous_df.drop("run"), new_df])
                for previous_df, new_df in zip(previous_facts, new_facts, strict=True)
            )
        )

    def batches(self) -> DataFrame:
        """Return metadata for all batches as of the last step, including ``fact_table`` and ``run``."""
        return _select_batch_metadata(
            schemas.create_empty_df(self._warehouse.spark, STATE_SCHEMA)
            if self._state is None
            else self._state
        )

    def _catch_up(self) -> tuple[DataFrame, Facts, bool]:
        """Merge new rows into the state. Return the previous state, the new rows and whether the state was rebuilt.

        On a rebuild, the previous state is derived from the imported rows, and all polled rows are treated as new.
        """
        warehouse, previous_state_df, seen_loads = (
            self._warehouse,
            self._state,
            self._seen,
        )
        self._finished = warehouse.finished(FACT_TABLES)
        polls_df = checkpointed(union_all(self._finished.values()))
        loads_by_table = {
            table: set(warehouse.table(table).loads()) for table in FACT_TABLES
        }
        was_compacted = bool(seen_loads.difference(*loads_by_table.values()))
        if (
            needs_rebuild := previous_state_df is None
            or was_compacted
            or not self._polls.subtract(polls_df).isEmpty()
        ):
            imported_facts = Facts(
                *(
                    self._read_imported(table, sorted(loads_by_table[table]))
                    for table in FACT_TABLES
                )
            )
            previous_state_df, seen_loads = (
                checkpointed(
                    _prune_candidates(_build_state_candidates(imported_facts))
                ),
                set(),
            )
        unseen_dfs = (
            self._read_loads(table, sorted(loads_by_table[table] - seen_loads))
            for table in FACT_TABLES
        )
        new_facts = Facts(
            *(
                df.filter(F.isnotnull("run")) if needs_rebuild else df
                for df in unseen_dfs
            )
        )
        state_df = checkpointed(
            _deduplicate_candidates(
                union_all([previous_state_df, _build_state_candidates(new_facts)])
            )
        )
        processed_loads = {
            load
            for (load,) in _select_batch_metadata(state_df)
            .select("place")
            .distinct()
            .collect()
        }
        self._state, self._polls, self._seen = state_df, polls_df, processed_loads
        return previous_state_df, new_facts, needs_rebuild

    def _read_loads(self, table: str, loads: list[str]) -> DataFrame:
        completed_df = filter_completed_rows(
            self._warehouse.table(table).read_loads(loads), self._finished[table]
        )
        return completed_df.withColumnRenamed("load", "place")

    def _read_imported(self, table: str, loads: list[str]) -> DataFrame:
        return self._read_loads(table, loads).filter(F.isnull("run"))


def follow_warehouse(
    warehouse: Warehouse, every: str | None = HOURLY
) -> StreamingQuery:
    """Append a unified run from the warehouse's facts at startup and after each interval, even without new data."""
    follower = WarehouseFollower(warehouse)
    return start(
        create_heartbeat_stream(warehouse.spark),
        "follower",
        warehouse,
        lambda _, label: follower.refresh(label),
        every,
    )


def stream_unified_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the five fact tables through the unified stream and return its last run."""
    warehouse = warehouse or Warehouse.fresh(spark)
    landing_dirs = {table: landing_folder(warehouse, table) for table in FACT_TABLES}
    tables = read_facts(spark, data_dir).by_name()
    replay(
        tables,
        "row_id",
        lambda: start_unified_stream(
            landing_dirs, warehouse, every=None
        ).awaitTermination(),
        warehouse,
    )
    return unified.deserialize_symbols(warehouse.table("unified_yields").read_last())
