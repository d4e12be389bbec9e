"""Directory-based Parquet tables with atomic writes.

Each write (a load) goes to a new numbered subdirectory and becomes visible once its ``_COMMITTED`` marker exists.
Nothing is overwritten or renamed, so on any file system a job can fail at any point before the commit and leave
the table unchanged. Concurrent writers must use different labels.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldloom.operators.joins import broadcast_if_small
from yieldloom.schemas import TEXT, conform, build_schema, create_empty_df
from yieldloom.sources.files import Location, ManagedFolder

COMMITTED = "_COMMITTED"
# Label prefix for compacted loads, which supersede the loads listed in their ``_REPLACES`` file.
MERGED = "merged"
REPLACES = "_REPLACES"
# Narrow tables that receive a load on every run are compacted when their load count exceeds this threshold.
MAX_SMALL_LOADS = 48


def write_and_count(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int
) -> int:
    """Append ``rows`` to a Parquet directory and return the row count without a second scan."""
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write
    writer.options(**options).partitionBy(*partition_by).parquet(path, mode="append")
    return observation.get["rows"]


def commit(load: Location) -> None:
    """Write the commit marker that makes a fully written load visible to readers."""
    (load / COMMITTED).write_text("")


class StagedLoad(NamedTuple):
    """A written but uncommitted load. Multiple loads can be staged concurrently and committed in order."""

    load: Location | None
    n_rows: int

    def commit(self) -> int:
        if self.load:
            commit(self.load)
        return self.n_rows


def parse_load_label(load: str) -> str:
    """Extract the label from a load's directory name."""
    return load.split(".")[1]


def exclude_stored_batches(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose ``batch_id`` is not already in ``stored``."""
    return rows.join(
        broadcast_if_small(stored.select("batch_id").distinct()),
        "batch_id",
        "left_anti",
    )


@cache
def _read_replaced_loads(spark: SparkSession, load_path: str) -> frozenset[str]:
    return frozenset(
        Location(spark, f"{load_path}/{REPLACES}").read_bytes().decode().split()
    )


class _FolderTable:
    """Base class for tables stored in subdirectories named ``load=<number>.<label>.<attempt>``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.location = Location(spark, self.path)

    def create(self) -> None:
        """Create the table directory if it is missing, saving the schema to ``_schema.json`` for external readers."""
        schema_file = self.location / "_schema.json"
        if not schema_file.exists():
            schema_file.write_text(self.schema.json())

    def _loads(self, label: str = "*") -> list[str]:
        """List the committed load directories matching ``label``, oldest first."""
        return [
            marker.split("/")[0]
            for marker in self.location.find(f"load=*.{label}.*/{COMMITTED}")
        ]

    def next_load(self, label: str) -> ManagedFolder:
        """Return the directory for a new load, which is not visible to readers until committed."""
        return ManagedFolder(self.spark, f"{self.path}/load={self._next_name(label)}")

    def _next_name(self, label: str) -> str:
        loads = self._loads()
        load_number = (
            int(loads[-1].removeprefix("load=").split(".")[0]) + 1 if loads else 1
        )
        return f"{load_number:09d}.{label}.{uuid.uuid4().hex[:12]}"

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _fitted(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema, filling missing columns with null."""
        return conform(rows, self.schema)


class AppendTable(_FolderTable):
    """An append-only table. Each load's label identifies the writer or run that produced it."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, **write_options: int
    ):
        super().__init__(spark, path, schema)
        self._write_options = write_options

    def loads(self, label: str = "*") -> list[str]:
        """List the active loads (committed and not superseded by compaction), oldest first."""
        committed = self._loads()
        replaced = self._merged_into(committed)
        return [
            load
            for load in committed
            if load not in replaced and fnmatchcase(parse_load_label(load), label)
        ]

    def labels(self, pattern: str) -> list[str]:
        """List the labels of committed loads that match a glob pattern."""
        return [parse_load_label(load) for load in self._loads(pattern)]

    def read(self, label: str = "*") -> DataFrame:
        """Read the active loads, optionally filtered by label."""
        return self._read(self.loads(label))

    def read_loads(self, loads: Sequence[str]) -> DataFrame:
        """Read the given loads, adding a ``load`` column with each row's load name."""
        # This is evaluated per row, and splitting the full path would cost more than reading the row.
        load_name = (
            F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
            if loads
            else F.lit("")
        )
        return self._read(loads).withColumn("load", load_name)

    def commit_merge(self, merged_load: Location, source_loads: Sequence[str]) -> None:
        """Commit a compacted load with a ``MERGED`` label, atomically superseding its source loads."""
        (merged_load / REPLACES).write_text(
            "\n".join(sorted({*source_loads, *self._merged_into(source_loads)}))
        )
        commit(merged_load)

    def append_days(
        self, rows: DataFrame, replaced_loads: Mapping[int, Sequence[str]] | None = None
    ) -> int:
        """Append ``rows`` in a single pass, as one compacted load per ``day`` value, and return the row count.

        Each day is committed separately and supersedes the loads listed for it in ``replaced_loads``, even if it
        has no rows. Large days are split across multiple files.
        """
        name_template, replaced_loads = (
            self._next_name(f"{MERGED}%s"),
            replaced_loads or {},
        )
        rebalanced_df = rows.withColumn(
            "load", F.format_string(name_template, "day")
        ).hint("rebalance", "load", "batch_id")
        conformed_df = conform(rebalanced_df, build_schema(self.schema, load=TEXT))
        row_count = write_and_count(
            conformed_df.sortWithinPartitions("load", "batch_id"), self.path, ["load"]
        )
        sources_by_load = {
            f"load={name_template % day}": loads
            for day, loads in replaced_loads.items()
        }
        for load in sorted(
            {*self.location.find(f"load={name_template % '*'}"), *sources_by_load}
        ):
            self.commit_merge(self.location / load, sources_by_load.get(load, ()))
        return row_count

    def consolidate(self, keep: Column | None = None) -> None:
        """Compact a narrow table into one load if it exceeds ``MAX_SMALL_LOADS`` or a ``keep`` filter is given."""
        loads = self.loads()
        if keep is not None or len(loads) > MAX_SMALL_LOADS:
            merged_load = self.next_load(MERGED)
            write_and_count(
                self._read(loads)
                .filter(F.lit(True) if keep is None else keep)
                .hint("rebalance"),
                merged_load.path,
            )
            self.commit_merge(merged_load, loads)

    def superseded(self) -> list[str]:
        """List the paths of loads superseded by compaction, so a retention policy can expire them."""
        committed = self._loads()
        return [
            f"{self.path}/{load}"
            for load in sorted(self._merged_into(committed).intersection(committed))
        ]

    def _merged_into(self, loads: Iterable[str]) -> set[str]:
        merged_loads = (
            load for load in loads if parse_load_label(load).startswith(MERGED)
        )
        return set().union(
            *(
                _read_replaced_loads(self.spark, f"{self.path}/{load}")
                for load in merged_loads
            )
        )

    def read_last(self) -> DataFrame:
        """Read the latest committed load."""
        return self._read(self._loads()[-1:])

    def has(self, label: str = "*") -> bool:
        """Return whether any committed load exists, optionally filtered by label."""
        return bool(self._loads(label))

    def append(self, rows: DataFrame, label: str) -> int:
        """Append ``rows`` and return the row count. Empty input leaves no load directory behind."""
        return self.stage(rows, label).commit()

    def stage(self, rows: DataFrame, label: str) -> StagedLoad:
        """Write the load for ``append`` without committing it."""
        load = self.next_load(label)
        if row_count := write_and_count(
            self._fitted(rows), load.path, **self._write_options
        ):
            return StagedLoad(load, row_count)
        load.remove()
        return StagedLoad(None, 0)

    def append_once(self, rows: DataFrame, label: str) -> int:
        """Append ``rows`` unless ``label`` is already committed, making reruns idempotent."""
        return 0 if self.has(label) else self.append(rows, label)

    def append_numbered(self, rows: DataFrame, label: str, order: Sequence[str]) -> int:
        """Append ``rows`` with new row IDs that increase with ``order``, which must be a unique sort key."""
        return self.append(self.numbered(rows, label, order), label)

    def numbered(self, rows: DataFrame, label: str, order: Sequence[str]) -> DataFrame:
        """Assign ``row_id`` values to ``rows`` for the next load under ``label``.

        IDs are not consecutive, so tasks can generate them independently. The sort also clusters
        the files, which enables data skipping for filters on the leading sort column.
        """
        loads = self.loads()
        # This writer's last load has higher IDs than all earlier loads, so those need not be scanned.
        last_writer_load = max(
            (load for load in loads if parse_load_label(load) == label), default=""
        )
        recent_df = self._read(load for load in loads if load >= last_writer_load)
        max_id = (recent_df.agg(F.max("row_id")).first()[0] if loads else None) or 0
        row_id = F.monotonically_increasing_id() + (max_id + 1)
        return rows.orderBy(*order).withColumn("row_id", row_id)

    def new_batches(self, rows: DataFrame, label: str) -> DataFrame:
        """Return the rows whose ``batch_id`` has not been written under ``label``."""
        return (
            exclude_stored_batches(rows, self.read(label)) if self.has(label) else rows
        )


class PartitionOverwriteTable(_FolderTable):
    """A table that overwrites whole partitions. Each partition is read from the latest load that contains it.

    ``partition_expr`` maps each row to an integer partition key, such as its day or poll. The cost of a write
    depends on the affected partitions rather than on the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._partition = partition_expr

    def _current(self) -> dict[int, str]:
        committed = set(self._loads())
        folders = [
            folder
            for folder in self.location.find("load=*/part=*")
            if folder.split("/")[0] in committed
        ]
        return {int(folder.rpartition("=")[2]): folder for folder in folders}

    def partitions(self) -> list[int]:
        """List the keys of all committed partitions."""
        return sorted(self._current())

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """List the distinct partition keys of ``rows``."""
        if self._partition is None:
            return [0]
        return sorted(
            part for (part,) in rows.select(self._partition).distinct().collect()
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version of the given partitions, or of all partitions by default."""
        partition_dirs = self._current()
        selected_partitions = partition_dirs if partitions is None else partitions
        return self._read(
            partition_dirs[part]
            for part in selected_partitions
            if part in partition_dirs
        )

    def replace(self, rows: DataFrame, partitions: Iterable[int] = (0,)) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any of ``partitions`` that receive no rows."""
        self.stage(rows, partitions).commit()

    def stage(self, rows: DataFrame, partitions: Iterable[int]) -> StagedLoad:
        """Write the load for ``replace`` without committing it."""
        load = self.next_load("revision")
        for part in partitions:
            (load / f"part={part}").make_folder()
        if self._partition is None:
            partitioned_df = self._fitted(rows).withColumn("part", F.lit(0))
        else:
            partitioned_df = (
                self._fitted(rows)
                .withColumn("part", self._partition)
                .hint("rebalance", "part")
            )
        return StagedLoad(load, write_and_count(partitioned_df, load.path, ["part"]))

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn`` applied to the union of their existing and new rows."""
        if affected_partitions := self.partitions_of(rows):
            self.replace(
                merge_fn(
                    self.read(affected_partitions).unionByName(self._fitted(rows))
                ),
                affected_partitions,
            )

    def upsert(self, rows: DataFrame, key: str | list[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same ``key`` in the affected partitions."""
        if affected_partitions := self.partitions_of(rows):
            self.replace(
                self.upserted(rows, key, affected_partitions), affected_partitions
            )

    def upserted(
        self, rows: DataFrame, key: str | list[str], partitions: Iterable[int]
    ) -> DataFrame:
        """Return the result of upserting ``rows`` into ``partitions`` without writing it."""
        return (
            self.read(partitions)
            .join(rows, key, "left_anti")
            .unionByName(self._fitted(rows))
        )

    def superseded(self) -> list[str]:
        """List the paths of loads that hold no current partition, so a retention policy can expire them."""
        active_loads = {folder.split("/")[0] for folder in self._current().values()}
        return [
            f"{self.path}/{load}" for load in self._loads() if load not in active_loads
        ]
