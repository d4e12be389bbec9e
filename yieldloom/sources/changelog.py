"""Keyed state stored as a changelog, so each micro-batch writes only the keys it affects.

A micro-batch's changes are written in a single commit and serve as both the state and a change feed for consumers,
so the two are always consistent. Periodic snapshots limit read cost. A snapshot is taken only when the changes
since the previous one are at least as large as that snapshot, which bounds write amplification.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldloom.operators.joins import broadcast_if_small
from yieldloom.schemas import INT, TEXT, build_schema
from yieldloom.sources.scratch import checkpointed
from yieldloom.sources.tables import MAX_SMALL_LOADS, AppendTable, parse_load_label

INSERT, RETRACT = "insert", "retract"


class ChangeLog:
    """A set of rows matching ``schema``. ``feed`` records every insert and retraction with its ``increment_no``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        max_tail: int = MAX_SMALL_LOADS,
    ):
        self.feed = AppendTable(
            spark,
            f"{path}/changes",
            build_schema(schema, increment_no=INT, change=TEXT),
        )
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._columns = schema.names
        self._max_tail = max_tail

    def read(self) -> DataFrame:
        """Return the current state."""
        return self._net(self._entries()).drop("change")

    def update(
        self,
        incoming_df: DataFrame,
        keys: Sequence[Column],
        reducer: Callable[[DataFrame], DataFrame],
        increment_no: int,
    ) -> None:
        """Upsert a micro-batch, replacing each incoming key's rows with ``reducer`` applied to its stored and new rows.

        ``reducer`` must process each key independently and give the same result if the new rows are reduced first.
        This makes the update idempotent: replaying a micro-batch after a restart produces no further changes.
        """
        incoming_df = checkpointed(reducer(incoming_df).select(self._columns))
        key_columns = {f"_key{index}": key for index, key in enumerate(keys)}
        affected_keys_df = broadcast_if_small(
            incoming_df.withColumns(key_columns).select(*key_columns).distinct()
        )
        stored_df = (
            self._entries()
            .withColumns(key_columns)
            .join(affected_keys_df, list(key_columns), "left_semi")
        )
        before_df = checkpointed(self._net(stored_df).drop("change"))
        after_df = reducer(before_df.unionByName(incoming_df)).distinct()
        changes_df = after_df.withColumn("change", F.lit(INSERT)).unionByName(
            before_df.withColumn("change", F.lit(RETRACT))
        )
        if self.feed.append(
            self._net(changes_df).withColumn("increment_no", F.lit(increment_no)),
            "increment",
        ):
            self._snapshot_if_due()

    def _entries(self) -> DataFrame:
        snapshot_df = self._snapshots.read_last().withColumn("change", F.lit(INSERT))
        return snapshot_df.unionByName(
            self.feed.read_loads(self._tail()).select(snapshot_df.columns)
        )

    def _net(self, changes_df: DataFrame) -> DataFrame:
        """Return the net ``change`` for each row, dropping rows whose inserts and retractions cancel out."""
        net_count = F.sum(F.when(F.col("change") == INSERT, 1).otherwise(-1))
        net_change = F.when(net_count > 0, INSERT).when(net_count < 0, RETRACT)
        return (
            changes_df.groupBy(self._columns)
            .agg(net_change.alias("change"))
            .filter(F.isnotnull("change"))
        )

    def _tail(self) -> list[str]:
        """Return the feed loads since the latest snapshot. A snapshot's label is the number of loads it covers."""
        return self.feed.loads()[
            max(
                (int(parse_load_label(load)) for load in self._snapshots.loads()),
                default=0,
            ) :
        ]

    def _snapshot_if_due(self) -> None:
        if len(tail_loads := self._tail()) > self._max_tail:
            snapshot_size = sum(
                (self._snapshots.location / load).size()
                for load in self._snapshots.loads()[-1:]
            )
            if (
                sum((self.feed.location / load).size() for load in tail_loads)
                >= snapshot_size
            ):
                self._snapshots.append(self.read(), str(len(self.feed.loads())))
