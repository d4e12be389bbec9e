"""Prefix scans (running sums and previous values) over ordered groups of any size.

A window function processes a whole group in one task. Here a large group is split into consecutive blocks:
the window runs within each block, and one summary row per block carries its state to later blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import apply_by_size, find_hot_keys, count_rows_per_key
from yieldloom.session import get_shuffle_partitions
from yieldloom.sources.scratch import checkpointed

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null value within a group, including the current row."""

    value: Column

    def inside(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def block_summary(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def across(self, summary_col: str) -> Column:
        return F.sum(summary_col)

    def combined(self, block_result: Column, carry_in: Column) -> Column:
        return block_result + F.coalesce(carry_in, F.lit(0))


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value before the current row within a group."""

    value: Column

    def inside(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def block_summary(self, order_by: Sequence[str]) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def across(self, summary_col: str) -> Column:
        return F.last(summary_col, ignorenulls=True)

    def combined(self, block_result: Column, carry_in: Column) -> Column:
        return F.coalesce(block_result, carry_in)


def position() -> RunningSum:
    """Return a scan that computes the 1-based row number within each group."""
    return RunningSum(F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered, without ties, by the ``order`` columns.

    Use the constructor for groups known to be small; the three class methods split larger groups into blocks.
    In ``blocked``, an unsplit group has a null block id, and the column is omitted if no group is split.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def in_blocks(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        block_id: Column,
    ) -> "OrderedGroups":
        """Split groups by ``block_id``, which must be non-decreasing in the sort order."""
        return cls(df.withColumn(BLOCK_COLUMN, block_id), keys, order_by)

    @classmethod
    def in_ranges(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition groups into evenly sized blocks, regardless of the distribution of the sort columns."""
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by
        )
        # Range bounds are resampled on each evaluation, so checkpoint to keep the block ids stable.
        return cls(
            checkpointed(
                partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
            ),
            keys,
            order_by,
        )

    @classmethod
    def by_size(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sizes: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Split only the large groups, falling back to a regular window if there are none.

        Groups are counted eagerly, unless ``sizes`` supplies cheaper counts.
        """
        hot_keys_df = find_hot_keys(
            count_rows_per_key(df, keys) if sizes is None else sizes
        )
        if hot_keys_df is None:
            return cls(df, keys, order_by)
        large_groups = cls.in_ranges(
            df.join(hot_keys_df, keys, "left_semi"), keys, order_by
        )
        return cls(
            union_all([large_groups.blocked, df.join(hot_keys_df, keys, "left_anti")]),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(BLOCK_COLUMN)

    def with_columns(self, **scans: RunningSum | PreviousValue) -> "OrderedGroups":
        """Add one column per scan."""
        if BLOCK_COLUMN not in self.blocked.columns:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return replace(
                self,
                blocked=self.blocked.withColumns(
                    {name: scan.inside(group_window) for name, scan in scans.items()}
                ),
            )

        block_window = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)
        columns = {
            name: scan.combined(scan.inside(block_window), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        joined_df = self.blocked.join(
            self._carried(scans), [*self.keys, BLOCK_COLUMN], "left"
        )
        return replace(self, blocked=joined_df.withColumns(columns).drop("_carried"))

    def _carried(self, scans: dict[str, RunningSum | PreviousValue]) -> DataFrame:
        """Return each block's carry-in state, aggregated over the preceding blocks of its group."""
        summaries_df = (
            self.blocked.filter(F.col(BLOCK_COLUMN).isNotNull())
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(
                *(
                    scan.block_summary(self.order).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_in = F.struct(
            *(
                scan.across(name).over(preceding_window).alias(name)
                for name, scan in scans.items()
            )
        )
        return summaries_df.select(*self.keys, BLOCK_COLUMN, carry_in.alias("_carried"))


Ordering = Callable[[DataFrame, Sequence[str], Sequence[str]], OrderedGroups]


def scan_by_size(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run ``transform`` via ``apply_by_size``, passing an ``Ordering`` that range-partitions only the large groups."""
    return apply_by_size(
        df,
        keys,
        lambda small_df: transform(small_df, OrderedGroups),
        lambda large_df: transform(large_df.drop("key_rows"), OrderedGroups.in_ranges),
        sizes,
    )
