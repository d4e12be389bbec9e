"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.operators.joins import apply_by_size, broadcast_if_small
from yieldloom.operators.ordered import OrderedGroups, position


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id_col: str
) -> DataFrame:
    """Add each group's ``key_rows``, exact ``median`` and ``mad`` (median absolute deviation).

    Keys and values must be non-null. Spark's built-in median holds a group in memory, so it is used only
    for small groups. Large groups use a distributed sort, and their middle rows are selected by row number.
    """
    abs_deviation = F.abs(F.col(value_col) - F.col("median"))

    def add_stats_in_memory(small_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        with_median_df = small_df.withColumns(
            {
                "key_rows": F.count("*").over(group_window),
                "median": F.median(value_col).over(group_window),
            }
        )
        return with_median_df.withColumn(
            "mad", F.median(abs_deviation).over(group_window)
        )

    def add_median_by_rank(
        large_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        values_df = large_df.select(
            *keys, "key_rows", row_id_col, value.alias(output_col)
        )
        ranked_df = (
            OrderedGroups.in_ranges(values_df, keys, [output_col, row_id_col])
            .with_columns(place=position())
            .rows
        )
        middle_df = ranked_df.filter(
            (2 * F.col("place") - F.col("key_rows")).between(0, 2)
        )
        return large_df.join(
            broadcast_if_small(
                middle_df.groupBy(*keys).agg(F.median(output_col).alias(output_col))
            ),
            keys,
        )

    def add_stats_distributed(large_df: DataFrame) -> DataFrame:
        return add_median_by_rank(
            add_median_by_rank(large_df, F.col(value_col), "median"),
            abs_deviation,
            "mad",
        )

    return apply_by_size(df, keys, add_stats_in_memory, add_stats_distributed)
