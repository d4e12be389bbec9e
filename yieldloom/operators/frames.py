"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from yieldloom.functions.numbers import finite_or_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column, since they represent missing values."""
    return df.withColumns(
        {
            f.name: finite_or_null(f.name)
            for f in df.schema
            if isinstance(f.dataType, DoubleType)
        }
    )


def quantile_bounds(df: DataFrame, column: str, n_ranges: int = 3) -> list[int]:
    """Return the inclusive upper bounds of ``n_ranges`` ranges of a numeric column with similar row counts."""
    percentiles = [index / n_ranges for index in range(n_ranges)]
    lower_bounds, max_value = df.agg(
        F.percentile_approx(column, percentiles, 100), F.max(column)
    ).first()
    return [*lower_bounds[1:], max_value] if lower_bounds else []


def split_into_ranges(df: DataFrame, column: str, n_ranges: int = 3) -> list[DataFrame]:
    """Split ``df`` into similar-sized consecutive ranges of a non-null numeric column. Each row is in exactly one."""
    upper_bounds = quantile_bounds(df, column, n_ranges) or [0] * n_ranges
    bound_filters = [
        F.lit(False),
        *(F.col(column) <= bound for bound in upper_bounds[:-1]),
        F.lit(True),
    ]
    return [
        df.filter(~at_most_lower & at_most_upper)
        for at_most_lower, at_most_upper in pairwise(bound_filters)
    ]
