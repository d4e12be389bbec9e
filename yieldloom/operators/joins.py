"""Joins that handle skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which
is not the case when one side was just aggregated by the join key. These joins therefore detect hot
keys themselves and salt only those.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from yieldloom.session import (
    get_max_broadcast_bytes,
    get_max_broadcast_rows,
    get_max_rows_per_partition,
    get_max_rows_per_task,
    get_shuffle_partitions,
)
from yieldloom.sources.scratch import checkpointed, materialize_to_parquet

# Capping the number of hot keys bounds their broadcast size. Any key beyond the cap holds
# less than one ten-thousandth of the rows, which the regular plan handles well.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 4_096


@dataclass(frozen=True)
class Measured:
    """A DataFrame materialized to shared storage, with size metrics observed during the write."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(
        cls, df: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpointed
    ) -> "Measured":
        """Eagerly compute and measure ``df``. ``materialize`` writes a DataFrame and returns the stored copy."""
        observation = Observation()
        sized_df = df.withColumn("_bytes", F.expr(_fields_size_sql("", df.schema)))
        metrics = F.expr("count(*) AS n_rows"), F.expr(
            "coalesce(sum(_bytes), 0) AS n_bytes"
        )
        materialized_df = materialize(
            sized_df.observe(observation, *metrics).drop("_bytes")
        )
        return cls(materialized_df, **observation.get)

    @classmethod
    def at(cls, df: DataFrame, path: str) -> "Measured":
        """Eagerly materialize ``df`` as Parquet in the new directory ``path``."""
        return cls.of(df, lambda observed_df: materialize_to_parquet(observed_df, path))

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast row and byte limits."""
        spark = self.rows.sparkSession
        return self.n_rows <= get_max_broadcast_rows(
            spark
        ) and self.n_bytes <= get_max_broadcast_bytes(spark)

    def renamed(self, *names: str) -> "Measured":
        return Measured(self.rows.toDF(*names), self.n_rows, self.n_bytes)

    def attach_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        how: str = "left",
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to this table: broadcast it if small (no count or shuffle of ``df``), else use ``salted_lookup_join``."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), keys, how)
        return salted_lookup_join(df, self.rows, keys, spread_by, how, sizes)


def broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Eagerly materialize a narrow summary, such as one row per poll, as the small side of a join.

    If it is within the session's limits, a broadcast hint avoids shuffling the large side. Spark on
    its own would discover the size only after the shuffle. A larger summary gets no hint.
    """
    measured = Measured.of(summary_df)
    return F.broadcast(measured.rows) if measured.is_small else measured.rows


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key with its row count, ``key_rows``."""
    return df.groupBy(*keys).agg(F.count("*").alias("key_rows"))


def find_hot_keys(sizes: DataFrame) -> DataFrame | None:
    """Collect the ``count_rows_per_key`` entries too large for one task, with a broadcast hint; None if there are none."""
    return _broadcast_hot_keys(_oversized_keys(sizes).toArrow(), sizes)


def apply_by_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform_small`` to groups that fit in one task and ``transform_large`` to hot groups. Keys must be non-null.

    Small groups are partitioned by key, so all their aggregations and windows share one shuffle.
    A task then holds a copy of its rows for each of those steps, so the partition count scales with the
    row count. Hot groups are passed unshuffled, with ``key_rows`` taken from ``sizes`` or from a count.
    """
    hot_keys_df, n_rows = _hot_keys_and_remaining_count(
        count_rows_per_key(df, keys) if sizes is None else sizes
    )
    if hot_keys_df is None:
        return transform_small(_repartition_by_size(df, keys, n_rows))
    return transform_small(
        _repartition_by_size(df.join(hot_keys_df, keys, "left_anti"), keys, n_rows)
    ).unionByName(transform_large(df.join(hot_keys_df, keys)))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Rows with a hot key are salted by a hash of their ``spread_by`` columns, and only that key's rows
    in ``lookup_df`` are replicated per salt bucket. The keys of ``df`` are counted first, unless ``sizes``
    supplies cheaper counts for some or all keys. The counts affect load balancing, never the result.
    """
    hot_keys_df = find_hot_keys(
        count_rows_per_key(df, keys) if sizes is None else sizes
    )
    if hot_keys_df is None:
        return df.join(lookup_df, keys, how)
    hot_key_cols = [key for key in keys if key in hot_keys_df.columns]
    bucket_counts_df = hot_keys_df.select(
        *hot_key_cols,
        _salt_bucket_count(
            F.col("key_rows") / get_max_rows_per_task(df.sparkSession)
        ).alias("_slices"),
    )
    salted_df = df.join(bucket_counts_df, hot_key_cols, "left").withColumn(
        "_slice", _row_salt(keys, spread_by, "_slices")
    )
    replicated_df = lookup_df.join(bucket_counts_df, hot_key_cols, "left").withColumn(
        "_slice", _explode_salts("_slices")
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop(
        "_slice", "_slices"
    )


def salted_many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_id_col: str,
    right_id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on keys that may repeat on both sides. Both id columns must be non-null.

    A key with many matches is salted over a 2D grid: each left row is replicated across one grid row
    and each right row across one grid column, so every match is produced in exactly one cell.
    Keys are counted once, eagerly; without hot keys this falls back to a regular join.
    """
    max_rows = get_max_rows_per_task(left_df.sparkSession)
    tagged_keys_df = left_df.select(*keys, F.lit(1).alias("n_left")).unionByName(
        right_df.select(*keys, F.lit(1).alias("n_right")), allowMissingColumns=True
    )
    sizes = tagged_keys_df.groupBy(*keys).agg(
        F.count("n_left").cast("double").alias("n_left"),
        F.greatest(F.count("n_right"), F.lit(1)).alias("n_right"),
    )
    n_matches = F.col("n_left") * F.col("n_right")
    n_cells = _salt_bucket_count(n_matches / max_rows)
    grid_height = F.least(
        n_cells,
        _salt_bucket_count(F.sqrt(n_cells * F.col("n_left") / F.col("n_right"))),
    )
    shape_cols = grid_height.alias("_height"), _salt_bucket_count(
        n_cells / grid_height
    ).alias("_width")
    grid_shapes = Measured.of(
        _top_keys_by_weight(sizes, n_matches, max_rows).select(*keys, *shape_cols)
    )
    if not grid_shapes.n_rows:
        return left_df.join(right_df, list(keys), how)
    grid_df = F.broadcast(grid_shapes.rows)

    salted_keys = [*keys, "_row", "_column"]
    salted_left_df = (
        left_df.join(grid_df, keys, "left")
        .withColumn("_row", _row_salt(keys, [left_id_col], "_height"))
        .withColumn("_column", _explode_salts("_width"))
        # An explicit partition count stops Spark from coalescing partitions with small input but large join output.
        .repartition(get_shuffle_partitions(left_df.sparkSession), *salted_keys)
    )
    salted_right_df = (
        right_df.join(grid_df, keys, "left")
        .withColumn("_column", _row_salt(keys, [right_id_col], "_width"))
        .withColumn("_row", _explode_salts("_height"))
        .drop("_height", "_width")
    )
    # A key with several grid columns always has matches, so its empty cells must not add unmatched rows.
    is_valid_row = F.col(right_id_col).isNotNull() | (
        F.coalesce("_width", F.lit(1)) == 1
    )
    return (
        salted_left_df.join(salted_right_df, salted_keys, how)
        .filter(is_valid_row)
        .drop("_row", "_column", "_height", "_width")
    )


def _fields_size_sql(prefix: str, schema: StructType) -> str:
    return (
        " + ".join(
            _value_size_sql(
                f"{prefix}`{field.name.replace('`', '``')}`", field.dataType
            )
            for field in schema
        )
        or "0L"
    )


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes. As SQL text, the sum for a whole row needs only one JVM call."""
    match data_type:
        case StringType() | BinaryType():
            return f"coalesce(octet_length({value_sql}), 0L) + 8"
        case StructType():
            return f"{_fields_size_sql(f'{value_sql}.', data_type)} + 8"
        case ArrayType() | MapType() | VariantType():
            return _value_size_sql(f"to_json({value_sql})", StringType())
    return "8L"


def _top_keys_by_weight(sizes: DataFrame, weight: Column, threshold: int) -> DataFrame:
    return (
        sizes.filter(weight > threshold)
        .orderBy(weight.desc(), *sizes.columns)
        .limit(MAX_HOT_KEYS)
    )


def _oversized_keys(sizes: DataFrame) -> DataFrame:
    return _top_keys_by_weight(
        sizes, F.col("key_rows"), get_max_rows_per_task(sizes.sparkSession)
    )


def _broadcast_hot_keys(hot_keys: pa.Table, sizes: DataFrame) -> DataFrame | None:
    return (
        F.broadcast(sizes.sparkSession.createDataFrame(hot_keys, sizes.schema))
        if hot_keys.num_rows
        else None
    )


def _hot_keys_and_remaining_count(sizes: DataFrame) -> tuple[DataFrame | None, int]:
    """Return the ``find_hot_keys`` result and the total row count of all other keys, using one shuffle of the keys."""
    total_df = sizes.agg(F.expr("coalesce(sum(key_rows), 0) AS _total"))
    key_stats = (
        _oversized_keys(sizes).unionByName(total_df, allowMissingColumns=True).toArrow()
    )
    hot_keys = key_stats.filter(key_stats["_total"].is_null()).drop_columns("_total")
    (n_rows,) = key_stats["_total"].drop_null().to_pylist()
    return _broadcast_hot_keys(hot_keys, sizes), n_rows - sum(
        hot_keys["key_rows"].to_pylist()
    )


def _repartition_by_size(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    min_partitions = math.ceil(n_rows / get_max_rows_per_partition(df.sparkSession))
    if min_partitions <= 1:
        return df.repartition(*keys)
    # An explicit partition count also stops Spark from coalescing partitions based on their compressed size.
    return df.repartition(
        max(min_partitions, get_shuffle_partitions(df.sparkSession)), *keys
    )


def _salt_bucket_count(requested_buckets: Column) -> Column:
    return F.ceil(F.least(requested_buckets, F.lit(MAX_SALT_BUCKETS)))


def _row_salt(
    keys: Sequence[str], spread_by: Sequence[str], bucket_count_col: str
) -> Column:
    """Return a row's salt, deterministic across retries. Null keys never match, so they can use any bucket."""
    has_null_key = reduce(or_, (F.isnull(key) for key in keys))
    return F.pmod(
        F.xxhash64(*spread_by),
        F.when(has_null_key, MAX_SALT_BUCKETS).otherwise(
            F.coalesce(bucket_count_col, F.lit(1))
        ),
    )


def _explode_salts(bucket_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(bucket_count_col, F.lit(1)) - 1))
