"""Batch fingerprinting, duplicate detection and comparison of consecutive batches.

The window functions here run over one row per poll (about 9,000 rows for a year of hourly polls),
never over the rows within the batches.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from yieldloom.functions.documents import to_strict_json
from yieldloom.functions.numbers import finite_or_null
from yieldloom.operators.joins import broadcast_if_small
from yieldloom.operators.ordered import OrderedGroups, position
from yieldloom.session import built_once


def serialize_columns(schema: StructType, columns: Iterable[str]) -> Column:
    """Serialize the given columns to canonical JSON for equality checks, independent of column order.

    Non-finite doubles are treated as null, and adding zero normalizes -0.0 to 0.0.
    """
    values = (
        (
            (finite_or_null(name) + 0.0).alias(name)
            if isinstance(schema[name].dataType, DoubleType)
            else F.col(name)
        )
        for name in sorted(columns)
    )
    return to_strict_json(F.struct(*values))


def fingerprints(
    df: DataFrame, keys: Sequence[str], row_position: Column, content: Column
) -> DataFrame:
    """Return, per key, ``n_rows`` and a SHA-256 ``data_hash`` over each row's ``content`` and ``row_position``.

    Each row is hashed with its position, the digests are summed per 32-bit word, and the sums are hashed
    again. Summing allows each task to partially aggregate its rows of a batch, in any order.
    """
    digest = F.unhex(
        F.sha2(F.concat_ws(":", row_position.cast("string"), content), 256)
    )
    digests_df = df.select(*keys, digest.alias("digest"))
    return digests_df.groupBy(*keys).agg(
        _combine_digests().alias("data_hash"), F.count("*").alias("n_rows")
    )


@built_once
def _combine_digests() -> Column:
    # CRC-32 maps four bytes one-to-one to an integer. Centring on zero prevents the sums from overflowing in practice.
    words = (
        F.crc32(F.substring("digest", start, 4)) - 2**31 for start in range(1, 32, 4)
    )
    return F.sha2(
        F.concat_ws(":", *(F.sum(word).cast("string") for word in words)), 256
    )


def ordered_fingerprints(
    df: DataFrame, order_by: Sequence[str], content: Column
) -> DataFrame:
    """Return an order-sensitive ``data_hash`` of each batch's ``content``. The content is hashed before the sort."""
    digests_df = df.select(
        "batch_id", *order_by, F.unhex(F.sha2(content, 256)).alias("content")
    )
    numbered_df = (
        OrderedGroups.by_size(digests_df, ["batch_id"], order_by)
        .with_columns(place=position())
        .rows
    )
    return fingerprints(
        numbered_df, ["batch_id"], F.col("place"), F.hex("content")
    ).drop("n_rows")


def flag_repeated_batches(
    batches: DataFrame, last_hash: str | None = None
) -> DataFrame:
    """Flag a batch as ``repeated`` if its ``data_hash`` matches the previous batch's.

    The first batch is compared with ``last_hash``. Only consecutive duplicates count, so only
    the second batch of A, A, B, A is flagged. Batches with a null hash are skipped.
    """
    preceding_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_hash = F.coalesce(
        F.last("data_hash", ignorenulls=True).over(preceding_window), F.lit(last_hash)
    )
    return batches.withColumn(
        "repeated", F.coalesce(F.col("data_hash") == previous_hash, F.lit(False))
    )


def compare_with_previous_batch(
    df: DataFrame, keys: Sequence[str], value: Column, rank: Column, batches: DataFrame
) -> DataFrame:
    """Pair each key's ``value`` in a batch (``new``) with its value in the previous batch (``old``).

    ``batches`` supplies the batch ids; the first batch produces no rows. A side is null if the key is
    missing, and duplicate keys resolve to the highest non-null ``rank``. Each row is emitted for both
    its own batch and the next, so one aggregation replaces a deduplication and a full outer join.
    """
    batch_window = Window.orderBy("batch_id")
    adjacent_batches_df = (
        batches.select("batch_id")
        .distinct()
        .withColumns(
            {
                "_before": F.lag("batch_id").over(batch_window),
                "_after": F.lead("batch_id").over(batch_window),
            }
        )
    )

    def build_pair(earlier_col: str, later_col: str, is_new: bool) -> Column:
        return F.struct(
            F.col(earlier_col).alias("earlier"),
            F.col(later_col).alias("later"),
            F.lit(is_new).alias("is_new"),
        )

    batch_pairs = F.inline(
        F.array(
            build_pair("_before", "batch_id", True),
            build_pair("batch_id", "_after", False),
        )
    )
    return (
        df.join(broadcast_if_small(adjacent_batches_df), "batch_id")
        .withColumns({"_value": value, "_rank": rank})
        .select(*keys, "_value", "_rank", batch_pairs)
        .dropna(subset=["earlier", "later"])
        .groupBy(
            *keys,
            F.col("later").alias("batch_id"),
            F.col("earlier").alias("previous_batch_id")
        )
        .agg(
            F.max_by("_value", F.when(~F.col("is_new"), F.col("_rank"))).alias("old"),
            F.max_by("_value", F.when(F.col("is_new"), F.col("_rank"))).alias("new"),
        )
    )
