"""Measure the overlap between document filters and attribute removals to each filter under every ordering.

Each filter is evaluated once per document. Failures are counted by combination of filters, and every ordering is
derived from that small aggregate, so the number of corpus scans does not depend on the number of orderings.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.documents import literal
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import MAX_SALT_BUCKETS, Measured
from yieldloom.session import get_max_rows_per_task
from yieldloom.sources.scratch import new_scratch_path, materialize_to_parquet

# Predicate over a document's text and word array that is true if the document fails.
Rule = Callable[[Column, Column], Column]

# A: too short. B: too few distinct words. C: too many uppercase letters. D: contains markup symbols.
RULES: Mapping[str, Rule] = {
    "A": lambda text, words: F.size(words) < 200,
    "B": lambda text, words: F.size(F.array_distinct(words)) < F.size(words) / 2,
    "C": lambda text, words: F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 50
    > F.length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
DUPLICATE_FILTER = "E"
# The report has one row per step of each ordering, which is 35,280 rows per group at this limit.
MAX_FILTERS = 7
# Bytes of text that count as one row when estimating task size.
_ROW_BYTES = 256


def evaluate_filters(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES, group_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``part`` (the group) and a ``failed`` bitmask with bit ``n`` set if rule ``n`` fails.

    The bit after the rule bits flags an exact duplicate of a document with a smaller id. It is emitted in a
    second row for the duplicate's id, with a null ``part``. Null input texts and groups become empty strings.
    """
    texts = documents.select(
        "doc_id",
        _string_or_empty(group_col).alias("part"),
        _string_or_empty("text").alias("text"),
    )
    texts = texts.withColumn("hash", F.xxhash64("text"))
    text, words = F.col("text"), F.col("words")
    failure_bits = (
        F.when(rule(text, words), 1 << i).otherwise(0)
        for i, rule in enumerate(rules.values())
    )
    evaluated = texts.withColumn(
        "words", F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    ).select(
        "doc_id",
        "part",
        "hash",
        F.octet_length(text).alias("n_bytes"),
        sum(failure_bits, F.lit(0)).alias("failed"),
    )
    evaluated = materialize_to_parquet(
        evaluated, new_scratch_path(documents.sparkSession, "tested")
    )
    duplicates = _find_duplicate_ids(texts.drop("part"), evaluated).withColumn(
        "failed", F.lit(1 << len(rules))
    )
    return union_all([evaluated.select("doc_id", "part", "failed"), duplicates])


def _find_duplicate_ids(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the ids in ``texts`` that have the same hash and text as a row with a smaller id.

    Only texts with a repeated hash are candidates. The right side of the join is reduced to the smallest id per
    text. Large duplicate groups are salted to avoid skew, and only that one row is replicated to every bucket.
    """
    spark = texts.sparkSession
    weighted_row_count = (
        F.sum(F.col("n_bytes") / _ROW_BYTES + 1).cast("long").alias("key_rows")
    )
    duplicate_hashes = Measured.of(
        hashes.groupBy("hash")
        .agg(weighted_row_count, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    candidates = duplicate_hashes.attach_to(
        texts, ["hash"], ["doc_id"], "inner", sizes=duplicate_hashes.rows
    )
    n_salt_buckets = F.least(
        F.ceil(F.col("key_rows") / get_max_rows_per_task(spark)),
        F.lit(MAX_SALT_BUCKETS),
    )
    candidates = materialize_to_parquet(
        candidates.withColumn("n_slices", n_salt_buckets),
        new_scratch_path(spark, "copies"),
    )

    originals = candidates.groupBy("hash", "text", "n_slices").agg(
        F.min("doc_id").alias("doc_id")
    )
    earlier = originals.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    ).alias("earlier")
    later = candidates.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), "n_slices")
    ).alias("later")
    key_conditions = (
        F.col(f"earlier.{key}") == F.col(f"later.{key}")
        for key in ("hash", "slice", "text")
    )
    # Force a sort-merge join: duplicates compress so well that on-disk size cannot show if a broadcast is safe.
    duplicates = later.join(
        earlier.hint("merge"),
        [*key_conditions, F.expr("earlier.doc_id < later.doc_id")],
        "left_semi",
    )
    return duplicates.select("doc_id")


def count_failures(failures: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Compute ``n_documents``, ``n_good`` and ``n_toxic`` for each ``part`` and ``failed`` bitmask."""
    flag_to_label = {"is_good": "quality", "is_toxic": "toxic"}
    flagged = failures.withColumns(dict.fromkeys(flag_to_label, F.lit(False)))
    without_id = flagged.filter(F.isnull("doc_id"))
    with_id = flagged.filter(F.isnotnull("doc_id"))
    if labels is not None:
        with_id = union_all(
            [
                with_id,
                labels.select(
                    "doc_id",
                    *((F.col(c) == 1).alias(flag) for flag, c in flag_to_label.items()),
                ),
            ]
        )
    agg_exprs = (
        F.min("part").alias("part"),
        F.bit_or("failed").alias("failed"),
        *(F.bool_or(flag).alias(flag) for flag in flag_to_label),
    )
    documents = (
        with_id.groupBy("doc_id")
        .agg(*agg_exprs)
        .filter(F.isnotnull("part"))
        .unionByName(without_id)
    )
    return documents.groupBy("part", "failed").agg(
        F.count("*").alias("n_documents"),
        F.count_if("is_good").alias("n_good"),
        F.count_if("is_toxic").alias("n_toxic"),
    )


def build_filter_order_report(
    counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Expand ``count_failures`` output to one row per ``part``, ordering and step. ``filter_names`` is in bit order.

    Within a group, ``kept`` counts the documents remaining after a step and ``removed`` those it drops, of which
    ``good_lost`` are good and ``toxic_lost`` toxic. ``redundant`` counts documents that fail the step's filter but
    were already removed, and ``unique_fails`` those that fail only this filter.
    ``shapley`` is the filter's ``removed`` summed over all orderings: a document that fails several filters is
    removed by each of them equally often.
    """
    if len(filter_names) > MAX_FILTERS:
        raise ValueError(f"A report on all orders takes at most {MAX_FILTERS} filters.")
    steps = [
        {
            "filter_order": "".join(filter_names[i] for i in order),
            "step": step,
            "own": 1 << filter_index,
            "earlier": _prior_filters_mask(order, step),
        }
        for order in permutations(range(len(filter_names)))
        for step, filter_index in enumerate(order, 1)
    ]
    exploded_steps = F.inline(
        literal(
            steps,
            "array<struct<filter_order: string, step: int, own: int, earlier: int>>",
        )
    )

    def sum_if(condition: str, value_expr: str = "c.n_documents") -> Column:
        return F.expr(
            f"aggregate(combinations, 0L, (total, c) -> total + if({condition}, {value_expr}, 0))"
        )

    fails_current = "c.failed & own > 0"
    passes_prior = "c.failed & earlier = 0"
    metrics = {
        "kept": sum_if(f"{passes_prior} AND NOT {fails_current}"),
        "removed": sum_if(f"{passes_prior} AND {fails_current}"),
        "redundant": sum_if(f"NOT {passes_prior} AND {fails_current}"),
        "unique_fails": sum_if("c.failed = own"),
        "good_lost": sum_if(f"{passes_prior} AND {fails_current}", "c.n_good"),
        "toxic_lost": sum_if(f"{passes_prior} AND {fails_current}", "c.n_toxic"),
        "shapley": sum_if(
            fails_current,
            f"c.n_documents * ({math.factorial(len(filter_names))} DIV bit_count(c.failed))",
        ),
    }
    # The collected list is bounded: each group has at most one entry per bitmask.
    grouped = counts.groupBy("part").agg(
        F.collect_list(F.struct(*counts.columns[1:])).alias("combinations")
    )
    return (
        grouped.select("*", exploded_steps)
        .withColumns(metrics)
        .select("part", "filter_order", "step", *metrics)
    )


def audit_filters(
    documents: DataFrame,
    labels: DataFrame | None = None,
    rules: Mapping[str, Rule] = RULES,
    group_col: str = "source",
) -> DataFrame:
    """Run ``build_filter_order_report`` for ``rules`` and the duplicate filter, grouped by ``group_col``.

    Texts are evaluated in full, in time linear in their length; null texts and groups are treated as empty strings.
    A duplicate fails regardless of its original's group and of whether the original is removed. Rows that share a
    ``doc_id`` are merged into one document, which takes their smallest group value and the union of their failures.
    A row with a null id is a separate document that is neither a duplicate nor an original. A document is good or
    toxic if any of its ``labels`` has ``quality`` or ``toxic`` equal to 1, respectively. Other columns are ignored,
    and empty input produces no rows.
    """
    return build_filter_order_report(
        count_failures(evaluate_filters(documents, rules, group_col), labels),
        [*rules, DUPLICATE_FILTER],
    )


def _prior_filters_mask(order: Sequence[int], step: int) -> int:
    """Return the bitmask of the filters applied before ``step`` (1-based)."""
    return sum(1 << filter_index for filter_index in order[: step - 1])


def _string_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))
