"""Near-duplicate detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

All shingle sets start in one bucket. A bucket is split by sampling shingles: each sampled shingle gets
a child bucket with the sets that contain it. Similar sets tend to share a bucket along some path, while
dissimilar sets are separated. The recursion stops at buckets that are small or too dense to benefit from
splitting, and those are compared by brute force. Independent runs raise the recall to its target.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from yieldloom.llm.jaccard_tiles import TileLinker
from yieldloom.llm.links import group_exact_duplicates, assign_clusters
from yieldloom.llm.shingles import ShingleSets
from yieldloom.llm.tasks import MEGABYTE, map_batches, text_slices
from yieldloom.llm.words import Words
from yieldloom.operators.joins import Measured, apply_by_size, count_rows_per_key
from yieldloom.session import get_max_rows_per_task
from yieldloom.sources.scratch import scratch_folder, materialize_to_parquet

# Expected number of child buckets shared by a pair at the threshold. Any value above 1 keeps the pair's
# collision probability from vanishing with depth, so the recursion needs no depth limit.
_SHARED_CHILDREN = 1.18
# When sampling for hot buckets, the approximate number of entries drawn from a bucket that just fills a task.
_HOT_BUCKET_SAMPLES = 100

_PATH_SCHEMA = pa.schema({"id": pa.int64(), "paths": pa.list_(pa.int64())})
_ROOT_SCHEMA = pa.schema(
    [
        *_PATH_SCHEMA,
        pa.field("version", pa.int64()),
        pa.field("fingerprint", pa.binary()),
    ]
)


@dataclass(frozen=True)
class JaccardSearch:
    """Settings for linking texts whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    ``recall`` applies to the worst case: a pair at the threshold, at any recursion depth. Most pairs are
    in small buckets after the first round, and their false negative rate is about ten times lower.
    Bucket sizes are checked every ``levels_per_round`` levels. Small buckets have at most ``small_bucket`` sets.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.99
    levels_per_round: int = 4
    small_bucket: int = 256
    block_texts: int = 1_024
    block_bytes: int = 4 * MEGABYTE

    @property
    def rate(self) -> float:
        """The branching factor: the mean number of child buckets a set is assigned to."""
        return _SHARED_CHILDREN / self.threshold

    @property
    def runs(self) -> int:
        """The number of runs needed for ``recall``, given the survival probability of a Poisson branching process."""
        survival_prob = 1.0
        for _ in range(200):
            survival_prob = -math.expm1(-_SHARED_CHILDREN * survival_prob)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-survival_prob))


def cluster_by_jaccard(
    documents: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (its connected component's minimum id), ``n_links`` and ``kept``.

    Every link is verified on the full shingle sets, and the threshold is inclusive. A text shorter than
    one shingle links only to texts with the same words. Null and blank texts are never linked.
    Rows are deduplicated by id, keeping the text with the smallest hash. Rows with a null id are dropped,
    other columns are ignored, and empty input gives empty output. Very long texts are compared in full,
    using memory proportional to their length.
    """
    text = F.col("text").cast("string")
    hashed_docs = documents.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )
    with scratch_folder(documents.sparkSession, "jaccard") as scratch_dir:
        roots = materialize_to_parquet(
            map_batches(
                hashed_docs, partial(_initial_paths, search=search), _ROOT_SCHEMA
            ),
            f"{scratch_dir}/roots",
        )
        members = group_exact_duplicates(roots, scratch_dir)
        nodes = members.filter("id = node").select("id", "version", "weight")
        frontier = roots.join(nodes, ["id", "version"], "left_semi").dropDuplicates(
            ["id", "version"]
        )
        entries = materialize_to_parquet(
            find_shared_buckets(frontier), f"{scratch_dir}/round-0/entries"
        )

        candidates = Measured.at(
            nodes.join(entries.select("id").distinct(), "id"), f"{scratch_dir}/wanted"
        )
        texts = hashed_docs.join(
            F.broadcast(candidates.rows) if candidates.is_small else candidates.rows,
            ["id", "version"],
        )
        texts = texts.dropDuplicates(["id", "version"]).withColumn(
            "n_bytes", F.octet_length("text")
        )
        texts = materialize_to_parquet(texts, f"{scratch_dir}/texts")

        linker = TileLinker(
            search.threshold, search.width, search.block_texts, search.block_bytes
        )
        link_summaries = linker.links(
            _refine_buckets(entries, texts, search, scratch_dir), texts, scratch_dir
        )
        clusters = assign_clusters(members, link_summaries, scratch_dir)
    return clusters.selectExpr(
        "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Return the rows with the minimum id in each cluster and the rows with a null id, unchanged."""
    duplicate_ids = Measured.of(
        cluster_by_jaccard(documents, search).filter("NOT kept").select("doc_id")
    )
    return documents.join(
        (
            F.broadcast(duplicate_ids.rows)
            if duplicate_ids.is_small
            else duplicate_ids.rows
        ),
        "doc_id",
        "left_anti",
    )


def find_shared_buckets(frontier: DataFrame) -> DataFrame:
    """Return the entries of buckets that appear in the ``paths`` of more than one ``id``.

    Each entry has ``path``, ``id``, the bucket size (``key_rows``) and the bucket's minimum id (``leader``).
    Entries are shuffled once and counted with a window. Buckets too large for one task get their aggregates
    through a broadcast join instead. These hot buckets are detected by sampling, which only affects load balancing.
    """
    agg_exprs = {"key_rows": F.count("*"), "leader": F.min("id")}

    def add_stats_by_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy("path"))
                for name, expr in agg_exprs.items()
            }
        )

    def add_stats_by_broadcast(df: DataFrame) -> DataFrame:
        bucket_stats = df.groupBy("path").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        return df.drop("key_rows").join(F.broadcast(bucket_stats), "path")

    entries = frontier.select("id", F.explode("paths").alias("path"))
    stride = max(get_max_rows_per_task(frontier.sparkSession) // _HOT_BUCKET_SAMPLES, 1)
    sample_counts = count_rows_per_key(
        entries.filter(F.pmod(F.xxhash64("id"), stride) == 0), ["path"]
    )
    estimated_sizes = sample_counts.withColumn("key_rows", F.col("key_rows") * stride)
    return apply_by_size(
        entries, ["path"], add_stats_by_window, add_stats_by_broadcast, estimated_sizes
    ).filter("key_rows > 1")


def _initial_paths(
    batches: Iterable[pa.RecordBatch], search: JaccardSearch
) -> Iterator[dict]:
    """Yield each text's first-round bucket paths for all runs, and a fingerprint of its words."""
    for batch, texts in text_slices(batches):
        words = Words(texts)
        set_indices, run_ids = np.divmod(
            np.arange(len(batch) * search.runs), search.runs
        )
        fingerprints = [
            xxh3_128_digest(words.hashes[start:stop]) if start < stop else None
            for start, stop in pairwise(words.offsets)
        ]
        paths = _split_paths(words, set_indices, run_ids, search)
        yield {
            "id": batch["id"],
            "paths": paths,
            "version": batch["version"],
            "fingerprint": fingerprints,
        }


def _extend_paths(
    batches: Iterable[pa.RecordBatch], search: JaccardSearch
) -> Iterator[dict]:
    """Extend each text's bucket ``paths`` by one round of splitting."""
    for batch, texts in text_slices(batches):
        set_indices = np.repeat(np.arange(len(batch)), batch["paths"].value_lengths())
        yield {
            "id": batch["id"],
            "paths": _split_paths(
                Words(texts), set_indices, batch["paths"].flatten().to_numpy(), search
            ),
        }


def _split_paths(
    words: Words, set_indices: np.ndarray, paths: np.ndarray, search: JaccardSearch
) -> pa.ListArray:
    extended_paths, offsets = ShingleSets(words, search.width).extend(
        set_indices, paths, search.rate, search.levels_per_round
    )
    return pa.ListArray.from_arrays(offsets, extended_paths)


def _refine_buckets(
    entries: DataFrame, texts: DataFrame, search: JaccardSearch, scratch_dir: str
) -> DataFrame:
    """Iteratively split large, sparse buckets and return the entries of the leaf buckets.

    With each round, texts that only share a passage appear in fewer large buckets, and near-duplicates in more.
    A large bucket is dense if its texts are still in at least ``search.runs / 2`` large buckets on average.
    """
    leaf_entries = []
    for round_number in count(1):
        large_entries = entries.filter(F.col("key_rows") > search.small_bucket)
        entries_with_load = large_entries.withColumn(
            "load", F.count("*").over(Window.partitionBy("id"))
        )
        sparse_buckets = (
            entries_with_load.groupBy("path")
            .agg(F.avg("load").alias("load"))
            .filter(F.col("load") < search.runs / 2)
        )
        sparse_buckets = Measured.at(
            sparse_buckets, f"{scratch_dir}/round-{round_number}/parents"
        )
        if not sparse_buckets.n_rows:
            return reduce(DataFrame.unionByName, leaf_entries, entries)
        flagged_entries = sparse_buckets.attach_to(entries, ["path"], ["id"])
        leaf_entries.append(flagged_entries.filter("load IS NULL").drop("load"))
        parents = (
            flagged_entries.filter("load IS NOT NULL")
            .groupBy("id")
            .agg(F.collect_list("path").alias("paths"))
        )
        children = map_batches(
            texts.join(parents, "id"),
            partial(_extend_paths, search=search),
            _PATH_SCHEMA,
        )
        frontier = materialize_to_parquet(
            children, f"{scratch_dir}/round-{round_number}/paths"
        )
        entries = materialize_to_parquet(
            find_shared_buckets(frontier), f"{scratch_dir}/round-{round_number}/entries"
        )
