"""Near-duplicate detection for embeddings, comparing vectors within each leaf of a random-projection forest.

Two vectors may share many leaves. A pair is counted only in the first one, which a task identifies by traversing
the earlier trees again with the linked vectors. This counts links without materializing an edge list.

A large forest assigns each vector to over a hundred leaves, so leaves are processed in waves. Each wave
shuffles about two copies of the vectors and releases its shuffle files before the next one starts.

No split can separate a large group of near-duplicates, so an oversized leaf is partitioned into blocks, and
each pair of blocks (a tile) is compared separately. Vectors within half the threshold angle of the same pivot
form a clique: by the triangle inequality they are all linked, so their link counts follow from the clique size
and their blocks are never compared with each other.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_128_digest

from yieldloom.llm.links import (
    LINK_SUMMARY_SCHEMA,
    ROUNDING_MARGIN,
    group_exact_duplicates,
    assign_clusters,
    summarise_links,
)
from yieldloom.llm.projection_forest import Forest
from yieldloom.llm.tasks import MEGABYTE, map_batches, map_groups
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import Measured
from yieldloom.sources.scratch import (
    scratch_folder,
    short_lived_shuffles,
    materialize_to_parquet,
)

_TILE_KEYS = ["tree", "leaf", "low", "high"]
_ASSIGNMENT_SCHEMA = pa.schema(
    {"tree": pa.int32(), "leaf": pa.int64(), "clique": pa.int64()}
)
_CLIQUE_MEMBER_SCHEMA = pa.schema(
    {"node": pa.int64(), "weight": pa.int64(), "clique": pa.int64()}
)
_FINGERPRINT_SCHEMA = pa.schema(
    {"id": pa.int64(), "version": pa.int64(), "fingerprint": pa.binary()}
)


@dataclass(frozen=True)
class EmbeddingSearch:
    """Similarity search settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    ``recall`` is the fraction of pairs exactly at the threshold that must share a leaf; recall is higher for
    more similar pairs. The forest's centre and size, and the pivots, are fitted on at most ``sample_size``
    vectors. Every vector is indexed.

    A wave shuffles about ``wave_copies`` copies of the vectors or ``wave_bytes``, whichever is larger. These two
    settings bound peak disk usage and do not affect the result.
    """

    threshold: float = 0.9
    recall: float = 0.995
    leaf_size: int = 512
    spill: float = 0.1
    sample_size: int = 4_096
    wave_copies: float = 2.0
    wave_bytes: int = 16 * MEGABYTE


@dataclass(frozen=True)
class _Index:
    """Forest and pivots for ``n_vectors`` vectors of equal dimension. ``copies`` is the replication factor per tree."""

    forest: Forest
    pivots: np.ndarray
    n_vectors: int
    copies: float

    def cliques(self, unit_vectors: np.ndarray, threshold: float) -> pa.Array:
        """Return each vector's clique id, or null if it is not within half the threshold angle of any pivot."""
        similarities = unit_vectors @ self.pivots.T
        min_similarity = math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN
        return pa.array(
            unit_vectors.shape[1] << 32 | similarities.argmax(1),
            mask=similarities.max(1) < min_similarity,
        )


@dataclass(frozen=True)
class _Wave:
    """Leaves processed together: all leaves of ``trees``, or one ``part`` of them if a single tree is too large."""

    trees: range
    part: int = 0
    n_parts: int = 1


def cluster_embeddings(
    embeddings: DataFrame, search: EmbeddingSearch = EmbeddingSearch()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest connected id) and ``kept``.

    Cosine similarity of ``embedding`` is computed in double precision, and the threshold is inclusive. Null,
    empty and zero vectors and those with a null or non-finite element are never linked, nor are vectors of
    different dimensions. Rows are deduplicated by id, keeping the vector with the smallest hash.
    Rows with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    precision = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    vector = F.col("embedding").cast(f"array<{precision}>")
    vectors = embeddings.where(F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64(vector).alias("version"),
        vector.alias("vector"),
    )
    spark = embeddings.sparkSession
    with scratch_folder(spark, "embeddings") as scratch_dir, short_lived_shuffles(
        spark
    ):
        members = group_exact_duplicates(
            map_batches(vectors, _fingerprint_vectors, _FINGERPRINT_SCHEMA), scratch_dir
        )
        is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
            "vector", lambda x: x != 0
        )
        deduplicated = vectors.join(
            members.where("id = node"), ["id", "version"]
        ).dropDuplicates(["id", "version"])
        nodes = materialize_to_parquet(
            deduplicated.where(is_valid).select("node", "weight", "vector"),
            f"{scratch_dir}/nodes",
        )
        clusters = assign_clusters(
            members, _find_links(nodes, search, scratch_dir), scratch_dir
        )
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


def _find_links(
    nodes: DataFrame, search: EmbeddingSearch, scratch_dir: str
) -> DataFrame:
    """Summarise the links in all leaves as ``LINK_SUMMARY_SCHEMA`` rows.

    Each wave is materialized, so losing an executor only requires recomputing the current wave.
    """
    indexes = nodes.sparkSession.sparkContext.broadcast(_fit_indexes(nodes, search))
    assign_leaves = partial(_assign_leaves, nodes, indexes, search.threshold)
    waves = _plan_waves(indexes.value, search)
    oversized = _find_oversized_leaves(
        assign_leaves(_Wave(range(waves[-1].trees.stop)), []),
        2 * search.leaf_size,
        scratch_dir,
    )
    summaries = [_clique_links(nodes, indexes, search.threshold, scratch_dir)]
    for wave_id, wave in enumerate(waves):
        tiles = _assign_tiles(assign_leaves(wave, nodes.columns), oversized)
        summary = map_groups(
            tiles,
            _TILE_KEYS,
            lambda tile: _compare(tile, indexes.value, search.threshold),
            LINK_SUMMARY_SCHEMA,
        )
        summaries.append(
            materialize_to_parquet(summary, f"{scratch_dir}/wave-{wave_id}")
        )
    return union_all(summaries)


def _plan_waves(indexes: dict[int, _Index], search: EmbeddingSearch) -> list[_Wave]:
    """Plan waves that together cover every leaf exactly once."""
    n_trees = max((index.forest.n_trees for index in indexes.values()), default=1)
    sizes = [
        (8 * dim * index.n_vectors, index.copies) for dim, index in indexes.items()
    ]
    budget_bytes = max(
        search.wave_copies * sum(size for size, _ in sizes), search.wave_bytes, 1
    )
    tree_bytes = max(sum(size * copies for size, copies in sizes), 1)
    trees_per_wave = max(int(budget_bytes / tree_bytes), 1)
    n_parts = math.ceil(tree_bytes / budget_bytes)
    tree_ranges = (
        range(start, min(start + trees_per_wave, n_trees))
        for start in range(0, n_trees, trees_per_wave)
    )
    return [
        _Wave(trees, part, n_parts) for trees in tree_ranges for part in range(n_parts)
    ]


def _fingerprint_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Hash each vector's bytes. Null, empty, zero and non-finite vectors get a null fingerprint."""
    for batch in batches:
        vectors = batch["vector"].to_numpy(False)
        hashes = [
            (
                xxh3_128_digest(v)
                if v is not None and np.isfinite(v).all() and v.any()
                else None
            )
            for v in vectors
        ]
        yield {"id": batch["id"], "version": batch["version"], "fingerprint": hashes}


def _fit_indexes(nodes: DataFrame, search: EmbeddingSearch) -> dict[int, _Index]:
    """Fit one index per distinct vector dimension. There is usually only one."""
    counts = dict(nodes.groupBy(F.size("vector")).count().collect())
    sample_interval = max(1, math.ceil(sum(counts.values()) / search.sample_size))
    node_hash = F.xxhash64("node")
    sampled_vectors = (
        nodes.where(F.pmod(node_hash, sample_interval) == 0)
        .orderBy(node_hash)
        .limit(search.sample_size)
        .toArrow()["vector"]
    )
    sampled_vectors = sampled_vectors.combine_chunks()
    indexes = {}
    for dim, count in counts.items():
        dim_vectors = sampled_vectors.filter(
            sampled_vectors.value_lengths().to_numpy() == dim
        )
        sample = _normalize_vectors(dim_vectors) if len(dim_vectors) else np.eye(1, dim)
        forest = Forest.grow(
            sample,
            count,
            search.leaf_size,
            search.spill,
            search.threshold,
            search.recall,
        )
        pivots = _select_pivots(
            sample, search.threshold, max(2, search.leaf_size / 2 / sample_interval)
        )
        indexes[dim] = _Index(
            forest, pivots, count, len(forest.descend(sample, 0)[0]) / len(sample)
        )
    return indexes


def _select_pivots(
    sample: np.ndarray, threshold: float, min_cluster_size: float
) -> np.ndarray:
    """Return the mean direction of each dense cluster in the sample. Row 0 is a zero sentinel meaning no clique."""
    sample_f32 = sample.astype(np.float32)
    adjacency = sample_f32 @ sample_f32.T >= threshold
    unassigned = np.ones(len(sample), bool)
    pivots = [np.zeros(sample.shape[1])]
    for candidate in np.argsort(-adjacency.sum(1), kind="stable"):
        in_cluster = adjacency[candidate] & unassigned
        if unassigned[candidate] and in_cluster.sum() >= min_cluster_size:
            vector_sum = sample[in_cluster].sum(0)
            pivots.append(vector_sum / np.linalg.norm(vector_sum))
            unassigned &= ~in_cluster
    return np.array(pivots)


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch], indexes: dict[int, _Index]
) -> Iterator[tuple]:
    """Group each batch by vector dimension and yield the rows, their unit vectors and the matching index."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            yield rows, _normalize_vectors(rows["vector"]), indexes[dim]


def _assign_leaves(
    nodes: DataFrame,
    indexes: Broadcast,
    threshold: float,
    wave: _Wave,
    passthrough_cols: list[str],
) -> DataFrame:
    """Return one row per node, ``tree`` and ``leaf`` in a wave, with the node's ``clique`` and ``passthrough_cols``."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for rows, unit_vectors, index in _group_by_dimension(batches, indexes.value):
            cliques = index.cliques(unit_vectors, threshold)
            for tree in range(
                wave.trees.start, min(wave.trees.stop, index.forest.n_trees)
            ):
                row_indices, leaves = index.forest.descend(unit_vectors, tree)
                in_wave = leaves % wave.n_parts == wave.part
                row_indices, leaves = row_indices[in_wave], leaves[in_wave].view(
                    np.int64
                )
                assignments = {
                    "tree": np.full(len(leaves), tree, np.int32),
                    "leaf": leaves,
                    "clique": cliques.take(row_indices),
                }
                yield assignments | {
                    name: rows[name].take(row_indices) for name in passthrough_cols
                }

    node_schema = to_arrow_schema(nodes.schema)
    return map_batches(
        nodes,
        assign_batches,
        pa.schema([*_ASSIGNMENT_SCHEMA, *map(node_schema.field, passthrough_cols)]),
    )


def _find_oversized_leaves(
    assignments: DataFrame, block_size: int, scratch_dir: str
) -> Measured:
    """Find leaves larger than a block, with their largest clique (``core``) and core and non-core block counts."""
    clique_sizes = assignments.groupBy("leaf", "clique").agg(
        F.count("*").alias("size"), F.count("clique").alias("bound")
    )
    leaf_stats = clique_sizes.groupBy("leaf").agg(
        F.max_by("clique", F.struct("bound", "clique")).alias("core"),
        F.ceil((F.sum("size") - F.max("bound")) / block_size).alias("n_loose"),
        F.ceil(F.max("bound") / block_size).alias("n_core"),
        F.sum("size").alias("key_rows"),
    )
    return Measured.at(
        leaf_stats.where(F.col("key_rows") > block_size), f"{scratch_dir}/overfull"
    )


def _assign_tiles(assignments: DataFrame, oversized: Measured) -> DataFrame:
    """Replicate each leaf assignment to its tiles. A tile is keyed by a leaf and a block pair (``low``, ``high``).

    The core clique of an oversized leaf occupies the last blocks, which are paired only with non-core blocks.
    """
    joined = oversized.attach_to(
        assignments, ["leaf"], ["node"], sizes=oversized.rows.select("leaf", "key_rows")
    )
    in_core = F.coalesce(F.col("clique") == F.col("core"), F.lit(False))
    row_hash = F.xxhash64("node", "leaf")
    n_non_core = F.coalesce("n_loose", F.lit(1))
    n_core = F.coalesce("n_core", F.lit(0))
    block = F.when(in_core, n_non_core + F.pmod(row_hash, n_core)).otherwise(
        F.pmod(row_hash, n_non_core)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    paired = (
        joined.where(n_non_core > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
    )
    pair_cols = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return paired.select(*pair_cols, "block", *assignments.columns)


def _compare(tile: pa.Table, indexes: dict[int, _Index], threshold: float) -> dict:
    """Summarise the links in one tile, excluding those already counted in a clique or an earlier leaf."""
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    vectors = _scale_vectors(tile["vector"])
    blocks = tile["block"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    left, right = (
        np.flatnonzero(blocks == tile[block_col][0].as_py())
        for block_col in ("low", "high")
    )
    a, b = np.nonzero(
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    a, b = left[a], right[b]

    cliques = tile["clique"].fill_null(0).to_numpy()
    is_candidate = ((a < b) | (blocks[a] != blocks[b])) & (
        (cliques[a] != cliques[b]) | (cliques[a] == 0)
    )
    a, b = a[is_candidate], b[is_candidate]
    forest = indexes[vectors.shape[1]].forest
    leaf_key = (tile["tree"][0].as_py(), tile["leaf"][0].as_py())
    is_new_pair = ~forest.meet_earlier(vectors / norms[:, None], a, b, *leaf_key)
    return summarise_links(
        tile["node"].to_numpy(),
        tile["weight"].to_numpy(),
        a[is_new_pair],
        b[is_new_pair],
    )


def _clique_links(
    nodes: DataFrame, indexes: Broadcast, threshold: float, scratch_dir: str
) -> DataFrame:
    """Summarise the links within cliques as ``LINK_SUMMARY_SCHEMA`` rows.

    There are fewer cliques than sampled vectors, so the per-clique totals are safe to broadcast.
    """

    def assign_cliques(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for rows, unit_vectors, index in _group_by_dimension(batches, indexes.value):
            yield {
                "node": rows["node"],
                "weight": rows["weight"],
                "clique": index.cliques(unit_vectors, threshold),
            }

    members = materialize_to_parquet(
        map_batches(nodes, assign_cliques, _CLIQUE_MEMBER_SCHEMA).dropna(),
        f"{scratch_dir}/cliques",
    )
    cliques = members.groupBy("clique").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    return members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "total - weight AS n_links", "root"
    )


def _scale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-dimension vectors to a float64 matrix, scaling each row by a power of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = _scale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
