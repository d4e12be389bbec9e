"""Exact links within dense clusters of near-duplicates, such as pages from one template, using set differences.

Each text is encoded as its symmetric ``difference`` from the cluster's consensus set: the hashes of the shingles it
lacks or adds. The intersection size of two texts is then the consensus size, minus the number of shingles each lacks,
plus the intersection size of their differences. Three optimisations make this much cheaper than comparing the texts:

- Jaccard distance is a metric, so the texts within half the distance threshold of the consensus (the core) form a
  clique. Their link counts follow from its size.
- A shingle that occurs in only one difference contributes to no intersection, so it is only counted. Texts that are
  then indistinguishable have the same similarity to every other text and are deduplicated into one profile. A
  template with a few slots has a bounded number of profiles, regardless of how many texts use it.
- A profile is only a few numbers, so a tile holds many more profiles than texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.arrays import as_bytes
from yieldloom.llm.links import (
    LINK_SUMMARY_SCHEMA,
    ROUNDING_MARGIN,
    merge_components,
    build_link_summary,
)
from yieldloom.llm.overlaps import iter_intersection_sizes
from yieldloom.llm.shingles import shingle_hashes
from yieldloom.llm.tasks import map_batches, map_groups, text_slices
from yieldloom.llm.words import Words
from yieldloom.operators.joins import Measured
from yieldloom.session import get_shuffle_partitions
from yieldloom.sources.scratch import materialize_to_parquet

_PIVOT_SCHEMA = pa.schema({"home": pa.int64(), "pivot": pa.binary()})
# A text has ``size`` shingles in total. It contains ``n_held`` of the consensus shingles and lacks ``n_lacking``.
_SIZE_COLUMNS = ["size", "n_held", "n_lacking"]
_PASSTHROUGH_COLUMNS = ["id", "home", "weight"]
_DIFFERENCE_SCHEMA = pa.schema(
    dict.fromkeys([*_PASSTHROUGH_COLUMNS, *_SIZE_COLUMNS], pa.int64())
    | {"difference": pa.list_(pa.int64())}
)
_PROFILE_KEYS = ["home", *_SIZE_COLUMNS, "is_core", "shared"]
_TILE_KEYS = ["home", "low", "high"]


@dataclass(frozen=True)
class DenseClusterLinker:
    """Links texts with a similarity of at least ``threshold``. The profile and byte limits per block are approximate."""

    threshold: float
    width: int
    block_profiles: int
    block_bytes: int

    def links(self, crowded: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the link summary (``LINK_SUMMARY_SCHEMA``) for all pairs in the same ``home`` group.

        ``crowded`` must also have ``id``, ``weight``, ``text`` and ``n_blocks``, the group's number of text blocks.
        The consensus is computed from one of those blocks. It affects performance but never the result.
        """
        members = materialize_to_parquet(
            self._profiled(self._differences(crowded, scratch_dir)),
            f"{scratch_dir}/members",
        )
        agg_exprs = (
            F.min("id").alias("node"),
            F.sum("weight").alias("total"),
            F.count("*").alias("key_rows"),
        )
        profiles = materialize_to_parquet(
            members.groupBy("profile", *_PROFILE_KEYS).agg(*agg_exprs),
            f"{scratch_dir}/profiles",
        )
        profiles_with_stats = Measured.at(
            self._shapes(profiles), f"{scratch_dir}/shapes"
        ).attach_to(profiles, ["home"], ["node"])
        profile_links = materialize_to_parquet(
            map_groups(
                _assign_tiles(profiles_with_stats),
                _TILE_KEYS,
                self._compare,
                LINK_SUMMARY_SCHEMA,
            ),
            f"{scratch_dir}/between",
        )

        link_totals = Measured.at(
            self._reach(profiles_with_stats, profile_links), f"{scratch_dir}/reach"
        )
        profile_sizes = profiles.select("profile", "key_rows")
        members_with_totals = link_totals.attach_to(
            members.select("id", "weight", "profile"),
            ["profile"],
            ["id"],
            sizes=profile_sizes,
        )
        member_links = members_with_totals.selectExpr(
            "id AS node", "beyond + coalesce(clique - weight, 0) AS n_links", "root"
        )
        return member_links.filter("n_links > 0").unionByName(
            profile_links.withColumn("n_links", F.lit(0))
        )

    def _differences(self, crowded: DataFrame, scratch_dir: str) -> DataFrame:
        # Sample the block that the id in ``home`` hashes to. If that block is empty, the consensus is empty too.
        sample_blocks = crowded.filter(
            F.pmod(F.xxhash64("id"), "n_blocks")
            == F.pmod(F.xxhash64("home"), "n_blocks")
        )
        consensus = map_groups(
            sample_blocks.select("home", "text"),
            ["home"],
            self._consensus,
            _PIVOT_SCHEMA,
        )
        pivots = Measured.at(consensus, f"{scratch_dir}/pivots")
        texts_with_pivot = pivots.attach_to(
            crowded.select(*_PASSTHROUGH_COLUMNS, "text"), ["home"], ["id"]
        )
        return materialize_to_parquet(
            map_batches(texts_with_pivot, self._subtract, _DIFFERENCE_SCHEMA),
            f"{scratch_dir}/differences",
        )

    def _consensus(self, block: pa.Table) -> dict:
        """Return the hashes of the shingles that occur in more than half of a block's texts."""
        shingle_sets = shingle_hashes(Words(as_bytes(block["text"])), self.width)
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        return {
            "home": block["home"][:1],
            "pivot": [shingles[2 * counts > len(shingle_sets)].tobytes()],
        }

    def _subtract(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        def compute_difference(shingles: np.ndarray, pivot: pa.BinaryScalar) -> tuple:
            consensus = np.frombuffer(pivot.as_py() or b"", np.uint64)
            difference = np.setxor1d(shingles, consensus, assume_unique=True)
            n_common = (len(shingles) + len(consensus) - len(difference)) // 2
            return (
                len(shingles),
                n_common,
                len(consensus) - n_common,
                difference.view(np.int64),
            )

        for batch, texts in text_slices(batches):
            columns = zip(
                *map(
                    compute_difference,
                    shingle_hashes(Words(texts), self.width),
                    batch["pivot"],
                ),
                strict=True,
            )
            yield dict(
                zip(
                    _DIFFERENCE_SCHEMA.names,
                    [
                        *(batch[name] for name in _PASSTHROUGH_COLUMNS),
                        *map(list, columns),
                    ],
                    strict=True,
                )
            )

    def _profiled(self, differences: DataFrame) -> DataFrame:
        """Return each text's ``profile`` hash and the part of its difference ``shared`` within its home group."""
        entries = differences.select(
            "home", "id", F.explode("difference").alias("shingle")
        )
        id_ranges = entries.groupBy("home", "shingle").agg(
            F.min("id").alias("id"), F.max("id").alias("last")
        )
        singleton_shingles = (
            id_ranges.filter("id = last")
            .groupBy("id")
            .agg(F.collect_list("shingle").alias("private"))
        )
        shared_shingles = F.coalesce(
            F.array_except("difference", "private"), "difference"
        )
        is_core = (
            F.expr("n_held / greatest(size + n_lacking, 1)")
            > (1 + self.threshold) / 2 + ROUNDING_MARGIN
        )
        features = differences.join(singleton_shingles, "id", "left").withColumns(
            {"shared": shared_shingles, "is_core": is_core}
        )
        profile_hash = F.unhex(F.sha2(F.to_json(F.struct(*_PROFILE_KEYS)), 256))
        return features.select(
            "id", "weight", *_PROFILE_KEYS, profile_hash.alias("profile")
        )

    def _shapes(self, profiles: DataFrame) -> DataFrame:
        """Return each home group's non-core and core block counts, and its core's total weight and minimum id."""

        def count_blocks(condition: Column) -> Column:
            count = F.count_if(condition)
            n_bytes = F.sum(F.when(condition, 8 * F.size("shared")))
            return F.least(
                count,
                F.ceil(
                    F.greatest(count / self.block_profiles, n_bytes / self.block_bytes)
                ),
            )

        is_core = F.col("is_core")
        return profiles.groupBy("home").agg(
            count_blocks(~is_core).alias("n_loose"),
            count_blocks(is_core).alias("n_core"),
            F.sum(F.when(is_core, F.col("total"))).alias("core_total"),
            F.min(F.when(is_core, F.col("node"))).alias("core_root"),
        )

    def _compare(self, tile: pa.Table) -> dict:
        """Summarise the links between distinct profiles in a tile's two blocks, which may be the same block."""
        tile = tile.sort_by("node").combine_chunks().to_batches()[0]
        size, n_held, n_lacking, weights, blocks = (
            tile[name].to_numpy() for name in (*_SIZE_COLUMNS, "total", "block")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        n_links = np.zeros(len(tile))
        roots = np.arange(len(tile))
        for row_slice, overlaps in iter_intersection_sizes(
            tile["shared"].take(left), tile["shared"].take(right)
        ):
            rows = left[row_slice]
            intersection = overlaps + n_held[rows, None] - n_lacking[right]
            src, dst = np.nonzero(
                intersection
                / np.maximum(size[rows, None] + size[right] - intersection, 1)
                >= self.threshold
            )
            src, dst = rows[src], right[dst]
            dedup_mask = (src < dst) | (low != high)
            src, dst = src[dedup_mask], dst[dedup_mask]
            n_links += np.bincount(src, weights[dst], len(tile)) + np.bincount(
                dst, weights[src], len(tile)
            )
            roots = merge_components(roots, src, dst)
        return build_link_summary(tile["node"].to_numpy(), n_links, roots)

    def _reach(
        self, profiles_with_stats: DataFrame, profile_links: DataFrame
    ) -> DataFrame:
        """Return each profile's ``clique`` weight, its link count outside the clique (``beyond``) and its ``root``.

        A core profile's clique is the whole core. Any other profile is its own clique only if its texts link to each other.
        """
        intersection = F.col("n_held") - F.col("n_lacking") + F.size("shared")
        is_clique = (
            intersection / F.greatest(2 * F.col("size") - intersection, F.lit(1))
            >= self.threshold
        )
        external_link_counts = profile_links.groupBy("node").agg(
            F.sum("n_links").alias("beyond")
        )
        return profiles_with_stats.join(external_link_counts, "node", "left").select(
            "profile",
            F.when(F.col("is_core"), F.col("core_total"))
            .when(is_clique, F.col("total"))
            .alias("clique"),
            F.coalesce("beyond", F.lit(0)).alias("beyond"),
            F.when(F.col("is_core"), F.col("core_root"))
            .otherwise(F.col("node"))
            .alias("root"),
        )


def _assign_tiles(profiles_with_stats: DataFrame) -> DataFrame:
    """Replicate each profile to its tiles. Core blocks are numbered last and paired only with non-core blocks."""
    is_core = F.col("is_core")
    n_non_core = F.col("n_loose")
    n_core = F.col("n_core")
    node_hash = F.xxhash64("node")
    block = F.when(is_core, n_non_core + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_non_core)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    replicated = (
        profiles_with_stats.filter(n_non_core > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
    )
    block_pair = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    tiles = replicated.select(
        "home", *block_pair, "block", "node", "total", *_SIZE_COLUMNS, "shared"
    )
    # An explicit partition count stops Spark from coalescing tiles, which are small but compute-heavy.
    return tiles.repartition(
        get_shuffle_partitions(profiles_with_stats.sparkSession), *_TILE_KEYS
    )
