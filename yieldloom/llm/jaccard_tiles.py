"""Brute-force comparison within the leaf buckets of a similarity join, without replicating texts to every bucket.

A similar pair shares dozens of buckets, so each text is assigned to one ``home`` group, based on its largest
bucket, and is replicated only to the other groups that occur in its buckets. Groups are split into blocks of
bounded size, and two texts are compared in only one tile: the pair of their blocks.

For a large cluster of near-duplicates, the number of tiles in one group would grow quadratically. Blocks of the same
group are therefore never paired here: such a cluster is merged into one group, and ``jaccard_crowds`` links its texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.arrays import as_bytes
from yieldloom.llm.jaccard_crowds import DenseClusterLinker
from yieldloom.llm.links import LINK_SUMMARY_SCHEMA, summarise_links
from yieldloom.llm.shingles import jaccard_matrix
from yieldloom.llm.tasks import map_groups
from yieldloom.llm.words import Words
from yieldloom.operators.joins import Measured
from yieldloom.sources.scratch import materialize_to_parquet

# Ratio of a block's capacity in profiles to its capacity in texts.
_PROFILES_PER_TEXT = 16


@dataclass(frozen=True)
class TileLinker:
    """Links texts with a similarity of at least ``threshold``. The text and byte limits per block are approximate."""

    threshold: float
    width: int
    block_texts: int
    block_bytes: int

    def links(
        self, entries: DataFrame, texts: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Return a link summary (``LINK_SUMMARY_SCHEMA``) covering all pairs of ``texts`` sharing a ``path`` in ``entries``."""
        home = F.max_by("leader", F.struct("key_rows", F.bitwise_not("leader"))).alias(
            "home"
        )
        settled = entries.groupBy("id").agg(home, F.collect_list("path").alias("paths"))
        settled = materialize_to_parquet(
            settled.join(texts.select("id", "weight", "n_bytes"), "id"),
            f"{scratch_dir}/homes",
        )
        texts = texts.select("id", "text")
        large_groups = self._large_homes(settled, f"{scratch_dir}/large-homes")
        if not large_groups.n_rows:
            return self._tile_links(settled, large_groups, texts, scratch_dir)

        settled = materialize_to_parquet(
            self._gathered(settled, entries, scratch_dir), f"{scratch_dir}/gathered"
        )
        large_groups = self._large_homes(settled, f"{scratch_dir}/gathered-homes")
        dense_linker = DenseClusterLinker(
            self.threshold,
            self.width,
            _PROFILES_PER_TEXT * self.block_texts,
            self.block_bytes,
        )
        intra_group_links = dense_linker.links(
            large_groups.attach_to(settled, ["home"], ["id"], "inner").join(
                texts, "id"
            ),
            f"{scratch_dir}/crowds",
        )
        return self._tile_links(settled, large_groups, texts, scratch_dir).unionByName(
            intra_group_links
        )

    def _large_homes(self, settled: DataFrame, path: str) -> Measured:
        """Return the home groups that need more than one block, with their ``n_blocks``."""
        required_blocks = F.ceil(
            F.greatest(
                F.count("*") / self.block_texts, F.sum("n_bytes") / self.block_bytes
            )
        )
        block_counts = settled.groupBy("home").agg(
            F.least(required_blocks, F.count("*")).alias("n_blocks")
        )
        return Measured.at(block_counts.filter("n_blocks > 1"), path)

    def _gathered(
        self, settled: DataFrame, entries: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Reassign each home group to its texts' most frequent ``leader`` among buckets larger than one block.

        No single bucket contains all of a loosely connected cluster, so it is initially split across several groups.
        Their texts are distributed over the same buckets in the same proportions, so they select the same leader.
        """
        large_entries = entries.filter(F.col("key_rows") > self.block_texts).join(
            settled.select("id", "home"), "id"
        )
        leader_counts = large_entries.groupBy("home", "leader").count()
        top_leaders = leader_counts.groupBy("home").agg(
            F.max_by("leader", F.struct("count", F.bitwise_not("leader"))).alias("goal")
        )
        reassignments = Measured.at(
            top_leaders.filter("goal <> home"), f"{scratch_dir}/moves"
        )
        return (
            reassignments.attach_to(settled, ["home"], ["id"])
            .withColumn("home", F.coalesce("goal", "home"))
            .drop("goal")
        )

    def _tile_links(
        self,
        settled: DataFrame,
        large_groups: Measured,
        texts: DataFrame,
        scratch_dir: str,
    ) -> DataFrame:
        """Replicate each text to its tiles, keyed by the block pair (``low``, ``high``), and compare within each tile."""
        assignments = large_groups.attach_to(settled, ["home"], ["id"]).fillna(
            {"n_blocks": 1}
        )
        source_group = F.struct("home", "n_blocks").alias("own")
        entries = assignments.select(
            "id", "weight", source_group, F.explode("paths").alias("path")
        )
        groups_per_bucket = entries.groupBy("path").agg(
            F.collect_set("own").alias("homes"), F.count("*").alias("key_rows")
        )
        mixed_buckets = Measured.at(
            groups_per_bucket.filter(F.size("homes") > 1),
            f"{scratch_dir}/mixed-buckets",
        )
        entries_with_groups = mixed_buckets.attach_to(
            entries, ["path"], ["id"], sizes=mixed_buckets.rows.drop("homes")
        )
        target_groups = F.array_union(F.flatten(F.collect_set("homes")), F.array("own"))
        targets_per_text = entries_with_groups.groupBy("id", "weight", "own").agg(
            target_groups.alias("homes")
        )

        replicated = (
            targets_per_text.join(texts, "id")
            .withColumn("host", F.explode("homes"))
            .filter("host <> own OR own.n_blocks = 1")
        )
        replicated = replicated.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("host.n_blocks") - 1))
        )
        source_block = F.struct(
            "own.home", F.pmod(F.xxhash64("id"), "own.n_blocks").alias("block")
        )
        target_block = F.struct("host.home", "block")
        block_pair = F.least(source_block, target_block).alias("low"), F.greatest(
            source_block, target_block
        ).alias("high")
        side_flags = (source_block <= target_block).alias("is_low"), (
            source_block >= target_block
        ).alias("is_high")
        tiles = replicated.select(*block_pair, *side_flags, "id", "weight", "text")
        return map_groups(tiles, ["low", "high"], self._compare, LINK_SUMMARY_SCHEMA)

    def _compare(self, tile: pa.Table) -> dict:
        """Summarise the links between a tile's two blocks, which may be the same block."""
        tile = tile.drop_columns(["low", "high"]).sort_by("id")
        is_low = tile["is_low"].to_numpy()
        is_high = tile["is_high"].to_numpy()
        left = np.flatnonzero(is_low)
        right = np.flatnonzero(is_high)
        src, dst = np.nonzero(
            jaccard_matrix(Words(as_bytes(tile["text"])), self.width, left, right)
            >= self.threshold
        )
        src, dst = left[src], right[dst]
        dedup_mask = (src < dst) | ~is_low[dst]
        return summarise_links(
            tile["id"].to_numpy(),
            tile["weight"].to_numpy(),
            src[dedup_mask],
            dst[dedup_mask],
        )
