"""Build a trie of conversation prefixes to find shared prefixes and measure the work saved by reusing them.

A node is a distinct sequence of leading turns, and its members are the conversations with that prefix. A full
conversation or member list is never collected into one value. Node keys are 128-bit digests of running sums
over the turns, so even a very large conversation can be range-partitioned, and text is never shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.llm.centroids import subtree_totals
from yieldloom.llm.tasks import map_batches
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import Measured, apply_by_size
from yieldloom.operators.ordered import OrderedGroups, Ordering, RunningSum, position
from yieldloom.session import get_shuffle_partitions
from yieldloom.sources.scratch import new_scratch_path, materialize_to_parquet

ROOT = bytes(16)
# Each block of members holds at most 2 ** BLOCK_BITS conversation ids.
BLOCK_BITS = 13
_TERM_COLUMNS = ("term_0", "term_1", "term_2")
_DIGEST_SCHEMA = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as ``paths``: one row per conversation and depth (from 0), with its ``node`` and ``parent``.

    ``n_bytes`` is the byte length of that turn's text, and ``n_left`` is the number of remaining turns.
    """

    paths: Measured

    @classmethod
    def of(
        cls, turns: DataFrame, conversations: DataFrame | None = None
    ) -> "PrefixTrie":
        """Build a trie from ``turns``, using only ``conv_id``, ``turn``, ``role`` and ``text``.

        ``conversations`` may supply additional ids; those without turns belong only to the root.
        Turns are ordered by ``turn``, nulls first. Ties are broken by content hash, so their order is consistent
        across conversations. Duplicate rows count as repeated turns. A null role or text is treated as empty,
        and texts are compared in full regardless of length. Rows with a null ``conv_id`` are dropped. If there
        are no conversations, the trie has no nodes, not even the root.
        """
        role, text = (
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in ("role", "text")
        )
        content_hash = F.unhex(
            F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
        ).alias("content")
        hashed_turns = turns.select(
            "conv_id",
            "turn",
            content_hash,
            F.octet_length(text).cast("long").alias("n_bytes"),
        )
        hashed_turns = materialize_to_parquet(
            hashed_turns, new_scratch_path(turns.sparkSession, "turns")
        )
        conv_ids = union_all(
            df.select("conv_id")
            for df in (hashed_turns, conversations)
            if df is not None
        ).distinct()
        # The root row has a null turn and null content, so it sorts before all turns.
        turns_with_roots = union_all(
            [hashed_turns, conv_ids.withColumn("n_bytes", F.lit(0))]
        ).filter(F.isnotnull("conv_id"))

        def build_short_paths(df: DataFrame) -> DataFrame:
            return _build_paths(
                df.withColumn(
                    "key_rows", F.count("*").over(Window.partitionBy("conv_id"))
                ),
                OrderedGroups,
            )

        paths = apply_by_size(
            turns_with_roots,
            ["conv_id"],
            build_short_paths,
            lambda df: _build_paths(df, OrderedGroups.in_ranges),
        )
        return cls(Measured.at(paths, new_scratch_path(turns.sparkSession, "paths")))

    def nodes(self) -> DataFrame:
        """Return one row per ``node``, with its minimum ``conv_id``, its ``depth`` and its parent's minimum id.

        ``n_convs`` is the member count and ``n_children`` is the child count. Two columns aggregate over the
        subtree, including the node itself: ``n_leaves`` counts leaves, and ``saved_tokens`` sums the byte length
        of each node's last turn multiplied by ``n_convs - 1``.
        """
        spark = self.paths.rows.sparkSession
        # Nodes are weighted by member count, so a subtree's weight is the sum of its members' remaining path lengths.
        nodes = self.paths.rows.groupBy("node", "parent", "depth", "n_bytes").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.sum(F.col("n_left") + 1).alias("weight"),
        )
        nodes = materialize_to_parquet(nodes, new_scratch_path(spark, "nodes"))
        child_counts = nodes.groupBy("parent").agg(F.count("*").alias("key_rows"))
        with_counts = nodes.join(
            child_counts.toDF("node", "n_children"), "node", "left"
        ).fillna(0, "n_children")
        with_counts = materialize_to_parquet(
            with_counts.withColumn("component", F.lit(ROOT)),
            new_scratch_path(spark, "nodes"),
        )

        internal_nodes = with_counts.filter("n_children > 0")
        parents = Measured.of(
            internal_nodes.select(
                F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
            )
        )
        key_sizes = internal_nodes.select("node", "n_children").toDF(
            "parent", "key_rows"
        )
        metrics = {
            "n_leaves": (F.col("n_children") == 0).cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes"),
        }
        with_parents = parents.attach_to(
            with_counts, ["parent"], ["node"], sizes=key_sizes
        )
        forest = with_parents.withColumns(metrics).drop("n_bytes")
        totals = subtree_totals(
            forest, list(metrics), self.paths.n_rows, self._branches
        )
        return totals.select(
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *metrics,
        )

    def _branches(self, nodes: DataFrame, centroids: Measured) -> DataFrame:
        """Find each node's branch below its centroid via its minimum ``conv_id``, whose path contains all its ancestors."""
        branches = centroids.renamed("component", "parent").attach_to(
            self.paths.rows, ["parent"], ["conv_id"], "inner"
        )
        branches = Measured.of(
            branches.select("component", "conv_id", F.col("node").alias("branch"))
        )
        with_branches = branches.attach_to(nodes, ["component", "conv_id"], ["depth"])
        return with_branches.withColumn(
            "branch", F.when(~F.col("on_path"), F.col("branch"))
        )

    def endings(self, block_bits: int = BLOCK_BITS) -> DataFrame:
        """Return the sorted ``conv_ids`` that end at each ``node``, in bounded blocks starting at ``first_id``."""
        terminal_rows = self.paths.rows.filter("n_left = 0").select("node", "conv_id")
        partitioned = terminal_rows.repartitionByRange(
            get_shuffle_partitions(terminal_rows.sparkSession), "node", "conv_id"
        )
        block_id = F.shiftright(F.monotonically_increasing_id(), block_bits)
        with_blocks = partitioned.sortWithinPartitions("node", "conv_id").withColumn(
            "block", block_id
        )
        # Range boundaries are resampled on each evaluation, so materialize the block ids before using them.
        with_blocks = materialize_to_parquet(
            with_blocks, new_scratch_path(terminal_rows.sparkSession, "endings")
        )
        aggregations = F.min("conv_id").alias("first_id"), F.sort_array(
            F.collect_list("conv_id")
        ).alias("conv_ids")
        return with_blocks.groupBy("node", "block").agg(*aggregations).drop("block")


def _build_paths(turns: DataFrame, ordering: Ordering) -> DataFrame:
    """Build each conversation's trie path. ``key_rows`` must hold the conversation's row count."""
    numbered = ordering(turns, ["conv_id"], ["turn", "content"]).with_columns(
        place=position()
    )
    # Each term is 60 bits of a hash of the turn and its position, so equal sums imply the same turns in the same order.
    digest = F.sha2(F.concat_ws(":", "place", F.hex("content")), 256)
    terms = {
        name: F.conv(F.substring("digest", 15 * i + 1, 15), 16, 10)
        for i, name in enumerate(_TERM_COLUMNS)
    }
    with_terms = numbered.blocked.withColumn("digest", digest).drop("turn", "content")
    with_terms = with_terms.withColumns(
        {name: term.cast("decimal(28,0)") for name, term in terms.items()}
    ).drop("digest")
    running_sums = {f"sum_{name}": RunningSum(F.col(name)) for name in _TERM_COLUMNS}
    with_sums = (
        OrderedGroups(with_terms, ["conv_id"], ["place"])
        .with_columns(**running_sums)
        .rows
    )

    def build_node_key(depth: Column, totals: Iterable[Column | str]) -> Column:
        hashed = F.unhex(
            F.substring(F.sha2(F.concat_ws(":", *totals), 256), 1, 2 * len(ROOT))
        )
        return F.when(depth == 0, F.lit(ROOT)).when(depth > 0, hashed)

    depth = F.col("place") - 1
    return with_sums.select(
        "conv_id",
        depth.alias("depth"),
        build_node_key(depth, running_sums).alias("node"),
        build_node_key(
            depth - 1, (F.col(f"sum_{name}") - F.col(name) for name in _TERM_COLUMNS)
        ).alias("parent"),
        "n_bytes",
        (F.col("key_rows") - F.col("place")).alias("n_left"),
    )


def trie_summary(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes with ``ends_sha256``, a hash of the sorted, comma-separated ids ending at each node.

    SHA-256 cannot be computed in parallel, so a node's serialized blocks are streamed through a single task.
    """
    id_blocks = trie.endings().select(
        "node", "first_id", F.concat_ws(",", F.col("conv_ids").cast("array<string>"))
    )
    sorted_blocks = (
        id_blocks.toDF("node", "first_id", "ids")
        .repartition("node")
        .sortWithinPartitions("node", "first_id")
    )
    with_digests = trie.nodes().join(
        map_batches(sorted_blocks, _compute_digests, _DIGEST_SCHEMA), "node", "left"
    )
    return with_digests.fillna(hashlib.sha256().hexdigest(), "ends_sha256").drop(
        "node", "parent"
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    current_node = hasher = None
    for batch in batches:
        digests = {}
        for node, ids in zip(
            batch["node"].to_pylist(),
            batch["ids"].cast(pa.binary()).to_pylist(),
            strict=True,
        ):
            if node == current_node:
                hasher.update(b"," + ids)
                continue
            if hasher:
                digests[current_node] = hasher.hexdigest()
            current_node, hasher = node, hashlib.sha256(ids)
        yield {"node": list(digests), "ends_sha256": list(digests.values())}
    if hasher:
        yield {"node": [current_node], "ends_sha256": [hasher.hexdigest()]}
