"""Steps shared by both near-duplicate searches: exact deduplication before the search and clustering after it.

Exact duplicates are collapsed into one ``node`` with a ``weight``. Nodes are compared in tiles of bounded size,
and each tile emits a link count and a component root per node. Tasks never emit the individual pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.graph import connected_components
from yieldloom.operators.joins import Measured
from yieldloom.sources.scratch import checkpointed, materialize_to_parquet

LINK_SUMMARY_SCHEMA = pa.schema(
    {"node": pa.int64(), "n_links": pa.int64(), "root": pa.int64()}
)
# Prevents rounding errors from accepting a pair just outside the threshold when links are inferred from a pivot.
ROUNDING_MARGIN = 1e-9


def group_exact_duplicates(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Return one row per ``id`` with the minimum ID (``node``) and size (``weight``) of its ``fingerprint`` group.

    Null fingerprints never match. If an ID has several rows, the one with the lowest ``version`` is used.
    """
    deduped_df = (
        df.groupBy("id")
        .agg(F.min(F.struct("version", "fingerprint")).alias("row"))
        .select("id", "row.*")
    )
    deduped_df = materialize_to_parquet(deduped_df, f"{scratch_dir}/ids")
    groups_df = (
        deduped_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"), F.count("*").alias("key_rows"))
    )
    duplicates = Measured.at(groups_df.filter("key_rows > 1"), f"{scratch_dir}/copies")
    joined_df = duplicates.attach_to(
        deduped_df, ["fingerprint"], ["id"], sizes=duplicates.rows.drop("node")
    )
    members_df = joined_df.selectExpr(
        "id", "version", "coalesce(node, id) AS node", "coalesce(key_rows, 1) AS weight"
    )
    return (
        members_df
        if duplicates.is_small
        else materialize_to_parquet(members_df, f"{scratch_dir}/members")
    )


def summarise_links(
    nodes: np.ndarray, weights: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> dict:
    """Return a tile's ``LINK_SUMMARY_SCHEMA`` columns. ``src`` and ``dst`` index into the ascending ``nodes``."""
    n_links = np.bincount(src, weights[dst], len(nodes)) + np.bincount(
        dst, weights[src], len(nodes)
    )
    return build_link_summary(
        nodes, n_links, merge_components(np.arange(len(nodes)), src, dst)
    )


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given current ``roots`` and new ``src``-``dst`` links."""
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def build_link_summary(
    nodes: np.ndarray, n_links: np.ndarray, roots: np.ndarray
) -> dict:
    """Return the ``LINK_SUMMARY_SCHEMA`` columns for nodes that have links. ``roots`` are indices into ``nodes``."""
    has_links = n_links > 0
    return {
        "node": nodes[has_links],
        "n_links": n_links[has_links].astype(np.int64),
        "root": nodes[roots[has_links]],
    }


def assign_clusters(
    members_df: DataFrame, summaries_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return each ``id`` from ``group_exact_duplicates`` with ``n_links`` and ``class_id``, its cluster's minimum ID."""
    summaries_df = materialize_to_parquet(summaries_df, f"{scratch_dir}/summaries")
    counts_df = summaries_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = connected_components(
        counts_df.select("node"), summaries_df.selectExpr("node AS a", "root AS b")
    )
    linked_nodes = Measured.at(
        counts_df.join(components_df.select("node", "component"), "node"),
        f"{scratch_dir}/linked",
    )
    sizes_df = members_df.filter("id = node").selectExpr("node", "weight AS key_rows")
    return checkpointed(
        linked_nodes.attach_to(members_df, ["node"], ["id"], sizes=sizes_df).selectExpr(
            "id",
            "weight - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component, node) AS class_id",
        )
    )
