"""Subtree sums over a forest of any shape, computed by centroid decomposition.

Every node has a positive weight, and ``weight`` holds the total weight of its subtree. Within a component, the
nodes whose subtrees hold more than half of its weight form a path from the root to the centroid. Removing the
centroid leaves components of at most half the weight. The centroid's subtree sum is added to every node on that
path, and the remaining components are processed recursively, so even a chain takes only O(log n) iterations.

Components too large for a single task are split with joins and aggregations. The rest are processed within
tasks by the same algorithm, using NumPy arrays.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from yieldloom.llm.tasks import map_groups
from yieldloom.operators.frames import union_all
from yieldloom.operators.joins import Measured
from yieldloom.session import get_max_rows_per_task, get_shuffle_partitions
from yieldloom.sources.scratch import new_scratch_path, materialize_to_parquet

# Below this weight, another round of joins costs more than the extra parallelism saves.
MIN_TASK_WEIGHT = 4_096

# Takes the nodes and the ``component`` and ``centroid`` of each split. Adds a ``branch`` column: for descendants
# of a component's centroid, the centroid's child whose subtree contains the node; null for all other nodes.
Branches = Callable[[DataFrame, Measured], DataFrame]


def subtree_totals(
    nodes: DataFrame,
    values: Sequence[str],
    total_weight: int,
    assign_branches: Branches,
) -> DataFrame:
    """Replace each long column in ``values`` with its sum over the node's subtree. Other columns pass through.

    ``nodes`` has the columns ``node``, ``parent``, ``weight`` (the subtree weight) and ``component`` (the root of
    the node's tree). ``total_weight`` is the combined weight of all trees.
    """
    spark = nodes.sparkSession
    max_weight = min(
        get_max_rows_per_task(spark),
        max(total_weight // get_shuffle_partitions(spark), MIN_TASK_WEIGHT),
    )
    scratch_dir = new_scratch_path(spark, "centroids")
    small_components = []
    output_schema = to_arrow_schema(nodes.drop("weight", "component").schema)
    nodes = nodes.withColumns(
        {_carried(name): F.lit(0).cast("long") for name in values}
    )
    for iteration in count():
        roots = nodes.where(
            (F.col("node") == F.col("component")) & (F.col("weight") > max_weight)
        )
        oversized = Measured.of(
            roots.select("component", F.col("weight").alias("key_rows"))
        )
        if not oversized.n_rows:
            break
        joined = oversized.attach_to(
            nodes, ["component"], ["node"], sizes=oversized.rows
        )
        small_components.append(joined.where(F.isnull("key_rows")).drop("key_rows"))
        nodes = _cut(
            joined.where(F.isnotnull("key_rows")),
            values,
            oversized.rows,
            assign_branches,
            f"{scratch_dir}/{iteration}",
        )

    n_buckets = max(math.ceil(total_weight / max_weight), get_shuffle_partitions(spark))
    bucketed = union_all([nodes, *small_components]).withColumn(
        "bucket", F.pmod(F.xxhash64("component"), F.lit(4 * n_buckets))
    )
    return map_groups(
        bucketed, ["bucket"], partial(_finish, values=values), output_schema
    )


def _cut(
    nodes: DataFrame,
    values: Sequence[str],
    sizes: DataFrame,
    assign_branches: Branches,
    path: str,
) -> DataFrame:
    """Split each component (of weight ``key_rows``) at its centroid, which becomes a single-node component."""
    columns = nodes.drop("key_rows").columns
    nodes = nodes.withColumn("on_path", 2 * F.col("weight") > F.col("key_rows")).drop(
        "key_rows"
    )
    centroid_col = F.min_by("node", "weight").alias("centroid")
    centroids = Measured.of(
        nodes.where("on_path").groupBy("component").agg(centroid_col)
    )
    nodes = materialize_to_parquet(assign_branches(nodes, centroids), path)

    on_path = F.col("on_path")
    path_weight = F.when(on_path, F.col("weight"))
    is_centroid = on_path & (F.col("weight") == F.col("cut_weight"))

    def sum_centroid_subtree(name: str) -> Column:
        descendant_sum = F.sum(F.when(F.isnotnull("branch"), F.col(name)).otherwise(0))
        return (descendant_sum + F.min_by(name, path_weight)).alias(f"cut_{name}")

    def get_increment(name: str) -> Column:
        return F.when(
            on_path,
            F.col(f"cut_{name}") - F.when(is_centroid, F.col(name)).otherwise(0),
        ).otherwise(0)

    totals = nodes.groupBy("component").agg(
        F.min(path_weight).alias("cut_weight"), *map(sum_centroid_subtree, values)
    )
    updates = {
        "component": F.when(is_centroid, F.col("node")).otherwise(
            F.coalesce("branch", "component")
        ),
        "weight": F.when(is_centroid, 1)
        .when(on_path, F.expr("weight - cut_weight"))
        .otherwise(F.col("weight")),
        **{
            _carried(name): F.col(_carried(name)) + get_increment(name)
            for name in values
        },
    }
    return (
        Measured.of(totals)
        .attach_to(nodes, ["component"], ["node"], sizes=sizes)
        .withColumns(updates)[columns]
    )


def _finish(nodes: pa.Table, values: Sequence[str]) -> dict:
    """Compute subtree sums for complete components and add the partial sums carried over from earlier splits."""
    parents = pc.index_in(nodes["parent"], nodes["node"].combine_chunks())
    in_same_component = pc.equal(nodes["component"].take(parents), nodes["component"])
    parents = pc.if_else(in_same_component, parents, -1).fill_null(-1).to_numpy()
    node_values = np.column_stack([nodes[name].to_numpy() for name in values])
    totals = centroid_subtree_totals(parents, nodes["weight"].to_numpy(), node_values)
    columns = dict(zip(nodes.column_names, nodes.columns, strict=True))
    return columns | {
        name: totals[:, i] + nodes[_carried(name)].to_numpy()
        for i, name in enumerate(values)
    }


def centroid_subtree_totals(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return subtree sums of ``values``, one row per node. ``parents`` holds parent row indices, or -1 for roots."""
    totals = np.zeros_like(values)
    rows = np.arange(len(parents))
    while len(rows):
        roots = _find_roots(parents)
        on_path = 2 * weights > weights[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents >= 0)]] = False
        # Detaching a centroid from its parent makes it the root of all its descendants.
        in_subtree = is_centroid[_find_roots(np.where(is_centroid, -1, parents))]
        centroid_totals = np.zeros_like(values)
        centroid_weights = np.zeros_like(weights)
        np.add.at(centroid_totals, roots[in_subtree], values[in_subtree])
        centroid_weights[roots[is_centroid]] = weights[is_centroid]
        totals[rows[on_path]] += centroid_totals[roots[on_path]]
        weights = weights - on_path * centroid_weights[roots]

        remaining = ~is_centroid
        new_indices = np.append(np.where(remaining, np.cumsum(remaining) - 1, -1), -1)
        rows = rows[remaining]
        parents = new_indices[parents[remaining]]
        weights = weights[remaining]
        values = values[remaining]
    return totals


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node's component by pointer jumping."""
    ancestors = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
        ancestors = next_ancestors
    return ancestors


def _carried(name: str) -> str:
    return f"carried_{name}"
