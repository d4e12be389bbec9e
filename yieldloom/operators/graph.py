"""Iterative graph algorithms. Each iteration is materialized to shared storage to truncate the lineage."""

from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.operators.joins import (
    MAX_SALT_BUCKETS,
    Measured,
    count_rows_per_key,
    salted_lookup_join,
)
from yieldloom.operators.latest import last_per_key
from yieldloom.session import get_max_rows_per_task
from yieldloom.sources.scratch import (
    checkpointed,
    scratch_folder,
    materialize_to_parquet,
)


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with its ``component`` (the smallest reachable node) and ``component_size``.

    ``edges_df`` has the non-null endpoints ``a`` and ``b``. In each iteration, every node elects the node
    with the lowest hash among itself and its neighbours as leader, then merges into that leader's leader.
    Only edges between the resulting groups remain. This is a form of randomised contraction (Bögeholz,
    Brand and Todor, 2020), so long paths are cheap: one of 200,000 nodes takes about a dozen iterations.
    """
    with scratch_folder(nodes_df.sparkSession, "components") as scratch_dir:
        remaining_edges = Measured.at(_to_undirected(edges_df), f"{scratch_dir}/links")
        mappings: list[Measured] = []
        while remaining_edges.n_rows:
            iteration = len(mappings)
            # A star graph contracts in two iterations under a fixed hash ordering, so reseed only every third.
            leaders = Measured.at(
                _elect_leaders(remaining_edges.rows, seed=iteration // 3),
                f"{scratch_dir}/leaders-{iteration}",
            )
            mapping = replace(leaders, rows=_resolve_leaders(leaders.rows, leaders))
            relabelled_df = remaining_edges.rows
            for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
                relabelled_df = mapping.renamed(endpoint, f"to_{endpoint}").attach_to(
                    relabelled_df, [endpoint], [other_endpoint], "inner"
                )
            contracted_df = _to_undirected(
                relabelled_df.selectExpr("to_a AS a", "to_b AS b")
            )
            remaining_edges = Measured.at(
                contracted_df, f"{scratch_dir}/links-{iteration}"
            )
            mappings.append(mapping)

        # Compose the mappings in reverse, smallest graph first, so the full node list is joined only once.
        final_mapping = None
        for mapping in reversed(mappings):
            final_mapping = replace(
                mapping, rows=_resolve_leaders(mapping.rows, final_mapping)
            )
        labelled_df = checkpointed(
            _resolve_leaders(
                nodes_df.select("node", F.col("node").alias("leader")), final_mapping
            )
        )

    components_df = labelled_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_lookup_join(labelled_df, components_df, ["leader"], ["node"]).drop(
        "leader"
    )


@dataclass(frozen=True)
class BucketedLinks:
    """Edges on shared storage, partitioned by a hash bucket of their ``origin``."""

    rows: DataFrame
    n_buckets: int

    @classmethod
    def at(cls, edges_df: DataFrame, n_origins: int, path: str) -> "BucketedLinks":
        """Write ``edges_df`` to the new directory ``path``. Buckets skewed by high-degree nodes are split across files."""
        n_buckets = min(
            n_origins // get_max_rows_per_task(edges_df.sparkSession) + 1,
            MAX_SALT_BUCKETS,
        )
        bucketed_df = edges_df.withColumn("bucket", _bucket("origin", n_buckets)).hint(
            "rebalance", "bucket"
        )
        return cls(
            materialize_to_parquet(bucketed_df, path, partition_by=["bucket"]),
            n_buckets,
        )

    def around(self, nodes: Measured) -> DataFrame:
        """Return a superset of the outgoing edges of each ``node``, pruning partitions if there are few nodes."""
        if nodes.n_rows >= self.n_buckets:
            return self.rows
        buckets = (
            nodes.rows.select(_bucket("node", self.n_buckets)).distinct().collect()
        )
        return self.rows.filter(F.col("bucket").isin([bucket for (bucket,) in buckets]))


def propagate_from_seeds(
    seeds_df: DataFrame, edges_df: DataFrame, target_value: Column
) -> DataFrame:
    """Propagate a ``value`` from seed nodes to every reachable node by breadth-first search.

    ``seeds_df`` has ``node`` and ``value``. ``edges_df`` lists every edge in both directions, as ``origin``,
    ``target``, ``link_id`` and ``preference``; the highest preference breaks ties between shortest paths.
    ``target_value`` computes the target's value from the origin's ``value`` and the edge's columns. The result
    has ``node``, ``value``, ``hops`` and the ``link_id`` by which the node was reached.

    Node degrees are computed once. A small frontier, as on a long chain, reads only its own edge
    buckets. Whenever half of the remaining nodes have been visited, their incoming edges are pruned.
    """
    spark = seeds_df.sparkSession
    null_link_id = F.lit(None).cast(edges_df.schema["link_id"].dataType)
    node = F.col("node").cast(edges_df.schema["origin"].dataType)
    initial_df = seeds_df.select(
        node, "value", F.lit(0).alias("hops"), null_link_id.alias("link_id")
    )
    with scratch_folder(spark, "routes") as scratch_dir:

        def read_visited(n_levels: int) -> DataFrame:
            return spark.read.schema(initial_df.schema).parquet(
                *(f"{scratch_dir}/level-{level}" for level in range(n_levels))
            )

        degrees = Measured.at(
            count_rows_per_key(edges_df, ["origin"]), f"{scratch_dir}/degrees"
        )
        high_degree_df, n_remaining, n_visited = (
            degrees.rows.filter(F.col("key_rows") > get_max_rows_per_task(spark)),
            degrees.n_rows,
            0,
        )
        bucketed_edges = BucketedLinks.at(
            edges_df.withColumnRenamed("link_id", "via"),
            n_remaining,
            f"{scratch_dir}/links",
        )
        previous_frontier = frontier = Measured.at(initial_df, f"{scratch_dir}/level-0")
        for hops in count(1):
            if not frontier.n_rows:
                break
            if 2 * (n_visited := n_visited + frontier.n_rows) >= n_remaining > 0:
                remaining_edges_df = bucketed_edges.rows.join(
                    read_visited(hops).selectExpr("node AS target"),
                    "target",
                    "left_anti",
                )
                n_remaining, n_visited = n_remaining - n_visited, 0
                bucketed_edges = BucketedLinks.at(
                    remaining_edges_df, degrees.n_rows, f"{scratch_dir}/links-{hops}"
                )
            origins = frontier.renamed("origin", *initial_df.columns[1:])
            candidates_df = origins.attach_to(
                bucketed_edges.around(frontier),
                ["origin"],
                ["via"],
                "inner",
                sizes=high_degree_df,
            )
            candidates_df = candidates_df.select(
                F.col("target").alias("node"),
                target_value.alias("value"),
                "via",
                "preference",
            )
            # Edges are bidirectional, so any neighbour already visited is in one of the last two levels.
            unvisited_df = last_per_key(candidates_df, ["node"], ["preference"]).join(
                frontier.rows.union(previous_frontier.rows), "node", "left_anti"
            )
            level_df = unvisited_df.select(
                "node",
                "value",
                F.lit(hops).alias("hops"),
                F.col("via").alias("link_id"),
            )
            previous_frontier, frontier = frontier, Measured.at(
                level_df, f"{scratch_dir}/level-{hops}"
            )
        return checkpointed(read_visited(hops))


def _bucket(node_col: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(node_col), n_buckets)


def _to_undirected(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    return (
        edges_df.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each endpoint to the node with the lowest hash among itself and its neighbours."""
    ranks = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranks).alias("best")
    )
    return candidates_df.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _resolve_leaders(leaders_df: DataFrame, next_mapping: Measured | None) -> DataFrame:
    """Replace each node's leader with that leader's own leader in ``next_mapping``, if any."""
    if next_mapping is None:
        return leaders_df
    joined_df = next_mapping.renamed("via", "leader").attach_to(
        leaders_df.toDF("node", "via"), ["via"], ["node"]
    )
    return joined_df.select("node", F.coalesce("leader", "via").alias("leader"))
