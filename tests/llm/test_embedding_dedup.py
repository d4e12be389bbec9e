"""Tests for near-duplicate detection on embeddings."""

import math

import numpy as np

from tests.helpers import to_records, values
from tests.llm.corpus import reference_components, stored
from yieldloom.llm import embedding_dedup as operator
from yieldloom.llm.embedding_dedup import EmbeddingSearch, cluster_embeddings
from yieldloom.llm.projection_forest import Forest
from yieldloom.llm.queries import embedding_dedup
from yieldloom.llm.tasks import map_groups

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows, element_type="double"):
    """Build an embeddings DataFrame with extra columns that collide with the operator's internal column names."""
    vectors_df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    )
    return vectors_df.selectExpr(
        "*", "'mine' AS id", "'mine' AS vector", "'mine' AS kept", "'mine' AS leaf"
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_embedding_dedup(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ).tolist()
    return reference_components(
        {n: n for n in range(len(vectors))}, lambda a, b: adjacency[a][b]
    )


def test_tight_and_loose_clusters_match_brute_force(spark, tiny_tasks):
    rng = np.random.default_rng(1)
    tight, loose, duplicate = rng.normal(size=(3, 1, 24))
    angles = np.arange(12)[:, None] * 0.2
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((12, 22))])
    tight = tight + rng.normal(size=(300, 24)) * rng.uniform(0, 0.3, (300, 1))
    clusters = (
        tight,
        loose + rng.normal(0, 0.3, (150, 24)),
        duplicate.repeat(99, 0),
        duplicate * 2,
    )
    vectors = rng.permutation(np.vstack([*clusters, chain, rng.normal(size=(300, 24))]))
    clusters_df = cluster_embeddings(
        table(spark, list(enumerate(vectors.tolist()))),
        EmbeddingSearch(recall=1, leaf_size=24),
    )
    assert values(clusters_df, *COLUMNS) == reference_embedding_dedup(vectors)


def test_sample_with_injected_near_duplicates_matches_brute_force(
    spark, sample_dir, tmp_path
):
    originals = np.array([row["embedding"] for row in stored(sample_dir, "embeddings")])
    vectors = np.vstack(
        [originals, originals[:40] + originals[40:80] / 5, originals[:9]]
    )
    table(spark, list(enumerate(vectors.tolist()))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert values(
        embedding_dedup(spark, str(tmp_path)), *COLUMNS
    ) == reference_embedding_dedup(vectors)


def test_batches_smaller_than_a_tree_bound_shuffle_size_and_count_links_once(
    spark, monkeypatch
):
    def map_groups_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return map_groups(df, *args)

    shuffle_row_counts = []
    rng = np.random.default_rng(4)
    monkeypatch.setattr(operator, "map_groups", map_groups_spy)
    vectors = rng.normal(size=(300, 32)).repeat(3, 0) + rng.normal(0, 0.03, (900, 32))
    search = EmbeddingSearch(recall=0.9, leaf_size=24, wave_copies=1, wave_bytes=0)
    clusters_df = cluster_embeddings(
        table(spark, list(enumerate(vectors.tolist()))), search
    )
    assert values(clusters_df, *COLUMNS) == reference_embedding_dedup(vectors)
    assert max(shuffle_row_counts) < 1.3 * len(vectors) and sum(
        shuffle_row_counts
    ) > 4 * len(vectors)


def test_recall_near_threshold_with_default_settings(spark):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(3_000, 64)))
    vectors = np.vstack(
        [originals, originals + normalize_vectors(rng.normal(size=(3_000, 64))) * 0.48]
    ).astype(np.float32)
    true_links = np.tile(
        (
            normalize_vectors(vectors[:3_000].astype(float))
            * normalize_vectors(vectors[3_000:].astype(float))
        ).sum(1)
        >= 0.9,
        2,
    )
    clusters_df = cluster_embeddings(
        table(spark, list(enumerate(vectors.tolist())), "float")
    )
    detected_links = np.array(values(clusters_df, "vec_id", "n_links"))[:, 1]
    assert (
        0.3 < true_links.mean() < 0.9
        and (detected_links <= true_links).all()
        and detected_links.sum() > 0.99 * true_links.sum()
    )


def test_handles_invalid_vectors_threshold_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [3.0, 4.0],
        [1.0, 0.0],
        [1e300, 1e-300],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
        [2.0],
        [5.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        *enumerate(invalid_vectors, 10),
        (0, valid_vectors[0]),
        (None, valid_vectors[0]),
    ]
    expected = [
        (0, 2, 0),
        (1, 2, 0),
        (2, 2, 0),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
    ]
    actual = values(
        cluster_embeddings(table(spark, rows), EmbeddingSearch(threshold=0.6)),
        *COLUMNS[:3],
    )
    assert actual == expected + [(n, 0, n) for n in range(10, 22)]


def test_empty_input_returns_no_rows(spark):
    assert to_records(cluster_embeddings(table(spark, []))) == []


def test_anisotropic_vectors_produce_small_leaves_with_spill():
    vectors = normalize_vectors(np.random.default_rng(3).normal(size=(8_000, 32)) + 1)
    forest = Forest.grow(
        vectors[:1_000], len(vectors), leaf_size=200, spill=0.1, cosine=0.9, recall=0.9
    )
    row_indices, leaves = forest.descend(vectors, tree=0)
    assert (
        set(row_indices) == set(range(len(vectors)))
        and 1.2 < len(row_indices) / len(vectors) < 2.2
    )
    assert np.unique(leaves, return_counts=True)[1].max() < 600
