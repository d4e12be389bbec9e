"""Tests for the Chosen Path Jaccard similarity join."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import to_records, values
from tests.llm.corpus import (
    make_text_batch,
    make_conflicting_columns,
    reference_components,
    documents,
    generate_prose,
    stored,
    words_of,
)
from yieldloom.llm import jaccard_crowds, jaccard_tiles, overlaps
from yieldloom.llm.jaccard_crowds import DenseClusterLinker
from yieldloom.llm.jaccard_join import (
    JaccardSearch,
    cluster_by_jaccard,
    find_shared_buckets,
)
from yieldloom.llm.links import assign_clusters
from yieldloom.llm.queries import jaccard_join
from yieldloom.llm.shingles import ShingleSets
from yieldloom.llm.tasks import map_groups
from yieldloom.llm.words import Words
from yieldloom.session import ROWS_PER_TASK

COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def reference_jaccard_dedup(texts):
    def build_shingles(words):
        return frozenset(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    def is_similar(a, b):
        return 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) > 0 and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    return reference_components(
        {doc_id: build_shingles(words_of(text)) for doc_id, text in texts.items()},
        is_similar,
    )


def numbered(prefix, start, stop):
    return " ".join(f"{prefix}-{number}" for number in range(start, stop))


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    assert values(jaccard_join(spark, sample_dir), *COLUMNS) == reference_jaccard_dedup(
        texts
    )


def test_skewed_groups_chains_ties_and_edge_cases_match_brute_force(spark, tiny_tasks):
    rng = random.Random(1)
    base_words = words_of(generate_prose(0, 120))
    long_text = generate_prose(5, 40_000)
    near_duplicates = [
        " ".join(word if rng.random() > 0.012 else f"edit{n}" for word in base_words)
        for n in range(90)
    ]
    shared_prefix_texts = [
        f"{generate_prose(1, 75)} {generate_prose(n, 60)}" for n in range(10, 70)
    ]
    chain = [numbered("chain", start, start + 100) for start in range(0, 80, 8)]
    boundary_cases = [numbered("tie", 0, size) for size in (54, 44, 43)]
    edge_cases = [
        None,
        None,
        "",
        " ",
        "two words",
        " two\nwords ",
        "two",
        "x " * 9,
        "x " * 30,
        long_text,
        long_text + " more",
    ]
    texts = [
        *near_duplicates,
        *[" ".join(base_words)] * 100,
        *shared_prefix_texts,
        shared_prefix_texts[0] + " end",
        *chain,
        *boundary_cases,
        *edge_cases,
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    extra_columns = make_conflicting_columns(
        len(texts) + 2, "id", "version", "class_id", "path"
    )
    docs_df = documents(
        spark, [*texts, texts[0], texts[0]], [*ids, ids[0], None], **extra_columns
    )
    search = JaccardSearch(
        recall=0.9999,
        levels_per_round=3,
        small_bucket=40,
        block_texts=16,
        block_bytes=20_000,
    )
    assert values(
        cluster_by_jaccard(docs_df, search), *COLUMNS
    ) == reference_jaccard_dedup(dict(zip(ids, texts, strict=True)))


@pytest.fixture
def compared(monkeypatch):
    """Record the input row count of each map_groups call, for tiles and other groups."""

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    row_counts = []
    for module in (jaccard_tiles, jaccard_crowds):
        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return row_counts


def generate_near_duplicates(count, n_words=150, n_edits=2):
    """Generate copies of a synthetic text, replacing random words with a token unique to each copy."""
    rng = random.Random(count)
    base_words = words_of(generate_prose(0, n_words))
    edit_positions = (rng.sample(range(n_words), n_edits) for _ in range(count))
    return [
        " ".join(
            f"own{n}" if i in positions else word for i, word in enumerate(base_words)
        )
        for n, positions in enumerate(edit_positions)
    ]


def test_counts_links_in_large_near_duplicate_cluster_without_block_comparisons(
    spark, compared
):
    texts = [f"{generate_prose(0, 100)} edit{n}" for n in range(3_000)] + [
        f"{generate_prose(0, 100)} {numbered('more', 0, 20)}"
    ]
    clusters_df = cluster_by_jaccard(
        documents(spark, texts), JaccardSearch(block_texts=50)
    )
    assert set(values(clusters_df, "class_id", "n_links")) == {(0, 3_000)}
    assert sum(compared) < 1.1 * len(texts)


def test_tile_input_rows_scale_at_most_linearly_for_loose_cluster(spark, compared):
    rows_by_size = {}
    for cluster_size in (4_000, 16_000):
        texts = generate_near_duplicates(cluster_size)
        n_links = dict(
            values(cluster_by_jaccard(documents(spark, texts)), "doc_id", "n_links")
        )
        rows_by_size[cluster_size] = sum(compared) - sum(rows_by_size.values())
        shingle_sets = [
            {hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)}
            for words in map(str.split, texts)
        ]
        for doc_id in range(0, cluster_size, cluster_size // 10):
            shingles = shingle_sets[doc_id]
            assert (
                n_links[doc_id]
                == sum(
                    9 * len(shingles & other) >= 4 * (len(shingles) + len(other))
                    for other in shingle_sets
                )
                - 1
            )
    assert rows_by_size[16_000] < 5 * rows_by_size[4_000] < 5 * 3 * 4_000, rows_by_size


@pytest.mark.parametrize(
    "n_blocks", [2, 10**9], ids=["with a consensus", "without one"]
)
def test_profiles_across_multiple_blocks_match_brute_force(
    spark, tmp_path, tiny_tasks, n_blocks
):
    base_text = generate_prose(0, 150)
    linked_within_profile = [
        f"{base_text} {numbered(f'short{n}', 0, 18)}" for n in range(4)
    ]
    linked_only_across_profiles = [
        f"{base_text} {numbered(f'long{n}', 0, 30)}" for n in range(4)
    ]
    unlinked_texts = [f"{base_text} {numbered(f'longest{n}', 0, 90)}" for n in range(4)]
    shared_suffix_texts = [
        f"{text} {numbered('added', 0, 60)}" for text in generate_near_duplicates(9)
    ]
    texts = [
        base_text,
        *generate_near_duplicates(200),
        *linked_within_profile,
        *linked_only_across_profiles,
        *unlinked_texts,
        *shared_suffix_texts,
        "x",
    ]
    nodes_df = documents(spark, texts).selectExpr(
        "doc_id AS id", "doc_id AS node", "1L AS weight", "text"
    )
    dense_cluster_df = nodes_df.selectExpr(
        "id", "weight", "text", "-1L AS home", f"{n_blocks} AS n_blocks"
    )
    link_summaries = DenseClusterLinker(
        0.8, 5, block_profiles=40, block_bytes=10_000
    ).links(dense_cluster_df, str(tmp_path))
    clusters_df = assign_clusters(nodes_df.drop("text"), link_summaries, str(tmp_path))
    assert values(clusters_df, "id", "n_links", "class_id") == [
        row[:3] for row in reference_jaccard_dedup(dict(enumerate(texts)))
    ]


@pytest.mark.parametrize(("n_left", "n_right"), [(90, 120), (1, 1), (0, 5), (5, 0)])
def test_overlaps_of_common_and_rare_values_match_set_intersection(
    monkeypatch, n_left, n_right
):
    def generate_sets(count):
        return [
            {int(rng.paretovariate(0.3)) % 999 for _ in range(rng.randrange(30))}
            for _ in range(count)
        ]

    rng = random.Random(3)
    left = generate_sets(n_left)
    right = generate_sets(n_right)
    monkeypatch.setattr(overlaps, "_STRIP_CELLS", 1_000)
    chunks = overlaps.iter_intersection_sizes(
        *(pa.array(map(list, sets), pa.list_(pa.int64())) for sets in (left, right))
    )
    assert [row for _, chunk in chunks for row in chunk.tolist()] == [
        [len(a & b) for b in right] for a in left
    ]


@pytest.fixture
def crowded_frontier(spark):
    """Yield 3,000 sets, each belonging to buckets of size 1, 2 and 1,000, with 500 rows per task."""
    spark.conf.set(ROWS_PER_TASK, 500)
    yield spark.range(3_000, numPartitions=4).selectExpr(
        "id", "array(10000 + id, 20000 + id DIV 2, id % 3) AS paths"
    )
    spark.conf.unset(ROWS_PER_TASK)


def test_bucket_counts_are_exact_with_sampled_hot_key_detection(crowded_frontier):
    pair_bucket_rows = [(20_000 + n // 2, n, 2, n - n % 2) for n in range(3_000)]
    hot_bucket_rows = [(n % 3, n, 1_000, n % 3) for n in range(3_000)]
    entries_df = find_shared_buckets(crowded_frontier)
    assert sorted(values(entries_df, "path", "id", "key_rows", "leader")) == sorted(
        pair_bucket_rows + hot_bucket_rows
    )
    path_partitions = values(
        entries_df.selectExpr("path", "spark_partition_id() AS task"), "path", "task"
    )
    assert (
        len({partition_id for path, partition_id in path_partitions if path == 0}) > 1
    )


def test_unskewed_buckets_are_shuffled_once(spark, capsys):
    find_shared_buckets(
        spark.range(100).selectExpr("id", "array(id DIV 2) AS paths")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert to_records(cluster_by_jaccard(documents(spark, []))) == []


def test_deep_paths_preserve_worst_case_recall_and_separate_dissimilar_pairs():
    search, n_pairs = JaccardSearch(), 600

    def compute_collision_rate(second_start, second_stop, levels):
        texts = [
            numbered(n, *bounds)
            for n in range(n_pairs)
            for bounds in ((0, 104), (second_start, second_stop))
        ]
        set_indices, run_indices = np.divmod(
            np.arange(len(texts) * search.runs), search.runs
        )
        paths, offsets = ShingleSets(Words(make_text_batch(texts)), 5).extend(
            set_indices, run_indices, search.rate, levels
        )
        paths_by_doc = np.split(paths, offsets[1:-1])
        return np.mean(
            [
                not set(a).isdisjoint(b)
                for a, b in zip(paths_by_doc[::2], paths_by_doc[1::2], strict=True)
            ]
        )

    assert compute_collision_rate(0, 84, 4) > 0.995
    assert compute_collision_rate(0, 84, 12) >= search.recall - 0.005
    assert compute_collision_rate(80, 184, 8) < 0.01
