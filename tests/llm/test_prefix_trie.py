"""Tests for the prefix trie and its rollup against a brute-force reference. All chat turns are synthetic."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_records, values
from tests.llm.tries import reference_trie_summary
from yieldloom.llm import centroids
from yieldloom.llm.prefix_trie import PrefixTrie, trie_summary
from yieldloom.session import BROADCAST_ROWS, ROWS_PER_TASK

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_trie(spark, conversations):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return PrefixTrie.of(spark.createDataFrame(rows, TURNS_SCHEMA), ids_df)


def collect_trie_summary(trie):
    summary_df = trie_summary(trie)
    assert [dtype for _, dtype in summary_df.dtypes] == ["bigint"] * 7 + ["string"]
    return values(summary_df, *summary_df.columns)


def generate_conversations(count):
    rng = random.Random(count)
    turns = [
        ("user", "hi"),
        ("user", "héllo"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("user", ""),
    ]
    return {
        n * 7 - 30: rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randint(0, 6))
        for n in range(count)
    }


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 6) | st.integers(1, 99),
            st.integers(1, 9),
            st.integers(-9, 9),
        ),
        min_size=1,
    )
)
def test_centroid_decomposition_computes_subtree_sums_for_any_forest(nodes):
    parents = np.array(
        [max(i - parent_offset, -1) for i, (parent_offset, _, _) in enumerate(nodes)]
    )
    node_values = np.array([node[1:] for node in nodes])
    subtree_sums = node_values.copy()
    for i in np.flatnonzero(parents >= 0)[::-1]:
        subtree_sums[parents[i]] += subtree_sums[i]
    assert (
        centroids.centroid_subtree_totals(
            parents, subtree_sums[:, 0], node_values
        ).tolist()
        == subtree_sums.tolist()
    )


def test_branching_conversations_match_brute_force(spark):
    conversations = generate_conversations(3_000)
    assert collect_trie_summary(
        build_trie(spark, conversations)
    ) == reference_trie_summary(conversations)


def test_long_conversation_decomposes_in_logarithmic_rounds(spark, monkeypatch):
    session = spark.newSession()
    original_cut = centroids._cut
    rounds = []
    session.conf.set(ROWS_PER_TASK, "100")
    monkeypatch.setattr(
        centroids, "_cut", lambda *args: rounds.append(1) or original_cut(*args)
    )
    chain = [("user", f"turn {n % 7}") for n in range(500)]
    conversations = generate_conversations(20) | {
        1: chain,
        2: chain[:180] + [("user", "aside")],
        3: chain[:40],
    }
    trie = build_trie(session, conversations)
    assert collect_trie_summary(trie) == reference_trie_summary(conversations)
    assert 2 <= len(rounds) <= math.ceil(math.log2(trie.paths.n_rows / 100))


def test_matches_brute_force_with_broadcast_disabled(spark):
    session = spark.newSession()
    for key, value in {
        ROWS_PER_TASK: "40",
        BROADCAST_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }.items():
        session.conf.set(key, value)
    conversations = generate_conversations(25) | {
        1_000 + n: [("user", f"alone {n}")] for n in range(50)
    }
    assert collect_trie_summary(
        build_trie(session, conversations)
    ) == reference_trie_summary(conversations)


def test_ids_of_identical_conversations_are_split_into_bounded_blocks(spark):
    blocks = to_records(
        build_trie(spark, dict.fromkeys(range(-50, 250), [("user", "hi")])).endings(
            block_bits=3
        )
    )
    blocks.sort(key=lambda block: block["first_id"])
    assert max(len(block["conv_ids"]) for block in blocks) == 8
    assert [conv_id for block in blocks for conv_id in block["conv_ids"]] == list(
        range(-50, 250)
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        *[
            (1, 5, "user", long_text),
            (1, None, None, None),
            (2, 0, "", ""),
            (2, 1, "user", long_text),
            (3, 1, "", ""),
        ],
        *[
            (3, 2, "user", long_text + "y"),
            (4, 0, "user", "again"),
            (4, 0, "user", "again"),
            (None, 0, "user", "stray"),
        ],
        *[
            (5, 0, "user", "a"),
            (5, 0, "user", "b"),
            (6, 3, "user", "b"),
            (6, 3, "user", "a"),
        ],
    ]
    conflicting_columns = dict.fromkeys(
        ("node", "depth", "place", "weight", "key_rows", "content"), F.lit("mine")
    )
    expected = {
        **dict.fromkeys((1, 2), [("", ""), ("user", long_text)]),
        3: [("", ""), ("user", long_text + "y")],
        4: [("user", "again")] * 2,
        **dict.fromkeys((5, 6), [("user", "a"), ("user", "b")]),
    }
    assert collect_trie_summary(
        PrefixTrie.of(
            spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(conflicting_columns)
        )
    ) == reference_trie_summary(expected)


@pytest.mark.parametrize("conversations", [{}, {7: [], 3: []}])
def test_handles_input_without_turns(spark, conversations):
    assert collect_trie_summary(
        build_trie(spark, conversations)
    ) == reference_trie_summary(conversations)
