"""Tests for substring deduplication."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_tables_equal, to_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_conflicting_columns,
    documents,
    generate_prose,
    query_documents,
    stored,
    words_of,
)
from yieldloom.llm import substring_dedup as operator
from yieldloom.llm.queries import substring_dedup
from yieldloom.llm.substring_dedup import (
    MAX_ROUTES,
    WindowPartitioner,
    minimisers,
    pack_shuffle_blocks,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from yieldloom.llm.words import Words
from yieldloom.plain_sql import statement


def reference_substring_dedup(texts, width):
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(windows)
    return retained_words


def test_sample_matches_sql_and_brute_force(spark, sample_dir):
    rows = to_records(substring_dedup(spark, sample_dir))
    assert_tables_equal(rows, query_documents(statement("substring_dedup"), sample_dir))
    retained_words = reference_substring_dedup(
        {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}, 13
    )
    digests = {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in retained_words.items()
    }
    assert {row["doc_id"]: row["kept_sha256"] for row in rows} == digests


@pytest.mark.parametrize(
    ("width", "windows_per_bucket"), [(2, 2_000), (13, 2_000), (13, 40)]
)
def test_frequent_passages_and_duplicates_match_brute_force(
    spark, tiny_tasks, width, windows_per_bucket
):
    rng = random.Random(width)
    passage = generate_prose(0, 60)
    long_text = generate_prose(1, 60_000)
    texts = [
        f"{generate_prose(n, rng.randrange(30))} {passage[rng.randrange(99) :]} {generate_prose(-n, 9)}"
        for n in range(2, 400)
    ]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(100)] + [
        "a " * size for size in range(30)
    ]
    texts += [passage] * 200 + EDGE_CASE_TEXTS + [long_text, long_text[100_000:]]
    doc_ids = rng.sample(range(-500, 500), len(texts) - 1) + [2**63 - 1]
    rows = to_records(
        remove_duplicate_spans(
            documents(spark, texts, doc_ids), width, windows_per_bucket
        )
    )
    expected = reference_substring_dedup(dict(zip(doc_ids, texts, strict=True)), width)
    assert {row["doc_id"]: words_of(row["text"]) for row in rows} == expected
    assert all(
        row["n_words"] - row["n_removed"] == len(words_of(row["text"])) for row in rows
    )


def test_removes_expected_spans_from_edge_case_and_duplicate_rows(spark):
    cases = [
        (1, "a b c\n a b c ", "a b c\n a b c ", []),
        (1, "a b c\n a b c ", "a b c\n a b c ", []),
        (2, "x\ty a  b\nc\n\nz", "x\ty\n\nz", [(2, 5)]),
        (3, " a b c\nnew a b c\n", "new", [(0, 3), (4, 7)]),
        (4, "y a b", "", [(0, 3)]),
        (4, "y a b", "", [(0, 3)]),
        (5, "A b c", "A b c", []),
        (6, None, None, []),
        (None, "a b c", "a b c", []),
    ]
    doc_ids, texts, *_ = zip(*cases, strict=True)
    df = documents(
        spark,
        texts,
        doc_ids,
        **make_conflicting_columns(
            len(doc_ids), "removed_spans", "n_words", "spans", "bucket"
        ),
    )
    rows = to_records(remove_duplicate_spans(df, width=3))
    actual = [
        (
            row["doc_id"],
            row["text"],
            [tuple(span.values()) for span in row["removed_spans"]],
        )
        for row in rows
    ]
    assert Counter(map(str, actual)) == Counter(
        str((doc_id, *expected)) for doc_id, _, *expected in cases
    )
    assert {(row["spans"], row["bucket"]) for row in rows} == {("mine", "mine")}


def test_plan_shuffles_only_blocks_and_spans(spark, capsys):
    find_duplicate_spans(documents(spark, [generate_prose(1, 99)] * 2)).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_shuffle_block_count_is_bounded_and_small_batches_preserve_spans(monkeypatch):
    texts = [f"{generate_prose(n, 400)} {generate_prose(0, 40)}" for n in range(1, 600)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})

    def sort_by_bucket(blocks):
        batches = [
            pa.record_batch(block, operator._SHUFFLE_BLOCK_SCHEMA) for block in blocks
        ]
        return pa.Table.from_batches(batches).sort_by("bucket")

    no_hot_keys = np.zeros(0, np.uint64)
    few_bucket_blocks, many_bucket_blocks = (
        sort_by_bucket(
            pack_shuffle_blocks(
                [batch],
                WindowPartitioner(
                    13, buckets_per_route * MAX_ROUTES, no_hot_keys, buckets_per_route
                ),
            )
        )
        for buckets_per_route in (1, 67)
    )
    assert (
        len(many_bucket_blocks) <= 2 * MAX_ROUTES
        and many_bucket_blocks.nbytes < 1.1 * few_bucket_blocks.nbytes
    )

    monkeypatch.setattr(operator, "BATCH_BYTES", 20_000)
    repacked = sort_by_bucket(
        operator._repack_by_bucket(
            sort_by_bucket(
                pack_shuffle_blocks([batch], WindowPartitioner(13, 12, no_hot_keys, 4))
            ).to_batches(3),
            4,
        )
    )
    span_batches = operator._find_bucket_duplicates(repacked.to_batches(3), 13)
    duplicate_positions = {
        (doc_id, i)
        for spans in span_batches
        for doc_id, *bounds in zip(*spans.values(), strict=True)
        for i in range(*bounds)
    }
    retained_words = {
        doc_id: [
            word
            for i, word in enumerate(words_of(text))
            if (doc_id, i) not in duplicate_positions
        ]
        for doc_id, text in enumerate(texts)
    }
    assert retained_words == reference_substring_dedup(dict(enumerate(texts)), 13)


def test_empty_input_returns_no_rows(spark):
    assert to_records(remove_duplicate_spans(documents(spark, []))) == []


def test_windows_merge_into_super_kmers_unless_minimiser_is_hot_key():
    words = Words(make_text_batch([generate_prose(1, 20_000)]))
    _, lengths, _ = WindowPartitioner(13, 50, np.zeros(0, np.uint64)).super_kmers(words)
    assert (lengths - 12).sum() == len(words) - 12 and lengths.sum() < 3.2 * len(words)
    _, lengths, buckets = WindowPartitioner(
        13, 50, minimisers(words, words.windows(13), 13)
    ).super_kmers(words)
    assert set(lengths) == {13} and np.bincount(buckets).max() < 1.3 * len(words) / 50
