"""Tests for tokenization and best-fit vector bin packing."""

import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_tables_equal, to_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_conflicting_columns,
    documents,
    generate_prose,
    stored,
)
from yieldloom.llm.byte_pairs import BytePairEncoder, shared_encoder
from yieldloom.llm.packing import (
    Capacity,
    SequencePacker,
    assemble_sequences,
    pack_documents,
)
from yieldloom.llm.queries import PACKING_TOKENIZER, packed_pieces
from yieldloom.llm.tasks import read_vocabulary_file

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "　",
    "'s",
    "'",
    "the",
    "é",
    "7",
    "!",
    "漢",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition(spark):
    return read_vocabulary_file(spark, PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(rows):
    """Return the piece lengths for each sequence, asserting that its pieces are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(lengths_by_sequence[row["sequence_id"]])
        lengths_by_sequence[row["sequence_id"]].append(row["length"])
    return list(lengths_by_sequence.values())


def reference_split(token_ids, max_length):
    boundaries = [
        0,
        *range((len(token_ids) - 1) % max_length + 1, len(token_ids) + 1, max_length),
    ]
    return [
        (piece, start, np.array(token_ids[start:stop], "<u4"))
        for piece, (start, stop) in enumerate(pairwise(boundaries))
    ]


@settings(derandomize=True, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(definition, ids_of, texts):
    token_ids, offsets = shared_encoder(definition).encode(make_text_batch(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(ids_of, texts))


def test_rejects_tokenizer_with_normalizer(definition):
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairEncoder(
            json.dumps(
                json.loads(definition) | {"normalizer": {"type": "Lowercase"}}
            ).encode()
        )


@pytest.mark.parametrize(
    "capacity",
    [Capacity(), Capacity(64, 4, 0.25, (1, 1, 1)), Capacity(64, 8, 0.5, (0, 1, 2))],
)
def test_placement_minimizes_weighted_residual_capacity(capacity):
    rng = random.Random(1)
    packer = SequencePacker(capacity)
    lengths_by_sequence = defaultdict(list)
    limits = (
        capacity.tokens,
        capacity.documents,
        capacity.attention * capacity.tokens**2,
    )
    for length in (
        rng.randint(1, capacity.tokens // rng.choice([1, 4, 16])) for _ in range(400)
    ):
        residual_norms = {}
        for sequence_id, lengths in lengths_by_sequence.items():
            usage = np.array(
                [[n_tokens, 1, n_tokens**2] for n_tokens in [*lengths, length]]
            ).sum(0)
            if (usage <= limits).all():
                residual_norms[sequence_id] = np.dot(
                    capacity.weights, (1 - usage / limits) ** 2
                )
        selected_id, offset = packer.place(length)
        assert (
            residual_norms[selected_id] == pytest.approx(min(residual_norms.values()))
            if residual_norms
            else selected_id == len(lengths_by_sequence)
        )
        assert offset == sum(lengths_by_sequence[selected_id])
        lengths_by_sequence[selected_id].append(length)


def test_sample_is_packed_losslessly_with_high_utilization(spark, sample_dir, ids_of):
    rows = to_records(packed_pieces(spark, sample_dir))
    expected = [
        (row["doc_id"], piece, start, len(token_ids), zlib.crc32(token_ids))
        for row in stored(sample_dir, "documents")
        for piece, start, token_ids in reference_split([*ids_of(row["text"]), 2], 1024)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    token_counts = list(map(sum, get_sequence_lengths(rows)))
    assert max(token_counts) == 1024 and sum(token_counts) > 0.99 * 1024 * len(
        token_counts
    )


def test_packs_edge_cases_across_shards_within_all_capacity_limits(
    spark, definition, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["tie"] * 40,
        "a" + " a" * 62,
        "a" + " a" * 63,
        generate_prose(0, 30_000),
    ]
    texts += [generate_prose(n, n) for n in range(60)]
    doc_ids = [None, *range(len(texts) - 1)]
    texts, doc_ids = texts + texts[-2:], doc_ids + doc_ids[-2:]
    docs_df = documents(
        spark,
        texts,
        doc_ids,
        **make_conflicting_columns(len(texts), "ids", "shard", "length"),
    )
    packed_dfs = [
        pack_documents(df, definition, 2, Capacity(64, 5, 0.5), 30)
        for df in (docs_df, docs_df.repartition(3))
    ]
    rows = to_records(packed_dfs[0])
    assert_tables_equal(rows, packed_dfs[1])

    doc_pieces = zip(
        doc_ids,
        (reference_split([*ids_of(text), 2], 64) for text in texts),
        strict=True,
    )
    expected = Counter(
        (doc_id, piece, start, token_ids.tobytes())
        for doc_id, pieces in doc_pieces
        for piece, start, token_ids in pieces
    )
    assert (
        Counter((row["doc_id"], row["piece"], row["start"], row["ids"]) for row in rows)
        == expected
    )
    for lengths in get_sequence_lengths(rows):
        assert (
            sum(lengths) <= 64
            and len(lengths) <= 5
            and (len(lengths) == 1 or np.dot(lengths, lengths) <= 2048)
        )

    tokens_by_position = {
        (row["sequence_id"], row["offset"]): row["ids"] for row in rows
    }
    for row in to_records(assemble_sequences(packed_dfs[0])):
        offsets = accumulate(row["lengths"][:-1], initial=0)
        assert row["ids"] == b"".join(
            tokens_by_position.pop((row["sequence_id"], offset)) for offset in offsets
        )
    assert not tokens_by_position


def test_empty_input_returns_no_rows(spark, definition):
    assert to_records(pack_documents(documents(spark, []), definition, 2)) == []
