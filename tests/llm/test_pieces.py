"""Tests for the trie, the segmentation lattice, and SentencePiece encoding and decoding."""

import math
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.helpers import to_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_conflicting_columns,
    documents,
    generate_prose,
    stored,
)
from yieldloom.llm.lattice import Lattice, LongLattice
from yieldloom.llm.pieces import decode, encode, encode_texts
from yieldloom.llm.queries import sentencepiece_ids
from yieldloom.llm.trie import DoubleArrayTrie
from yieldloom.llm.vocabulary import parse_vocabulary

PIECES = ["a", "b", "c", "ab", "ba", "aa", "aba", "cab", "abab"]
TRIE = DoubleArrayTrie(
    {piece.encode(): piece_id for piece_id, piece in enumerate(PIECES)}
)
LOG_WEIGHTS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T)


def enumerate_segmentations(text):
    if not text:
        return [[]]
    prefix_matches = [
        (piece_id, text.removeprefix(piece))
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *segmentation]
        for piece_id, suffix in prefix_matches
        for segmentation in enumerate_segmentations(suffix)
    ]


def make_unigram_model(scores):
    """Build a serialised unigram model that uses byte fallback and preserves whitespace."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


@settings(derandomize=True, deadline=None)
@given(st.lists(st.text("abc", max_size=9), min_size=1, max_size=4))
def test_lattice_matches_brute_force_segmentation(texts):
    lattice = Lattice(TRIE, make_text_batch(texts))
    best_ids, offsets = lattice.best_pieces(LOG_WEIGHTS[:, 0])
    log_likelihoods = lattice.log_likelihoods(LOG_WEIGHTS)
    expected_counts = np.zeros(len(PIECES))
    for i, text in enumerate(texts):
        segmentations = enumerate_segmentations(text)
        probs = np.exp(
            [LOG_WEIGHTS[segmentation].sum(0) for segmentation in segmentations]
        )
        best_segmentation = best_ids[offsets[i] : offsets[i + 1]].tolist()
        assert math.isclose(
            probs[segmentations.index(best_segmentation), 0], probs[:, 0].max()
        )
        assert np.allclose(log_likelihoods[i], np.log(probs.sum(0)))
        for segmentation, posterior in zip(
            segmentations, probs[:, 0] / probs[:, 0].sum(), strict=True
        ):
            np.add.at(expected_counts, segmentation, posterior)
    actual_counts = np.bincount(
        lattice.piece, lattice.posteriors(LOG_WEIGHTS[lattice.piece, 0]), len(PIECES)
    )
    assert np.allclose(actual_counts, expected_counts)


def test_unigram_ids_match_sentencepiece_library(vocabulary, sample_dir):
    # Multiples of 1/256 sum without rounding error, even in the library's single precision.
    scored_pieces = zip(vocabulary.surfaces[259:], vocabulary.scores[259:], strict=True)
    model = make_unigram_model(
        {
            surface.decode().replace(" ", "▁"): round(score * 256) / 256
            for surface, score in scored_pieces
        }
    )
    texts = (
        [row["text"][:2_000] for row in stored(sample_dir, "documents")[:200]]
        + EDGE_CASE_TEXTS[1:6]
        + ["𐍈 ᚠ" + "=" * 99]
    )
    ids, offsets = encode_texts(make_text_batch(texts), parse_vocabulary(model))
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert [
        piece_ids.tolist() for piece_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_rejects_piece_spanning_two_words():
    with pytest.raises(ValueError, match="span two words"):
        parse_vocabulary(make_unigram_model({"a▁b": -1.5}))


def test_round_trips_edge_case_long_and_duplicate_rows(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "again",
        "again",
        "a" * 20_000,
        generate_prose(1, 200_000),
    ]
    doc_ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50, 51, 52]
    encoded_df = encode(
        documents(
            spark,
            texts,
            doc_ids,
            **make_conflicting_columns(len(texts), "ids", "n_byte_pieces"),
        ),
        vocabulary,
    )
    rows = to_records(decode(encoded_df, vocabulary))
    assert Counter(values(rows, "doc_id", "text")) == Counter(
        zip(doc_ids, (t or "" for t in texts), strict=True)
    )
    assert [row["ids"] for row in rows[:2]] == [[], []]
    assert [row["n_byte_pieces"] for row in rows if "▁" in row["text"]] == [6]


def test_decodes_null_special_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.surfaces.index(b" the")
    invalid_byte_id = vocabulary.surfaces.index(b"\xff")
    rows = [
        (None,),
        ([1, word_id, word_id, 2],),
        ([0, None, -1, 10**6, invalid_byte_id],),
    ]
    decoded_df = decode(spark.createDataFrame(rows, "ids array<int>"), vocabulary)
    assert values(decoded_df, "text") == ["", "the the", "�" * 5]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        to_records(decode(encode(documents(spark, []), vocabulary), vocabulary)) == []
    )


def test_round_trips_every_sample_document(spark, sample_dir):
    assert values(sentencepiece_ids(spark, sample_dir), "round_trip") == [True] * len(
        stored(sample_dir, "documents")
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 100])
def test_chunked_lattice_matches_unchunked(vocabulary, chunk_bytes):
    text = (
        generate_prose(1, 60).replace(" ", "")
        + "漢字の文" * 9
        + "a" * 301
        + "\n="
        + "=" * 90
    )
    unchunked = Lattice(vocabulary.trie, make_text_batch([text]))
    chunked = LongLattice(
        vocabulary.trie, np.frombuffer(text.encode(), np.uint8), chunk_bytes
    )
    log_weights = np.log(
        np.random.default_rng(1).dirichlet(np.ones(len(vocabulary.scores)), 2).T.copy()
    )
    counts = np.zeros((2, *log_weights.shape))
    for lattice, totals in zip((unchunked, chunked), counts, strict=True):
        lattice.add_expected_uses(totals, log_weights, np.array([1]), np.array([3.0]))
    assert np.array_equal(
        chunked.best_pieces(vocabulary.scores)[0],
        unchunked.best_pieces(vocabulary.scores)[0],
    )
    assert np.allclose(
        chunked.log_likelihoods(log_weights), unchunked.log_likelihoods(log_weights)
    )
    assert np.allclose(*counts) and counts.any()


def test_peak_memory_is_bounded_for_text_without_spaces(vocabulary):
    texts = make_text_batch(["漢字の文を読む" * 100_000])
    tracemalloc.start()
    ids, _ = encode_texts(texts, vocabulary)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(ids) > 700_000 and peak < 40 * texts.nbytes
