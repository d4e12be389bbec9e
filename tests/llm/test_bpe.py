"""Test the backtracking encoder against ``tokenizers`` and a reference BPE implementation. All texts are synthetic."""

import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import to_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_conflicting_columns,
    documents,
    generate_prose,
    stored,
)
from yieldloom.llm.arrays import buffers
from yieldloom.llm.automaton import LANE_BYTES, LongestMatchAutomaton
from yieldloom.llm.backtracking import MIN_VECTORIZED_WORDS, BacktrackingEncoder
from yieldloom.llm.bpe import decode_documents, encode_documents, load_bpe, parse_bpe
from yieldloom.llm.queries import bpe_round_trip
from yieldloom.llm.tasks import read_vocabulary_file

EDGE_CASE_FRAGMENTS = [
    *"ast'lvred1 \n\t!.é²\xa0\x85\x1c　漢😀",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|end",
    "\U00010d50",
]


@pytest.fixture(scope="module")
def definition(spark):
    return read_vocabulary_file(spark, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_buffer(definition)


@pytest.fixture(scope="module")
def bpe(spark):
    return load_bpe(spark)


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_bpe_merge(word, merges):
    tokens = list(word)
    ranks = {pair: rank for rank, pair in enumerate(merges, 256)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        tokens[pos : pos + 2] = [rank]
    return tokens


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("n_words", [MIN_VECTORIZED_WORDS, 40 * MIN_VECTORIZED_WORDS])
def test_backtracking_matches_reference_bpe_for_random_merges(seed, n_words):
    rng = random.Random(seed)
    token_bytes = {byte: bytes([byte]) for byte in b"abc"[: 2 + seed % 2]}
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(
            list(token_bytes), [len(token) ** -3 for token in token_bytes.values()], k=2
        )
        if (
            token := token_bytes[left] + token_bytes[right]
        ) not in token_bytes.values():
            token_bytes[256 + len(merges)] = token
            merges.append((left, right))
    words = [
        b"".join(rng.choices(list(token_bytes.values()), k=rng.randint(1, 7)))
        for _ in range(n_words)
    ]
    ranks, offsets = BacktrackingEncoder(merges).encode(
        pa.array(words, pa.large_binary())
    )
    assert [ranks[a:b].tolist() for a, b in pairwise(offsets)] == [
        reference_bpe_merge(word, merges) for word in words
    ]


def test_automaton_finds_longest_match_at_every_offset_across_lanes():
    rng = random.Random(1)
    keys = {bytes([byte]) for byte in range(256)} | {
        bytes(rng.choices(b"ab", k=n % 14 + 1)) for n in range(900)
    }
    key_ids = {key: key_id for key_id, key in enumerate(sorted(keys))}
    strings = [
        bytes(rng.choices(b"ab", k=n))
        for n in (1, 0, 9, LANE_BYTES, LANE_BYTES + 3, 4 * LANE_BYTES + 99)
    ]
    matches = LongestMatchAutomaton(key_ids).find(
        *buffers(pa.array(strings, pa.large_binary()))
    )
    suffixes = (string[start:] for string in strings for start in range(len(string)))
    assert matches.tolist() == [
        key_ids[max((suffix[:n] for n in range(15) if suffix[:n] in keys))]
        for suffix in suffixes
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=30),
        max_size=12,
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(bpe, library, texts):
    ids = bpe.encode(make_text_batch(texts))
    assert ids.to_pylist() == expected_ids(library, texts)
    assert bpe.decode(ids).to_pylist() == texts


def test_pretokenization_matches_reference_tokenizer_across_unicode_ranges(
    bpe, library
):
    code_points = [
        code_point
        for code_point in range(0, 0x32400, 3)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(
            f"a{chr(code_point)}'s 1{chr(code_point)}"
            for code_point in code_points[start::50]
        )
        for start in range(50)
    ]
    assert bpe.encode(make_text_batch(texts)).to_pylist() == expected_ids(
        library, texts
    )


def test_encodes_very_long_words_without_splitting(bpe, library):
    rng = random.Random(2)
    random_words = (
        "".join(rng.choices(alphabet, k=40_000))
        for alphabet in ("etaoinshr", "漢字の文", "0123456789", "=-*")
    )
    texts = [
        "b" + "a" * 100_001,
        " " * 5_000 + "x",
        "\n" * 5_001,
        "=" * 30_000,
        *random_words,
    ]
    assert bpe.encode(make_text_batch(texts)).to_pylist() == expected_ids(
        library, texts
    )


def test_invalid_utf8_is_encoded_and_decodes_to_replacement_characters(bpe):
    ids = bpe.encode(
        pa.array(
            [b"caf\xc3", b"\xa9 \xff\xfe ok", b"x\xc2", b"\xa0y"], pa.large_binary()
        )
    )
    assert bpe.decode(ids).to_pylist() == ["caf�", "� �� ok", "x�", "�y"]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, bpe, library):
    id_lists = [
        np.random.default_rng(seed).integers(0, upper_bound, 40).tolist()
        for seed in range(20)
        for upper_bound in (256, 60_000)
    ]
    rows = [*enumerate([*id_lists, [50256], []]), (-1, None), (-2, [None, -7, 64])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), bpe
    )
    expected = [
        library.decode(ids, skip_special_tokens=False)
        for ids in [*id_lists, [50256], []]
    ]
    assert [text for _, text in values(decoded_df, "doc_id", "text")] == [
        "a",
        "",
        *expected,
    ]


def test_encodes_edge_case_rows_independently(spark, bpe, library):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 200_000), "twice", "twice"]
    doc_ids = [None, *range(1, len(texts) - 1), len(texts) - 2]
    encoded = to_records(
        encode_documents(
            documents(
                spark,
                texts,
                doc_ids,
                **make_conflicting_columns(len(texts), "ids", "words"),
            ),
            bpe,
        )
    )
    assert [row["ids"] for row in encoded] == expected_ids(library, texts)
    assert [(row["doc_id"], row["text"], row["words"]) for row in encoded] == [
        (doc_id, text, "mine") for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    assert (
        decode_documents(encode_documents(documents(spark, []), bpe), bpe).count() == 0
    )


def test_rejects_unsupported_tokenizers(spark, definition):
    with pytest.raises(ValueError, match="byte-level"):
        load_bpe(spark, "word_bpe_49k.json")
    reordered = json.loads(definition)
    reordered["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="older"):
        parse_bpe(json.dumps(reordered).encode())


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = stored(sample_dir, "documents")
    expected = [
        (
            row["doc_id"],
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids, False)),
        )
        for row, ids in zip(
            rows, expected_ids(library, [row["text"] for row in rows]), strict=True
        )
    ]
    result = bpe_round_trip(spark, sample_dir)
    assert values(result, *result.columns) == sorted(expected)
