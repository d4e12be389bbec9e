"""Tests for word tokenisation, window keys, batch slicing and stratified sampling."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_batch, generate_prose, words_of
from yieldloom.llm.arrays import iter_slices
from yieldloom.llm.sampling import sample_per_class
from yieldloom.llm.words import Words


@settings(derandomize=True, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab \n\x0b\x1cé")),
    st.integers(0, 3),
)
def test_splits_words_on_ascii_whitespace(texts, offset):
    words = Words(make_text_batch(texts)[offset:])
    assert [word.decode() for word in words.strings.to_pylist()] == [
        w for t in texts[offset:] for w in words_of(t)
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts[offset:]]


def test_wide_window_keys_are_equal_iff_windows_are_equal():
    texts = [
        generate_prose(1, 3_000),
        generate_prose(2, 40) + " " + generate_prose(1, 500),
        "too short",
    ]
    words = Words(make_text_batch(texts))
    windows = [
        tuple(doc_words[i : i + 13])
        for doc_words in map(words_of, texts)
        for i in range(len(doc_words) - 12)
    ]
    keys = words.window_keys(words.windows(13), 13).tolist()
    assert (
        len(set(zip(windows, keys, strict=True)))
        == len(set(windows))
        == len(set(keys))
        < len(keys)
    )


def test_slices_cover_all_texts_without_splitting_any():
    texts = make_text_batch(["a" * size for size in (3, 3, 20, 0, 5, 1)])
    assert [
        (batch_slice.start, batch_slice.stop) for batch_slice in iter_slices(texts, 6)
    ] == [(0, 2), (2, 3), (3, 6)]


def test_sample_caps_large_classes_and_keeps_small_ones_regardless_of_partitioning(
    spark,
):
    df = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', if(id > 9, 'hot', NULL)) AS kind"
    )
    sample = values(sample_per_class(df, "kind", 200), "doc_id", "kind")
    class_counts = Counter(kind for _, kind in sample)
    assert (
        class_counts.keys() == {"rare", "hot"}
        and class_counts["rare"] == 7
        and 170 < class_counts["hot"] <= 200
    )
    assert (
        values(sample_per_class(df.repartition(3), "kind", 200), "doc_id", "kind")
        == sample
    )
