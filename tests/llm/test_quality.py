"""Tests for the quality rules and the quality classifier. All low-quality text is synthetic."""

import base64
import math
import random
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import zstandard

from tests.helpers import assert_tables_equal, to_records, values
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
from yieldloom.llm.quality_classifier import fit_quality, score_quality, text_features
from yieldloom.llm.quality_rules import QualityRules, apply_quality_rules, judge_texts
from yieldloom.llm.queries import quality_rules, quality_scores
from yieldloom.plain_sql import statement

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_noise(n_words):
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def get_rejection_reasons(*texts):
    return judge_texts(make_text_batch(texts), QualityRules())["reason"].tolist()


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_counts_match_sql_and_good_documents_pass_compression_bands(spark, sample_dir):
    result_df = quality_rules(spark, sample_dir)
    assert_tables_equal(
        result_df.select("doc_id", *COUNT_COLUMNS),
        query_documents(statement("text_counts"), sample_dir),
    )
    high_quality_ids = {
        row["doc_id"] for row in stored(sample_dir, "labels") if row["quality"]
    }
    assert high_quality_ids.isdisjoint(
        values(result_df.filter("NOT kept AND NOT base_failed"), "doc_id")
    )


def verdict_by_hand(text):
    def compression_ratio(data):
        # Exclude the frame's 4-byte magic number, which is independent of the text.
        return (
            len(zstandard.ZstdCompressor(3, write_content_size=False).compress(data))
            - 4
        ) / len(data)

    def is_in_band(data):
        bands = QualityRules().bands
        size = min(max(len(data), bands[0][0]), bands[-1][0])
        left_band, right_band = next(
            pair for pair in pairwise(bands) if size <= pair[1][0]
        )
        weight = math.log(size / left_band[0], right_band[0] / left_band[0])
        min_ratio, max_ratio = (
            left_band[i] + weight * (right_band[i] - left_band[i]) for i in (1, 2)
        )
        return min_ratio <= compression_ratio(data) <= max_ratio

    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    data = text.encode()
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    chunks = [
        data[: i + 1_024][-1_024:]
        for i in range(0, len(data), 1_024)
        if len(data) >= 1_024
    ]
    passed = (
        not base_failed
        and is_in_band(data)
        and sum(not is_in_band(chunk) for chunk in chunks) <= 0.34 * len(chunks)
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return (
        *counts,
        base_failed,
        passed,
        pytest.approx(compression_ratio(data), rel=0.02),
    )


def test_rules_match_python_reference(spark, sample_dir):
    texts = [row["text"] for row in stored(sample_dir, "documents")]
    texts += [
        f"{generate_prose(n, 900)} {generate_noise(n)}" for n in range(0, 600, 40)
    ]
    rows = to_records(apply_quality_rules(documents(spark, texts)))
    assert [
        (*map(row.get, (*COUNT_COLUMNS, "kept", "compression_ratio")),) for row in rows
    ] == [*map(verdict_by_hand, texts)]
    assert any(not row["kept"] and not row["base_failed"] for row in rows)


def test_each_rule_reports_its_rejection_reason():
    repetitive_text = " ".join(f"item{n // 9} {'x' * 40}{n % 9}" for n in range(900))
    mixed_text = f"{generate_noise(300)} {repetitive_text[:5_000]}"
    texts = (
        generate_prose(1, 49),
        "buy it now " * 40,
        repetitive_text,
        generate_noise(300),
        mixed_text,
    )
    assert get_rejection_reasons(*texts) == [
        "too_short",
        "repeated_words",
        "repetitive",
        "incompressible",
        "odd_chunks",
    ]


def test_prose_passes_at_every_length():
    assert (
        get_rejection_reasons(
            *(generate_prose(size, size) for size in (50, 200, 1_000, 20_000, 400_000))
        )
        == [None] * 5
    )


def test_allows_at_most_half_of_words_to_repeat():
    texts = [
        f"{generate_prose(1, 25)} {generate_prose(2, size)} {generate_prose(1, 25)}"
        for size in (50, 49)
    ]
    assert get_rejection_reasons(*texts) == [None, "repeated_words"]


def test_rules_handle_edge_case_and_duplicate_rows(spark):
    texts = [None, "", "é# b\n \n \né# b\nb é#\r\nb é#", "a a a a", "a a a a"]
    df = documents(
        spark,
        texts,
        [None, 1, 2, 3, 3],
        **make_conflicting_columns(5, "n_words", "kept", "other"),
    )
    assert [
        (*map(row.get, COUNT_COLUMNS), row["kept"], row["other"])
        for row in to_records(apply_quality_rules(df))
    ] == [
        (0, 0, 0, 0, 0, True, False, "mine"),
        (0, 0, 0, 0, 0, True, False, "mine"),
        (8, 12, 4, 1, 8, True, False, "mine"),
        (4, 4, 0, 0, 4, True, False, "mine"),
        (4, 4, 0, 0, 4, True, False, "mine"),
    ]
    assert to_records(apply_quality_rules(documents(spark, []))) == []


def test_classifier_has_high_recall_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored(sample_dir, "labels")
    }
    rows = to_records(quality_scores(spark, sample_dir))
    assert len(rows) == len(stored(sample_dir, "documents"))
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def reference_features(text):
    def arcsine_ratio(count, total):
        return math.asin(math.sqrt(count / max(total, 1)))

    def arcsine_collision_probability(items):
        return arcsine_ratio(
            sum(n * (n - 1) for n in Counter(items).values()),
            len(items) * (len(items) - 1),
        )

    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    data = text.encode()
    word_sizes = [len(word.encode()) for word in words]
    ends_sentence = [word[-1] in ".!?" for word in words]
    initials = list(
        zip((word[0] for word in words), [True, *ends_sentence], strict=False)
    )
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    compressed = zstandard.ZstdCompressor(3, write_content_size=False).compress(data)
    char_classes = (
        "#*$%&|<>",
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
        "!?",
        "aeiou",
    )
    word_category_counts = (
        word_sizes.count(1),
        sum(size <= 3 for size in word_sizes),
        sum(size >= 15 for size in word_sizes),
        sum(ends_sentence),
        sum(word.endswith(",") for word in words),
        sum(
            "A" <= initial <= "Z" and not starts_sentence
            for initial, starts_sentence in initials
        ),
        sum(
            starts_sentence and initial.isascii() and not "A" <= initial <= "Z"
            for initial, starts_sentence in initials
        ),
        len(set(words)),
    )
    return [
        math.log(len(words) + 1),
        math.log((len("".join(words)) + 5) / (len(words) + 1)),
        math.log((len(words) + 1) / (len(lines) + 1)),
        math.log((len(compressed) - 4) / len(data)) if data else 0,
        *(
            arcsine_ratio(sum(map(text.count, char_class)), len(data))
            for char_class in char_classes
        ),
        arcsine_collision_probability(data),
        *(arcsine_ratio(count, len(words)) for count in word_category_counts),
        arcsine_collision_probability(words),
        arcsine_ratio(
            len(
                {
                    i + offset
                    for i, trigram in enumerate(trigrams)
                    if trigram_counts[trigram] > 1
                    for offset in range(3)
                }
            ),
            len(words),
        ),
        arcsine_ratio(len(lines) - len(set(lines)), len(lines)),
    ]


def test_features_match_python_reference(sample_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in stored(sample_dir, "documents")),
        generate_noise(50),
        "",
    ]
    actual = text_features(make_text_batch(texts))
    expected = np.array([reference_features(text or "") for text in texts])
    # The compression ratio (index 3) needs a wider tolerance: zstandard's two APIs use slightly different settings.
    assert np.allclose(actual[:, 3], expected[:, 3], atol=0.02)
    assert np.allclose(np.delete(actual, 3, axis=1), np.delete(expected, 3, axis=1))


def test_scores_match_regularised_gaussian_posteriors(spark):
    # Use arbitrary labels so that the scores do not saturate at 0 or 1.
    texts = [generate_prose(n, 40 + n) for n in range(90)]
    true_labels = np.arange(90) % 3 > 0
    labels_df = labels(
        spark, [*enumerate(true_labels.astype(int).tolist()), (None, None), (0, 7)]
    )
    df = documents(
        spark, texts, **make_conflicting_columns(90, "quality", "score", "predicted")
    )
    model = fit_quality(df, labels_df, pooling=0.25, shrinkage=0.5)

    features = text_features(make_text_batch(texts))
    densities = []
    covariances = [
        np.cov(features[true_labels == label].T, bias=True) for label in (0, 1)
    ]
    for label, class_cov in enumerate(covariances):
        pooled_cov = sum(covariances) / 2
        covariance = (0.75 * class_cov + 0.25 * pooled_cov) / 2 + np.diag(
            pooled_cov.diagonal() / 2 + 1e-3
        )
        deviations = features - features[true_labels == label].mean(0)
        mahalanobis_sq = (deviations * np.linalg.solve(covariance, deviations.T).T).sum(
            1
        )
        densities.append(
            (true_labels == label).mean()
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    scores = [row["score"] for row in to_records(score_quality(df, model))]
    assert scores == pytest.approx(densities[1] / sum(densities))

    edge_cases = [*EDGE_CASE_TEXTS, "same", "same", generate_prose(1, 300_000)]
    rows = to_records(
        score_quality(documents(spark, edge_cases, [None] * len(edge_cases)), model)
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert len(rows) == len(edge_cases) and rows[0]["score"] == pytest.approx(
        rows[1]["score"]
    )
    assert to_records(score_quality(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("known", "expected"),
    [([], (0.5, 1)), ([(0, 0), (99, 1)], (0, 0)), ([(0, 1)], (1, 1))],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, expected):
    df = documents(spark, ["some text", None])
    model = fit_quality(df, labels(spark, known))
    assert values(score_quality(df, model), "score", "predicted") == [expected] * 2
