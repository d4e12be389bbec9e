"""Tests for language identification."""

import math
import re

import numpy as np
import pytest

from tests.helpers import to_records, values
from tests.llm.corpus import (
    SYLLABLES,
    make_text_batch,
    make_conflicting_columns,
    documents,
    generate_prose,
    stored,
)
from yieldloom.llm.language import LanguageModel, fit_languages, identify_language
from yieldloom.llm.queries import language_id

# Three synthetic languages; one uses a script that the vocabulary only covers through byte fallback.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ko mu zi ta pé ñu ri".split(),
    "cc": "ᚠᚢ ᚦᚨ ᚱᚲ ᚷ".split(),
}


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")
    }
    rows = to_records(language_id(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert (
        len(rows) == len(true_labels)
        and 0.15 < len(is_correct) / len(rows) < 0.25
        and np.mean(is_correct) > 0.98
    )
    assert all(0.25 <= row["score"] <= 1 for row in rows)


def test_fitting_and_scoring_match_exhaustive_segmentation(spark, vocabulary):
    # If a byte token and a text token have the same surface form, use the text token's ID.
    token_ids = {
        vocabulary.surfaces[n]: n
        for n in np.argsort(~vocabulary.is_byte, kind="stable").tolist()
    }

    def list_segmentations(word):
        prefix_lengths = [
            length for length in range(1, len(word) + 1) if word[:length] in token_ids
        ]
        return (
            [
                [token_ids[word[:length]], *rest]
                for length in prefix_lengths
                for rest in list_segmentations(word[length:])
            ]
            if word
            else [[]]
        )

    def iter_weighted_segmentations(text, token_probs):
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            yield [
                (segmentation, math.prod(token_probs[segmentation]))
                for segmentation in list_segmentations(f" {word}".encode())
            ]

    training_texts = {
        "aa": "The hen ate, then the ant. 12",
        "bb": "Ñu te ata té; the ñu",
    }
    vocab_size = len(vocabulary.surfaces)
    token_probs = np.full((2, vocab_size), 1 / vocab_size)
    for _ in range(2):
        counts = np.zeros((2, vocab_size))
        for language, text in enumerate(training_texts.values()):
            for segmentations in iter_weighted_segmentations(
                text, token_probs[language]
            ):
                for segmentation, weight in segmentations:
                    np.add.at(
                        counts[language],
                        segmentation,
                        weight / sum(weight for _, weight in segmentations),
                    )
        unsmoothed_probs = counts / counts.sum(1, keepdims=True)
        token_probs = (
            0.979 * unsmoothed_probs
            + 0.02 * unsmoothed_probs.mean(0)
            + 0.001 / vocab_size
        )
    model = fit_languages(
        documents(spark, list(training_texts.values()), lang=list(training_texts)),
        vocabulary,
        iterations=2,
    )
    assert np.allclose(model.log_probabilities, np.log(token_probs.T))

    for text in ("the", "then té", "Ñu-ant the", "zoo hen"):
        likelihoods = [
            math.prod(
                sum(weight for _, weight in segmentations)
                for segmentations in iter_weighted_segmentations(text, probs)
            )
            for probs in token_probs
        ]
        predicted = [
            column[0] for column in model.predict(make_text_batch([text])).values()
        ]
        assert predicted == [
            list(training_texts)[np.argmax(likelihoods)],
            pytest.approx(max(likelihoods) / sum(likelihoods)),
        ]


def test_training_and_scoring_handle_edge_cases(spark, vocabulary):
    training_examples = [
        (generate_prose(n, 60, syllables), language)
        for language, syllables in LANGUAGES.items()
        for n in range(5)
    ]
    training_examples += [
        (None, "aa"),
        ("", "dd"),
        ("123", "ee"),
        (generate_prose(9, 60), None),
        training_examples[0],
    ]
    texts, labels = zip(*training_examples, strict=True)
    model = fit_languages(
        documents(
            spark,
            texts,
            lang=labels,
            **make_conflicting_columns(len(texts), "count", "level"),
        ),
        vocabulary,
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert np.allclose(np.exp(model.log_probabilities).sum(0), 1)

    misleading_prefix_text = (
        generate_prose(1, 20_000) + " " + generate_prose(2, 100_000, LANGUAGES["bb"])
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + ́3 😀", "und"),
        ("KOMU!!", "bb"),
        ("ᚦᚨᚷ", "cc"),
        ("ᚦᚨᚷ", "cc"),
    ]
    texts, expected = zip(*cases, (misleading_prefix_text, "bb"), strict=True)
    docs_df = documents(
        spark,
        texts,
        [None, 1, 2, 3, 4, 4, 5],
        **make_conflicting_columns(len(texts), "lang_pred", "score"),
    )
    rows = to_records(identify_language(docs_df, model))
    assert [row["lang_pred"] for row in rows] == list(expected)
    assert [round(row["score"]) for row in rows] == [0, 0, 0, 1, 1, 1, 1]
    assert to_records(identify_language(documents(spark, []), model)) == []


def test_predicts_undetermined_without_training_data(spark, vocabulary):
    model = fit_languages(documents(spark, [], lang=[]), vocabulary)
    assert values(
        identify_language(documents(spark, ["word"]), model), "lang_pred", "score"
    ) == [("und", 0)]


def test_ties_resolve_to_first_language(vocabulary):
    model = LanguageModel(
        ["aa", "bb"], np.full((len(vocabulary.surfaces), 2), -9.0), vocabulary.trie
    )
    assert [
        column.tolist() for column in model.predict(make_text_batch(["word"])).values()
    ] == [["aa"], [0.5]]
