"""Language identification with segmentation-marginalised unigram models.

Each language has its own probabilities for the pieces of one fixed vocabulary. A text's likelihood is
summed over all of its segmentations, so it does not depend on the segmentation chosen by a tokenizer
trained mostly on one language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.arrays import as_bytes, segment_sums
from yieldloom.llm.lattice import MAX_LATTICE_BYTES, iter_lattices
from yieldloom.llm.sampling import sample_per_class
from yieldloom.llm.tasks import BATCH_BYTES, map_batches, text_slices, with_text_columns
from yieldloom.llm.trie import DoubleArrayTrie
from yieldloom.llm.vocabulary import Vocabulary
from yieldloom.llm.words import Words
from yieldloom.sources.scratch import scratch_folder, materialize_to_parquet

UNDETERMINED = "und"
PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})

# Smoothing weights for interpolating each model with the mean of all languages and the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.02, 0.001

_WORD_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "text": pa.binary(), "count": pa.float64()}
)
_PIECE_COUNT_SCHEMA = pa.schema({"cell": pa.int64(), "count": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per ``trie`` piece and one column per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    trie: DoubleArrayTrie

    def predict(self, texts: pa.LargeBinaryArray) -> dict:
        """Return the ``identify_language`` columns for a batch of texts. Each distinct word is scored once."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = Words(texts)
        distinct_words, word_indices = _normalize_words(words)
        word_scores = np.zeros((len(self.languages), len(distinct_words)))
        for word_slice, lattice in iter_lattices(
            self.trie, distinct_words, MAX_LATTICE_BYTES // -(-len(self.languages) // 4)
        ):
            word_scores[:, word_slice] = lattice.log_likelihoods(
                self.log_probabilities
            ).T
        text_scores = np.array(
            [
                segment_sums(scores[word_indices], words.offsets)
                for scores in word_scores
            ]
        )
        has_letters = (
            segment_sums(
                pc.binary_length(distinct_words).to_numpy()[word_indices], words.offsets
            )
            > 0
        )
        return {
            "lang_pred": np.where(
                has_letters,
                np.array(self.languages, object)[text_scores.argmax(0)],
                UNDETERMINED,
            ),
            "score": has_letters / np.exp(text_scores - text_scores.max(0)).sum(0),
        }


def fit_languages(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    max_documents: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities from ``text`` and ``lang`` using expectation-maximisation.

    Up to ``max_documents`` whole documents are sampled per language, based on a hash of ``doc_id``.
    Rows with a null language or blank text are ignored; if no rows remain, the model has no
    languages. Only the counts per piece and language are collected to the driver.
    """
    training_docs = labelled.select(
        "doc_id", F.col("lang").cast("string"), F.col("text").cast("string")
    )
    sample = sample_per_class(training_docs, "lang", max_documents)
    partial_counts = map_batches(
        sample.select("lang", "text"), _count_words, _WORD_COUNT_SCHEMA
    )
    with scratch_folder(labelled.sparkSession, "languages") as scratch_dir:
        word_counts = materialize_to_parquet(
            partial_counts.groupBy("lang", "text").agg(F.sum("count").alias("count")),
            f"{scratch_dir}/words",
        )
        languages = sorted(
            row.lang for row in word_counts.select("lang").distinct().collect()
        )
        vocab_size = len(vocabulary.surfaces)
        model = LanguageModel(
            languages,
            np.full((vocab_size, len(languages)), -np.log(vocab_size)),
            vocabulary.trie,
        )
        for _ in range(iterations if languages else 0):
            model = LanguageModel(
                languages,
                _smoothed_log_probabilities(_expected_counts(word_counts, model)),
                vocabulary.trie,
            )
    return model


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    The prior is uniform, and ties are broken alphabetically. Null texts, texts with no letters and a
    model with no languages give ``und`` and 0. Rows are scored independently, so duplicates are preserved
    and empty input gives empty output. The two output columns are overwritten if present; all others pass
    through. Time and memory are linear in the length of the longest text, even if it has no spaces.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        documents,
        lambda texts: broadcast_model.value.predict(texts),
        PREDICTION_SCHEMA,
        BATCH_BYTES,
    )


def _normalize_words(words: Words) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the distinct normalized words and each input word's index into them.

    Letters are lowercased, and each run of letters is prefixed with one space. Digits and punctuation
    carry little language signal and are removed, so a word with no letters becomes empty.
    """
    decoded = pa.array(
        [word.decode(errors="replace") for word in words.distinct.to_numpy(False)],
        pa.large_string(),
    )
    letter_runs = pc.replace_substring_regex(
        pc.utf8_lower(decoded), r"^\PL*|[^\pL\pM]\PL*", " "
    )
    normalized = as_bytes(pc.ascii_rtrim(letter_runs, " ")).dictionary_encode()
    return normalized.dictionary, normalized.indices.to_numpy()[words.ids]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Pre-aggregate normalized word counts, so a frequent word produces one row per language and batch."""
    for batch, texts in text_slices(batches, BATCH_BYTES):
        words = Words(texts)
        languages = batch["lang"].dictionary_encode()
        distinct_words, word_indices = _normalize_words(words)
        n_languages = len(languages.dictionary)
        flat_indices = (
            word_indices.astype(np.int64) * n_languages
            + languages.indices.to_numpy()[words.text_of]
        )
        flat_indices, counts = np.unique(
            flat_indices[pc.binary_length(distinct_words).to_numpy()[word_indices] > 0],
            return_counts=True,
        )
        word_ids, language_ids = np.divmod(flat_indices, n_languages)
        yield {
            "lang": languages.dictionary.take(language_ids),
            "text": distinct_words.take(word_ids),
            "count": counts,
        }


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language for ``word_counts`` under ``model`` (the E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        languages = pa.array(broadcast_model.value.languages)
        log_probabilities = broadcast_model.value.log_probabilities
        totals = np.zeros(log_probabilities.shape)
        for batch in batches:
            language_ids = pc.index_in(batch["lang"], languages).to_numpy()
            counts = batch["count"].to_numpy()
            for word_slice, lattice in iter_lattices(
                broadcast_model.value.trie, as_bytes(batch["text"])
            ):
                lattice.add_expected_uses(
                    totals,
                    log_probabilities,
                    language_ids[word_slice],
                    counts[word_slice],
                )
        yield {"cell": np.flatnonzero(totals), "count": totals[totals != 0]}

    piece_counts = (
        map_batches(word_counts, count_pieces, _PIECE_COUNT_SCHEMA)
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros_like(model.log_probabilities)
    counts.flat[piece_counts["cell"].to_numpy()] = piece_counts["count"].to_numpy()
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return smoothed log probabilities, so an unseen piece never rules out a language, whatever its training set size."""
    frequencies = counts / counts.sum(0)
    smoothing = _POOLED_SHARE * frequencies.mean(
        1, keepdims=True
    ) + _UNIFORM_SHARE / len(counts)
    return np.log((1 - _POOLED_SHARE - _UNIFORM_SHARE) * frequencies + smoothing)
