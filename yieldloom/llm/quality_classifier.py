"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.arrays import segment_sums
from yieldloom.llm.sampling import sample_per_class
from yieldloom.llm.tasks import map_batches, text_slices, with_text_columns
from yieldloom.llm.text_statistics import SYMBOLS, TextStatistics, compression_ratios

SCORE_SCHEMA = pa.schema({"score": pa.float64(), "predicted": pa.int32()})

# Prevents a feature that was constant in training from dominating the score when it varies at inference.
_MIN_VARIANCE = 1e-3
_MOMENT_SCHEMA = pa.schema(
    {"quality": pa.int32(), "cell": pa.int32(), "total": pa.float64()}
)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the covariance's inverse Cholesky factor, computed at fit time."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            1
        )
        return (
            self.log_prior
            + np.log(self.whitening.diagonal()).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted distributions for poor and good documents. A class with no training examples is None."""

    poor: Gaussian | None
    good: Gaussian | None

    def predict(self, texts: pa.LargeBinaryArray) -> dict:
        """Compute the ``score_quality`` output columns for a batch of texts."""
        if self.poor and self.good:
            features = text_features(texts)
            score = np.exp(
                -np.logaddexp(
                    0, self.poor.log_density(features) - self.good.log_density(features)
                )
            )
        else:
            score = np.full(len(texts), 0.0 if self.poor else 1.0 if self.good else 0.5)
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    pooling: float = 0.3,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model on the ``documents`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled per class to bound the broadcast size. Other labels, and
    those with no matching document, are ignored. Moments are pre-aggregated within each task. Each class's
    covariance is then shrunk by ``pooling`` towards the mean of both covariances, and by ``shrinkage`` towards
    that mean's diagonal. Priors are estimated from all valid labels, before sampling.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    label_counts = dict(valid_labels.groupBy("quality").count().collect())
    sampled_labels = F.broadcast(
        sample_per_class(valid_labels, "quality", max_examples)
    )
    examples = documents.select("doc_id", F.col("text").cast("string")).join(
        sampled_labels, "doc_id"
    )
    moment_rows = (
        map_batches(examples, _sum_moments, _MOMENT_SCHEMA)
        .groupBy("quality", "cell")
        .sum("total")
        .collect()
    )

    means, covariances = {}, {}
    for quality in {row.quality for row in moment_rows}:
        totals = np.array(
            [total for label, _, total in sorted(moment_rows) if label == quality]
        )
        moments = totals.reshape(-1, round(len(totals) ** 0.5)) / totals[0]
        means[quality] = moments[0, 1:]
        covariances[quality] = moments[1:, 1:] - np.outer(
            moments[0, 1:], moments[0, 1:]
        )
    gaussians = {}
    for quality, covariance in covariances.items():
        pooled = sum(covariances.values()) / len(covariances)
        blended = (1 - shrinkage) * ((1 - pooling) * covariance + pooling * pooled)
        cholesky_factor = np.linalg.cholesky(
            blended + np.diag(shrinkage * pooled.diagonal() + _MIN_VARIANCE)
        )
        gaussians[quality] = Gaussian(
            means[quality],
            np.linalg.inv(cholesky_factor),
            np.log(label_counts[quality]),
        )
    return QualityModel(gaussians.get(0), gaussians.get(1))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and ``predicted``, 1 if ``score >= 0.5``.

    Null texts are scored as empty strings. A model trained on one class always predicts that class, and
    a model trained on no examples scores 0.5. Rows are scored independently, so duplicates are preserved and no
    shuffle is needed. Empty input gives empty output. Other columns pass through unless an output column
    overwrites them. Long texts are not truncated and use memory proportional to their length.
    """
    return with_text_columns(documents, model.predict, SCORE_SCHEMA)


def text_features(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return one feature row per text, with sizes log-transformed and ratios arcsine-transformed towards normality."""
    stats = TextStatistics(texts)
    words = stats.words
    n_words = stats.n_words
    n_bytes = stats.n_bytes
    n_lines = np.array([len(lines) for lines in stats.lines])
    lengths = words.stops - words.starts
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.stops - 1]
    capitalised = np.isin(first_bytes, list(string.ascii_uppercase.encode()))
    ends_sentence = np.isin(last_bytes, list(b".!?"))
    starts_sentence = np.roll(ends_sentence, 1)
    starts_sentence[words.offsets[:-1][n_words > 0]] = True
    term_keys, term_counts = np.unique(
        words.window_keys(words.windows(1), 1, per_text=True), return_counts=True
    )
    term_offsets = np.searchsorted(
        term_keys, np.arange(len(texts) + 1) * len(words.distinct)
    )

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return _arcsine_ratio(segment_sums(mask, words.offsets), n_words)

    charsets = (
        SYMBOLS.decode(),
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
        "!?",
        "aeiou",
    )
    features = [
        np.log1p(n_words),
        np.log((stats.word_chars + 5) / (n_words + 1)),
        np.log((n_words + 1) / (n_lines + 1)),
        np.log(compression_ratios(stats.texts)),
        *(
            _arcsine_ratio(stats.count(charset.encode()), n_bytes)
            for charset in charsets
        ),
        _arcsine_ratio(
            np.square(stats.byte_counts, dtype=float).sum(1) - n_bytes,
            n_bytes * (n_bytes - 1.0),
        ),
        *map(
            compute_word_ratio,
            (
                lengths == 1,
                lengths <= 3,
                lengths >= 15,
                ends_sentence,
                last_bytes == ord(","),
            ),
        ),
        compute_word_ratio(capitalised & ~starts_sentence),
        compute_word_ratio(starts_sentence & ~capitalised & (first_bytes < 0x80)),
        _arcsine_ratio(np.diff(term_offsets), n_words),
        _arcsine_ratio(
            segment_sums(term_counts * (term_counts - 1.0), term_offsets),
            n_words * (n_words - 1.0),
        ),
        _arcsine_ratio(stats.n_repeat_words, n_words),
        _arcsine_ratio(stats.n_dup_lines, n_lines),
    ]
    return np.column_stack(features)


def _arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))


def _sum_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Accumulate the feature Gram matrix per class. A leading column of ones adds the count and the feature sums."""
    gram_matrices = {}
    for rows, texts in text_slices(batches):
        features = np.insert(text_features(texts), 0, 1, axis=1)
        labels = rows["quality"].to_numpy()
        for quality in np.unique(labels):
            class_features = features[labels == quality]
            gram_matrices[quality] = (
                gram_matrices.get(quality, 0) + class_features.T @ class_features
            )
    for quality, gram in gram_matrices.items():
        yield {
            "quality": np.full(gram.size, quality),
            "cell": np.arange(gram.size),
            "total": gram.ravel(),
        }
