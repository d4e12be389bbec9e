"""Compression-based quality rules: prose compresses moderately, spam far more and noise hardly at all."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldloom.llm.arrays import lengths_to_offsets, segment_sums
from yieldloom.llm.tasks import with_text_columns
from yieldloom.llm.text_statistics import SYMBOLS, TextStatistics, compression_ratios

QUALITY_RESULT_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    | {"base_failed": pa.bool_(), "kept": pa.bool_(), "reason": pa.string()}
    | {
        name: pa.float64()
        for name in ("compression_ratio", "repetitive_share", "incompressible_share")
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    ``bands`` lists (length in bytes, minimum compression ratio, maximum compression ratio) entries. Short
    prose compresses worse than long prose, so the bounds decrease with length. They are interpolated on a
    log scale between entries and held constant outside the listed range. The defaults leave a margin around
    Latin-script prose, whose ratio is about 0.55 at 1 kB and between 0.3 and 0.4 at 64 kB.

    Chunks of ``chunk_bytes`` are checked against the bounds for that length. This catches documents whose
    overall ratio masks a large amount of spam or noise: more than ``max_chunk_share`` of the chunks.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (128, 0.38, 1.05),
        (256, 0.36, 0.90),
        (512, 0.33, 0.78),
        (1_024, 0.30, 0.70),
        (4_096, 0.24, 0.62),
        (16_384, 0.20, 0.57),
        (65_536, 0.16, 0.54),
    )
    chunk_bytes: int = 1_024
    max_chunk_share: float = 0.34

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratios allowed for the given byte lengths."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_length = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_length, np.log(lengths), min_ratios), np.interp(
            log_length, np.log(lengths), max_ratios
        )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check each full ``text`` against ``rules`` and add the ``QUALITY_RESULT_SCHEMA`` columns, without a shuffle.

    ``base_failed`` means too few words or too many words in repeated trigrams. A document is ``kept``
    if it passes those checks and both compression checks; otherwise ``reason`` names the first failed rule.
    Values exactly at a threshold pass. Null texts are treated as empty and fail as too short. Rows are evaluated
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass through unless
    an output column overwrites them. Long texts are not truncated and use memory proportional to their length.
    """
    return with_text_columns(
        documents, partial(judge_texts, rules=rules), QUALITY_RESULT_SCHEMA
    )


def judge_texts(texts: pa.LargeBinaryArray, rules: QualityRules) -> dict:
    """Compute the ``apply_quality_rules`` output columns for a batch of texts."""
    stats = TextStatistics(texts)
    ratio = compression_ratios(stats.texts)
    min_ratio, max_ratio = rules.band(stats.n_bytes)
    repetitive_share, incompressible_share = _outlier_chunk_fractions(
        stats.texts, rules
    )
    violations = {
        "too_short": stats.n_words < rules.min_words,
        "repeated_words": 100 * stats.n_repeat_words
        > rules.max_repeat_percent * stats.n_words,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": repetitive_share + incompressible_share > rules.max_chunk_share,
    }
    return {
        "n_words": stats.n_words,
        "word_chars": stats.word_chars,
        "n_symbols": stats.count(SYMBOLS),
        "n_dup_lines": stats.n_dup_lines,
        "n_repeat_words": stats.n_repeat_words,
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": ~np.any(list(violations.values()), axis=0),
        "reason": np.select(
            list(violations.values()), np.array(list(violations), object), None
        ),
        "compression_ratio": ratio,
        "repetitive_share": repetitive_share,
        "incompressible_share": incompressible_share,
    }


def _outlier_chunk_fractions(
    texts: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's chunks with a compression ratio below and above the allowed range.

    The last chunk is end-aligned and may overlap the previous one. Texts shorter than one chunk have no chunks.
    """
    size = rules.chunk_bytes
    chunk_starts = [
        (
            [*range(0, len(text) - size, size), len(text) - size]
            if len(text) >= size
            else []
        )
        for text in texts
    ]
    ratios = compression_ratios(
        [
            text[start : start + size]
            for text, starts in zip(texts, chunk_starts, strict=True)
            for start in starts
        ]
    )
    n_chunks = np.array([len(starts) for starts in chunk_starts])
    min_ratio, max_ratio = rules.band(size)
    outlier_masks = ratios < min_ratio, ratios > max_ratio
    return tuple(
        segment_sums(mask, lengths_to_offsets(n_chunks)) / np.maximum(n_chunks, 1)
        for mask in outlier_masks
    )
