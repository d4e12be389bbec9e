"""Exact full-text statistics used by the quality rules and the quality classifier."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from zstandard import FORMAT_ZSTD1_MAGICLESS, ZstdCompressionParameters, ZstdCompressor

from yieldloom.llm.arrays import span_mask, is_duplicated, segment_sums
from yieldloom.llm.words import Words

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
# In UTF-8, every byte outside this range starts a new code point.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextStatistics:
    """Statistics for a batch of texts, each with one entry per text. Properties are computed lazily."""

    def __init__(self, texts: pa.LargeBinaryArray):
        self.texts: list[bytes] = texts.to_pylist()
        self.words = Words(texts)
        self.n_words = self.words.counts
        self.n_bytes = np.diff(self.words.text_offsets)

    @cached_property
    def byte_counts(self) -> np.ndarray:
        """Histogram of the 256 byte values in each text."""
        return np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in self.texts
            ]
        )

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the occurrences of any of ``byte_values`` in each text."""
        return self.byte_counts[:, list(byte_values)].sum(1)

    @property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words, excluding the whitespace between them."""
        return self.n_bytes - self.count(WHITESPACE_BYTES + UTF8_CONTINUATION_BYTES)

    @cached_property
    def lines(self) -> list[list[bytes]]:
        """Non-blank lines of each text, split on line feeds."""
        return [
            [line for line in text.split(b"\n") if line.strip(WHITESPACE_BYTES)]
            for text in self.texts
        ]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Number of lines that duplicate an earlier line in the same text."""
        return np.array([len(lines) - len(set(lines)) for lines in self.lines])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a word trigram that occurs more than once in the same text."""
        trigram_starts = self.words.windows(3)
        duplicate_starts = trigram_starts[
            is_duplicated(self.words.window_keys(trigram_starts, 3, per_text=True))
        ]
        return segment_sums(
            span_mask(len(self.words), duplicate_starts, duplicate_starts + 3),
            self.words.offsets,
        )


def compression_ratios(texts: list[bytes]) -> np.ndarray:
    """Return compressed size / original size, using Zstandard level 3 with a minimal header. Empty texts return 1."""
    params = ZstdCompressionParameters(
        compression_level=3, format=FORMAT_ZSTD1_MAGICLESS, write_content_size=0
    )
    compress = ZstdCompressor(compression_params=params).compress
    return np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )
