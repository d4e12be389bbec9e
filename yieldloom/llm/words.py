"""Whitespace tokenization and word n-grams for a batch of texts.

A word is a maximal run of characters other than ASCII whitespace: space and U+0009 to U+000D.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from yieldloom.llm.arrays import (
    buffers,
    from_buffers,
    mix64,
    parent_indices,
    concat_ranges,
)

# Base of the polynomial n-gram hash. Any odd number with well-distributed bits works.
_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:stops[w]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.LargeBinaryArray):
        self.data, self.text_offsets = buffers(texts)
        in_word = ~is_whitespace(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.offsets)

    @cached_property
    def strings(self) -> pa.LargeBinaryArray:
        """The words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        return from_buffers(self.data, boundaries).take(np.arange(0, 2 * len(self), 2))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def distinct(self) -> pa.LargeBinaryArray:
        """The vocabulary of distinct words in the batch."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in ``distinct``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.distinct.to_numpy(False)), np.uint64
        )[self.ids]

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the index of the first word of every n-gram. N-grams never cross text boundaries."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def window_hashes(self, start_indices: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return 64-bit hashes, stable across batches, of the n-grams at ``start_indices``."""
        hashes = np.zeros(len(start_indices), np.uint64)
        for offset in range(ngram_size):
            hashes *= _HASH_BASE
            hashes += self.hashes[offset:][start_indices]
        return mix64(hashes)

    def window_keys(
        self, start_indices: np.ndarray, ngram_size: int, per_text: bool = False
    ) -> np.ndarray:
        """Encode n-grams as integer keys, unique per distinct n-gram or, if ``per_text``, per text and n-gram.

        The keys are collision-free, but are not comparable across calls.
        """
        keys = (
            self.text_of[start_indices]
            if per_text
            else np.zeros(len(start_indices), np.int64)
        )
        vocab_size = len(self.distinct)
        for offset in range(ngram_size):
            if (int(keys.max(initial=0)) + 1) * vocab_size >= 2**63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * vocab_size + self.ids[offset:][start_indices]
        return keys
