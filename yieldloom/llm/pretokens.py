"""Split texts into pre-tokens, the spans within which a byte-level tokenizer applies merges.

A pre-token is an added token, an English contraction, or a run of letters, digits, other non-whitespace
characters or whitespace. A non-whitespace run includes one preceding space, if present.
"""

import re
import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from yieldloom.llm.arrays import buffers, concat_ranges

# Suffixes that form a contraction after an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
_SPACE, _APOSTROPHE = b" '"


def split_texts(
    texts: pa.LargeBinaryArray, added_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return the byte offsets of all pre-tokens in ``texts``. Pre-tokens never cross text boundaries."""
    data, offsets = buffers(texts)
    added_starts, added_stops = _find_added_token_spans(data, offsets, added_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[np.concatenate([offsets, added_starts, added_stops])] = True

    char_classes = _classify_bytes(data)
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    _split_trailing_whitespace(is_start, data, char_classes, is_hard_boundary)
    _split_contractions(is_start, data, is_hard_boundary)
    is_start[concat_ranges(added_starts + 1, added_stops - added_starts - 1)] = False
    return np.flatnonzero(is_start)


def _find_added_token_spans(
    data: np.ndarray, offsets: np.ndarray, tokens: Iterable[bytes]
) -> np.ndarray:
    """Return the start and stop offsets of the added tokens in each text, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) or b"(?!)"
    )
    text_spans = (
        zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        if pattern.search(data)
        else ()
    )
    spans = [
        match.span()
        for start, stop in text_spans
        for match in pattern.finditer(data, start, stop)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _split_trailing_whitespace(
    is_start: np.ndarray,
    data: np.ndarray,
    char_classes: np.ndarray,
    is_hard_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next pre-token."""
    is_whitespace = char_classes == _WHITE
    last_indices = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_start[last_indices[data[last_indices] == _SPACE] + 1] = False
    while (is_continuation_byte := data[last_indices] & 0xC0 == 0x80).any():
        last_indices -= is_continuation_byte
    is_start[last_indices] = True


def _split_contractions(
    is_start: np.ndarray, data: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    """Where an apostrophe starts a pre-token, attach the contraction suffix from the following run to it."""
    apostrophes = np.flatnonzero((data == _APOSTROPHE) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. Invalid UTF-8 bytes are classified as ``_OTHER``."""
    char_classes = _classify_code_points(np.arange(256))[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = data[non_ascii].tobytes().decode(errors="surrogateescape")
    code_points = np.frombuffer(characters.encode("utf-32-le", "replace"), "<u4")
    char_classes[non_ascii] = np.repeat(
        _classify_code_points(code_points),
        np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right"),
    )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with ``tokenizers``, since Unicode versions disagree on letters. Cached per process."""
    class_cache = _char_class_cache()
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code_point in np.unique(
        code_points[class_cache[code_points] == _UNKNOWN]
    ).tolist():
        matches = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1
        )
        class_cache[code_point] = next(matches, _WHITE)
    return class_cache[code_points]


@cache
def _char_class_cache() -> np.ndarray:
    return np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
