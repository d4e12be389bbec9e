"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Hashable, Sequence
from functools import lru_cache

import numpy as np


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the ordered (left index, right index) pairs of one longest common subsequence."""
    return _align(list(enumerate(left)), list(enumerate(right)))


def _align(left: list[tuple], right: list[tuple]) -> list[tuple[int, int]]:
    """Align two lists of (index, item) pairs.

    Dropping items unique to one side and matching the common prefix and suffix resolves most cases.
    """
    common_items = {item for _, item in left} & {item for _, item in right}
    left, right = (
        [entry for entry in side if entry[1] in common_items] for side in (left, right)
    )
    prefix, suffix = [], []
    for matches in (suffix, prefix):
        while left and right and left[-1][1] == right[-1][1]:
            matches.append((left.pop()[0], right.pop()[0]))
        left.reverse()
        right.reverse()
    if len(left) == 1:
        prefix += _align(left, right)
    elif left and right:
        item_to_id = {item: item_id for item_id, item in enumerate(common_items)}
        left_ids, right_ids = (
            np.array([item_to_id[item] for _, item in side]) for side in (left, right)
        )
        mid = len(left) // 2
        split = int(
            np.argmax(
                _lengths(left_ids[:mid], right_ids)
                + _lengths(left_ids[mid:][::-1], right_ids[::-1])[::-1]
            )
        )
        prefix += _align(left[:mid], right[:split]) + _align(left[mid:], right[split:])
    return prefix + suffix[::-1]


def _lengths(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left_ids`` and each prefix of ``right_ids``.

    Uses a bit-parallel algorithm (Hyyrö, 2004): each row of the dynamic programming table is stored as one
    integer, with a zero bit wherever the length increases.
    """

    @lru_cache(maxsize=256)
    def get_match_mask(item_id: int) -> int:
        return int.from_bytes(
            np.packbits(right_ids == item_id, bitorder="little").tobytes(), "little"
        )

    row = full_mask = (1 << len(right_ids)) - 1
    for item_id in left_ids.tolist():
        matches = row & get_match_mask(item_id)
        row = ((row + matches) | (row - matches)) & full_mask
    increments = np.frombuffer(
        (row ^ full_mask).to_bytes(len(right_ids) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.cumsum(
            np.unpackbits(increments, count=len(right_ids), bitorder="little"),
            dtype=np.int64,
        ),
    )
