"""Word shingle sets, with Chosen Path hashing and exact Jaccard similarity."""

import numpy as np

from yieldloom.llm.arrays import mix64, concat_ranges, run_offsets
from yieldloom.llm.words import Words

# For sampling, each shingle maps to a point on a hash ring of this many bits. The higher bits hold the set id.
_POINT_BITS = 40
_CIRCLE = 1 << _POINT_BITS
# Maximum number of cells of the set-by-shingle matrix to materialise at once when counting intersections.
_MAX_MATRIX_CELLS = 2**22


class ShingleSets:
    """The set of ``width``-word shingles for each text in a batch."""

    def __init__(self, words: Words, width: int):
        window_starts = words.windows(width)
        points = (
            words.window_hashes(window_starts, width) >> (64 - _POINT_BITS)
        ).astype(np.int64)
        self._keys = _sorted_unique(
            words.text_of[window_starts] << _POINT_BITS | points
        )
        self._offsets = np.searchsorted(
            self._keys, np.arange(len(words.counts) + 1) << _POINT_BITS
        )

    def extend(
        self, set_ids: np.ndarray, paths: np.ndarray, rate: float, levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend ``paths`` by ``levels`` levels. ``set_ids`` gives each path's set and must be sorted ascending.

        Each path hashes to a position on the ring. A set of n shingles extends the path with every shingle in
        the next ``rate / n`` of the ring, so sampling of shared shingles is coordinated across sets.
        Returns the hashes of the extended paths and their offsets per set.
        """
        sizes = np.diff(self._offsets)
        set_ids, paths = set_ids[sizes[set_ids] > 0], paths[sizes[set_ids] > 0].astype(
            np.uint64
        )
        for _ in range(levels):
            arc_start = (mix64(paths) >> (64 - _POINT_BITS)).astype(np.int64)
            arc_end = arc_start + (
                np.minimum(rate / sizes[set_ids], 1) * _CIRCLE
            ).astype(np.int64)
            start = np.searchsorted(self._keys, set_ids << _POINT_BITS | arc_start)
            stop = (
                np.searchsorted(self._keys, set_ids << _POINT_BITS | arc_end % _CIRCLE)
                + arc_end // _CIRCLE * sizes[set_ids]
            )
            set_ids = np.repeat(set_ids, stop - start)
            paths = np.repeat(paths, stop - start)
            sampled_idx = (
                self._offsets[set_ids]
                + (concat_ranges(start, stop - start) - self._offsets[set_ids])
                % sizes[set_ids]
            )
            paths = mix64(paths ^ mix64(self._keys[sampled_idx] % _CIRCLE))
        return paths.view(np.int64), np.searchsorted(set_ids, np.arange(len(sizes) + 1))


def shingle_hashes(words: Words, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text."""
    window_starts = words.windows(width)
    hashes_per_text = np.split(
        words.window_hashes(window_starts, width),
        np.searchsorted(window_starts, words.offsets[1:-1]),
    )
    return list(map(_sorted_unique, hashes_per_text))


def jaccard_matrix(
    words: Words, width: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the shingle sets of the ``left`` and ``right`` texts."""
    window_starts = words.windows(width)
    n_texts = len(words.counts)
    _, shingle_ids = np.unique(
        words.window_keys(window_starts, width), return_inverse=True
    )
    shingle_ids, text_idx = np.divmod(
        _sorted_unique(shingle_ids * n_texts + words.text_of[window_starts]), n_texts
    )
    sizes = np.bincount(text_idx, minlength=n_texts)

    is_shared = np.bincount(shingle_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_idx = text_idx[is_shared[shingle_ids]]
    intersections = np.zeros((len(left), len(right)))
    n_columns = is_shared.sum()
    step = _MAX_MATRIX_CELLS // n_texts
    for start in range(0, n_columns, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((n_texts, min(step, n_columns - start)), np.float32)
        incidence[text_idx[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / np.maximum(
        np.add.outer(sizes[left], sizes[right]) - intersections, 1
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For mostly distinct integers, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]
