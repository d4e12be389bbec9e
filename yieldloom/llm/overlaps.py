"""Pairwise intersection sizes between two collections of sets, computed in chunks of bounded size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from yieldloom.llm.arrays import concat_ranges, run_offsets

_STRIP_CELLS = 2**20
# Values found in more than 1 in N sets are counted by matrix multiplication; rarer ones use an inverted index.
_COMMON_VALUE_THRESHOLD = 16


def iter_intersection_sizes(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield consecutive slices of ``left``, each with its matrix of intersection sizes against all ``right`` sets."""
    left_rows, left_values = _entries(left)
    right_rows, right_values = _entries(right)
    order = np.argsort(right_values)
    right_rows = right_rows[order]
    right_values = right_values[order]
    posting_starts = np.searchsorted(right_values, left_values)
    frequencies = np.searchsorted(right_values, left_values, "right") - posting_starts

    is_common = frequencies * _COMMON_VALUE_THRESHOLD > len(right)
    common_values = np.unique(left_values[is_common])
    n_postings = np.where(is_common, 0, frequencies)
    right_matrix = _incidence_matrix(
        len(right), right_rows, right_values, common_values
    ).T
    cells_per_row = (
        np.bincount(left_rows, n_postings, len(left)) + len(right) + len(common_values)
    )
    for start, stop in pairwise(run_offsets(np.cumsum(cells_per_row) // _STRIP_CELLS)):
        chunk = slice(*np.searchsorted(left_rows, [start, stop]))
        n_rows = stop - start
        rows = left_rows[chunk] - start
        pair_indices = (
            np.repeat(rows, n_postings[chunk]) * len(right)
            + right_rows[concat_ranges(posting_starts[chunk], n_postings[chunk])]
        )
        rare_counts = np.bincount(pair_indices, minlength=n_rows * len(right)).reshape(
            n_rows, len(right)
        )
        yield slice(start, stop), rare_counts + _incidence_matrix(
            n_rows, rows, left_values[chunk], common_values
        ) @ right_matrix


def _entries(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``sets`` into parallel arrays of set indices and values."""
    return (
        np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy()),
        sets.flatten().to_numpy(),
    )


def _incidence_matrix(
    n_rows: int, rows: np.ndarray, values: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Build a binary matrix marking which ``columns`` values each row contains. ``columns`` must be ascending."""
    matrix = np.zeros((n_rows, len(columns)), np.float32)
    has_column = np.isin(values, columns)
    matrix[rows[has_column], np.searchsorted(columns, values[has_column])] = 1
    return matrix
