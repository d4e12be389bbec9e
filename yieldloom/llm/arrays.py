"""Array arithmetic for the inside of tasks.

A list of lists is kept flat, with ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Texts as UTF-8 byte strings. Null becomes empty."""
    strings = texts.cast(pa.large_binary()).fill_null(b"")
    return strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings


def buffers(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``strings``, not copied, and their offsets."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The byte strings between consecutive byte ``offsets`` of ``data``."""
    parts = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, parts)


def iter_slices(strings: pa.LargeBinaryArray, max_bytes: int) -> Iterator[slice]:
    """Consecutive slices that cover ``strings``. Only a single string can exceed ``max_bytes``."""
    _, offsets = buffers(strings)
    start = 0
    while start < len(strings):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 if it is empty. No sum depends on the lists around it."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values.dtype, np.int64)
    )
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=totals.dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all ``columns``."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    twins = np.flatnonzero(ordered[1:] == ordered[:-1])
    repeated = np.zeros(len(keys), bool)
    repeated[order[twins]] = repeated[order[twins + 1]] = True
    return repeated


def span_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` places lies in any of the half-open spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
