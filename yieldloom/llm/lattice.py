"""Lattices representing all segmentations of a batch of strings into vocabulary pieces."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from yieldloom.llm.arrays import (
    buffers,
    span_mask,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    iter_slices,
    segment_sums,
)
from yieldloom.llm.trie import DoubleArrayTrie

# A lattice over this many bytes of text uses tens of megabytes of memory.
MAX_LATTICE_BYTES = 2**17


def iter_lattices(
    trie: DoubleArrayTrie,
    strings: pa.LargeBinaryArray,
    max_bytes: int = MAX_LATTICE_BYTES,
) -> Iterator[tuple[slice, "Lattice | LongLattice"]]:
    """Yield consecutive slices of ``strings`` with their lattices, each holding edges for at most ``max_bytes`` of text."""
    for batch_slice in iter_slices(strings, max_bytes):
        data, _ = buffers(strings[batch_slice])
        yield batch_slice, (
            Lattice(trie, strings[batch_slice])
            if len(data) <= max_bytes
            else LongLattice(trie, data, max_bytes)
        )


class Lattice:
    """Segmentation lattice with one edge per matched piece, from its ``first`` to its ``last`` byte.

    The trie must contain every single-byte piece so that any string can be segmented. All paths pass through
    any byte boundary that no edge spans. The segments between these boundaries are short and independent,
    and the dynamic programming is vectorised across them.
    """

    def __init__(self, trie: DoubleArrayTrie, strings: pa.LargeBinaryArray):
        data, self.offsets = buffers(strings)
        self.first, self.last, self.piece = trie.matches(data, self.offsets)
        self._opens = ~span_mask(len(data), self.first + 1, self.last + 1)
        self._closes = np.roll(self._opens, -1)

    @property
    def string_of_edge(self) -> np.ndarray:
        return parent_indices(self.offsets)[self.first]

    def best_pieces(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces on each string's highest-scoring (Viterbi) path, and their per-string offsets.

        Ties are broken in favour of the path with the longer last piece.
        """
        best_scores, edge_scores = _forward_pass(
            self.first, self.last, scores[self.piece], self._opens, np.maximum
        )
        backpointers = _best_incoming_edges(self.last, best_scores, edge_scores)
        ends = _backtrack((self.last - self.first + 1)[backpointers], self._opens)
        return self.piece[backpointers[ends]], np.searchsorted(ends, self.offsets)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per string and model, marginalised over all paths with the forward algorithm.

        ``log_probabilities`` has one row per piece and one column per model.
        """
        forward, _ = _forward_pass(
            self.first,
            self.last,
            log_probabilities[self.piece],
            self._opens,
            np.logaddexp,
        )
        ends = np.flatnonzero(self._closes)
        return segment_sums(forward[ends], np.searchsorted(ends, self.offsets))

    def posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability with the forward-backward algorithm, given per-edge log weights."""
        forward, edge_forward = _forward_pass(
            self.first, self.last, log_weights, self._opens, np.logaddexp
        )
        end = len(forward) - 1
        _, edge_backward = _forward_pass(
            end - self.last,
            end - self.first,
            log_weights,
            self._closes[::-1],
            np.logaddexp,
        )
        segment_ids = np.cumsum(self._opens) - 1
        return np.exp(
            edge_forward
            + edge_backward
            - log_weights
            - forward[self._closes][segment_ids[self.first]]
        )

    def add_expected_uses(
        self,
        totals: np.ndarray,
        log_probabilities: np.ndarray,
        model_ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add the expected counts per piece and model to ``totals`` in place, given each string's model and count."""
        string_indices = self.string_of_edge
        flat_indices = self.piece * totals.shape[1] + model_ids[string_indices]
        np.add.at(
            totals.reshape(-1),
            flat_indices,
            self.posteriors(log_probabilities.ravel()[flat_indices])
            * counts[string_indices],
        )


class LongLattice:
    """Chunked equivalent of ``Lattice`` for a single string too long to hold all its edges in memory.

    Chunks are processed one at a time. The scores of each chunk's last bytes are carried over for edges
    that cross the chunk boundary. A few bytes of memory are still needed per input byte.
    """

    def __init__(self, trie: DoubleArrayTrie, data: np.ndarray, chunk_bytes: int):
        self._trie, self._data = trie, data
        self._chunks = list(pairwise([*range(0, len(data), chunk_bytes), len(data)]))
        self._opens = np.empty(len(data), bool)
        for start, stop in self._chunks:
            span_bounds = (
                np.clip(endpoints + 1, start, stop) - start
                for endpoints in self._edges_near(start, stop)[:2]
            )
            self._opens[start:stop] = ~span_mask(stop - start, *span_bounds)
        self._closes = np.roll(self._opens, -1)

    def best_pieces(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces = np.empty(len(self._data), np.int32)
        lengths = np.empty(len(self._data), np.int16)
        for chunk, first, last, piece, best_scores, edge_scores in self._sweeps(
            scores, np.maximum
        ):
            backpointers = _best_incoming_edges(
                last - chunk.start, best_scores, edge_scores
            )
            pieces[chunk], lengths[chunk] = (
                piece[backpointers],
                (last - first + 1)[backpointers],
            )
        ends = _backtrack(lengths, self._opens)
        return pieces[ends], np.array([0, len(ends)])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        chunk_results = self._sweeps(log_probabilities, np.logaddexp)
        return sum(
            forward[self._closes[chunk]].sum(0, keepdims=True)
            for chunk, *_, forward, _ in chunk_results
        )

    def add_expected_uses(
        self,
        totals: np.ndarray,
        log_probabilities: np.ndarray,
        model_ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        weights = log_probabilities[:, model_ids[0]]
        segment_starts = np.flatnonzero(self._opens)
        backward = np.empty(len(self._data))
        for chunk, *_, chunk_backward, _ in self._sweeps(
            weights, np.logaddexp, backwards=True
        ):
            backward[::-1][chunk] = chunk_backward
        for _, first, last, piece, _, edge_forward in self._sweeps(
            weights, np.logaddexp
        ):
            suffix_scores = np.where(
                self._closes[last], 0, backward.take(last + 1, mode="clip")
            )
            segment_scores = backward[
                segment_starts[np.searchsorted(segment_starts, first, "right") - 1]
            ]
            np.add.at(
                totals[:, model_ids[0]],
                piece,
                np.exp(edge_forward + suffix_scores - segment_scores) * counts[0],
            )

    def _sweeps(
        self, weights: np.ndarray, combine: np.ufunc, backwards: bool = False
    ) -> Iterator[tuple]:
        """Yield each chunk, the edges ending in it and its ``_forward_pass`` scores. ``backwards`` indexes from the end."""
        size = len(self._data)
        carried_scores = np.zeros((self._trie.longest, *weights.shape[1:]))
        is_segment_start = self._closes[::-1] if backwards else self._opens
        for start, stop in self._chunks:
            first, last, piece = self._edges_near(
                *((size - stop, size - start) if backwards else (start, stop))
            )
            if backwards:
                first, last = size - 1 - last, size - 1 - first
            ends_in_chunk = (last >= start) & (last < stop)
            first = first[ends_in_chunk]
            last = last[ends_in_chunk]
            piece = piece[ends_in_chunk]
            chunk = slice(start, stop)
            carry_state = carried_scores, is_segment_start[first]
            byte_scores, edge_scores = _forward_pass(
                first - start,
                last - start,
                weights[piece],
                is_segment_start[chunk],
                combine,
                carry_state,
            )
            carried_scores = np.concatenate([carried_scores, byte_scores])[
                -len(carried_scores) :
            ]
            yield chunk, first, last, piece, byte_scores, edge_scores

    def _edges_near(
        self, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a superset of the edges that overlap the byte range from ``start`` to ``stop``."""
        window_start = max(start - self._trie.longest, 0)
        window = self._data[window_start : stop + self._trie.longest]
        first, last, piece = self._trie.matches(window, np.array([0, len(window)]))
        return first + window_start, last + window_start, piece


def _best_incoming_edges(
    last: np.ndarray, best_scores: np.ndarray, edge_scores: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring edge ending at each byte. Ties go to the longest edge, which is listed last."""
    best_edges = np.flatnonzero(edge_scores == best_scores[last])
    backpointers = np.zeros(len(best_scores), np.int64)
    np.maximum.at(backpointers, last[best_edges], best_edges)
    return backpointers


def _backtrack(lengths: np.ndarray, is_segment_start: np.ndarray) -> np.ndarray:
    """Return the last byte position of each piece on the best paths, given the best incoming piece length per byte."""
    is_end = np.roll(is_segment_start, -1)
    for start in range(0, len(is_segment_start), 8 * MAX_LATTICE_BYTES):
        ends = start + np.flatnonzero(is_end[start : start + 8 * MAX_LATTICE_BYTES])
        while len(ends):
            is_end[ends] = True
            starts = ends - lengths[ends] + 1
            ends = starts[~is_segment_start[starts]] - 1
    return np.flatnonzero(is_end)


def _forward_pass(
    first: np.ndarray,
    last: np.ndarray,
    weights: np.ndarray,
    is_segment_start: np.ndarray,
    combine: np.ufunc,
    carry_state: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined score of all paths from the segment start up to and including each byte, and each edge.

    Edges may start before byte 0. ``carry_state`` then holds the scores there, and whether each edge starts a segment.
    """
    size = len(is_segment_start)
    carried_scores, edge_starts_segment = carry_state or (
        weights[:0],
        is_segment_start[first],
    )
    positions = np.arange(size)
    depth = positions - np.maximum.accumulate(positions * is_segment_start)
    # ``byte_scores[size]`` is a zero sentinel that precedes every segment. Negative positions index the carried scores.
    predecessors = np.where(edge_starts_segment, size, first - 1)
    byte_scores = np.concatenate(
        [np.zeros((size + 1, *weights.shape[1:])), carried_scores]
    )

    order = np.argsort(depth[last] * size + last)
    sources = predecessors[order]
    sorted_weights = weights.take(order, axis=0)
    edge_offsets = run_offsets(last[order])
    targets = last[order[edge_offsets[:-1]]]
    for start, stop in pairwise(lengths_to_offsets(np.bincount(depth))):
        edges = slice(edge_offsets[start], edge_offsets[stop])
        incoming_scores = (
            byte_scores.take(sources[edges], axis=0) + sorted_weights[edges]
        )
        byte_scores[targets[start:stop]] = combine.reduceat(
            incoming_scores, edge_offsets[start:stop] - edges.start
        )
    return byte_scores[:size], byte_scores.take(predecessors, axis=0) + weights
