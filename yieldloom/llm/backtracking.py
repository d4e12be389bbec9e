"""Byte-pair encoding of words using backtracking instead of applying merges.

Scan from left to right, selecting the longest token compatible with the previous one. If there is none, mark
the position as a dead end and try the next shorter token at the previous position. Only one sequence of
compatible tokens leads to any position, so no position is entered twice and runtime is linear in word length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from yieldloom.llm.arrays import buffers
from yieldloom.llm.automaton import LongestMatchAutomaton
from yieldloom.llm.token_pairs import N_BYTES, CompatibilityTable

# With this many words or fewer remaining, a pure Python step is cheaper than a vectorized one.
MIN_VECTORIZED_WORDS = 48
_NONE, _DEAD_END = -1, -2


class BacktrackingEncoder:
    """BPE encoder built from ordered ``merges`` of rank pairs. A rank is a byte or 256 plus an earlier merge's index."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        tokens = [bytes([byte]) for byte in range(N_BYTES)]
        for left, right in merges:
            tokens.append(tokens[left] + tokens[right])
        self._pairs = CompatibilityTable(merges)
        ranks = {
            tokens[rank]: rank
            for rank, is_reachable in enumerate(self._pairs.reachable())
            if is_reachable
        }
        self._matches = LongestMatchAutomaton(ranks)
        self._lengths = np.array([len(token) for token in tokens])
        token_prefixes = (
            (token[:length] for length in range(len(token) - 1, 0, -1))
            for token in tokens
        )
        self._shorter = np.array(
            [
                next((ranks[key] for key in prefixes if key in ranks), _NONE)
                for prefixes in token_prefixes
            ]
        )

    def encode(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` into flat token ranks and per-word offsets. All words must be non-empty."""
        data, offsets = buffers(words)
        longest_matches = np.append(self._matches.find(data, offsets), np.int32(_NONE))
        # Rank of the selected token ending at each byte.
        selected = np.full(len(data), _NONE, np.int32)
        search_state = (
            offsets[:-1],
            offsets[1:],
            offsets[:-1],
            longest_matches[offsets[:-1]],
        )
        while len(search_state[0]) > MIN_VECTORIZED_WORDS:
            search_state = self._step(selected, longest_matches, *search_state)
        for start, stop, position, token in zip(
            *(column.tolist() for column in search_state), strict=True
        ):
            self._finish(
                selected.data, longest_matches.data, start, stop, position, token
            )
        ends = np.flatnonzero(selected >= 0)
        return selected[ends], np.searchsorted(ends, offsets)

    def _step(
        self,
        selected: np.ndarray,
        longest_matches: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        positions: np.ndarray,
        tokens: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Try one candidate token per word. Return the bounds, next position and next candidate of unfinished words."""
        ends = positions + self._lengths[tokens]
        is_valid = selected[ends - 1] != _DEAD_END
        mid_word = np.flatnonzero(is_valid & (positions > starts))
        is_valid[mid_word] = self._pairs.allows(
            selected[positions[mid_word] - 1], tokens[mid_word]
        )
        selected[ends[is_valid] - 1] = tokens[is_valid]
        positions = np.where(is_valid, ends, positions)
        tokens = np.where(is_valid, longest_matches[ends], self._shorter[tokens])

        active = np.flatnonzero(positions < stops)
        starts = starts[active]
        stops = stops[active]
        positions = positions[active]
        tokens = tokens[active]
        to_backtrack = np.flatnonzero(tokens == _NONE)
        previous_tokens = selected[positions[to_backtrack] - 1]
        selected[positions[to_backtrack] - 1] = _DEAD_END
        positions[to_backtrack] -= self._lengths[previous_tokens]
        tokens[to_backtrack] = previous_tokens
        return starts, stops, positions, tokens

    def _finish(
        self,
        selected: memoryview,
        longest_matches: memoryview,
        start: int,
        stop: int,
        position: int,
        token: int,
    ) -> None:
        """Finish encoding a single word in pure Python."""
        lengths = self._lengths.data
        next_shorter = self._shorter.data
        is_compatible = self._pairs.allows_one
        while position < stop:
            end = position + lengths[token]
            if selected[end - 1] != _DEAD_END and (
                position == start or is_compatible(selected[position - 1], token)
            ):
                selected[end - 1] = token
                position, token = end, longest_matches[end]
            elif (token := next_shorter[token]) == _NONE:
                token, selected[position - 1] = selected[position - 1], _DEAD_END
                position -= lengths[token]
