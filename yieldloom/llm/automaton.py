"""An Aho-Corasick automaton (1975) that finds the longest key starting at every byte of a batch."""

from collections.abc import Mapping

import numpy as np

from yieldloom.llm.arrays import concat_ranges
from yieldloom.llm.trie import DoubleArrayTrie

# Longer strings are scanned in parallel lanes of this size, so they take no more steps than short strings.
LANE_BYTES = 512


class LongestMatchAutomaton:
    """Longest-match lookup from byte-string keys to IDs. The keys must include all 256 single bytes.

    The automaton stores the keys reversed and scans from right to left. The longest reversed key ending at
    a byte is therefore the longest original key starting there. Runtime is linear in the text length.
    """

    def __init__(self, key_to_id: Mapping[bytes, int]):
        trie = DoubleArrayTrie({key[::-1]: key_id for key, key_id in key_to_id.items()})
        self._base = trie.base
        self._parent = trie.check
        self._longest = trie.value.astype(np.int32)
        self._failure = np.zeros_like(self._parent)
        self._reach = max(map(len, key_to_id))
        frontier = np.flatnonzero(self._parent == 0)
        while len(frontier := np.flatnonzero(np.isin(self._parent, frontier))):
            parents = self._parent[frontier]
            self._failure[frontier] = self._advance(
                self._failure[parents], frontier - self._base[parents]
            )
            non_terminal = frontier[self._longest[frontier] < 0]
            self._longest[non_terminal] = self._longest[self._failure[non_terminal]]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ID of the longest key starting at each byte, without crossing string boundaries."""
        n_lanes = -(-np.diff(offsets) // LANE_BYTES)
        lane_starts = np.repeat(offsets[:-1], n_lanes) + LANE_BYTES * concat_ranges(
            np.zeros_like(n_lanes), n_lanes
        )
        # Each lane overlaps the next by the maximum key length. The next lane scans the overlap later and overwrites it.
        positions = (
            np.minimum(
                lane_starts + LANE_BYTES + self._reach, np.repeat(offsets[1:], n_lanes)
            )
            - 1
        )
        states = np.zeros(len(positions), np.int64)
        match_ids = np.empty(len(data), np.int32)
        while len(positions):
            states = self._advance(states, data[positions])
            match_ids[positions] = self._longest[states]
            active = np.flatnonzero(positions > lane_starts)
            positions = positions[active] - 1
            lane_starts = lane_starts[active]
            states = states[active]
        return match_ids

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, following failure links until a valid transition is found."""
        next_states = self._base[states] + symbols
        unmatched = np.flatnonzero(self._parent[next_states] != states)
        states = states[unmatched]
        while len(unmatched):
            states = self._failure[states]
            next_states[unmatched] = candidates = (
                self._base[states] + symbols[unmatched]
            )
            remaining = np.flatnonzero(self._parent[candidates] != states)
            unmatched = unmatched[remaining]
            states = states[remaining]
        return next_states
