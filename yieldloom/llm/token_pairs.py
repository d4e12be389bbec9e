"""Compatibility checks for adjacent tokens in a byte-pair encoding (BPE) vocabulary.

Two tokens are compatible if encoding their concatenated bytes gives the same two tokens. Of all possible
tokenizations of a text, the BPE encoding is the only one in which every adjacent pair is compatible (Berglund and
van der Merwe, 2023).

Tokens are identified by rank: 0 to 255 are single bytes, and ``256 + n`` is the token produced by merge ``n``.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

N_BYTES = 256
# The cache has 2**_SLOT_BITS slots of eight bytes each.
_SLOT_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CompatibilityTable:
    """Cached token pair compatibility for ``merges``, given in merge order as pairs of earlier ranks.

    A full table of the billions of possible pairs would be mostly unused. Instead, each process fills a
    fixed-size cache with the pairs it encounters, and recomputes evicted results on demand.
    """

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self._size = N_BYTES + len(merges)
        self._parts = np.array(
            [*((byte, byte) for byte in range(N_BYTES)), *merges], np.int64
        )
        # The last key is a "no merge" sentinel, greater than any pair's key.
        keys = np.append(self._parts[N_BYTES:] @ (self._size, 1), self._size**2)
        self._keys = np.sort(keys)
        self._merged = np.argsort(keys) + N_BYTES

    def reachable(self) -> list[bool]:
        """Return whether BPE can produce each token, by rank. A token may always be pre-empted by an earlier merge."""
        ranks = np.arange(N_BYTES, self._size)
        mergeable = self._stay_apart(*self._parts[N_BYTES:].T, ranks)
        is_reachable = [True] * N_BYTES
        for (left, right), can_merge in zip(
            self._parts[N_BYTES:].tolist(), mergeable.tolist(), strict=True
        ):
            is_reachable.append(
                can_merge and is_reachable[left] and is_reachable[right]
            )
        return is_reachable

    def allows(self, left_tokens: np.ndarray, right_tokens: np.ndarray) -> np.ndarray:
        """Return whether each left token is compatible with the corresponding right token."""
        keys = left_tokens.astype(np.int64) * self._size + right_tokens
        slots = (
            (keys.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._entries[slots]
        cache_misses = np.flatnonzero(entries >> 1 != keys)
        is_compatible = self._stay_apart(
            *np.divmod(keys[cache_misses], self._size),
            np.full(len(cache_misses), self._size)
        )
        entries[cache_misses] = self._entries[slots[cache_misses]] = (
            2 * keys[cache_misses] + is_compatible
        )
        return (entries & 1).astype(bool)

    def allows_one(self, left: int, right: int) -> bool:
        """Return whether a single pair is compatible, avoiding the array overhead of ``allows``."""
        (parts, merge_ranks), rank_limit = self._plain, self._size
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left < N_BYTES and right < N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, parts[left][1]
            else:
                rank_limit, right = right + 1, parts[right][0]
        return False

    def _stay_apart(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Return True for each pair where no merge ranked below its limit crosses the token boundary.

        Merges are undone in reverse order, tracking the two subtokens at the boundary. These would have been
        merged if their merge precedes the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left_tokens), bool)
        pair_idx = np.arange(len(left_tokens))
        while len(pair_idx):
            keys = left_tokens * self._size + right_tokens
            key_idx = np.searchsorted(self._keys, keys)
            crosses_boundary = (self._keys[key_idx] == keys) & (
                self._merged[key_idx] < rank_limits
            )
            is_compatible[pair_idx[crosses_boundary]] = False
            unresolved = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_tokens, right_tokens) >= N_BYTES)
            )
            pair_idx = pair_idx[unresolved]
            left_tokens = left_tokens[unresolved]
            right_tokens = right_tokens[unresolved]
            undo_left = left_tokens > right_tokens
            rank_limits = np.where(undo_left, left_tokens, right_tokens + 1)
            left_tokens = np.where(undo_left, self._parts[left_tokens, 1], left_tokens)
            right_tokens = np.where(
                undo_left, right_tokens, self._parts[right_tokens, 0]
            )
        return is_compatible

    @cached_property
    def _entries(self) -> np.ndarray:
        """Cache slots, each holding ``2 * pair_key + is_compatible``, or -1 if empty."""
        return np.full(2**_SLOT_BITS, -1, np.int64)

    @cached_property
    def _plain(self) -> tuple[list[tuple[int, int]], dict[tuple[int, int], int]]:
        parts = list(map(tuple, self._parts.tolist()))
        return parts, {pair: rank for rank, pair in enumerate(parts[N_BYTES:], N_BYTES)}
