"""A double-array trie (Aoe, 1989) with vectorised matching from every byte position in a batch."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

# End-of-string sentinel. No node has a child with this label.
_END_LABEL = 256


class DoubleArrayTrie:
    """Maps non-empty byte strings to ids.

    The child of ``node`` for ``byte`` is slot ``base[node] + byte``, if ``check`` of that slot is ``node``.
    ``value`` holds the id of the key that ends at each node, or -1 if there is none. The root is slot 0.
    """

    def __init__(self, ids: Mapping[bytes, int]):
        self.longest = max(map(len, ids), default=0)
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\x01" * _END_LABEL)
        stack = [(0, 0, sorted(ids))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = ids[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key, index=depth: key[index])
            }
            if children:
                base[node] = _allocate_slots(occupied, list(children))
            for byte, child_keys in children.items():
                check[base[node] + byte] = node
                stack.append((base[node] + byte, depth + 1, child_keys))
        size = len(occupied) + _END_LABEL + 1
        self.base = _to_dense_array(base, size, 0)
        self.check = _to_dense_array(check, size, -1)
        self.value = _to_dense_array(value, size, -1)

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, inclusive end offset and id of every key match within a string, shortest first."""
        terminated_data = np.append(data.astype(np.int16), np.int16(_END_LABEL))
        terminated_data[offsets] = _END_LABEL
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        labels = data
        matches_by_length = []
        while len(positions) or not matches_by_length:
            slots = self.base[nodes] + labels
            active_idx = np.flatnonzero(self.check[slots] == nodes)
            positions = positions[active_idx]
            nodes = slots[active_idx]
            ids = self.value[nodes]
            terminal_idx = np.flatnonzero(ids >= 0)
            matches_by_length.append(
                (
                    positions[terminal_idx] - len(matches_by_length),
                    positions[terminal_idx],
                    ids[terminal_idx],
                )
            )
            positions += 1
            labels = terminated_data[positions]
        return tuple(
            np.concatenate(column) for column in zip(*matches_by_length, strict=True)
        )


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Return a base with a free slot for each of ``labels`` (sorted ascending), and mark those slots as occupied."""
    # A single child fits any free slot. For several children, skip the early slots, which are nearly all occupied.
    slot = 0 if len(labels) == 1 else max(0, len(occupied) - 4 * _END_LABEL)
    while True:
        slot = occupied.find(0, slot)
        slot = len(occupied) if slot < 0 else slot
        base = slot - labels[0]
        occupied.extend(bytes(max(0, base + _END_LABEL - len(occupied))))
        if not any(occupied[base + label] for label in labels):
            break
        slot += 1
    for label in labels:
        occupied[base + label] = 1
    return base


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int64)
    array[list(entries)] = list(entries.values())
    return array
