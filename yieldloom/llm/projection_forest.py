"""Random-projection spill trees (Liu et al., 2004) that any task can traverse without storing them."""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from yieldloom.llm.arrays import mix64

# Each node picks its direction from a shared pool by path hash, so trees need no storage regardless of depth.
_N_DIRECTIONS = 4_096
_RECALL_PROBES = 8_192


@dataclass(frozen=True)
class Forest:
    """A forest of trees with equal ``depth`` over unit vectors of the same dimension.

    Each node splits along a random Gaussian direction at the ``centre`` of the data. A vector whose projection
    is within ``spill`` of the split is assigned to both children.
    """

    centre: np.ndarray
    spill: float
    depth: int
    n_trees: int

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        leaf_size: int,
        spill: float,
        cosine: float,
        recall: float,
    ):
        """Build a forest with about ``leaf_size`` vectors per leaf and enough trees to reach the target ``recall``.

        ``spill`` is given in standard deviations of the ``sample``'s projections. Recall is measured on
        the worst case: sample vectors paired with neighbours whose similarity is exactly ``cosine``.
        """
        centre = sample.sum(0) / (len(sample) + 1)
        reduction_factor = 2 / (1 + math.erf(spill / math.sqrt(2)))
        depth = max(0, math.ceil(math.log(n_vectors / leaf_size, reduction_factor)))
        forest = cls(centre, spill * math.sqrt(1 - centre @ centre), depth, 0)

        probes = np.resize(sample, (_RECALL_PROBES, len(centre)))
        neighbours = _rotate_randomly(probes, cosine)
        while len(probes) > (1 - recall) * _RECALL_PROBES:
            (rows, leaves), (neighbour_rows, neighbour_leaves) = (
                forest.descend(vectors, forest.n_trees)
                for vectors in (probes, neighbours)
            )
            matched_rows = rows[
                np.isin(leaves ^ mix64(rows), neighbour_leaves ^ mix64(neighbour_rows))
            ]
            probes, neighbours = np.delete(probes, matched_rows, axis=0), np.delete(
                neighbours, matched_rows, axis=0
            )
            forest = replace(forest, n_trees=forest.n_trees + 1)
        return forest

    def descend(
        self, unit_vectors: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse one tree and return row indices with the leaf ids they reach. A leaf's id is its path hash."""
        directions = _random_directions(len(self.centre))
        centred = unit_vectors - self.centre
        rows = np.arange(len(unit_vectors))
        nodes = mix64(np.full(len(unit_vectors), tree << 32 | len(self.centre)))
        for _ in range(self.depth):
            projections = np.einsum(
                "ij,ij->i", centred[rows], directions[nodes % _N_DIRECTIONS]
            )
            left = projections <= self.spill
            right = projections > -self.spill
            rows = np.append(rows[left], rows[right])
            nodes = mix64(np.append(nodes[left], ~nodes[right]))
        return rows, nodes

    def meet_earlier(
        self,
        unit_vectors: np.ndarray,
        rows_a: np.ndarray,
        rows_b: np.ndarray,
        tree: int,
        leaf: int,
    ) -> np.ndarray:
        """Return whether each row pair shares a leaf in an earlier tree, or a leaf with a lower id in this tree.

        Each successive tree is traversed only for the vectors of pairs that are still unmatched.
        """
        matched = np.zeros(len(rows_a), bool)
        for tree_index in range(tree + 1):
            if matched.all():
                break
            unmatched = np.flatnonzero(~matched)
            is_active = (
                np.bincount(
                    np.append(rows_a[unmatched], rows_b[unmatched]),
                    minlength=len(unit_vectors),
                )
                > 0
            )
            rows, leaves = self.descend(unit_vectors[is_active], tree_index)
            is_earlier = (tree_index < tree) | (leaves.view(np.int64) < leaf)
            active_index = np.cumsum(is_active) - 1
            shares_leaf = _share_a_leaf(
                is_active.sum(), rows[is_earlier], leaves[is_earlier]
            )
            matched[unmatched] = shares_leaf[
                active_index[rows_a[unmatched]], active_index[rows_b[unmatched]]
            ]
        return matched


def _share_a_leaf(n_rows: int, rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the row pairs that share at least one leaf."""
    leaf_ids, columns = np.unique(leaves, return_inverse=True)
    membership = np.zeros((n_rows, len(leaf_ids)), bool)
    membership[rows, columns] = True
    shared = membership[:, membership.sum(0) > 1].astype(np.float32)
    return shared @ shared.T > 0


@lru_cache(maxsize=2)
def _random_directions(dimension: int) -> np.ndarray:
    return np.random.default_rng(dimension).standard_normal((_N_DIRECTIONS, dimension))


def _rotate_randomly(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    orthogonal = np.random.default_rng(0).standard_normal(unit_vectors.shape)
    orthogonal -= (
        unit_vectors * np.einsum("ij,ij->i", orthogonal, unit_vectors)[:, None]
    )
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
