"""Vectorized union-find for the links within a single task."""

import numpy as np


class UnionFind:
    """Disjoint sets over ``range(size)``. ``root`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs whose elements are in different sets."""
        return self.root[a] != self.root[b]

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge each pair's sets: attach each root to its smallest adjacent root, compress paths, and repeat."""
        while self.apart(a, b).any():
            roots_a, roots_b = self.root[a], self.root[b]
            np.minimum.at(
                self.root, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b)
            )
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
