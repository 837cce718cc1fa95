"""Union-find over numpy arrays: the links found by one task, kept as a forest."""

from __future__ import annotations

import numpy as np


class Forest:
    """Joins numbered items into trees; ``root`` names each item's tree."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the trees of every pair ``(a[i], b[i])``."""
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                above = self.root[self.root]
                if (above == self.root).all():
                    break
                self.root = above

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Fewer than ``size`` pairs that join the same items: each item with its root."""
        item = np.flatnonzero(self.root != np.arange(len(self.root)))
        return item, self.root[item]
