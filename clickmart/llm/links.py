"""Connecting linked items inside one task, without keeping every link."""

from __future__ import annotations

import numpy as np


class Forest:
    """Groups of linked items 0..n-1, fed with links in bulk.

    Items of one group share a root, so a group of m items is told with m - 1
    links, however many links were found inside it.
    """

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[i]`` and ``b[i]`` for every i."""
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                up = self.root[self.root]
                if np.array_equal(up, self.root):
                    break
                self.root = up

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each item that isn't its group's root, and that root."""
        items = np.nonzero(self.root != np.arange(len(self.root)))[0]
        return items, self.root[items]
