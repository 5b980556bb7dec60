"""Connected components of links within one task.

``connected_components`` of the general operators does the same for a whole
DataFrame.
"""

from __future__ import annotations

import numpy as np

from sparkfold.operators.components import connected_components

__all__ = ["connected_components", "local_components"]


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``count`` vertices over the links."""
    root = np.arange(count)
    while len(left):
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        open_links = low != high
        if not open_links.any():
            break
        left, right = left[open_links], right[open_links]
        np.minimum.at(root, high[open_links], low[open_links])
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
    return root
