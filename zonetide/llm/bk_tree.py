"""BK-trees over 64-bit fingerprints, built and searched level by level with NumPy.

A node's children are keyed by their Hamming distance to it, and every node in a child's subtree
has that same distance. By the triangle inequality, a probe at distance d from a node can only have
neighbours in the subtrees whose edge distance is between d - radius and d + radius.
"""

from collections.abc import Iterator

import numpy as np

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 1024


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's parent index and distance to it, equivalent to sequential insertion."""
    parents = np.zeros(len(fingerprints), np.int32)
    distances = np.zeros(len(fingerprints), np.int8)
    pending = np.arange(1, len(fingerprints))
    while len(pending):
        parent_idx = parents[pending]
        distances[pending] = np.bitwise_count(
            fingerprints[pending] ^ fingerprints[parent_idx]
        )
        edge_keys = parent_idx * _NUM_DISTANCES + distances[pending]
        _, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edge_children = pending[first_idx][inverse_idx]
        has_collision = edge_children != pending
        pending = pending[has_collision]
        parents[pending] = edge_children[has_collision]
    return parents, distances


def search(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    distances: np.ndarray,
    probes: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, node indices) for pairs within Hamming distance `radius`."""
    # Column d + radius holds the child at distance d. 0 means no child, as the root is never one.
    children = np.zeros((len(fingerprints), _NUM_DISTANCES + 2 * radius), np.int32)
    children[parents[1:], distances[1:] + radius] = np.arange(1, len(fingerprints))
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
        node_idx = np.zeros(len(probe_idx), np.int32)
        while len(probe_idx):
            probe_distances = np.bitwise_count(
                probes[probe_idx] ^ fingerprints[node_idx]
            )
            yield probe_idx[probe_distances <= radius], node_idx[
                probe_distances <= radius
            ]
            candidates = child_windows[node_idx, probe_distances]
            rows, cols = np.nonzero(candidates)
            probe_idx = probe_idx[rows]
            node_idx = candidates[rows, cols]
