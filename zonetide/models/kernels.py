"""NumPy kernels that run on executors, on each task's local batch of points."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Side length of a distance matrix tile, chosen so that a tile fits in a core's cache.
_TILE_SIZE = 256

# Squared distances this small relative to the points' squared norms suffer catastrophic
# cancellation when computed with a dot product.
_CANCELLATION_THRESHOLD = 1e-8


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given Arrow columns to a NumPy matrix with one row per point."""
    return np.array([batch.column(name).to_numpy() for name in columns]).T


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances from `left` to `right`, exactly 0 for equal points."""
    result = np.zeros((len(left), len(right)))
    for left_values, right_values in zip(left.T, right.T):
        diffs = left_values[:, None] - np.ascontiguousarray(right_values)
        result += np.square(diffs, out=diffs)
    return result


def compute_cluster_totals(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Assign points to their nearest centre and return each cluster's count, SSE and vector sum."""
    distances = squared_distances(centres, points)
    labels = distances.argmin(axis=0)
    weights = [np.ones(len(points)), distances.min(axis=0), *points.T]
    return np.array([np.bincount(labels, weight, len(centres)) for weight in weights]).T


def exponential_draws(key_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return an exponential variate per salt and key hash, determined only by those two values."""
    mixed = key_hashes.view(np.uint64) ^ salts[:, None]
    # Multipliers from the SplitMix64 generator.
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> 30)) * np.uint64(multiplier)
    return -np.log(((mixed >> 12) + 0.5) / 2**52)


def one_hot_encode_labels(labels: np.ndarray, n_clusters: Sequence[int]) -> np.ndarray:
    """One-hot encode the labels of several fits, with one column per cluster of each fit."""
    return np.hstack([np.eye(k)[column] for column, k in zip(labels.T, n_clusters)])


def iter_distance_tiles(
    points: np.ndarray, other_points: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the pairwise distance matrix in tiles, as (row slice, column slice, distances)."""
    # Augment both matrices so that a single product gives |a|^2 + |b|^2 - 2ab.
    left = np.column_stack(
        [np.square(points).sum(axis=1), np.ones(len(points)), points]
    )
    right = np.column_stack(
        [
            np.ones(len(other_points)),
            np.square(other_points).sum(axis=1),
            -2 * other_points,
        ]
    )
    for row_start in range(0, len(points), _TILE_SIZE):
        for col_start in range(0, len(other_points), _TILE_SIZE):
            rows = slice(row_start, row_start + _TILE_SIZE)
            cols = slice(col_start, col_start + _TILE_SIZE)
            sq_distances = left[rows] @ right[cols].T
            if (
                sq_distances.min(axis=1) <= _CANCELLATION_THRESHOLD * left[rows, 0]
            ).any():
                sq_distances = squared_distances(points[rows], other_points[cols])
            yield rows, cols, np.sqrt(sq_distances, out=sq_distances)
