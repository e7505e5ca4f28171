"""Inverted multi-index: a grid formed by the product of two codebooks, one per half of a vector.

K centroids per half give K^2 cells, but assigning a vector takes only 2K distance computations.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

NO_CLIQUE = -1
MAX_CLIQUES = 255

_KMEANS_ITERATIONS = 10
_TRIAL_VECTORS = 2048
_MIN_CLIQUE_TRIALS = 8
_DISTANCE_BATCH_SIZE = 1 << 20


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def _split_batches(rows: np.ndarray, cost_per_row: int) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) * cost_per_row // _DISTANCE_BATCH_SIZE + 1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's constant squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_codebook(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(np.unique(points, axis=0))[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids))
        for batch in _split_batches(points, num_centroids):
            nearest = _centroid_distances(batch, centroids).argmin(axis=1)
            np.add.at(sums, nearest, batch)
            np.add.at(counts, nearest, 1)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _find_anchors(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    adjacency = sample @ sample.T >= min_cosine
    centers = []
    while (
        len(centers) < MAX_CLIQUES
        and (degrees := adjacency.sum(axis=1)).max() >= _MIN_CLIQUE_TRIALS
    ):
        members = adjacency[degrees.argmax()].copy()
        centers.append(sample[members].mean(axis=0))
        adjacency[:, members] = False
    return l2_normalize(np.reshape(centers, (-1, sample.shape[1])))


@dataclass(frozen=True)
class MultiIndex:
    """A multi-index for vectors of a fixed dimension, probing `visits` cells per vector.

    `anchors` are the centers of dense clusters of near-duplicates. All vectors within half the
    threshold angle of an anchor match each other, forming a clique that needs no comparisons.
    """

    front: np.ndarray
    back: np.ndarray
    visits: int
    anchors: np.ndarray
    clique_cosine: float

    def _half_distances(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        half_dim = self.front.shape[1]
        return _centroid_distances(
            unit_vectors[:, :half_dim], self.front
        ), _centroid_distances(unit_vectors[:, half_dim:], self.back)

    def cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the clique id of each unit vector, or `NO_CLIQUE`."""
        in_clique = unit_vectors @ self.anchors.T >= self.clique_cosine
        return (
            np.c_[np.zeros(len(unit_vectors), bool), in_clique].argmax(axis=1)
            + NO_CLIQUE
        )

    def nearest_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the `visits` nearest cells of each unit vector, starting with its own cell."""
        batches = _split_batches(unit_vectors, len(self.front) + len(self.back))
        return np.concatenate([self._traverse(batch) for batch in batches])

    def _traverse(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm: merge the grid rows, each sorted by distance."""
        front_dists, back_dists = self._half_distances(unit_vectors)
        rows = np.argsort(front_dists, axis=1, kind="stable")[:, : self.visits]
        columns = np.argsort(back_dists, axis=1, kind="stable")[:, : self.visits]
        front_dists = np.take_along_axis(front_dists, rows, axis=1)
        back_dists = np.c_[
            np.take_along_axis(back_dists, columns, axis=1),
            np.full(len(unit_vectors), np.inf),
        ]
        vector_idx = np.arange(len(unit_vectors))
        frontier = np.zeros(rows.shape, int)
        cells = []
        for _ in range(self.visits):
            row = (
                front_dists + np.take_along_axis(back_dists, frontier, axis=1)
            ).argmin(axis=1)
            cells.append(
                rows[vector_idx, row] * len(self.back)
                + columns[vector_idx, frontier[vector_idx, row]]
            )
            frontier[vector_idx, row] += 1
        return np.column_stack(cells)

    def visits_needed(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the number of cells each query must probe to reach its target's cell."""
        target_codes = [dists.argmin(axis=1) for dists in self._half_distances(targets)]
        return np.array(
            [
                np.searchsorted(
                    np.sort(back_dists),
                    front_dists[row] + back_dists[column] - front_dists + 1e-12,
                ).sum()
                for front_dists, back_dists, row, column in zip(
                    *self._half_distances(queries), *target_codes
                )
            ]
        )


def fit_index(
    unit_vectors: np.ndarray, num_centroids: int, threshold: float, target_recall: float
) -> MultiIndex:
    """Fit `num_centroids` centroids per half to a randomly ordered sample of unit vectors.

    `visits` is set to the smallest probe count that reaches `target_recall` on worst-case pairs,
    generated by rotating sample vectors towards others until their cosine similarity to the
    original is exactly `threshold`.
    """
    rng = np.random.default_rng(0)
    clique_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    anchors = _find_anchors(unit_vectors[:_TRIAL_VECTORS], clique_cosine)
    # Collapse each clique to its anchor so it doesn't bias the centroids or the recall estimate.
    batches = _split_batches(unit_vectors, len(anchors))
    non_clique = [
        batch[(batch @ anchors.T < clique_cosine).all(axis=1)] for batch in batches
    ]
    unit_vectors = np.concatenate([anchors, *non_clique])
    halves = np.split(unit_vectors, [unit_vectors.shape[1] // 2], axis=1)
    front, back = (_fit_codebook(half, num_centroids, rng) for half in halves)
    index = MultiIndex(front, back, len(front) * len(back), anchors, clique_cosine)

    queries, directions = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _TRIAL_VECTORS))
    ]
    directions = directions + rng.normal(scale=1e-3, size=directions.shape)
    orthogonal = l2_normalize(
        directions - queries * (directions * queries).sum(axis=1, keepdims=True)
    )
    rotated = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
    probe_counts = np.minimum(
        index.visits_needed(queries, rotated), index.visits_needed(rotated, queries)
    )
    return replace(
        index, visits=int(np.quantile(probe_counts, target_recall, method="higher"))
    )
