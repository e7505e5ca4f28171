"""Lloyd's algorithm for k-means, batched over many runs.

MLlib's KMeans doesn't accept initial centres, its result depends on how the rows are partitioned,
and it scans the points once per iteration of every k and restart. Here a single pass advances all
runs by one iteration, and executors return only a count and a few sums per cluster.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonetide.models.kernels import as_matrix, compute_cluster_totals, squared_distances
from zonetide.models.scaling import Points
from zonetide.runtime.scratch import cached

MAX_ITERATIONS = 300

# Early stopping: a run is pruned if this many more iterations at its latest rate of improvement
# wouldn't beat the best run for the same k.
PATIENCE = 10

# Floating-point error from a different summation order can shift a centre by about this much.
_RELATIVE_ERROR_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class KMeansFit:
    """The state of one k-means run.

    Attributes:
        centres: The mean of each cluster's points, one row per cluster.
        assigning: The previous iteration's centres, which determined the cluster assignments.
            Equal to `centres` once the assignments stop changing.
        error: The sum of squared distances from each point to its centre in `assigning`.
        progress: The decrease in error during the last iteration.
        finished: Whether the run has converged.
    """

    centres: np.ndarray
    assigning: np.ndarray
    error: float = math.inf
    progress: float = math.inf
    finished: bool = False


def require_finite(*arrays: np.ndarray) -> None:
    """Raise ValueError if any array contains infinity or NaN, for which distance is undefined."""
    if not all(np.isfinite(array).all() for array in arrays):
        raise ValueError("K-means needs finite features")


def argmin_with_tolerance(errors: Sequence[float]) -> int:
    """Return the index of the first minimum, treating floating-point summation noise as a tie."""
    return int(np.argmax(np.asarray(errors) <= min(errors) * (1 + 1e-9)))


def _aggregate_cluster_totals(
    features_df: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Aggregate `compute_cluster_totals` for each set of centres in one pass over all points."""
    features = features_df.columns
    n_clusters = [len(centres) for centres in centre_sets]
    shape = sum(n_clusters), len(features) + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            points = as_matrix(batch, features)
            totals += np.concatenate(
                [compute_cluster_totals(points, centres) for centres in centre_sets]
            )
        yield pa.record_batch(
            {"cell": np.arange(totals.size), "amount": totals.ravel()}
        )

    totals_df = (
        features_df.mapInArrow(aggregate_partition, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    totals = totals_df.toArrow().sort_by("cell")[1].to_numpy().reshape(shape)
    require_finite(totals)
    return np.split(totals, np.cumsum(n_clusters)[:-1])


def _min_centre_distance(centres: np.ndarray) -> float:
    sq_distances = squared_distances(centres, centres)[np.triu_indices(len(centres), 1)]
    return np.sqrt(sq_distances.min()) if sq_distances.size else 0.0


def _update_centres(fit: KMeansFit, totals: np.ndarray, tolerance: float) -> KMeansFit:
    """Move each centre to the mean of its points. Empty clusters keep their current centre."""
    counts, error = totals[:, :1], totals[:, 1].sum()
    centres = np.divide(totals[:, 2:], counts, out=fit.centres.copy(), where=counts > 0)
    max_shift = np.linalg.norm(centres - fit.centres, axis=1).max()
    converged = max_shift <= max(
        tolerance * _min_centre_distance(centres), _RELATIVE_ERROR_TOLERANCE
    )
    return KMeansFit(
        centres, fit.centres, error, max(fit.error - error, 0.0), converged
    )


def _prune_runs(runs: Sequence[KMeansFit]) -> list[KMeansFit]:
    best = runs[argmin_with_tolerance([fit.error for fit in runs])]
    return [
        fit
        for fit in runs
        if fit is best or fit.error - PATIENCE * fit.progress < best.error
    ]


def run_lloyd(
    points: Points,
    initial_centres: Mapping[int, Sequence[np.ndarray]],
    tolerance: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, KMeansFit]:
    """Run k-means on all points from each set of initial centres and return the best run per k.

    Ties go to the centre with the lower index. A run converges when no centre moves by more than
    `tolerance` times the minimum distance between centres; by default, when no assignment changes.
    """
    fits = {
        k: [KMeansFit(init, init, finished=not len(init)) for init in inits]
        for k, inits in initial_centres.items()
    }
    with cached(points.table.select(*points.features)) as features_df:
        for _ in range(max_iterations):
            active_fits = [
                fit for runs in fits.values() for fit in runs if not fit.finished
            ]
            if not active_fits:
                break
            totals = _aggregate_cluster_totals(
                features_df, [fit.centres for fit in active_fits]
            )
            updated = {
                fit: _update_centres(fit, fit_totals, tolerance)
                for fit, fit_totals in zip(active_fits, totals)
            }
            fits = {
                k: _prune_runs([updated.get(fit, fit) for fit in fits[k]]) for k in fits
            }
    return {
        k: runs[argmin_with_tolerance([fit.error for fit in runs])]
        for k, runs in fits.items()
    }
