"""Initialization strategies for k-means."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, xxhash64

from zonetide.models.kernels import as_matrix, squared_distances, exponential_draws
from zonetide.models.lloyd import argmin_with_tolerance, require_finite
from zonetide.models.scaling import Points
from zonetide.runtime.scratch import cached

NUM_RESTARTS = 10
NUM_CANDIDATES = 3


def init_from_lowest_keys(
    points: Points, k_values: Sequence[int]
) -> dict[int, list[np.ndarray]]:
    """Return one initialization per k: the k points with the lowest keys, or all if fewer exist."""
    lowest_key_rows = (
        points.table.orderBy(*points.keys).limit(max(k_values, default=0)).toArrow()
    )
    return {k: [as_matrix(lowest_key_rows, points.features)[:k]] for k in k_values}


def _score_and_sample_candidates(
    keyed_df: DataFrame, centre_sets: Sequence[np.ndarray], salts: np.ndarray
) -> list[tuple[float, np.ndarray]]:
    """Compute each centre set's error and sample candidates for its next centre, in one pass.

    Candidates are sampled in proportion to their squared distance from the nearest centre. Each
    point's priority is that weight divided by an exponential variate derived from its key hash,
    and the point with the highest priority is selected.
    """
    features = keyed_df.drop("_key").columns

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch, features)
            key_hashes = batch["_key"].to_numpy()
            rows = []
            for centres, draw_salts in zip(centre_sets, salts):
                weights = (
                    squared_distances(centres, points).min(axis=0)
                    if len(centres)
                    else 1.0
                )
                for priorities in weights / exponential_draws(key_hashes, draw_salts):
                    rows.append(
                        (np.sum(weights), priorities.max(), points[priorities.argmax()])
                    )
            columns = [np.arange(len(rows)), *map(pa.array, zip(*rows))]
            yield pa.record_batch(columns, ["draw", "error", "speed", "point"])

    samples = (
        keyed_df.mapInArrow(
            sample_partition,
            "draw long, error double, speed double, point array<double>",
        )
        .groupBy("draw")
        .agg(F.sum("error").alias("error"), max_by("point", "speed").alias("point"))
        .toArrow()
        .sort_by("draw")
    )
    errors = samples["error"].to_numpy()[::NUM_CANDIDATES]
    candidates = np.reshape(
        samples["point"].to_pylist(), (len(centre_sets), NUM_CANDIDATES, -1)
    )
    require_finite(errors, candidates)
    return list(zip(errors, candidates))


def init_kmeans_plus_plus(
    points: Points, k_values: Sequence[int], seed: int
) -> dict[int, list[np.ndarray]]:
    """Return `NUM_RESTARTS` initializations per k, using greedy k-means++ over all points.

    Each new centre is the best of a few candidates. One pass scores the candidates of all restarts
    and also samples the next candidates for each, and smaller values of k reuse the first centres
    of the largest. This takes only max(k) + 1 passes. If there are at most k distinct points,
    each becomes a centre.
    """
    rng = np.random.default_rng(seed)
    best_centres = [np.empty((0, len(points.features)))] * NUM_RESTARTS
    pending_sets = {
        restart: [centres]
        for restart, centres in enumerate(best_centres)
        if points.n_rows
    }
    keyed_df = points.table.select(
        *points.features, xxhash64(*points.keys).alias("_key")
    )
    with cached(keyed_df):
        while pending_sets:
            all_sets = [
                centres
                for centre_sets in pending_sets.values()
                for centres in centre_sets
            ]
            salts = rng.integers(
                2**64, size=(len(all_sets), NUM_CANDIDATES), dtype=np.uint64
            )
            results = iter(_score_and_sample_candidates(keyed_df, all_sets, salts))
            for restart, centre_sets in list(pending_sets.items()):
                errors, candidates = zip(*(next(results) for _ in centre_sets))
                best_idx = argmin_with_tolerance(errors)
                best_centres[restart] = centre_sets[best_idx]
                pending_sets[restart] = [
                    np.vstack([centre_sets[best_idx], point])
                    for point in candidates[best_idx]
                ]
                if errors[best_idx] == 0 or len(centre_sets[best_idx]) >= max(
                    k_values, default=0
                ):
                    del pending_sets[restart]
    return {k: [centres[:k] for centres in best_centres] for k in k_values}
