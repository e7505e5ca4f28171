"""K-means for several values of k at once: fitting, cluster assignment and model persistence."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, count, expr

from zonetide.functions.quoting import sql_constant, quote_identifier
from zonetide.models.lloyd import KMeansFit, run_lloyd
from zonetide.models.scaling import Points, Scaler
from zonetide.models.seeding import init_from_lowest_keys, init_kmeans_plus_plus
from zonetide.runtime import files

FitsByK = Mapping[int, KMeansFit]

# Convergence tolerance, relative to the distance between centres. A centre shift this small
# reassigns far fewer than 1% of the points.
TOLERANCE = 1e-3


def fit_best(
    points: Points, k_values: Sequence[int], seed: int
) -> dict[int, KMeansFit]:
    """Fit on all points and return the best restart per k. Deterministic for a given seed."""
    return run_lloyd(points, init_kmeans_plus_plus(points, k_values, seed), TOLERANCE)


def fit_from_lowest_keys(
    points: Points, k_values: Sequence[int]
) -> dict[int, KMeansFit]:
    """Fit from the points with the lowest keys, with no randomness, so any tool can reproduce it."""
    return run_lloyd(points, init_from_lowest_keys(points, k_values))


def _squared_distance_sql(features: Sequence[str], centre_sql: str) -> str:
    diffs = (
        f"({quote_identifier(name)} - {centre_sql}[{axis}])"
        for axis, name in enumerate(features)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _nearest_centre_sql(features: Sequence[str], centres_sql: str) -> str:
    sort_key = f"named_struct('distance', {_squared_distance_sql(features, '_at')}, 'number', _number)"
    return f"array_min(transform({centres_sql}, (_at, _number) -> {sort_key})).number"


def predict_cluster(features: Sequence[str], fit: KMeansFit) -> Column:
    """Return a column with each row's cluster index, or null if the fit has no centres."""
    return expr(
        _nearest_centre_sql(
            features, sql_constant(fit.assigning.tolist(), "array<array<double>>")
        )
    )


def assign_clusters(df: DataFrame, features: Sequence[str], fits: FitsByK) -> DataFrame:
    """Return one row per point and fit, with `k`, `cluster` and the `distance` to its centre."""
    fits_sql = sql_constant(
        [
            {
                "k": k,
                "_assigning": fit.assigning.tolist(),
                "_centres": fit.centres.tolist(),
            }
            for k, fit in fits.items()
        ],
        "array<struct<k: int, _assigning: array<array<double>>, _centres: array<array<double>>>>",
    )
    return (
        df.selectExpr("*", f"inline({fits_sql})")
        .withColumn("cluster", expr(_nearest_centre_sql(features, "_assigning")))
        .withColumn(
            "distance",
            expr(f"sqrt({_squared_distance_sql(features, '_centres[cluster]')})"),
        )
        .drop("_assigning", "_centres", *features)
    )


class ClusterLabels(NamedTuple):
    """The non-empty clusters of a fit: a `label` column and the cluster `sizes` in label order."""

    label: Column
    sizes: list[int]


def relabel_clusters(points: Points, fits: FitsByK) -> dict[int, ClusterLabels]:
    """Renumber each fit's clusters from 0, ordered by their minimum key.

    The labels then depend only on cluster membership, not on the order in which the centres were
    initialized.
    """
    # Safe to collect: one row per cluster, regardless of the number of points.
    cluster_stats = (
        assign_clusters(points.table, points.features, fits)
        .groupBy("k", "cluster")
        .agg(F.min(points.keys[0]).alias("lowest"), count("*").alias("size"))
        .collect()
    )
    cluster_stats.sort(key=lambda row: (row.lowest, row.cluster))
    labels_by_k = {}
    for k, fit in fits.items():
        fit_stats = [row for row in cluster_stats if row.k == k]
        cluster_order = expr(
            sql_constant([row.cluster for row in fit_stats], "array<int>")
        )
        position = array_position(cluster_order, predict_cluster(points.features, fit))
        labels_by_k[k] = ClusterLabels(
            (position - 1).cast("int"), [row.size for row in fit_stats]
        )
    return labels_by_k


def compute_inertia(points: Points, fits: FitsByK) -> DataFrame:
    """Return each fit's inertia (sum of squared distances to the nearest centre) and centres."""
    final_fits = {k: KMeansFit(fit.centres, fit.centres) for k, fit in fits.items()}
    centres_sql = sql_constant(
        {k: fit.centres.tolist() for k, fit in fits.items()},
        "map<string, array<array<double>>>",
    )
    return (
        assign_clusters(points.table, points.features, final_fits)
        .groupBy("k")
        .agg(count("*").alias("n_points"), expr("sum(pow(distance, 2)) AS sse"))
        .withColumn("centres", expr(f"{centres_sql}[string(k)]"))
    )


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """A fitted scaler and the centres in scaled space, used to assign new rows to clusters."""

    scaler: Scaler
    centres: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        model = {"scaler": asdict(self.scaler), "centres": self.centres.tolist()}
        files.write_text(spark, path, json.dumps(model, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Read a saved model."""
        model = json.loads(files.read_text(spark, path))
        return cls(Scaler(**model["scaler"]), np.array(model["centres"]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the unscaled features with the nearest `cluster` and the `distance` to it."""
        fit = KMeansFit(self.centres, self.centres)
        scaled_df = self.scaler.transform(df)
        return assign_clusters(
            scaled_df, self.scaler.features, {len(self.centres): fit}
        ).drop("k")
