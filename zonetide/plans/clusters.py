"""Cluster zones by KPI change or business mix, and profile the resulting clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, lit

from zonetide.columns import (
    BUSINESS_CATEGORIES,
    CATEGORY,
    CHANGE_KPIS,
    NAMED_ZONE,
    YEAR,
    ZONE,
    ZONE_NAME,
)
from zonetide.models import kmeans, silhouette
from zonetide.models.scaling import Points, standardize
from zonetide.operators.grouping import group_by_non_null
from zonetide.operators.reshape import pivot_counts
from zonetide.operators.shares import add_local_and_city_shares
from zonetide.plans.trends import compute_kpi_deltas
from zonetide.study import DEFAULT_STUDY, Study

CANDIDATE_KS = range(2, 10)

# Number of clusters for analyses that use a single k.
DETAILED_K = 4

# Published cluster IDs per k, indexed by cluster label. Other values of k keep their labels.
MAP_CLUSTER_NUMBERS = {4: (2, 3, 0, 1)}


def build_change_features(panel: DataFrame, study: Study = DEFAULT_STUDY) -> Points:
    """Build one point per zone from the standardized deltas of the clustering features."""
    return standardize(
        compute_kpi_deltas(panel, study), NAMED_ZONE, study.cluster_features
    )[0]


def assign_published_labels(points: Points, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Assign each zone its cluster from the best fit found, with one column per published k."""
    fits = kmeans.fit_best(points, study.cluster_counts, study.seed)
    label_cols = [
        get(lit(list(MAP_CLUSTER_NUMBERS.get(k, range(k)))), clusters.label).alias(
            f"cluster_k{k}"
        )
        for k, clusters in kmeans.relabel_clusters(points, fits).items()
    ]
    return points.table.select(*NAMED_ZONE, *label_cols)


def assign_reproducible_labels(points: Points, k_values: Sequence[int]) -> DataFrame:
    """Return each zone's cluster and centroid distance per k, with deterministic initialization."""
    fits = kmeans.fit_from_lowest_keys(points, k_values)
    labels = kmeans.assign_clusters(points.table, points.features, fits)
    return labels.select("k", *NAMED_ZONE, "cluster", "distance")


def fit_reproducible_model(
    panel: DataFrame, study: Study = DEFAULT_STUDY
) -> kmeans.ClusterModel:
    """Fit the scaler and centroids that match `assign_reproducible_labels` for `DETAILED_K`."""
    points, scaler = standardize(
        compute_kpi_deltas(panel, study), NAMED_ZONE, study.cluster_features
    )
    fit = kmeans.fit_from_lowest_keys(points, [DETAILED_K])[DETAILED_K]
    return kmeans.ClusterModel(scaler, fit.centres)


def compute_cluster_profiles(
    panel: DataFrame, labels: DataFrame, cluster_cols: Sequence[str]
) -> DataFrame:
    """Compute the yearly mean of each KPI for the clusters identified by `cluster_cols`."""
    return (
        panel.join(labels.select(*NAMED_ZONE, *cluster_cols), list(NAMED_ZONE))
        .groupBy(*cluster_cols, YEAR)
        .agg(count("*").alias("n_zones"), *(avg(kpi).alias(kpi) for kpi in CHANGE_KPIS))
    )


def _candidates(points: Points, spare_points: int) -> list[int]:
    n_distinct = points.count_distinct(up_to=max(CANDIDATE_KS) + spare_points)
    return [k for k in CANDIDATE_KS if k + spare_points <= n_distinct]


def compute_elbow_curve(points: Points, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute the best fit's inertia and centroids for each k with enough distinct points."""
    fits = kmeans.fit_best(points, _candidates(points, spare_points=0), study.seed)
    return kmeans.compute_inertia(points, fits).withColumnRenamed("n_points", "n_zones")


def compute_silhouette_curve(points: Points, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute exact per-zone and mean silhouette scores of the best fit for each candidate k."""
    fits = kmeans.fit_best(points, _candidates(points, spare_points=1), study.seed)
    return silhouette.compute_exact_silhouettes(points, fits).drop(ZONE_NAME)


def estimate_silhouette_curve(
    points: Points, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the mean silhouette score per candidate k, with deterministic initialization."""
    fits = kmeans.fit_from_lowest_keys(points, _candidates(points, spare_points=1))
    scores = silhouette.estimate_silhouette_scores(points, fits, study.seed)
    return scores.withColumnRenamed("n_points", "n_zones")


def compute_k_selection_metrics(
    points: Points, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute inertia and estimated silhouette score from the same best fit per candidate k."""
    fits = kmeans.fit_best(points, _candidates(points, spare_points=1), study.seed)
    scores = silhouette.estimate_silhouette_scores(points, fits, study.seed)
    return (
        kmeans.compute_inertia(points, fits)
        .join(scores, ["k", "n_points"])
        .selectExpr("k", "n_points AS n_zones", "sse", "score AS silhouette")
    )


def compute_business_mix(businesses: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each category's share of businesses within each cluster and across all clusters."""
    # Pre-aggregate so that zones with many businesses don't skew the join.
    zone_counts = group_by_non_null(businesses, [ZONE, CATEGORY]).count()
    cluster_counts = (
        zone_counts.join(labels, ZONE)
        .groupBy("cluster", CATEGORY)
        .agg(F.sum("count").alias("n_businesses"))
    )
    return add_local_and_city_shares(
        cluster_counts, "cluster", CATEGORY, "n_businesses"
    )


def cluster_by_business_mix(
    businesses: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster zones by category shares, returning each zone's business count and cluster."""
    assigned_businesses = businesses.filter(col(ZONE) != study.unassigned_zone)
    shares = (
        pivot_counts(assigned_businesses, [ZONE], CATEGORY, BUSINESS_CATEGORIES)
        .withColumn("n_businesses", expr(" + ".join(BUSINESS_CATEGORIES)))
        .withColumns(
            {
                name: expr(f"{name} / greatest(n_businesses, 1)")
                for name in BUSINESS_CATEGORIES
            }
        )
    )
    points, _ = standardize(shares, [ZONE], BUSINESS_CATEGORIES)
    fits = kmeans.fit_best(points, [DETAILED_K], study.seed)
    cluster_label = kmeans.relabel_clusters(points, fits)[DETAILED_K].label
    return points.table.select(ZONE, "n_businesses", cluster_label.alias("cluster"))
