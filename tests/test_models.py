"""Tests for scaling, covariance, k-means and silhouettes, checked against NumPy references."""

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests import brute_force
from tests.support import assert_same_rows
from zonetide.models import covariance, kmeans, lloyd, seeding, silhouette
from zonetide.models.scaling import Points, Scaler, standardize
from zonetide.runtime.scratch import materialize


def make_points(spark, matrix, partitions=3):
    matrix = np.asarray(matrix, dtype=float)
    features = [f"x{axis}" for axis in range(matrix.shape[1])]
    schema = ", ".join(["id long", *(f"{name} double" for name in features)])
    df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(matrix.tolist())], schema
    )
    return Points(
        materialize(df.repartition(partitions)), ["id"], features, len(matrix)
    )


def collect_ordered_by_id(df, column):
    return np.array([row[0] for row in df.orderBy("id").select(column).collect()])


@pytest.fixture(scope="module")
def cloud():
    """Return overlapping blobs, one point duplicated in a third of the rows, and an extreme outlier."""
    rng = np.random.default_rng(3)
    blobs = rng.normal(size=(1000, 3)) + rng.integers(0, 2, size=(1000, 3)) * 2
    return np.vstack([blobs, np.tile(blobs[0], (500, 1)), [[90.0, 0.0, 0.0]]])


def test_scaling_uses_population_stddev_and_zeroes_constant_features(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 0.1), (2, 3.0, 0.1)], "id int, a double, b double"
    )
    points, scaler = standardize(df, ["id"], ["a", "b"])
    assert_same_rows(points.table, [(1, -1.0, 0.0), (2, 1.0, 0.0)])
    assert_same_rows(scaler.transform(spark.sql("SELECT 5D a, 9D b")), [(3.0, 0.0)])


def test_correlations_match_numpy(spark, cloud):
    points = make_points(
        spark, np.column_stack([cloud, -cloud[:, 0], np.full(len(cloud), 0.1)])
    )
    expected = np.round(np.corrcoef([*cloud.T, -cloud[:, 0]]), 2) + 0.0
    assert_same_rows(
        covariance.compute_correlations(points.table, points.features),
        [
            (f"x{i}", f"x{j}", None if 4 in (i, j) else float(expected[i, j]))
            for i, j in np.ndindex(5, 5)
        ],
    )


def test_principal_components_match_svd(spark, cloud):
    variance_ratios, components = covariance.compute_principal_components(
        make_points(spark, cloud)
    )
    _, singular_values, singular_vectors = np.linalg.svd(
        cloud - cloud.mean(axis=0), full_matrices=False
    )
    assert variance_ratios == pytest.approx(
        singular_values**2 / (singular_values**2).sum()
    )
    assert np.abs(components) == pytest.approx(np.abs(singular_vectors))


def test_explained_variance_of_coplanar_and_identical_points(spark):
    coplanar_points = make_points(spark, [[2, 0, 0], [-2, 0, 0], [0, 1, 0], [0, -1, 0]])
    expected = [(1, 0.8, 0.8), (2, 0.2, 1.0), (3, 0.0, 1.0)]
    assert_same_rows(covariance.compute_explained_variance(coplanar_points), expected)
    loadings_df = covariance.compute_loadings(coplanar_points).where(
        "abs(loading) > 1e-9"
    )
    assert_same_rows(loadings_df, [(1, "x0", 1.0, 0.8), (2, "x1", 1.0, 0.2)])
    identical_points = make_points(spark, [[0, 0], [0, 0]])
    assert_same_rows(
        covariance.compute_explained_variance(identical_points),
        [(1, None, None), (2, None, None)],
    )


@pytest.mark.parametrize(
    ("partitions", "max_iterations"), [(1, 300), (5, 300), (3, 4), (2, 3)]
)
def test_lloyd_matches_reference_regardless_of_partitioning(
    spark, cloud, partitions, max_iterations
):
    points = make_points(spark, cloud, partitions)
    initial_centroids = seeding.init_from_lowest_keys(points, [2, 6])
    fits = lloyd.run_lloyd(points, initial_centroids, 0.0, max_iterations)
    assignments_df = kmeans.assign_clusters(points.table, points.features, fits)
    for k, fit in fits.items():
        labels, centroids = brute_force.lloyd_kmeans(cloud, cloud[:k], max_iterations)
        assert fit.centres == pytest.approx(centroids, abs=1e-10)
        k_assignments_df = assignments_df.where(f"k = {k}")
        assert (collect_ordered_by_id(k_assignments_df, "cluster") == labels).all()
        expected = np.linalg.norm(cloud - centroids[labels], axis=1)
        assert collect_ordered_by_id(k_assignments_df, "distance") == pytest.approx(
            expected, abs=1e-10
        )


def test_ties_pick_lowest_cluster_index_and_empty_clusters_keep_centroid(spark):
    points = make_points(spark, [[0], [0], [4], [4], [9]], partitions=8)
    fits = kmeans.fit_from_lowest_keys(points, [4, 7])
    assert fits[4].centres.ravel().tolist() == [0, 0, 9, 4]
    assert len(fits[7].centres) == 5
    labels = collect_ordered_by_id(
        points.table, kmeans.predict_cluster(points.features, fits[4])
    )
    assert labels.tolist() == [0, 0, 3, 3, 2]


def test_only_centroids_and_sums_are_collected_to_driver(spark, cloud, monkeypatch):
    def get_max_collected_rows(points):
        collected = []
        original_to_arrow = DataFrame.toArrow

        def spy_to_arrow(df):
            collected.append(original_to_arrow(df))
            return collected[-1]

        with monkeypatch.context() as patch:
            patch.setattr(DataFrame, "toArrow", spy_to_arrow)
            for method_name in ("collect", "toPandas", "toLocalIterator"):
                patch.setattr(DataFrame, method_name, None)
            kmeans.fit_best(points, [2], seed=55)
        assert {tuple(table.column_names) for table in collected} == {
            ("draw", "error", "point"),
            ("cell", "sum(amount)"),
        }
        return max(map(len, collected))

    n_small, n_large = (
        get_max_collected_rows(make_points(spark, rows))
        for rows in (cloud[:200], cloud)
    )
    assert n_small == n_large == seeding.NUM_RESTARTS * 2 * (cloud.shape[1] + 2)


def test_fit_best_is_near_optimal_on_large_input(spark, cloud):
    jitter = np.random.default_rng(4).normal(scale=0.3, size=(10_000, 3))
    cloud = np.vstack([cloud, np.tile(cloud[:1000], (10, 1)) + jitter])
    points = make_points(spark, cloud)
    fits = kmeans.fit_best(points, [2, 4, 7], seed=55)
    for k, clusters in kmeans.relabel_clusters(points, fits).items():
        labels = collect_ordered_by_id(points.table, clusters.label)
        assert clusters.sizes == np.bincount(labels).tolist()
        assert list(dict.fromkeys(labels)) == list(range(k))
        assert brute_force.nearest_centroid_agreement(cloud, labels) >= 0.99
        inertia = brute_force.within_cluster_error(cloud, labels)
        assert inertia <= 1.1 * brute_force.best_kmeans_error(cloud, k)


def test_fit_best_is_independent_of_partitioning(spark, cloud):
    single_partition_fit, multi_partition_fit = (
        kmeans.fit_best(make_points(spark, cloud, n), [5], seed=55)[5] for n in (1, 7)
    )
    assert single_partition_fit.centres == pytest.approx(
        multi_partition_fit.centres, abs=1e-12
    )


def test_one_cluster_per_distinct_point_when_k_exceeds_distinct_count(spark):
    points = make_points(spark, [[5], [1], [5], [1]])
    cluster_col = kmeans.relabel_clusters(
        points, kmeans.fit_best(points, [4], seed=55)
    )[4].label
    assert collect_ordered_by_id(points.table, cluster_col).tolist() == [0, 1, 0, 1]


def test_non_finite_features_raise(spark):
    points = make_points(spark, [[0], [1], [2], [np.inf]])
    with pytest.raises(ValueError, match="finite"):
        kmeans.fit_best(points, [2], seed=55)
    with pytest.raises(ValueError, match="finite"):
        kmeans.fit_from_lowest_keys(points, [2])


def test_saved_model_scales_and_predicts_new_rows(spark, tmp_path):
    scaler = Scaler(["a", "b"], [10.0, 3.0], [2.0, 0.0], 5)
    path = str(tmp_path / "model.json")
    new_df = spark.createDataFrame(
        [(1, 16.0, 7.0), (2, 10.0, 0.0)], "id int, a double, b double"
    )
    kmeans.ClusterModel(scaler, np.array([[-1.0, 0.0], [1.0, 0.0]])).save(spark, path)
    assert_same_rows(
        kmeans.ClusterModel.load(spark, path).predict(new_df),
        [(1, 1, 2.0), (2, 0, 1.0)],
    )
    kmeans.ClusterModel(scaler, np.empty((0, 2))).save(spark, path)
    null_predictions = [(1, None, None), (2, None, None)]
    assert_same_rows(
        kmeans.ClusterModel.load(spark, path).predict(new_df), null_predictions
    )


def test_inertia_and_silhouette_match_hand_computed_values(spark):
    points = make_points(spark, [[0], [1], [4], [5]])
    fits = kmeans.fit_best(points, [2], seed=55)
    assert kmeans.compute_inertia(points, fits).first().sse == pytest.approx(1.0)
    assert silhouette.compute_exact_silhouettes(
        points, fits
    ).first().score == pytest.approx(47 / 63)


@pytest.mark.parametrize("max_block_points", [300, 10_000])
def test_exact_silhouettes_are_independent_of_block_size(
    spark, cloud, max_block_points
):
    points = make_points(spark, cloud)
    fits = kmeans.fit_best(points, [2, 5], seed=55)
    silhouettes_df = silhouette.compute_exact_silhouettes(
        points, fits, max_block_points
    )
    for k in fits:
        k_silhouettes_df = silhouettes_df.where(f"k = {k}")
        expected = brute_force.silhouettes(
            cloud, collect_ordered_by_id(k_silhouettes_df, "cluster")
        )
        assert collect_ordered_by_id(k_silhouettes_df, "silhouette") == pytest.approx(
            expected, abs=1e-10
        )
        assert collect_ordered_by_id(k_silhouettes_df, "score") == pytest.approx(
            expected.mean()
        )


@pytest.mark.parametrize("max_error", [0.02, 0.06])
def test_silhouette_estimate_grows_sample_until_within_tolerance(
    spark, cloud, max_error
):
    points = make_points(spark, cloud)
    fits = kmeans.fit_from_lowest_keys(points, [3, 6])
    scores_df = silhouette.estimate_silhouette_scores(
        points, fits, 55, max_error, first_sample_points=30
    )
    assert scores_df.count() == len(fits)
    for k, n_points, score in scores_df.collect():
        exact_score = brute_force.silhouettes(
            cloud, brute_force.lloyd_kmeans(cloud, cloud[:k])[0]
        ).mean()
        assert (n_points, score) == (
            len(cloud),
            pytest.approx(exact_score, abs=max_error),
        )


def test_silhouette_score_is_null_for_single_cluster(spark):
    points = make_points(spark, [[0], [0], [-1], [1]])
    scores_df = silhouette.estimate_silhouette_scores(
        points, kmeans.fit_from_lowest_keys(points, [2]), seed=55
    )
    assert_same_rows(scores_df, [(2, 4, None)])
