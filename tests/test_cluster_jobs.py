"""Test the clustering jobs against NumPy reference implementations using z-scores from DuckDB."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.odd_city import LABELS
from tests.odd_files import make_edge_case_files
from tests.support import assert_same_rows, run_sql, override_conf, write_data_folder
from zonetide.columns import CLUSTER_FEATURES
from zonetide.jobs import sql, trends

FEATURES = list(CLUSTER_FEATURES)


def run_sql_as_pandas(data_dir, query_name):
    columns, rows = run_sql(
        data_dir, sql.build_query(query_name) + " ORDER BY id_barrio"
    )
    return pd.DataFrame(rows, columns=columns)


def assert_good_fit(points, labels, k, max_error_ratio):
    assert list(dict.fromkeys(labels)) == list(range(k))
    assert brute_force.nearest_centroid_agreement(points, labels) >= 0.99
    error = brute_force.within_cluster_error(points, labels)
    assert error <= max_error_ratio * brute_force.best_kmeans_error(points, k)


@pytest.fixture(scope="module")
def zones(sample_dir):
    return run_sql_as_pandas(sample_dir, "standardize_deltas")


@pytest.fixture(scope="module")
def points(zones):
    return zones[FEATURES].to_numpy()


def test_pca_matches_numpy_svd(spark, sample_dir, points):
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = zip(
        range(1, 7), variance_ratios.tolist(), variance_ratios.cumsum().tolist()
    )
    assert_same_rows(trends.pca_variance(spark, sample_dir), expected)
    loadings = trends.pca_loadings(spark, sample_dir).toPandas()
    matrix = loadings.pivot(index="component", columns="kpi", values="loading")[
        FEATURES
    ]
    assert matrix.abs().to_numpy() == pytest.approx(np.abs(components))


def write_incident_change_data(data_dir, incident_deltas):
    """Write a data directory whose zones differ only in their 2018 increase in incidents."""
    return write_data_folder(
        data_dir,
        categorias=LABELS,
        ficheros=make_edge_case_files(),
        superficie=[(zone, "Nord", 1.0) for zone in range(len(incident_deltas))],
        incidentes=[
            (2018, 1, 5, "BARALLES", zone, "", n)
            for zone, n in enumerate(incident_deltas)
        ],
    )
