"""Pearson correlation and principal component analysis, each computed in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonetide.functions.numbers import round_half_even
from zonetide.functions.quoting import quote_identifier, quote_literal
from zonetide.models.scaling import Points
from zonetide.runtime.session import create_literal_table

# Explained variance ratios below this threshold are treated as floating-point noise.
NEGLIGIBLE_VARIANCE = 1e-12


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return Pearson's `r` for each ordered feature pair (`a`, `b`), rounded to 2 decimals.

    `r` is null if either feature is constant.
    """

    def build_pearson_sql(*pair: str) -> str:
        # Sort the pair so both orderings produce the same aggregate, which Spark computes once.
        a, b = map(quote_identifier, sorted(pair))
        return (
            f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) "
            f"THEN try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})) END"
        )

    pair_exprs = (
        f"struct({quote_literal(a)} AS a, {quote_literal(b)} AS b, {build_pearson_sql(a, b)} AS r)"
        for a, b in product(features, repeat=2)
    )
    return (
        df.selectExpr(f"array({', '.join(pair_exprs)}) AS pairs")
        .selectExpr("inline(pairs)")
        .withColumn("r", round_half_even(col("r")))
    )


def compute_principal_components(
    points: Points,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the explained variance ratios in descending order and the principal axes as rows.

    The sign of each axis is chosen so that its largest-magnitude loading is positive. Returns None
    if the total variance is zero.
    """
    quoted_cols = list(map(quote_identifier, points.features))
    upper_indices = list(combinations_with_replacement(range(len(quoted_cols)), 2))
    (covariances,) = points.table.selectExpr(
        *(
            f"coalesce(covar_pop({quoted_cols[i]}, {quoted_cols[j]}), 0)"
            for i, j in upper_indices
        )
    ).collect()
    cov_matrix = np.zeros((len(quoted_cols), len(quoted_cols)))
    cov_matrix[tuple(zip(*upper_indices))] = covariances
    if not np.trace(cov_matrix) > 0:
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix, UPLO="U")
    ratios = eigenvalues[::-1] / eigenvalues.sum()
    axes = eigenvectors.T[::-1]
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    return np.where(ratios < NEGLIGIBLE_VARIANCE, 0.0, ratios), axes * signs


def compute_explained_variance(points: Points) -> DataFrame:
    """Return the individual and cumulative explained variance ratio of each principal component."""
    rows = [{"component": index + 1} for index in range(len(points.features))]
    if components := compute_principal_components(points):
        ratios = components[0]
        for row, ratio, cumulative in zip(
            rows, ratios, ratios.cumsum() / ratios.cumsum()[-1]
        ):
            row.update(variance_ratio=ratio, cumulative_ratio=cumulative)
    schema = "component int, variance_ratio double, cumulative_ratio double"
    return create_literal_table(points.table.sparkSession, rows, schema)


def compute_loadings(points: Points) -> DataFrame:
    """Return each feature's loading on each principal component with nonzero explained variance."""
    ratios, axes = compute_principal_components(points) or ([], [])
    rows = [
        {
            "component": component,
            "feature": feature,
            "loading": loading,
            "variance_ratio": ratio,
        }
        for component, (ratio, axis) in enumerate(zip(ratios, axes), start=1)
        for feature, loading in zip(points.features, axis)
        if ratio > 0
    ]
    schema = "component int, feature string, loading double, variance_ratio double"
    return create_literal_table(points.table.sparkSession, rows, schema)
