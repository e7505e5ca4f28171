"""Jobs that analyze KPI trends: rankings, deltas, correlations and PCA."""

from pyspark.sql import DataFrame, SparkSession

from zonetide.columns import CHANGE_KPIS, NAMED_ZONE
from zonetide.jobs.shared import (
    build_clustering_points,
    build_endpoint_years_panel,
    build_kpi_panel,
    create_workspace_with_panel,
)
from zonetide.models import covariance
from zonetide.models.scaling import standardize
from zonetide.plans import trends
from zonetide.sources.inputs import TableInputs
from zonetide.study import DEFAULT_STUDY, Study
from zonetide.workflow import steps


def kpi_evolution(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank zones by each KPI's percent change over the study period, and save the rankings."""
    workspace = create_workspace_with_panel(
        TableInputs(spark, data_dir), study, output_dir
    )
    return steps.save_rankings(workspace).table


def kpi_yearly_change(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank zones by each KPI's year-over-year percent change."""
    return trends.rank_zones_by_yearly_kpi_change(
        build_kpi_panel(TableInputs(spark, data_dir), study), study
    )


def kpi_against_city(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each zone's KPIs with the citywide average for the same year."""
    return trends.compare_kpis_to_city(
        build_kpi_panel(TableInputs(spark, data_dir), study)
    )


def period_delta(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each zone's deltas for seven KPIs over the study period, as clustering input."""
    return trends.compute_kpi_deltas(
        build_endpoint_years_panel(TableInputs(spark, data_dir), study), study
    )


def period_delta_complete(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the seven KPI deltas, propagating nulls instead of treating missing values as 0."""
    return trends.compute_complete_kpi_deltas(
        build_endpoint_years_panel(TableInputs(spark, data_dir), study), study
    )


def standardize_deltas(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Standardize the seven KPI deltas to z-scores so that euros and rates have equal weight."""
    points, _ = standardize(
        period_delta(spark, data_dir, study=study), NAMED_ZONE, CHANGE_KPIS
    )
    return points.table


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise correlations between KPI deltas to identify redundant features."""
    correlations_df = covariance.compute_correlations(
        period_delta(spark, data_dir, study=study), CHANGE_KPIS
    )
    return correlations_df.withColumnsRenamed({"a": "kpi_a", "b": "kpi_b"})


def pca_variance(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the variance across zones explained by each principal component."""
    return covariance.compute_explained_variance(
        build_clustering_points(spark, data_dir, study)
    )


def pca_loadings(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each KPI's loading on each principal component, to help interpret the components."""
    loadings_df = covariance.compute_loadings(
        build_clustering_points(spark, data_dir, study)
    )
    return loadings_df.withColumnRenamed("feature", "kpi")
