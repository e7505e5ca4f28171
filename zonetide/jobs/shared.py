"""Helpers that build the intermediate tables shared by several jobs from a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from zonetide.models.scaling import Points
from zonetide.plans import businesses, clusters, layers, panel, places
from zonetide.sources.inputs import TableInputs
from zonetide.sources.tables import (
    PLACE_REGISTERS,
    TableLoader,
    read_label_lists,
    read_table,
)
from zonetide.study import Study
from zonetide.workflow import Workspace


def second_layer(
    inputs: TableInputs, study: Study, years: Iterable[int] | None = None
) -> TableLoader:
    """Return a loader for the unsaved second layer, covering `years` (default: all study years)."""
    return layers.build_layers_from_sources(
        inputs.source, inputs.label_lists, study, years
    )


def build_kpi_panel(
    inputs: TableInputs, study: Study, years: Iterable[int] | None = None
) -> DataFrame:
    """Build the panel without place counts, for jobs that only need the KPIs."""
    return panel.build_panel(
        second_layer(inputs, study, years), study, place_counts=False
    )


def build_endpoint_years_panel(inputs: TableInputs, study: Study) -> DataFrame:
    """Build the KPI panel for only the first and last year of the study."""
    return build_kpi_panel(inputs, study, study.period)


def build_clustering_points(spark: SparkSession, data_dir: str, study: Study) -> Points:
    """Build the KPI change features used as clustering input."""
    return clusters.build_change_features(
        build_endpoint_years_panel(TableInputs(spark, data_dir), study), study
    )


def create_workspace_with_panel(
    inputs: TableInputs, study: Study, output_dir: str | None
) -> Workspace:
    """Create a workspace and save the panel to it, without saving the upstream layers."""
    workspace = Workspace(inputs.spark, output_dir, study)
    workspace.set_aside("rejected_files", inputs.rejected_files())
    workspace.save_panel(panel.build_panel(second_layer(inputs, study), study))
    return workspace


def load_categorized_places(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    """Read, clean and categorize the place registers."""
    listings_df = read_table(spark, data_dir, PLACE_REGISTERS)
    active_df = places.clean_places(listings_df, study, study.max_year)
    return places.categorized_places(
        active_df, read_label_lists(spark, data_dir), study
    )


def load_categorized_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and categorize the business census."""
    census_df = businesses.clean_census(read_table(spark, data_dir, layers.CENSUS))
    return businesses.categorized_businesses(
        census_df, read_label_lists(spark, data_dir)
    )
