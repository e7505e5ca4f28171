"""Jobs that build and audit the zone-year panel."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonetide.jobs.shared import second_layer, create_workspace_with_panel
from zonetide.plans import layers, panel
from zonetide.sources.inputs import LandingInputs, TableInputs
from zonetide.study import DEFAULT_STUDY, Study
from zonetide.workflow import Workspace, steps


def zone_year_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save the panel: one row per zone and year, with nine KPIs and the place counts.

    The upstream second-layer tables are saved first.
    """
    inputs = TableInputs(spark, data_dir)
    workspace = Workspace(spark, output_dir, study)
    load_table = layers.second_layer(
        layers.first_layer(inputs.source, study), inputs.label_lists, study
    )
    table_names = [
        name
        for name in (layers.PLACES, *layers.get_table_names(study))
        if name != layers.CENSUS
    ]
    workspace.second_layer.save({name: load_table(name) for name in table_names})
    return steps.save_panel(workspace).table


def sources_to_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save the panel from the raw CSV files without saving the intermediate layers."""
    return create_workspace_with_panel(
        LandingInputs(spark, data_dir), study, output_dir
    ).load_panel()


def panel_with_vehicle_ages(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the panel with four additional columns for the optional vehicle age shares."""
    study = replace(study, vehicle_ages=True)
    return panel.build_panel(second_layer(TableInputs(spark, data_dir), study), study)


def panel_all_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Save both layers and a panel covering all registers, with one column per observed category.

    The schema depends on the data, so the KPIs and counts are returned in long format.
    """
    study = replace(study, skipped_registers=(), categories_from_data=True)
    workspace = Workspace(spark, output_dir, study)
    steps.run_steps(
        workspace, ["l1", "l2", "l3"], TableInputs(workspace.spark, data_dir)
    )
    return panel.unpivot_panel(workspace.load_panel())


def panel_coverage(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report which zone-years the panel drops for lack of incidents, and each one's missing KPIs."""
    return panel.audit_panel_coverage(
        second_layer(TableInputs(spark, data_dir), study), study
    )
