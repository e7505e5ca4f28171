"""Jobs that run workflow steps and save the intermediate layers."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from zonetide.plans import layers
from zonetide.sinks.layer import Layer
from zonetide.sources.inputs import LandingInputs, TableInputs
from zonetide.sources.tables import read_table
from zonetide.study import DEFAULT_STUDY, Study
from zonetide.workflow import DEFAULT_STEPS, Workspace, run_steps
from zonetide.workflow.kept import SharedTableCache
from zonetide.workflow.steps import CLUSTER_PROFILE_PREFIX, list_outputs


def build_l1_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the raw CSV sources, save them at yearly grain and return their control totals."""
    workspace = Workspace(spark, output_dir, study)
    report_df = run_steps(workspace, ["l1"], LandingInputs(spark, data_dir))["l1"].table
    return report_df.drop("data_type")


def build_l2_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Save both layers from the typed tables, and return the second layer's control totals."""
    workspace = Workspace(spark, output_dir, study)
    report_df = run_steps(workspace, ["l1", "l2"], TableInputs(spark, data_dir))[
        "l2"
    ].table
    return report_df.drop("data_type")


def run_all_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: Collection[str] = DEFAULT_STEPS,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the workflow end to end from the raw files, and list the saved tables and maps.

    Row counts are used to compare runs. They are null for the cluster profiles, whose counts
    depend on the model fit.
    """
    workspace = Workspace(spark, output_dir, study)
    outputs_df = list_outputs(
        workspace, run_steps(workspace, steps, LandingInputs(spark, data_dir))
    )
    is_profile = col("output_name").startswith(CLUSTER_PROFILE_PREFIX)
    return outputs_df.withColumn("n_rows", when(~is_profile, col("n_rows")))


def rerun_with_new_window(
    spark: SparkSession,
    data_dir: str,
    *,
    new_years: tuple[int, int] = (2016, 2020),
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
    compress_layers: bool = True,
) -> DataFrame:
    """Save the layers and panel, rerun for `new_years` in the same directory, and return the new panel.

    The layers are much larger than the panel and are written twice, so they are gzipped by default.
    Aggregates that don't depend on the year range are computed once and reused by both runs.
    """
    inputs = TableInputs(spark, data_dir)
    cache = SharedTableCache()
    step_names = ["l1", "l2", "l3"]
    initial_workspace = Workspace(spark, output_dir, study, compress_layers)
    run_steps(initial_workspace, step_names, inputs, cache)
    min_year, max_year = new_years
    new_study = replace(study, min_year=min_year, max_year=max_year)
    rerun_workspace = Workspace(
        spark, initial_workspace.folder, new_study, compress_layers
    )
    return run_steps(rerun_workspace, step_names, inputs, cache)["l3"].table


def csv_layer_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the raw census to CSV twice and read it back, to check the round trip is lossless."""
    layer = Layer(spark, f"{Workspace(spark, output_dir).folder}/raw")
    tables = {layers.CENSUS: read_table(spark, data_dir, layers.CENSUS)}
    layer.save(tables)
    layer.save(tables)
    return layer.load(layers.CENSUS)
