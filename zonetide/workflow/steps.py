"""Pipeline steps. Each reads the saved outputs of upstream steps, so it can run on its own."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonetide.columns import CHANGE_KPIS, KPIS, YEAR, ZONE_NAME
from zonetide.models import covariance
from zonetide.plans import businesses, clusters, layers, maps, panel, places, trends
from zonetide.runtime.session import create_literal_table
from zonetide.sinks.layer import COLUMNS_SCHEMA, Saved, PartitionedTables
from zonetide.sources.catalog import REGISTERS
from zonetide.sources.inputs import TableInputs
from zonetide.sources.tables import PLACE_REGISTERS
from zonetide.workflow.kept import SharedTableCache
from zonetide.workflow.workspace import PANEL_TABLE, Workspace

logger = logging.getLogger(__name__)

RADAR_TABLE = "ubics_radar"
CLUSTER_LABELS_TABLE = "kmeans_clusters"
CLUSTER_MAP_NAME = "kmeans_dataset"
CLUSTER_PROFILE_PREFIX = "dataset_clusters_"
RANKINGS_TABLE = "rankings"
FIRST_LAYER_REPORT = "first_layer"

# Tables worth caching: they require a shuffle and don't depend on the study's years.
_FIRST_LAYER_CACHED_TABLES = (
    layers.CENSUS,
    "incidentes",
    "precio_alquiler",
    "precio_compra_venta",
    "renta",
)
_SECOND_LAYER_CACHED_TABLES = ("incidentes",)


class StepResult(NamedTuple):
    """The row count of each output that a step saved, and the step's main table, if any."""

    n_rows: Mapping[str, int]
    table: DataFrame | None = None


def _get_row_counts(write_results: Mapping[str, Saved]) -> dict[str, int]:
    return {
        output_name: n_rows
        for name, result in write_results.items()
        for output_name, n_rows in (result.parts or {name: result.n_rows}).items()
    }


def _build_column_report(
    workspace: Workspace, write_results: Mapping[str, Saved]
) -> DataFrame:
    columns = [column for result in write_results.values() for column in result.columns]
    return create_literal_table(workspace.spark, columns, COLUMNS_SCHEMA)


def save_first_layer(
    workspace: Workspace, inputs: TableInputs, kept: SharedTableCache | None = None
) -> StepResult:
    """Convert every source to yearly grain, clean it and save it.

    Also reports rejected files, and the row counts, types and null counts of every saved table.
    """
    workspace.set_aside("rejected_files", inputs.rejected_files())
    load_table = layers.first_layer(inputs.source, workspace.study)
    registers = load_table(PLACE_REGISTERS).drop(places.SOURCE_ORDER)
    tables = {
        PLACE_REGISTERS: PartitionedTables(
            registers, places.REGISTER, REGISTERS, named=True
        )
    }
    tables |= {
        name: load_table(name) for name in layers.get_table_names(workspace.study)
    }
    if kept:
        cacheable_tables = {name: tables[name] for name in _FIRST_LAYER_CACHED_TABLES}
        tables |= kept.computed_once(workspace.first_layer, cacheable_tables)
    write_results = workspace.first_layer.save(tables, describe=True)
    report = _build_column_report(workspace, write_results)
    workspace.reports.save({FIRST_LAYER_REPORT: report})
    return StepResult(_get_row_counts(write_results), report)


def save_second_layer(
    workspace: Workspace, inputs: TableInputs, kept: SharedTableCache | None = None
) -> StepResult:
    """Conform the saved first layer, collecting column totals during the write.

    Reads only the label lists from `inputs`. Tables cached in `kept` aren't parsed from files.
    """
    load_first_layer = (
        partial(kept.load, workspace.first_layer)
        if kept
        else workspace.first_layer.load
    )
    load_table = layers.second_layer(
        load_first_layer, inputs.label_lists, workspace.study
    )
    table_names = (layers.PLACES, *layers.get_table_names(workspace.study))
    tables = {name: load_table(name) for name in table_names}
    if kept:
        cacheable_tables = {name: tables[name] for name in _SECOND_LAYER_CACHED_TABLES}
        tables |= kept.computed_once(workspace.second_layer, cacheable_tables)
    write_results = workspace.second_layer.save(tables, describe=True)
    return StepResult(
        _get_row_counts(write_results), _build_column_report(workspace, write_results)
    )


def save_panel(workspace: Workspace) -> StepResult:
    """Join the saved second-layer tables into the panel and save it."""
    n_rows = workspace.save_panel(
        panel.build_panel(workspace.second_layer.load, workspace.study)
    )
    return StepResult({PANEL_TABLE: n_rows}, workspace.load_panel())


def save_zone_map(
    workspace: Workspace, inputs: TableInputs, name: str, df: DataFrame
) -> StepResult:
    """Join a zone table to its geometries, save it as a map, and report unreadable shape files."""
    workspace.set_aside("unreadable_shapes", inputs.shapes.unreadable_files)
    if workspace.study.all_shape_properties:
        shapes = inputs.shapes.with_all_properties
        features = maps.join_to_shapes(shapes, df)
        output_df = maps.merge_properties(features, maps.get_property_names(shapes))
    else:
        features = output_df = maps.join_to_shapes(inputs.shapes.features, df)
    return StepResult({name: workspace.save_map(name, output_df)}, features)


def save_panel_map(workspace: Workspace, inputs: TableInputs) -> StepResult:
    """Export the saved panel as a map. Reads only the shapes from `inputs`."""
    return save_zone_map(workspace, inputs, PANEL_TABLE, workspace.load_panel())


def save_radar(workspace: Workspace) -> StepResult:
    """Compare each zone's business mix with the citywide mix, using the saved census."""
    radar_df = businesses.build_radar_table(workspace.second_layer.load(layers.CENSUS))
    return StepResult(
        _get_row_counts(workspace.results.save({RADAR_TABLE: radar_df})), radar_df
    )


def save_clusters(workspace: Workspace) -> StepResult:
    """Cluster the zones of the saved panel, and save their labels and a profile for each k."""
    panel_df = workspace.load_panel()
    features = clusters.build_change_features(panel_df, workspace.study)
    labels = clusters.assign_published_labels(features, workspace.study)
    tables = {CLUSTER_LABELS_TABLE: labels}
    for k in workspace.study.cluster_counts:
        profile = clusters.compute_cluster_profiles(panel_df, labels, [f"cluster_k{k}"])
        tables[f"{CLUSTER_PROFILE_PREFIX}{k}"] = profile.select(
            YEAR, f"cluster_k{k}", *CHANGE_KPIS
        )
    return StepResult(_get_row_counts(workspace.results.save(tables)), labels)


def save_clusters_and_map(workspace: Workspace, inputs: TableInputs) -> StepResult:
    """Run `save_clusters` and export the labels as a map. Reads only the shapes from `inputs`."""
    cluster_result = save_clusters(workspace)
    map_result = save_zone_map(
        workspace, inputs, CLUSTER_MAP_NAME, cluster_result.table
    )
    return StepResult({**cluster_result.n_rows, **map_result.n_rows}, map_result.table)


def save_rankings(workspace: Workspace) -> StepResult:
    """Rank the zones of the saved panel, and save one table per KPI in ranking order."""
    rankings = trends.kpi_evolution(workspace.load_panel(), workspace.study)
    output_df = rankings.select(
        "kpi", col(ZONE_NAME).alias("Barrio"), col("evolucion").alias("Evolución")
    )
    write_results = workspace.analysis.save(
        {RANKINGS_TABLE: PartitionedTables(output_df, "kpi", KPIS)}
    )
    return StepResult(_get_row_counts(write_results), rankings)


def save_diagnostics(workspace: Workspace) -> StepResult:
    """Save the metrics used to select the clustering features and k."""
    features = clusters.build_change_features(workspace.load_panel(), workspace.study)
    tables = {
        "correlations": covariance.compute_correlations(features.table, CHANGE_KPIS),
        "explained_variance": covariance.compute_explained_variance(features),
        "choice_of_k": clusters.compute_k_selection_metrics(features, workspace.study),
    }
    return StepResult(_get_row_counts(workspace.analysis.save(tables)))


class Step(NamedTuple):
    """A step's function, and whether it takes the inputs and table cache after the workspace."""

    run: Callable[..., StepResult]
    needs_inputs: bool = False
    keeps_tables: bool = False


# Listed in execution order.
STEPS = {
    "l1": Step(save_first_layer, needs_inputs=True, keeps_tables=True),
    "l2": Step(save_second_layer, needs_inputs=True, keeps_tables=True),
    "l3": Step(save_panel),
    "geo": Step(save_panel_map, needs_inputs=True),
    "analysis": Step(save_radar),
    "clustering": Step(save_clusters_and_map, needs_inputs=True),
    "kpi_evo": Step(save_rankings),
    "diagnostics": Step(save_diagnostics),
}
DEFAULT_STEPS = tuple(name for name in STEPS if name != "diagnostics")


def select_steps(names: Collection[str], has_inputs: bool) -> dict[str, Step]:
    """Return the named steps in execution order. Raises if one is unknown or lacks its inputs."""
    if unknown := set(names) - set(STEPS):
        raise ValueError(f"Unknown steps {sorted(unknown)}; choose from {list(STEPS)}")
    selected = {name: step for name, step in STEPS.items() if name in names}
    if not has_inputs and (
        steps_needing_inputs := [
            name for name in selected if selected[name].needs_inputs
        ]
    ):
        raise ValueError(f"The steps {steps_needing_inputs} need the input folder")
    return selected


def run_steps(
    workspace: Workspace,
    steps: Collection[str] = DEFAULT_STEPS,
    inputs: TableInputs | None = None,
    kept: SharedTableCache | None = None,
) -> dict[str, StepResult]:
    """Run the named steps in pipeline order, regardless of the order given.

    Each step overwrites its previous outputs, and raises `TableNotReadyError` if an upstream table
    is missing, incomplete or built for other years. Runs that differ only in their years can share
    the `kept` cache: each still writes every table, but year-independent aggregates are computed
    only once.
    """
    results = {}
    for name, step in select_steps(steps, has_inputs=inputs is not None).items():
        logger.info("Running step %s", name)
        run_step = partial(step.run, kept=kept) if step.keeps_tables else step.run
        results[name] = (
            run_step(workspace, inputs) if step.needs_inputs else run_step(workspace)
        )
    return results


def list_outputs(workspace: Workspace, results: Mapping[str, StepResult]) -> DataFrame:
    """Return one row for each table or map that a run saved."""
    rows = [
        {"step": step, "output_name": name, "n_rows": n_rows}
        for step, result in results.items()
        for name, n_rows in result.n_rows.items()
    ]
    return create_literal_table(
        workspace.spark, rows, "step string, output_name string, n_rows bigint"
    )
