"""Refresh a single year partition of the saved panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from zonetide.columns import YEAR, ZONE_YEAR
from zonetide.plans.layers import build_layers_from_sources
from zonetide.plans.panel import build_panel
from zonetide.runtime.scratch import materialize
from zonetide.sources.tables import TableLoader
from zonetide.workflow.workspace import PANEL_TABLE, Workspace


def refresh_year(
    workspace: Workspace, sources: TableLoader, label_lists: DataFrame, year: int
) -> DataFrame:
    """Rebuild one year of the saved panel from the sources to pick up late-arriving data.

    Reads only that year from the sources and overwrites only its partition. Safe to rerun, even
    after a failure. Returns the saved panel with a `refresh_action` column: `kept` for other years,
    `replaced` for a zone that already existed in that year, and `added` for a new one.
    """
    study = workspace.study
    is_target_year = col(YEAR) == year
    existing_df = workspace.results.load(PANEL_TABLE, unfinished_ok=[year]).filter(
        is_target_year
    )
    # Materialize the existing keys before their files are overwritten.
    existing_keys = materialize(
        existing_df.select(*ZONE_YEAR, lit(True).alias("existed")).distinct()
    )
    # Materialize before overwriting, so that bad input can't destroy the existing partition.
    rebuilt_df = materialize(
        build_panel(
            build_layers_from_sources(sources, label_lists, study, [year]), study
        )
    )
    workspace.results.replace_part(PANEL_TABLE, year, rebuilt_df)
    refreshed_df = workspace.load_panel()
    action = (
        when(~is_target_year, "kept")
        .when(col("existed"), "replaced")
        .otherwise("added")
    )
    return refreshed_df.join(existing_keys, list(ZONE_YEAR), "left").select(
        *refreshed_df.columns, action.alias("refresh_action")
    )
