"""Jobs that export results as GeoJSON."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from zonetide.jobs.shared import (
    build_clustering_points,
    load_categorized_places,
    second_layer,
    create_workspace_with_panel,
)
from zonetide.operators.joins import union_tables
from zonetide.plans import clusters, maps, panel
from zonetide.sources.geojson import read_feature_collections
from zonetide.sources.inputs import TableInputs
from zonetide.study import DEFAULT_STUDY, Study
from zonetide.workflow import Workspace, steps
from zonetide.workflow.workspace import PANEL_TABLE


def geo_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the panel joined to the zone shapes, with one feature per shape and year."""
    inputs = TableInputs(spark, data_dir)
    return steps.save_panel_map(
        create_workspace_with_panel(inputs, study, output_dir), inputs
    ).table


def cluster_map(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the cluster labels joined to the zone shapes."""
    labels_df = clusters.assign_published_labels(
        build_clustering_points(spark, data_dir, study), study
    )
    workspace = Workspace(spark, output_dir, study)
    return steps.save_zone_map(
        workspace, TableInputs(spark, data_dir), steps.CLUSTER_MAP_NAME, labels_df
    ).table


def maps_with_shape_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the panel and cluster maps with all properties from the source shapes.

    The exported files are read back and returned as one row per feature and shape property.
    """
    inputs = TableInputs(spark, data_dir)
    study = replace(study, all_shape_properties=True)
    workspace = create_workspace_with_panel(inputs, study, output_dir)
    map_tables = {
        PANEL_TABLE: steps.save_panel_map(workspace, inputs).table,
        steps.CLUSTER_MAP_NAME: steps.save_clusters_and_map(workspace, inputs).table,
    }
    property_names = maps.get_property_names(inputs.shapes.with_all_properties)

    def read_map_properties(map_name: str) -> DataFrame:
        features_df = read_feature_collections(spark, workspace.map_path(map_name))
        properties_df = maps.explode_properties(
            features_df, property_names, maps.get_joined_columns(map_tables[map_name])
        )
        return properties_df.select(lit(map_name).alias("map_name"), "*")

    return union_tables(map(read_map_properties, map_tables))


def place_points_geojson(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the categorized places as point features with their year, and read them back."""
    workspace = Workspace(spark, output_dir, study)
    points_df = maps.build_place_points(load_categorized_places(spark, data_dir, study))
    workspace.save_map("lugares", points_df)
    properties_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in points_df.drop("geometry").dtypes
    )
    features_df = read_feature_collections(
        spark, workspace.map_path("lugares"), properties_schema
    )
    coordinates = from_json("geometry", "coordinates array<double>").coordinates
    return features_df.withColumns({"lon": coordinates[0], "lat": coordinates[1]}).drop(
        "geometry"
    )


def shape_coverage(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report zones with missing or duplicate shapes, and shapes that match no zone."""
    inputs = TableInputs(spark, data_dir)
    zones_df = panel.get_official_zones(second_layer(inputs, study), study)
    return maps.audit_shape_coverage(inputs.shapes.features, zones_df)
