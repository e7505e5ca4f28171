"""Tests for the physical plan properties that jobs need in order to scale on a cluster."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import LARGE_DATA_CONF, override_conf
from zonetide.jobs import (
    businesses,
    incidents,
    indicators,
    ingestion,
    maps,
    panel,
    places,
    trends,
)
from zonetide.sinks.geojson import build_feature_collections


@pytest.fixture
def plan_of(spark, tiny_dir, capsys, monkeypatch):
    """Return a function that captures a job's physical plan, including checkpointed intermediates."""
    original_checkpoint = DataFrame.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def capture_plan(job):
        with override_conf(
            spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            job(spark, tiny_dir).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrame, "checkpoint", explain_and_checkpoint)
    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        businesses.business_counts_with_total,
        maps.cluster_map,
        maps.geo_panel,
        maps.place_points_geojson,
        incidents.incident_type_evolution,
        incidents.incident_type_shares,
        panel.panel_coverage,
        places.place_count_evolution,
        places.place_mix_by_year,
        trends.kpi_against_city,
        trends.kpi_yearly_change,
        trends.standardize_deltas,
    ],
)
def test_plan_has_no_cross_join_window_or_python_udf(plan_of, job):
    assert not re.search("Cartesian|NestedLoop|Window|Python|InArrow", plan_of(job))


def test_csv_parsing_uses_one_scan_and_no_python_udf(plan_of):
    plan = plan_of(ingestion.scan_csv_encoded)
    assert plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: \[In\(fuente", plan)
    assert not re.search("Python|InArrow", plan)


@pytest.mark.parametrize("split_bytes", ["128m", "100"])
def test_record_chunks_are_shuffled_once_regardless_of_split_size(
    spark, plan_of, split_bytes
):
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        shuffles = re.findall(r"Exchange (.*)", plan_of(ingestion.scan_csv_encoded))
    assert len(shuffles) == 1 and re.match(
        r"hashpartitioning\(id_fichero\S+ run_no", shuffles[0]
    )


def test_active_places_uses_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(places.active_places)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_place_counts_prunes_name_column_and_caps_year_range(plan_of):
    plan = plan_of(places.place_counts_wide)
    assert "nombre" not in plan and re.search(r"least\(modified#\d+, 2018\)", plan)


def test_excluded_incident_types_are_filtered_before_shuffle(plan_of):
    plan = plan_of(incidents.incidents_by_zone)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_shapes_with_null_join_key_bypass_join(plan_of):
    assert re.search(r"Union[\s\S]*[ (]isnull\(try_cast", plan_of(maps.geo_panel))


def test_feature_collections_are_built_without_python_udf(plan_of):
    def build_collections(spark, _):
        features_df = spark.range(9).selectExpr(
            "struct(id) AS properties", "'{}' AS geometry"
        )
        return build_feature_collections(features_df)

    plan = plan_of(build_collections)
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|InArrow|SinglePartition", plan
    )


def test_rent_by_zone_uses_one_shuffle_and_reads_four_columns(plan_of):
    plan = plan_of(indicators.rent_by_zone)
    assert plan.count("Exchange") == 1
    assert (
        "struct<anyo:int,id_barrio:bigint,tipo_valor:string,precio_mes:double>" in plan
    )


def test_vehicle_age_panel_has_one_window_partitioned_by_zone_year(plan_of):
    plan = plan_of(panel.panel_with_vehicle_ages)
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan)
    assert re.findall(r"windowspecdefinition\((\w+)#\w+, (\w+)#", plan) == [
        ("anyo", "id_barrio")
    ]


def test_period_delta_pushes_down_year_filter(plan_of):
    plan = plan_of(trends.period_delta)
    pushed_filters = re.findall(
        r"PushedFilters: (.*), ReadSchema: struct<.*anyo:int", plan
    )
    assert len(pushed_filters) == 7
    assert all("In(anyo, [2015,2018])" in filters for filters in pushed_filters)
    assert "registros_lugares" not in plan


def test_panel_joins_reuse_input_partitioning(plan_of):
    # One shuffle for each of the eight tables, one to sum incidents by type before summing by zone,
    # and one to repartition the joined rows from (zone, year) to zone.
    assert plan_of(trends.period_delta).count("Exchange hashpartitioning") == 8 + 1 + 1
