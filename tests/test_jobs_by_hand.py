"""Job tests on a small synthetic dataset with hand-computed expected results."""

import pytest

from tests.support import assert_same_rows, write_data_folder
from zonetide.columns import KPIS
from zonetide.jobs import incidents, indicators, panel, quality, trends


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    def make_income_row(year, district, zone, section, euros):
        return year, district, "district", zone, "zone", section, euros

    def make_incident_row(year, month, incident_type, zone, n_incidents):
        return year, month, len(incident_type), incident_type, zone, "zone", n_incidents

    return write_data_folder(
        tmp_path_factory.mktemp("city"),
        superficie=[(1, "Nord", 10.0), (2, "Sud", 20.0), (99, "Cap", None)],
        categorias=[
            ("incidentes", "FIGHT", "contado"),
            ("incidentes", "DOG", "opcional"),
        ],
        renta=[
            *[make_income_row(2015, 1, 1, 1, 100)] * 2,
            make_income_row(2015, 1, 1, 1, 400),
            make_income_row(2015, 1, 2, 1, 601),
            make_income_row(2015, 1, 2, 2, -1),
            make_income_row(2015, 2, 99, 1, 49),
            make_income_row(2015, 2, None, 1, 7),
            make_income_row(2018, 1, 1, 1, 150),
        ],
        incidentes=[
            make_incident_row(2015, 1, "FIGHT", 1, 1500),
            make_incident_row(2015, 2, "FIGHT", 1, 500),
            make_incident_row(2015, 1, "DOG", 1, 500),
            make_incident_row(2015, 1, "FIGHT", 2, 0),
            make_incident_row(2016, 1, "DOG", 2, 9),
            make_incident_row(2018, 1, "FIGHT", 1, 1000),
        ],
    )


def test_income_rollup_weights_by_row_count_and_excludes_sentinels(spark, city):
    assert_same_rows(
        indicators.income_rollup(spark, city).filter("anyo = 2015").drop("anyo"),
        [
            ("zone", 1, 1, 3, 200.0),
            ("zone", 1, 2, 1, 601.0),
            ("zone", 2, 99, 1, 49.0),
            ("district", 1, None, 4, 300.25),
            ("district", 2, None, 1, 49.0),
            ("city", None, None, 5, 250.0),
        ],
    )


def test_sentinel_value_skews_default_mean(spark, city):
    means_df = indicators.income_cleaned_first(spark, city).filter("id_barrio = 2")
    assert_same_rows(means_df, [(2015, 2, 1, 1, 300.0, 601.0)])


def test_panel_coverage_treats_zero_as_non_missing(spark, city):
    some_missing = (7, ",".join(KPIS[1:-1]))
    all_missing = (9, ",".join(KPIS))
    present_keys = {(1, 2015), (1, 2018), (2, 2015)}
    keys = [(zone, year) for zone in (1, 2) for year in range(2015, 2019)]
    assert_same_rows(
        panel.panel_coverage(spark, city),
        [
            (
                *key,
                key in present_keys,
                *(some_missing if key in present_keys else all_missing),
            )
            for key in keys
        ],
    )


def test_city_kpi_mean_includes_compared_zone(spark, city):
    comparison_df = trends.kpi_against_city(spark, city)
    assert comparison_df.count() == 3 * len(KPIS)
    assert_same_rows(
        comparison_df.filter(
            "anyo = 2015 AND kpi IN ('num_incidentes', 'renta', 'poblacion')"
        ).drop("anyo"),
        [
            (1, "num_incidentes", 2000.0, 1000.0, 2, 2.0),
            (2, "num_incidentes", 0.0, 1000.0, 2, 0.0),
            (1, "renta", 200.0, 250.0, 2, 0.8),
            (2, "renta", 300.0, 250.0, 2, 1.2),
            (1, "poblacion", None, None, 0, None),
            (2, "poblacion", None, None, 0, None),
        ],
    )


def test_repeated_key_audit_distinguishes_exact_duplicates_from_conflicts(spark, city):
    assert_same_rows(
        quality.repeated_key_audit(spark, city).filter("table_name = 'renta'"),
        [("renta", 2015, 7, 1, 4, 1, 1), ("renta", 2018, 1, 0, 1, 0, 0)],
    )


def test_optional_incidents_add_to_totals_and_zone_years(spark, city):
    assert_same_rows(
        incidents.incident_list_comparison(spark, city).filter("anyo < 2018"),
        [(2015, 1, 2000, 2500, 500), (2015, 2, 0, 0, 0), (2016, 2, None, 9, 9)],
    )


def test_only_zones_with_both_years_are_ranked(spark, city):
    assert_same_rows(
        trends.kpi_evolution(spark, city).filter("base IS NOT NULL"),
        [
            ("num_incidentes", 1, "Nord", 2000.0, 1000.0, 50.0, "-50.0%", 1),
            ("renta", 1, "Nord", 200.0, 150.0, 25.0, "-25.0%", 1),
        ],
    )
