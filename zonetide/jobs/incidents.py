"""Jobs that aggregate police reports by zone, year and incident type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonetide.columns import YEAR
from zonetide.plans import incidents
from zonetide.sources.tables import read_label_lists, read_table
from zonetide.study import DEFAULT_STUDY, Study


def _read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidentes")


def incidents_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly reports into yearly totals by zone and incident type."""
    return incidents.sum_by_type(_read_incidents(spark, data_dir))


def incidents_by_zone(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Sum incidents by zone and year for the incident types included in the study."""
    label_lists = read_label_lists(spark, data_dir)
    return incidents.total_from_reports(
        _read_incidents(spark, data_dir), label_lists, study
    )


def incident_list_comparison(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare incident totals with and without the optional types, as a sensitivity check."""
    totals_df = incidents.sum_and_clean_reports(_read_incidents(spark, data_dir))
    return incidents.compare_optional_totals(
        totals_df, read_label_lists(spark, data_dir), study
    )


def incident_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incident type's share of yearly cases, per zone and citywide."""
    return incidents.compute_type_shares(
        incidents.sum_and_clean_reports(_read_incidents(spark, data_dir))
    )


def incident_type_evolution(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank zones by the percent change in each incident type over the study period."""
    reports_df = _read_incidents(spark, data_dir).filter(col(YEAR).isin(*study.period))
    return incidents.rank_zones_by_type_change(
        incidents.sum_and_clean_reports(reports_df), study
    )
