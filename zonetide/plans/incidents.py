"""Aggregate monthly police reports into yearly totals, shares and changes."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when
from pyspark.sql.types import StringType

from zonetide.columns import YEAR, ZONE, ZONE_YEAR
from zonetide.functions.missing import NUMBER_PLACEHOLDER, clean_column
from zonetide.functions.predicates import all_not_null
from zonetide.operators.cleaning import clean
from zonetide.operators.grouping import group_by_non_null, total
from zonetide.operators.labels import categorize, get_label_list
from zonetide.operators.periods import pair_years, rank_by_change
from zonetide.operators.shares import add_local_and_city_shares
from zonetide.study import DEFAULT_STUDY, Study

CASE_COUNT = "num_incidentes"
TYPE_NAME = "nom_incidente"
TYPE_KEY = (*ZONE_YEAR, "cod_incidente", TYPE_NAME)

# Category in the incident label list that is excluded from totals by default.
OPTIONAL_CATEGORY = "opcional"


def sum_by_type(reports: DataFrame) -> DataFrame:
    """Sum cases by the raw year, zone, incident code and type name."""
    return group_by_non_null(reports, TYPE_KEY).agg(total(CASE_COUNT).alias(CASE_COUNT))


def sum_and_clean_reports(reports: DataFrame) -> DataFrame:
    """Clean the output of `sum_by_type`, producing the `type_totals` input used below.

    Cleaning runs after aggregation, so a reported -1 lowers its sum and only a sum of -1 is
    treated as missing.
    """
    return clean(sum_by_type(reports))


def _filter_by_categories(
    df: DataFrame,
    label_lists: DataFrame,
    categories: Collection[str],
    name_col: str = TYPE_NAME,
) -> DataFrame:
    categorized = categorize(
        df, name_col, get_label_list(label_lists, "incidentes"), "category"
    )
    return categorized.filter(col("category").isin(*categories))


def filter_counted_reports(
    reports: DataFrame, label_lists: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the raw reports included in `total_by_zone`: known year and zone, counted type."""
    has_zone_year = (col(YEAR) != NUMBER_PLACEHOLDER) & (
        col(ZONE) != NUMBER_PLACEHOLDER
    )
    valid_reports = reports.filter(all_not_null(TYPE_KEY) & has_zone_year).withColumn(
        "clean_name", clean_column(TYPE_NAME, StringType())
    )
    counted = _filter_by_categories(
        valid_reports, label_lists, study.incident_categories, "clean_name"
    )
    return counted.select(*reports.columns)


def total_by_zone(
    type_totals: DataFrame, label_lists: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Sum cases of the counted types per zone-year, omitting zone-years with no such type."""
    counted = _filter_by_categories(type_totals, label_lists, study.incident_categories)
    return group_by_non_null(counted, ZONE_YEAR).agg(
        total(CASE_COUNT).alias(CASE_COUNT)
    )


def total_from_reports(
    reports: DataFrame, label_lists: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute `total_by_zone` from raw reports, dropping excluded types before any shuffle."""
    type_totals = sum_and_clean_reports(
        filter_counted_reports(reports, label_lists, study)
    )
    return group_by_non_null(type_totals, ZONE_YEAR).agg(
        total(CASE_COUNT).alias(CASE_COUNT)
    )


def compare_optional_totals(
    type_totals: DataFrame, label_lists: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute `total_by_zone` with and without the optional types, and the difference."""
    included = _filter_by_categories(
        type_totals, label_lists, [*study.incident_categories, OPTIONAL_CATEGORY]
    )
    is_counted = col("category").isin(*study.incident_categories)
    return group_by_non_null(included, ZONE_YEAR).agg(
        when(bool_or(is_counted), total(when(is_counted, col(CASE_COUNT)))).alias(
            "num_counted"
        ),
        total(CASE_COUNT).alias("num_all"),
        total(when(~is_counted, col(CASE_COUNT))).alias("num_added"),
    )


def _case_count_if_named(type_totals: DataFrame) -> DataFrame:
    """Fill missing case counts with 0, and set the count to null where the type name is null.

    Callers drop the null totals afterwards. A filter on the name would be pushed down to the raw
    reports, evaluating the cleaning expression on every row.
    """
    case_count = when(col(TYPE_NAME).isNotNull(), coalesce(CASE_COUNT, lit(0)))
    return type_totals.dropna(subset=list(ZONE_YEAR)).withColumn(CASE_COUNT, case_count)


def compute_type_shares(type_totals: DataFrame) -> DataFrame:
    """Compute each incident type's yearly share of cases, per zone and citywide."""
    totals = (
        _case_count_if_named(type_totals)
        .groupBy(*ZONE_YEAR, TYPE_NAME)
        .agg(F.sum(CASE_COUNT).alias(CASE_COUNT))
    )
    return add_local_and_city_shares(
        totals.dropna(subset=CASE_COUNT), ZONE, TYPE_NAME, CASE_COUNT, period=YEAR
    )


def rank_zones_by_type_change(
    type_totals: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank zones by percentage change over the study period, for each incident type."""
    cases = _case_count_if_named(type_totals).filter(col(ZONE) != study.unassigned_zone)
    year_pairs = pair_years(
        cases, [TYPE_NAME, ZONE], [CASE_COUNT], [study.period], combine="sum"
    )
    return rank_by_change(
        year_pairs.dropna(subset="base").drop(YEAR, "measure"), [TYPE_NAME], [ZONE]
    )
