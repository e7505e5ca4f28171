"""Business census transformations: categorization, counts and category shares per zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, try_divide

from zonetide.columns import (
    BUSINESS_CATEGORIES,
    CATEGORY,
    COUNT_PREFIX,
    NAMED_ZONE,
    ZONE,
    ZONE_NAME,
)
from zonetide.operators.cleaning import clean
from zonetide.operators.grouping import total
from zonetide.operators.labels import categorize_or_drop, get_label_list
from zonetide.operators.reshape import pivot_counts
from zonetide.operators.shares import sum_columns
from zonetide.runtime.scratch import materialize
from zonetide.study import DEFAULT_STUDY, Study

CITY_NAME = "Media"
ZONE_TOTAL = "total_barrio"

# Maps each radar chart axis to its business category, in drawing order.
RADAR_AXES = {
    "alojamiento": "alojamiento",
    "culto": "culto",
    "deporte": "deporte",
    "restaurantes": "restaurantes",
    "ocio_cultura": "ocio_cultura",
    "ropa_cc": "ropa_cc",
    "sanidad": "sanidad",
    "educacion": "educacion",
    "estet_peluq": "estetica_peluquerias",
    "neg_trad": "negocios_tradicionales",
    "alim_super": "minoristas_alimentacion_supermercado",
}


def clean_census(census: DataFrame) -> DataFrame:
    """Deduplicate the census, then clean it. Duplicates created by cleaning are kept."""
    return clean(census.distinct())


def categorized_businesses(census: DataFrame, label_lists: DataFrame) -> DataFrame:
    """Categorize the cleaned census by activity, dropping premises with no business category."""
    labels = get_label_list(label_lists, "negocios")
    return categorize_or_drop(census, "nom_actividad", labels, CATEGORY)


def _count_by_zone(businesses: DataFrame) -> DataFrame:
    counts = pivot_counts(
        businesses, NAMED_ZONE, CATEGORY, BUSINESS_CATEGORIES, COUNT_PREFIX
    )
    row_total = expr(
        " + ".join(COUNT_PREFIX + category for category in BUSINESS_CATEGORIES)
    )
    return materialize(counts.withColumn(ZONE_TOTAL, row_total))


def count_businesses_with_totals(
    businesses: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count businesses per zone and category, adding row totals and a citywide total row."""
    zone_counts = _count_by_zone(businesses)
    city_totals = zone_counts.agg(
        lit(True).alias("is_total"),
        lit(study.unassigned_zone).cast("bigint").alias(ZONE),
        lit(CITY_NAME).alias(ZONE_NAME),
        *(total(name).alias(name) for name in zone_counts.drop(*NAMED_ZONE).columns),
    )
    combined = zone_counts.select(lit(False).alias("is_total"), "*").unionByName(
        city_totals
    )
    return combined.withColumn("total_city", city_totals.select(ZONE_TOTAL).scalar())


def build_radar_table(businesses: DataFrame) -> DataFrame:
    """Build two radar chart rows per zone: the zone's category shares and the city's.

    Both rows have the zone name in `media`. City shares are ratios of sums, not means of shares.
    """
    zone_counts = _count_by_zone(businesses)
    city_totals = sum_columns(zone_counts, zone_counts.drop(*NAMED_ZONE).columns)

    def build_series(is_city: bool) -> Column:
        get_count = (lambda name: lit(city_totals[name])) if is_city else col
        shares = [
            try_divide(get_count(COUNT_PREFIX + category), get_count(ZONE_TOTAL)).alias(
                axis
            )
            for axis, category in RADAR_AXES.items()
        ]
        series_name = lit(CITY_NAME) if is_city else col(ZONE_NAME)
        return struct(
            lit(is_city).alias("is_city"), series_name.alias(ZONE_NAME), *shares
        )

    zone_series = zone_counts.select(
        ZONE,
        array(build_series(False), build_series(True)).alias("series"),
        col(ZONE_NAME).alias("media"),
    )
    return zone_series.select(ZONE, inline("series"), "media")
