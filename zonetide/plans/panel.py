"""Build the panel: a wide table of all indicators, with one row per zone and year."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    explode,
    lit,
    size,
    when,
)

from zonetide.columns import COUNT_PREFIX, KPIS, YEAR, ZONE, ZONE_NAME, ZONE_YEAR
from zonetide.functions.numbers import round_half_even
from zonetide.functions.years import first_of_january
from zonetide.operators.joins import left_join_all
from zonetide.operators.reshape import (
    unpivot_columns,
    columns_between,
    columns_with_prefix,
)
from zonetide.plans.layers import PLACES, VEHICLES
from zonetide.plans.places import count_by_category, count_by_observed_category
from zonetide.sources.tables import TableLoader
from zonetide.study import DEFAULT_STUDY, Study

# Listed in panel column order.
_INDICATOR_TABLES = (
    "inmigracion",
    "natalidad",
    "ocupacion_media_piso",
    "precio_alquiler",
    "precio_compra_venta",
    "renta",
)
_RATES = ("inmigracion_mil_hab", "tasa_natalidad_mil_habitantes")


def get_official_zones(layer: TableLoader, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the official zones with their names and areas."""
    return layer("superficie").filter(col(ZONE) != study.unassigned_zone)


def _join_indicators(zone_years: DataFrame, layer: TableLoader) -> DataFrame:
    indicator_dfs = [layer(name).drop(ZONE_NAME) for name in _INDICATOR_TABLES]
    rounded_rates = {name: round_half_even(col(name)) for name in _RATES}
    return left_join_all(zone_years, indicator_dfs, ZONE_YEAR).withColumns(
        rounded_rates
    )


def build_panel(
    layer: TableLoader, study: Study = DEFAULT_STUDY, place_counts: bool = True
) -> DataFrame:
    """Build the panel from the second layer.

    The panel covers official zones in the study years for which they have counted incidents.
    Other tables are left joined, so missing values are null and duplicate join keys produce one
    row per combination. If `place_counts` is false, the place registers are not read.
    """
    count_places = (
        count_by_observed_category if study.categories_from_data else count_by_category
    )
    return join_panel(
        layer, [count_places(layer(PLACES))] if place_counts else [], study
    )


def join_panel(
    layer: TableLoader,
    place_count_dfs: Iterable[DataFrame],
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build the panel as `build_panel` does, using precomputed place counts per zone-year."""
    incidents = layer("incidentes").filter(col(YEAR).between(*study.period))
    joined = left_join_all(
        _join_indicators(incidents, layer), place_count_dfs, ZONE_YEAR
    )
    joined = joined.withColumn("anyo_date", first_of_january(YEAR))
    if study.vehicle_ages:
        joined = left_join_all(joined, [layer(VEHICLES)], ZONE_YEAR)
    # The only join keyed on zone alone goes last, so per-zone operations can reuse its shuffle.
    return get_official_zones(layer, study).join(joined, ZONE)


def unpivot_panel(panel: DataFrame) -> DataFrame:
    """Unpivot the panel's KPIs and any place count columns to one row per cell."""
    columns = columns_between(panel, KPIS[0], KPIS[-1]) + columns_with_prefix(
        panel, COUNT_PREFIX
    )
    return unpivot_columns(panel, [ZONE, YEAR], columns, "double")


def audit_panel_coverage(layer: TableLoader, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Report, per official zone and study year, whether it is in the panel and its missing KPIs."""
    zone_years = get_official_zones(layer, study).select(
        ZONE, explode(lit(list(study.years))).alias(YEAR)
    )
    joined = _join_indicators(
        left_join_all(zone_years, [layer("incidentes")], ZONE_YEAR), layer
    )
    missing_kpis = array_compact(array(*(when(col(kpi).isNull(), kpi) for kpi in KPIS)))
    return joined.select(
        ZONE,
        YEAR,
        col("num_incidentes").isNotNull().alias("in_panel"),
        size(missing_kpis).alias("n_missing"),
        array_join(missing_kpis, ",").alias("missing_kpis"),
    )
