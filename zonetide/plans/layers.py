"""The two intermediate layers between the sources and the panel.

The first layer holds each source cleaned and at yearly grain. The second conforms those tables to
the panel's schema. Both are exposed as loaders that take a table name, so persisted and on-the-fly
layers are interchangeable and query plans are built only for the requested tables.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonetide.columns import YEAR, ZONE_YEAR
from zonetide.operators.cleaning import clean
from zonetide.plans import businesses, incidents, indicators, places
from zonetide.sources.tables import PLACE_REGISTERS, TableLoader
from zonetide.study import DEFAULT_STUDY, Study

PLACES = "lugares"
CENSUS = "censo_negocios"
VEHICLES = "antiguedad_vehiculos"

_SHARED_TABLES = (
    CENSUS,
    "incidentes",
    "inmigracion",
    "natalidad",
    "ocupacion_media_piso",
    "precio_alquiler",
    "precio_compra_venta",
    "renta",
    "superficie",
)

Transform = Callable[[DataFrame], DataFrame]


def get_table_names(study: Study = DEFAULT_STUDY) -> tuple[str, ...]:
    """Return the table names common to both layers, excluding each layer's places table."""
    return (*_SHARED_TABLES, VEHICLES) if study.vehicle_ages else _SHARED_TABLES


def filter_years(sources: TableLoader, years: Iterable[int]) -> TableLoader:
    """Return a loader that filters every source with a year column to `years`.

    Cleaning rewrites the year column, which blocks predicate pushdown for later filters. This
    filter is pushed down to the scan, so it prunes whole files and partitions.
    """
    year_filter = col(YEAR).isin(*years)

    def load_table(name: str) -> DataFrame:
        df = sources(name)
        return df.filter(year_filter) if YEAR in df.columns else df

    return load_table


def first_layer(
    sources: TableLoader, study: Study = DEFAULT_STUDY, clean_keys: bool = True
) -> TableLoader:
    """Return a loader that aggregates each source to yearly grain and then cleans it.

    Cleaning runs last, so -1 placeholders are included in sums and means. Vehicle ages pass
    through unchanged: their means need the label lists and are computed in the second layer.

    If `clean_keys` is false, the averaged tables keep a year or zone of -1. Like null, it matches
    no panel row, and leaving the grouping keys unchanged avoids a second shuffle in the join.
    """

    def with_cleaning(aggregate: Transform) -> Transform:
        return lambda df: clean(aggregate(df), keep=() if clean_keys else ZONE_YEAR)

    transforms: dict[str, Transform] = {
        PLACE_REGISTERS: lambda df: places.clean_places_for_full_scan(df, study),
        CENSUS: businesses.clean_census,
        VEHICLES: lambda df: df,
        "incidentes": incidents.sum_and_clean_reports,
        "precio_alquiler": with_cleaning(indicators.rent_by_zone),
        "precio_compra_venta": with_cleaning(indicators.sale_price_by_zone),
        "renta": with_cleaning(indicators.income_by_zone),
    }
    return lambda name: transforms.get(name, clean)(sources(name))


def second_layer(
    load_first_layer: TableLoader, label_lists: DataFrame, study: Study = DEFAULT_STUDY
) -> TableLoader:
    """Return a loader for categorized places and businesses, incident totals and renamed KPIs."""
    transforms: dict[str, Transform] = {
        PLACES: lambda df: places.categorized_places(df, label_lists, study).drop(
            places.SOURCE_ORDER, places.REGISTER
        ),
        CENSUS: lambda df: businesses.categorized_businesses(df, label_lists),
        VEHICLES: lambda df: indicators.pivot_age_band_shares(
            indicators.age_band_shares(df, label_lists)
        ),
        "incidentes": lambda df: incidents.total_by_zone(df, label_lists, study),
        "inmigracion": lambda df: df.withColumnRenamed(
            "tasa_mil_habitantes", "inmigracion_mil_hab"
        ),
        "precio_alquiler": lambda df: df.drop("precio_mes").withColumnRenamed(
            "precio_mes_m2", "precio_alquiler_mes_m2"
        ),
        "renta": lambda df: df.withColumnRenamed(indicators.INCOME, "renta"),
    }

    def load_table(name: str) -> DataFrame:
        df = load_first_layer(PLACE_REGISTERS if name == PLACES else name)
        return transforms[name](df) if name in transforms else df

    return load_table


def build_layers_from_sources(
    sources: TableLoader,
    label_lists: DataFrame,
    study: Study = DEFAULT_STUDY,
    years: Iterable[int] | None = None,
) -> TableLoader:
    """Build the second layer directly from the sources, for `years` (default: all study years).

    The first layer is not persisted, so later years and excluded incident types are filtered out
    before any shuffle.
    """
    sources = filter_years(sources, years or study.years)
    load_yearly = first_layer(sources, study, clean_keys=False)

    def load_first_layer(name: str) -> DataFrame:
        if name == PLACE_REGISTERS:
            return places.clean_places(sources(name), study, study.max_year)
        return load_yearly(name)

    def load_second_layer(name: str) -> DataFrame:
        if name == "incidentes":
            return incidents.total_from_reports(sources(name), label_lists, study)
        return second_layer(load_first_layer, label_lists, study)(name)

    return load_second_layer
