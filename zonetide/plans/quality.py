"""Data quality checks for source issues that would silently change the results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from zonetide.columns import NAMED_ZONE, YEAR, ZONE, ZONE_NAME, ZONE_YEAR
from zonetide.functions.predicates import all_not_null
from zonetide.operators.cleaning import clean
from zonetide.operators.joins import union_tables
from zonetide.operators.profiling import audit_keys, union_table_reports
from zonetide.sources.tables import PLACE_REGISTERS, TableLoader

# Columns expected to uniquely identify a row within its zone and year.
NATURAL_KEYS = {
    "renta": ("seccion_censal",),
    "precio_alquiler": ("trimestre", "tipo_valor"),
    "incidentes": ("mes", "cod_incidente"),
    "antiguedad_vehiculos": ("antiguedad",),
}

# The table and column that each label list is expected to cover.
LABELLED_COLUMNS = {
    "lugares": (PLACE_REGISTERS, "tipo_lugar"),
    "negocios": ("censo_negocios", "nom_actividad"),
    "incidentes": ("incidentes", "nom_incidente"),
    "antiguedad": ("antiguedad_vehiculos", "antiguedad"),
}


def audit_duplicate_keys(load_table: TableLoader) -> DataFrame:
    """Count null keys, duplicate keys and exact duplicate rows per source and year."""
    return union_tables(
        audit_keys(load_table(name), [*ZONE_YEAR, *key_columns], by=YEAR).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key_columns in NATURAL_KEYS.items()
    )


def find_unmapped_labels(load_table: TableLoader, label_lists: DataFrame) -> DataFrame:
    """Return cleaned labels missing from their label list, with row and zone counts."""
    labels = union_tables(
        load_table(table).select(
            lit(name).alias("lista"), col(column).alias("label"), ZONE
        )
        for name, (table, column) in LABELLED_COLUMNS.items()
    )
    mapped_labels = label_lists.withColumnRenamed("etiqueta", "label")
    return (
        clean(labels, keep=["lista"])
        .join(mapped_labels, ["lista", "label"], "left_anti")
        .groupBy("lista", "label")
        .agg(count("label").alias("n_rows"), count_distinct(ZONE).alias("n_zones"))
        .filter("n_rows > 0")
    )


def _count_rows_per_zone(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Count rows per table and cleaned `columns` value, pre-aggregating to clean fewer values."""
    raw_counts = union_table_reports(tables, lambda df: df.groupBy(*columns).count())
    # Drop null values via their null total; a filter would be pushed down to the raw rows.
    n_rows = F.sum(when(all_not_null(columns), col("count"))).alias("n_rows")
    return (
        clean(raw_counts, keep=["count"])
        .groupBy("table_name", *columns)
        .agg(n_rows)
        .dropna()
    )


def find_unlisted_zones(tables: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Return each table's zone ids that are missing from the official list, with row counts."""
    counts = _count_rows_per_zone(tables, ZONE)
    return counts.join(zones, ZONE, "left_anti").select(*counts.columns)


def find_name_variants(tables: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Return each table's cleaned zone names that differ from the listed zone's official name."""
    official_names = clean(zones.select(ZONE, col(ZONE_NAME).alias("official_name")))
    return (
        _count_rows_per_zone(tables, *NAMED_ZONE)
        .join(official_names, ZONE)
        .filter(~col(ZONE_NAME).eqNullSafe(col("official_name")))
        .select("table_name", *NAMED_ZONE, "official_name", "n_rows")
    )
