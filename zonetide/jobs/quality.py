"""Data cleaning and data quality jobs for the source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from zonetide.operators.cleaning import clean
from zonetide.operators.profiling import (
    union_table_reports,
    profile_missing_values,
    sketch_columns,
)
from zonetide.plans import quality
from zonetide.plans.places import SOURCE_ORDER
from zonetide.sources.inputs import TableInputs
from zonetide.sources.tables import PLACE_REGISTERS, read_table

LARGE_TABLES = (
    "incidentes",
    "renta",
    "precio_alquiler",
    "precio_compra_venta",
    PLACE_REGISTERS,
    "censo_negocios",
)
ALL_TABLES = (
    *LARGE_TABLES,
    "superficie",
    "tasas",
    "ocupacion_media_piso",
    "antiguedad_vehiculos",
)


def _tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in table_names}


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the place registers by trimming strings and replacing placeholders with nulls."""
    return clean(read_table(spark, data_dir, PLACE_REGISTERS), keep=[SOURCE_ORDER])


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: row count, type and missing values before and after cleaning."""
    return union_table_reports(
        _tables(spark, data_dir, ALL_TABLES), profile_missing_values
    )


def summarize_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for each column of the large sources."""
    return union_table_reports(_tables(spark, data_dir, LARGE_TABLES), sketch_columns)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, duplicate keys and duplicate rows in the sources that get aggregated."""
    return quality.audit_duplicate_keys(TableInputs(spark, data_dir).source)


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels with no category mapping, along with the rows and zones each one affects."""
    inputs = TableInputs(spark, data_dir)
    return quality.find_unmapped_labels(inputs.source, inputs.label_lists)


def unlisted_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source zone IDs that are missing from the zone list. The panel drops their rows."""
    tables = _tables(spark, data_dir, ALL_TABLES)
    zones_df = tables.pop("superficie")
    return quality.find_unlisted_zones(tables, zones_df)


def zone_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone name spellings that differ from the zone list and split zones in the radar chart."""
    tables = _tables(spark, data_dir, ALL_TABLES)
    zones_df = tables.pop("superficie")
    return quality.find_name_variants(tables, zones_df)
