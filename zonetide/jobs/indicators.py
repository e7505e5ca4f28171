"""Jobs that aggregate income, housing prices and vehicle ages by zone and year."""

from pyspark.sql import DataFrame, SparkSession

from zonetide.plans import indicators
from zonetide.sources.tables import read_label_lists, read_table


def income_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average household income across census sections by zone and year."""
    return indicators.income_by_zone(read_table(spark, data_dir, "renta"))


def income_cleaned_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean income excluding -1 placeholders with the default mean, which they bias low."""
    return indicators.compare_income_placeholder_effect(
        read_table(spark, data_dir, "renta")
    )


def income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly mean household income at zone, district and city level."""
    return indicators.income_rollup(read_table(spark, data_dir, "renta"))


def rent_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average quarterly rents, per home and per square metre, by zone and year."""
    return indicators.rent_by_zone(read_table(spark, data_dir, "precio_alquiler"))


def sale_price_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the sale price per built square metre by zone and year."""
    return indicators.sale_price_by_zone(
        read_table(spark, data_dir, "precio_compra_venta")
    )


def age_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicle ages into four bands and compute each band's share by zone and year."""
    vehicles_df = read_table(spark, data_dir, "antiguedad_vehiculos")
    return indicators.age_band_shares(vehicles_df, read_label_lists(spark, data_dir))


def age_band_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot vehicle age shares to one column per band, for joining to the panel."""
    return indicators.pivot_age_band_shares(age_band_shares(spark, data_dir))
