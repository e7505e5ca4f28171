"""Aggregate income, housing prices and vehicle ages to zone-year grain.

Inputs are uncleaned, so the -1 placeholder is treated as a regular key or value unless noted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    try_divide,
    when,
)

from zonetide.columns import AGE_BANDS, YEAR, ZONE, ZONE_YEAR
from zonetide.functions.missing import NUMBER_PLACEHOLDER, nan_as_null
from zonetide.functions.numbers import exact_mean, round_half_even
from zonetide.operators.cleaning import clean
from zonetide.operators.grouping import group_by_non_null
from zonetide.operators.labels import categorize, get_label_list
from zonetide.operators.reshape import pivot_values

# Measures used by the study, spelled exactly as in the price sources.
RENT_PER_HOME = "Lloguer mitjà mensual (Euros/mes)"
RENT_PER_M2 = "Lloguer mitjà per superfície (Euros/m2 mes)"
SALE_PRICE_PER_M2 = "Total. Euros/m2 construït"

INCOME = "importe_eur_anyo"
AGE_BAND = "int_antiguedad"


def income_by_zone(incomes: DataFrame) -> DataFrame:
    """Compute the unweighted mean income of each zone-year's census sections, to 2 decimals."""
    return group_by_non_null(incomes, ZONE_YEAR).agg(
        round_half_even(avg(INCOME)).alias(INCOME)
    )


def compare_income_placeholder_effect(incomes: DataFrame) -> DataFrame:
    """Compare mean income with and without -1 placeholders, and count values and placeholders."""
    income = col(INCOME)
    is_placeholder = income == NUMBER_PLACEHOLDER
    with_clean_keys = clean(incomes.select(*ZONE_YEAR, INCOME), keep=[INCOME])
    return group_by_non_null(with_clean_keys, ZONE_YEAR).agg(
        count_if(~is_placeholder).alias("n_values"),
        count_if(is_placeholder).alias("n_placeholders"),
        round_half_even(avg(income)).alias("mean_default"),
        round_half_even(avg(when(~is_placeholder, income))).alias("mean_cleaned"),
    )


def income_rollup(incomes: DataFrame) -> DataFrame:
    """Compute the yearly mean of non-missing incomes at zone, district and city level.

    Sums and counts are pre-aggregated per zone, so the three grouping sets expand only those rows.
    """
    group_cols = [YEAR, "cod_dist", ZONE]
    zone_totals = (
        clean(incomes.select(*group_cols, INCOME))
        .dropna()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            F.sum(col(INCOME).cast("double")).alias("amount"),
        )
    )
    level = (
        when(col(ZONE).isNotNull(), "zone")
        .when(col("cod_dist").isNotNull(), "district")
        .otherwise("city")
    )
    return (
        zone_totals.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("amount").alias("amount"))
        .select(
            level.alias("level"),
            *group_cols,
            "n_rows",
            expr("amount / n_rows AS mean_income")
        )
    )


def rent_by_zone(rents: DataFrame) -> DataFrame:
    """Compute mean rent per home and per square metre for zone-years with rows for both."""
    measure = col("tipo_valor")
    price = nan_as_null("precio_mes")
    is_per_home = measure == RENT_PER_HOME
    is_per_m2 = measure == RENT_PER_M2
    means = group_by_non_null(rents.filter(is_per_home | is_per_m2), ZONE_YEAR).agg(
        round_half_even(exact_mean(when(is_per_home, price))).alias("precio_mes"),
        round_half_even(exact_mean(when(is_per_m2, price))).alias("precio_mes_m2"),
        (bool_or(is_per_home) & bool_or(is_per_m2)).alias("has_both"),
    )
    return means.filter("has_both").drop("has_both")


def sale_price_by_zone(prices: DataFrame) -> DataFrame:
    """Compute the unrounded mean sale price per built square metre for each zone-year."""
    prices_per_m2 = prices.filter(col("tipo_valor") == SALE_PRICE_PER_M2)
    return group_by_non_null(prices_per_m2, ZONE_YEAR).agg(
        exact_mean(nan_as_null("euros")).alias("precio_compra_venta_m2")
    )


def age_band_shares(vehicles: DataFrame, label_lists: DataFrame) -> DataFrame:
    """Compute the mean car count per age in each band, and the band's share of its zone-year."""
    categorized = categorize(
        vehicles, "antiguedad", get_label_list(label_lists, "antiguedad"), AGE_BAND
    )
    means = group_by_non_null(categorized, [*ZONE_YEAR, AGE_BAND]).agg(
        avg("num_turismos").alias("num_turismos")
    )
    # Each window partition has only one row per band, regardless of the input size.
    zone_year_total = F.sum("num_turismos").over(Window.partitionBy(*ZONE_YEAR))
    return means.withColumn(
        "porc_total_barrio",
        round_half_even(try_divide("num_turismos", zone_year_total)),
    )


def pivot_age_band_shares(shares: DataFrame) -> DataFrame:
    """Pivot `age_band_shares` to one column per band. Fails on duplicate bands in a zone-year."""
    return pivot_values(
        shares, ZONE_YEAR, AGE_BAND, AGE_BANDS, "porc_total_barrio", "vehic_antig_"
    )
