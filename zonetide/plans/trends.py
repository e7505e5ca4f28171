"""KPI trends from the panel: change rankings, deltas and comparisons with the city mean."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, expr, try_divide

from zonetide.columns import CHANGE_KPIS, KPIS, NAMED_ZONE, YEAR, ZONE, ZONE_NAME
from zonetide.operators.periods import Period, pair_years, period_delta, rank_by_change
from zonetide.runtime.scratch import materialize
from zonetide.study import DEFAULT_STUDY, Study


def _kpis_as_doubles(panel: DataFrame, *keys: str) -> DataFrame:
    return panel.selectExpr(*keys, *(f"double({kpi}) AS {kpi}" for kpi in KPIS))


def _pair_kpi_years(
    panel: DataFrame, periods: Sequence[Period], study: Study
) -> DataFrame:
    kpi_values = _kpis_as_doubles(panel, *NAMED_ZONE, YEAR)
    pairs = pair_years(kpi_values, [ZONE], KPIS, periods, labels=[ZONE_NAME])
    kpi = col("measure")
    is_rankable = (kpi != "num_incidentes") | (col("base") > study.min_base_incidents)
    return pairs.filter(is_rankable).select(
        kpi.alias("kpi"), YEAR, *NAMED_ZONE, "base", "target"
    )


def kpi_evolution(panel: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rank and sort zones within each KPI by percentage change over the study period.

    A zone with several names is ranked once, under the first name in alphabetical order.
    """
    pairs = _pair_kpi_years(panel, [study.period], study).drop(YEAR)
    return rank_by_change(pairs, ["kpi"], [ZONE], few_groups=True)


def rank_zones_by_yearly_kpi_change(
    panel: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank zones within each KPI and year by year-over-year percentage change."""
    if len(study.years) < 2:
        raise ValueError("Yearly change needs a study of at least two years")
    pairs = _pair_kpi_years(panel, list(pairwise(study.years)), study)
    return rank_by_change(pairs, ["kpi", YEAR], [ZONE])


def compare_kpis_to_city(panel: DataFrame) -> DataFrame:
    """Compare each zone's KPIs with the unweighted mean across all zones in the same year."""
    kpi_values = materialize(_kpis_as_doubles(panel, ZONE, YEAR)).unpivot(
        [ZONE, YEAR], list(KPIS), "kpi", "zone_value"
    )
    city_means = kpi_values.groupBy(YEAR, "kpi").agg(
        avg("zone_value").alias("city_mean"), count("zone_value").alias("n_zones")
    )
    # Safe to broadcast: one row per study year and KPI, regardless of the number of zones.
    return kpi_values.join(broadcast(city_means), [YEAR, "kpi"]).select(
        *kpi_values.columns,
        "city_mean",
        "n_zones",
        try_divide("zone_value", "city_mean").alias("ratio"),
    )


def compute_kpi_deltas(panel: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute KPI deltas per named zone over the study. A missing year or value counts as 0."""
    return period_delta(panel, NAMED_ZONE, CHANGE_KPIS, study.period)


def compute_complete_kpi_deltas(
    panel: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Like `compute_kpi_deltas`, for zones with both years. A missing value gives a null delta."""
    deltas = period_delta(
        panel, NAMED_ZONE, CHANGE_KPIS, study.period, require_both=True
    )
    n_missing = " + ".join(f"int({kpi} IS NULL)" for kpi in CHANGE_KPIS)
    return deltas.withColumn("n_missing", expr(n_missing))
