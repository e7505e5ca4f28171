"""Jobs that process registered places (hotels, restaurants, parks, etc.) by zone and year."""

from pyspark.sql import DataFrame, SparkSession

from zonetide.columns import COUNT_PREFIX, YEAR, ZONE
from zonetide.jobs.shared import load_categorized_places
from zonetide.operators.reshape import unpivot_columns, columns_with_prefix
from zonetide.plans import places
from zonetide.runtime.session import case_sensitive_session
from zonetide.sources.tables import PLACE_REGISTERS, read_label_lists, read_table
from zonetide.study import DEFAULT_STUDY, Study
from zonetide.workflow import Workspace


def explode_years(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Explode each register listing into one row per year from creation to last modification."""
    listings_df = read_table(spark, data_dir, PLACE_REGISTERS)
    return places.explode_years(listings_df, study).select(
        places.SOURCE_ORDER, *places.PLACE_KEY
    )


def active_places(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per place and active year, keeping the first listing among duplicates."""
    return places.active_places(read_table(spark, data_dir, PLACE_REGISTERS), study)


def categorized_places(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the registers as one cleaned, categorized table, filtered to the study years and area."""
    return load_categorized_places(spark, data_dir, study)


def place_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine active places excluded from the categorized table, with the rejection reason."""
    active_df = places.clean_places(read_table(spark, data_dir, PLACE_REGISTERS), study)
    rejected_df = places.get_rejected_places(
        active_df, read_label_lists(spark, data_dir), study
    ).select(
        places.SOURCE_ORDER,
        YEAR,
        places.REGISTER,
        ZONE,
        "tipo_lugar",
        "lat",
        "lon",
        "reason",
    )
    workspace = Workspace(spark, output_dir, study)
    workspace.set_aside("rejected_places", rejected_df)
    return workspace.reports.load("rejected_places")


def place_counts_wide(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count places by zone and year, with one column for each of the nine categories."""
    return places.count_by_category(load_categorized_places(spark, data_dir, study))


def place_counts_all_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = DEFAULT_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Save place counts with one column per observed category, including unmapped labels.

    The schema depends on the data, so the counts are returned in long format.
    """
    spark = case_sensitive_session(spark)
    wide_df = places.count_by_observed_category(
        load_categorized_places(spark, data_dir, study)
    )
    Workspace(spark, output_dir, study).results.save({"place_counts": wide_df})
    long_df = unpivot_columns(
        wide_df, [ZONE, YEAR], columns_with_prefix(wide_df, COUNT_PREFIX), "bigint"
    )
    return long_df.drop("column_no").withColumnRenamed("cell_value", "n_places")


def place_mix_by_year(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each place category's yearly share, per zone and citywide."""
    return places.compute_yearly_category_shares(
        load_categorized_places(spark, data_dir, study)
    )


def place_count_evolution(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank zones by the change in place count for each category."""
    return places.rank_zones_by_count_change(
        load_categorized_places(spark, data_dir, study), study
    )
