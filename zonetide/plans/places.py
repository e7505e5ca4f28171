"""Transform place register listings into categorized places per year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode_outer, when
from pyspark.sql.types import StringType

from zonetide.columns import (
    CATEGORY,
    COUNT_PREFIX,
    PLACE_CATEGORIES,
    YEAR,
    ZONE,
    ZONE_YEAR,
)
from zonetide.functions.missing import clean_column
from zonetide.functions.predicates import in_bounding_box, not_listed
from zonetide.functions.years import first_of_january, parse_iso_year, years_between
from zonetide.operators.cleaning import clean
from zonetide.operators.grouping import (
    group_by_non_null,
    deduplicate_by_key,
    deduplicate_by_key_and_year,
)
from zonetide.operators.labels import categorize_or_keep, get_label_list
from zonetide.operators.periods import pair_years, rank_by_change
from zonetide.operators.reshape import pivot_counts, cross_tabulate
from zonetide.operators.screening import (
    Rules,
    filter_rejected_rows,
    passes_rules,
    filter_valid_rows,
)
from zonetide.operators.shares import add_local_and_city_shares
from zonetide.sources.catalog import REGISTER_SOURCES
from zonetide.sources.delimited import passes_filters
from zonetide.study import DEFAULT_STUDY, Study

# Sort column that preserves the listings' order in the source.
SOURCE_ORDER = "fila"
REGISTER = "registro"
PLACE_KEY = (REGISTER, "id", YEAR)

# The registers store latitude in x and longitude in y.
_COORDINATES = {"geo_epgs_4326_x": "lat", "geo_epgs_4326_y": "lon"}


def _with_year_array(
    listings: DataFrame, study: Study, last_year: int | None = None
) -> DataFrame:
    """Replace the `created` and `modified` timestamps with an array of the years they span."""
    years = years_between(col("created"), col("modified"), study.min_year, last_year)
    return (
        listings.withColumns(
            {name: parse_iso_year(name) for name in ("created", "modified")}
        )
        .withColumn(YEAR, years)
        .drop("created", "modified")
    )


def explode_years(
    listings: DataFrame, study: Study = DEFAULT_STUDY, last_year: int | None = None
) -> DataFrame:
    """Explode each listing into one row per year from `created` to `modified`, dropping both.

    Years before the study or after `last_year` are excluded. A listing with no remaining years
    yields one row with a null year.
    """
    return _with_year_array(listings, study, last_year).withColumn(
        YEAR, explode_outer(YEAR)
    )


def explode_filtered_listings(
    listings: DataFrame, study: Study = DEFAULT_STUDY, last_year: int | None = None
) -> DataFrame:
    """Apply `explode_years` to the listings that pass their register's filter."""
    filtered_df = listings.filter(passes_filters(REGISTER_SOURCES, REGISTER))
    return explode_years(filtered_df, study, last_year)


def active_places(
    listings: DataFrame, study: Study = DEFAULT_STUDY, last_year: int | None = None
) -> DataFrame:
    """Deduplicate by `PLACE_KEY`, keeping the first listing in source order that covers the year.

    The source lists a place once per label. Null ids compare equal, as do null years.
    """
    return deduplicate_by_key(
        explode_filtered_listings(listings, study, last_year), PLACE_KEY, SOURCE_ORDER
    ).drop("id")


def clean_places(
    listings: DataFrame, study: Study = DEFAULT_STUDY, last_year: int | None = None
) -> DataFrame:
    """Clean the output of `active_places` for `categorized_places` and `get_rejected_places`.

    The register column is cleaned later so that filters on it can still be pushed down to the scan.
    """
    return clean(
        active_places(listings, study, last_year), keep=[SOURCE_ORDER, REGISTER]
    )


def clean_places_for_full_scan(
    listings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the rows of `clean_places`, with less shuffle when all years and columns are read."""
    filtered_df = _with_year_array(
        listings.filter(passes_filters(REGISTER_SOURCES, REGISTER)), study
    )
    active_df = deduplicate_by_key_and_year(
        filtered_df, ["id", REGISTER], SOURCE_ORDER, YEAR, study.min_year
    )
    return clean(active_df.drop("id"), keep=[SOURCE_ORDER, REGISTER])


def _candidates(places: DataFrame, label_lists: DataFrame, study: Study) -> DataFrame:
    included_df = (
        places.filter(not_listed(REGISTER, study.skipped_registers))
        .withColumn(REGISTER, clean_column(REGISTER, StringType()))
        .withColumnsRenamed(_COORDINATES)
    )
    return categorize_or_keep(
        included_df, "tipo_lugar", get_label_list(label_lists, "lugares"), CATEGORY
    )


def _validation_rules(study: Study) -> Rules:
    lat, lon = col("lat"), col("lon")
    return {
        "label": not_listed(CATEGORY, study.dropped_place_labels),
        "no_year": col(YEAR).isNotNull(),
        "no_zone": col(ZONE).isNotNull(),
        "before_window": col(YEAR) >= study.min_year,
        "after_window": col(YEAR) <= study.max_year,
        "no_coordinates": lat.isNotNull() & lon.isNotNull(),
        "outside_box": in_bounding_box(study.box, lat, lon),
    }


def categorized_places(
    places: DataFrame, label_lists: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Categorize places in the study's years and area. An unmapped label is its own category."""
    valid_df = filter_valid_rows(
        _candidates(places, label_lists, study), _validation_rules(study)
    )
    return valid_df.withColumn("anyo_date", first_of_january(YEAR))


def with_counted_category(
    places: DataFrame, label_lists: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add a category to places in non-skipped registers, null if `categorized_places` drops them."""
    category = when(passes_rules(_validation_rules(study)), col(CATEGORY))
    return _candidates(places, label_lists, study).withColumn(CATEGORY, category)


def get_rejected_places(
    places: DataFrame, label_lists: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return places in non-skipped registers that `categorized_places` drops, with the reason."""
    return filter_rejected_rows(
        _candidates(places, label_lists, study), _validation_rules(study)
    )


def count_by_category(places: DataFrame, prefix: str = COUNT_PREFIX) -> DataFrame:
    """Count categorized places per zone and year, pivoted to one column per category."""
    counts = pivot_counts(places, ZONE_YEAR, CATEGORY, PLACE_CATEGORIES, prefix)
    return counts.select(ZONE, *counts.drop(ZONE).columns)


def count_by_observed_category(places: DataFrame) -> DataFrame:
    """Like `count_by_category`, with a column per observed category, including unmapped labels."""
    return cross_tabulate(places, [ZONE, YEAR], CATEGORY, COUNT_PREFIX)


def compute_yearly_category_shares(places: DataFrame) -> DataFrame:
    """Compute each category's yearly share of places, both per zone and citywide."""
    counts = group_by_non_null(places, [*ZONE_YEAR, CATEGORY]).agg(
        count("*").alias("n_places")
    )
    return add_local_and_city_shares(counts, ZONE, CATEGORY, "n_places", period=YEAR)


def rank_zones_by_count_change(
    places: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank zones within each category by the change in their place count."""
    counts = count_by_category(
        places.filter(col(ZONE) != study.unassigned_zone), prefix=""
    )
    pairs = pair_years(counts, [ZONE], PLACE_CATEGORIES, [study.period])
    pairs = pairs.select(col("measure").alias(CATEGORY), ZONE, "base", "target")
    return rank_by_change(pairs, [CATEGORY], [ZONE])
