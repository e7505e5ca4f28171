"""Keyed tables maintained by streaming upserts.

Each applies the logic of its batch counterpart in a streaming aggregation, so rows are partially
aggregated in each task before they reach the state store, and only the keys updated by a
micro-batch are written.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from zonetide.columns import CATEGORY, ZONE, ZONE_YEAR
from zonetide.functions.missing import NUMBER_PLACEHOLDER
from zonetide.operators.cleaning import clean
from zonetide.operators.grouping import group_by_non_null, deduplicate_by_key, total
from zonetide.plans import businesses, incidents, indicators, places
from zonetide.runtime.scratch import cached
from zonetide.sinks.upsert import UpsertTable
from zonetide.streaming.arrivals import StreamingView
from zonetide.study import DEFAULT_STUDY, Study


def create_keyed_table(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    kind: type[UpsertTable] = UpsertTable,
) -> UpsertTable:
    """Create a keyed table with the schema of `updates`."""
    return kind(updates.sparkSession, path, updates.schema.toNullable().toDDL(), keys)


def foreach_update_batch(
    updates: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that passes each batch's changed rows to `process_batch`."""
    writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def rent_by_zone(rents: DataFrame, folder: str) -> StreamingView[DataFrame]:
    """Maintain yearly mean rents per zone. State holds sums and counts, not per-batch means."""
    mean_rents = indicators.rent_by_zone(rents)
    table = create_keyed_table(mean_rents, f"{folder}/rent_by_zone", ZONE_YEAR)
    return StreamingView(
        foreach_update_batch(mean_rents, folder, table.upsert), table.read
    )


def active_places(
    listings: DataFrame, folder: str, study: Study = DEFAULT_STUDY
) -> StreamingView[DataFrame]:
    """Maintain active places per year, keeping the first listing by source order, not arrival."""
    first_listings = deduplicate_by_key(
        places.explode_filtered_listings(listings, study),
        places.PLACE_KEY,
        places.SOURCE_ORDER,
    )
    table = create_keyed_table(
        first_listings, f"{folder}/active_places", places.PLACE_KEY
    )
    return StreamingView(
        foreach_update_batch(first_listings, folder, table.upsert),
        lambda: table.read().drop("id"),
    )


def incidents_by_zone(
    reports: DataFrame,
    label_lists: DataFrame,
    folder: str,
    study: Study = DEFAULT_STUDY,
) -> StreamingView[DataFrame]:
    """Maintain yearly totals of the counted incident types per zone.

    A type whose sum is exactly -1 is treated as missing and contributes nothing until a later
    report changes the sum. The stream therefore aggregates both per zone-year and per type, and
    corrects each total for its missing types. Only types with a negative report can sum to -1, so
    only those few are persisted.
    """
    case_count = col(incidents.CASE_COUNT)
    type_key = incidents.TYPE_KEY
    counted_reports = incidents.filter_counted_reports(reports, label_lists, study)
    is_total = col(incidents.TYPE_NAME).isNull()
    sums_df = (
        counted_reports.groupingSets([type_key, ZONE_YEAR], *type_key)
        .agg(
            total(case_count).alias(incidents.CASE_COUNT),
            bool_or(case_count < 0).alias("has_negative"),
        )
        .filter(is_total | col("has_negative"))
        .drop("has_negative")
    )
    output_cols = [*ZONE_YEAR, incidents.CASE_COUNT]
    negative_types_table = create_keyed_table(
        sums_df, f"{folder}/types_with_negative_reports", type_key
    )
    totals_table = create_keyed_table(
        sums_df.select(*output_cols), f"{folder}/incidents_by_zone", ZONE_YEAR
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            negative_types_table.upsert(batch_df.filter(~is_total), batch_id)
            totals_df = batch_df.filter(is_total)
            type_sums_df = negative_types_table.lookup(
                totals_df.select(*ZONE_YEAR), before=batch_id + 1
            )
            missing_df = type_sums_df.filter(case_count == NUMBER_PLACEHOLDER)
            combined_df = totals_df.unionByName(
                missing_df.withColumn(incidents.CASE_COUNT, -case_count)
            )
            corrected_df = combined_df.groupBy(*ZONE_YEAR).agg(
                F.sum(case_count).alias(incidents.CASE_COUNT)
            )
            totals_table.upsert(corrected_df, batch_id)

    return StreamingView(
        foreach_update_batch(sums_df, folder, process_batch), totals_table.read
    )


def business_counts(
    census: DataFrame, label_lists: DataFrame, folder: str
) -> StreamingView[DataFrame]:
    """Maintain business counts per zone and category, deduplicating rows across batches.

    `dropDuplicates` would shuffle all copies of a row to one task, whereas an aggregation combines
    them map-side. It tracks the first and latest batch time of each row, and the row is new while
    the two are equal.
    """
    deduplicated_df = (
        census.withColumn("batch_time", current_timestamp())
        .groupBy(*census.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    keys = [ZONE, CATEGORY]
    schema = "id_barrio bigint, categoria_lugar string, n_businesses bigint"
    table = UpsertTable(census.sparkSession, f"{folder}/business_counts", schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_businesses = businesses.categorized_businesses(
            clean(batch_df.filter("is_new")), label_lists
        )
        with cached(
            group_by_non_null(new_businesses, keys).agg(
                count("*").alias("n_businesses")
            )
        ) as deltas_df:
            combined_df = deltas_df.unionByName(
                table.lookup(deltas_df.select(*keys), before=batch_id)
            )
            counts_df = combined_df.groupBy(*keys).agg(
                F.sum("n_businesses").alias("n_businesses")
            )
            table.upsert(counts_df, batch_id)

    return StreamingView(
        foreach_update_batch(deduplicated_df, folder, process_batch), table.read
    )
