"""Incrementally maintain the panel from streaming sources.

Each micro-batch is pre-aggregated into *facts*: a sum per incident type, the sum and count behind
each mean, and deltas of the place counts. Facts are not cleaned and are additive across batches.
They are persisted in one narrow table per source, so executors hold no state between batches. The
batch panel's transformations are then applied to the facts of the zone-years that the micro-batch
affected.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    lit,
    to_json,
    when,
)

from zonetide.columns import (
    CATEGORY,
    COUNT_PREFIX,
    PLACE_CATEGORIES,
    YEAR,
    ZONE,
    ZONE_NAME,
    ZONE_YEAR,
)
from zonetide.functions.missing import nan_as_null
from zonetide.functions.numbers import MEAN_PARTS, mean_from_parts, mean_parts
from zonetide.operators.cleaning import clean
from zonetide.operators.grouping import group_by_non_null, deduplicate_by_key, total
from zonetide.operators.joins import broadcast_if_small, union_tables
from zonetide.plans import incidents, indicators, layers, places
from zonetide.plans.panel import join_panel
from zonetide.runtime.scratch import cached
from zonetide.runtime.session import run_concurrently, create_literal_table
from zonetide.sinks.upsert import AdditiveUpsertTable, UpsertTable
from zonetide.sources.inputs import get_typed_source
from zonetide.sources.tables import PLACE_REGISTERS, TableLoader
from zonetide.streaming.arrivals import StreamingView
from zonetide.streaming.tables import foreach_update_batch, create_keyed_table
from zonetide.study import DEFAULT_STUDY, Study

INPUT_TABLES = (
    "superficie",
    "tasas",
    "ocupacion_media_piso",
    "incidentes",
    "precio_alquiler",
    "precio_compra_venta",
    "renta",
    PLACE_REGISTERS,
)

# Key columns of each fact table: _ROW_KEYS for row-level facts, _SUM_KEYS for additive facts.
_ROW_KEYS = {
    "superficie": (ZONE,),
    "inmigracion": ZONE_YEAR,
    "natalidad": ZONE_YEAR,
    "ocupacion_media_piso": ZONE_YEAR,
}
_SUM_KEYS = {
    PLACE_REGISTERS: ZONE_YEAR,
    "incidentes": incidents.TYPE_KEY,
    "precio_alquiler": (*ZONE_YEAR, "tipo_valor"),
    "precio_compra_venta": (*ZONE_YEAR, "tipo_valor"),
    "renta": ZONE_YEAR,
}
_AVERAGED_COLUMNS = {
    "precio_alquiler": "precio_mes",
    "precio_compra_venta": "euros",
    "renta": indicators.INCOME,
}
_MEASURES = (
    indicators.RENT_PER_HOME,
    indicators.RENT_PER_M2,
    indicators.SALE_PRICE_PER_M2,
)

# Per place and year: the zone and category of its first listing, and of the listing it replaced.
_PLACE_YEAR_KEY = ["place", YEAR]
_FIRST_LISTINGS_SCHEMA = (
    f"place string, {YEAR} int, {places.SOURCE_ORDER} bigint, {ZONE} bigint, category_no bigint, "
    "old_zone bigint, old_category_no bigint"
)


def _prepare_listings(
    registers: DataFrame, label_lists: DataFrame, study: Study
) -> DataFrame:
    """Explode listings to one row per study year, with their counted zone and category, if any.

    `category_no` is the 1-based index into `PLACE_CATEGORIES`, or 0 for any other category.
    """
    keyed_df = registers.withColumn("place", to_json(array("id", places.REGISTER)))
    yearly_df = places.explode_filtered_listings(
        keyed_df, study, study.max_year
    ).dropna(subset=YEAR)
    cleaned_df = clean(
        yearly_df, keep=[*_PLACE_YEAR_KEY, places.SOURCE_ORDER, places.REGISTER]
    )
    category_no = array_position(lit(list(PLACE_CATEGORIES)), col(CATEGORY))
    return places.with_counted_category(cleaned_df, label_lists, study).select(
        *_PLACE_YEAR_KEY, places.SOURCE_ORDER, ZONE, category_no.alias("category_no")
    )


def _select_panel_inputs(
    sources: TableLoader, label_lists: DataFrame, study: Study
) -> dict[str, DataFrame]:
    """Filter and project each source to the rows and columns that the panel needs."""
    load_study_years = layers.filter_years(sources, study.years)
    reports = incidents.filter_counted_reports(
        load_study_years("incidentes"), label_lists, study
    )
    panel_inputs = {
        PLACE_REGISTERS: _prepare_listings(
            sources(PLACE_REGISTERS), label_lists, study
        ),
        "incidentes": reports.select(*incidents.TYPE_KEY, incidents.CASE_COUNT),
    }
    for name, value_col in _AVERAGED_COLUMNS.items():
        df = load_study_years(name).select(*_SUM_KEYS[name], value_col)
        has_measures = "tipo_valor" in df.columns
        panel_inputs[name] = (
            df.filter(col("tipo_valor").isin(*_MEASURES)) if has_measures else df
        )
    for name in _ROW_KEYS:
        panel_inputs[name] = (
            load_study_years(name)
            if name == "superficie"
            else load_study_years(name).drop(ZONE_NAME)
        )
    return panel_inputs


def _upsert_first_listings(
    listings: DataFrame, table: UpsertTable, batch_id: int
) -> DataFrame:
    """Upsert and return the batch's listings that are first in source order per place and year."""
    order_col = places.SOURCE_ORDER
    incoming_df = deduplicate_by_key(listings, _PLACE_YEAR_KEY, order_col)
    if batch_id == 0:
        null_bigint = lit(None).cast("bigint")
        table.upsert(
            incoming_df.withColumns(
                {"old_zone": null_bigint, "old_category_no": null_bigint}
            ),
            batch_id,
        )
        return table.written_by(batch_id)
    with cached(incoming_df):
        existing_df = table.lookup(
            incoming_df.select(*_PLACE_YEAR_KEY), before=batch_id
        ).selectExpr(
            *_PLACE_YEAR_KEY,
            f"{order_col} old_order",
            f"{ZONE} old_zone",
            "category_no old_category_no",
        )
        joined_df = incoming_df.join(existing_df, _PLACE_YEAR_KEY, "left")
        updates_df = joined_df.filter(f"old_order IS NULL OR {order_col} < old_order")
        table.upsert(updates_df.drop("old_order"), batch_id)
    return table.written_by(batch_id)


def _compute_place_count_deltas(first_listings: DataFrame) -> DataFrame:
    """Compute count deltas per zone-year: +1 for a new first listing, -1 for a replaced one."""
    deltas_df = first_listings.selectExpr(
        YEAR,
        f"stack(2, {ZONE}, category_no, 1, old_zone, old_category_no, -1) "
        f"AS ({ZONE}, category_no, change)",
    )
    category_counts = (
        total(when(col("category_no") == category_no, col("change"))).alias(
            COUNT_PREFIX + name
        )
        for category_no, name in enumerate(PLACE_CATEGORIES, 1)
    )
    return (
        deltas_df.dropna()
        .groupBy(*ZONE_YEAR)
        .agg(total("change").alias("n_places"), *category_counts)
    )


def _build_facts(name: str, df: DataFrame) -> DataFrame:
    """Reduce a source's rows to facts. For the registers, `df` holds the new first listings."""
    if name == PLACE_REGISTERS:
        return _compute_place_count_deltas(df)
    if name == "incidentes":
        return incidents.sum_by_type(df)
    if name in _AVERAGED_COLUMNS:
        partial_aggs = mean_parts(nan_as_null(_AVERAGED_COLUMNS[name]))
        aliased_aggs = (
            agg.alias(column) for agg, column in zip(partial_aggs, MEAN_PARTS)
        )
        return group_by_non_null(df, _SUM_KEYS[name]).agg(*aliased_aggs)
    return df.dropDuplicates(list(_ROW_KEYS[name]))


def _build_panel_from_facts(
    load_facts: TableLoader, label_lists: DataFrame, study: Study
) -> DataFrame:
    def load_source(name: str) -> DataFrame:
        if name in _AVERAGED_COLUMNS:
            return load_facts(name).withColumn(
                _AVERAGED_COLUMNS[name], mean_from_parts(*map(col, MEAN_PARTS))
            )
        return load_facts(name)

    load_first_layer = layers.first_layer(load_source, study, clean_keys=False)
    place_counts = load_facts(PLACE_REGISTERS).filter("n_places > 0").drop("n_places")
    return join_panel(
        layers.second_layer(load_first_layer, label_lists, study), [place_counts], study
    )


def _get_affected_zone_years(df: DataFrame, study: Study) -> DataFrame:
    """Return the panel keys affected by `df`. A null year affects every year of the row's zone."""
    years = when(col(YEAR).isNull(), lit(list(study.years))).otherwise(array(YEAR))
    return df.withColumn(YEAR, explode(years)).select(*ZONE_YEAR)


def zone_year_panel(
    streams: Mapping[str, DataFrame],
    label_lists: DataFrame,
    folder: str,
    study: Study = DEFAULT_STUDY,
) -> StreamingView[DataFrame]:
    """Build the panel from one stream for each of `INPUT_TABLES`.

    The result equals the batch panel over all rows received so far. The zone list, rates and
    occupancy sources must not contain duplicate keys with conflicting values.
    """
    if study.vehicle_ages or study.categories_from_data:
        raise ValueError("A streamed panel has only the usual columns")
    panel_inputs = _select_panel_inputs(
        partial(get_typed_source, streams.get), label_lists, study
    )
    combined_stream = union_tables(
        df.withColumn("source", lit(name)) for name, df in panel_inputs.items()
    )
    spark = combined_stream.sparkSession

    first_listings_table = UpsertTable(
        spark, f"{folder}/first_listings", _FIRST_LISTINGS_SCHEMA, _PLACE_YEAR_KEY
    )
    schemas = {
        name: df.schema.toNullable().toDDL() for name, df in panel_inputs.items()
    }
    schemas[PLACE_REGISTERS] = _FIRST_LISTINGS_SCHEMA
    empty_facts = {
        name: _build_facts(name, create_literal_table(spark, [], schema))
        for name, schema in schemas.items()
    }
    fact_tables = {
        name: create_keyed_table(
            empty_facts[name], f"{folder}/facts/{name}", key_cols, table_cls
        )
        for table_cls, keys_by_source in (
            (AdditiveUpsertTable, _SUM_KEYS),
            (UpsertTable, _ROW_KEYS),
        )
        for name, key_cols in keys_by_source.items()
    }
    panel_table = create_keyed_table(
        _build_panel_from_facts(empty_facts.get, label_lists, study),
        f"{folder}/panel",
        ZONE_YEAR,
    )

    def upsert_facts(batch_df: DataFrame, batch_id: int, name: str) -> None:
        source_df = batch_df.filter(col("source") == name).select(
            *panel_inputs[name].columns
        )
        if name == PLACE_REGISTERS:
            source_df = _upsert_first_listings(
                source_df, first_listings_table, batch_id
            )
        fact_tables[name].upsert(_build_facts(name, source_df), batch_id)

    def read_accumulated_facts(
        affected_keys: DataFrame, batch_id: int, name: str
    ) -> DataFrame:
        table = fact_tables[name]
        if name == "incidentes":
            # No merge is needed: the first layer sums by type, which also sums across batches.
            return table.unmerged(affected_keys, batch_id + 1)
        return table.matching(
            affected_keys if YEAR in table.keys else affected_keys.drop(YEAR),
            batch_id + 1,
        )

    def update_panel(batch_df: DataFrame, batch_id: int) -> None:
        # Use the deltas, as a listing can move a place out of a zone that is not in the batch.
        place_deltas = fact_tables[PLACE_REGISTERS].written_by(batch_id)
        changes = (place_deltas, batch_df.filter(col("source") != PLACE_REGISTERS))
        with cached(
            union_tables(
                _get_affected_zone_years(df, study) for df in changes
            ).distinct()
        ) as affected_keys:
            affected_keys = broadcast_if_small(affected_keys)
            # Only persisted facts are read from here on, so free the memory for the joins.
            batch_df.unpersist()
            panel_df = _build_panel_from_facts(
                partial(read_accumulated_facts, affected_keys, batch_id),
                label_lists,
                study,
            )
            panel_table.upsert(
                panel_df.exceptAll(panel_table.matching(affected_keys, batch_id)),
                batch_id,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        other_sources = [name for name in fact_tables if name != PLACE_REGISTERS]
        with cached(batch_df):
            # Process one source first to warm the cache, or each would launch its own job to do so.
            upsert_facts(batch_df, batch_id, PLACE_REGISTERS)
            run_concurrently(
                spark, partial(upsert_facts, batch_df, batch_id), other_sources
            )
            if batch_id > 0:
                update_panel(batch_df, batch_id)
        if batch_id == 0:
            # The first batch has no prior state, so skip the lookup, merge and diff.
            panel_df = _build_panel_from_facts(
                lambda name: fact_tables[name].written_by(0), label_lists, study
            )
            panel_table.upsert(panel_df, batch_id)

    return StreamingView(
        foreach_update_batch(combined_stream, folder, process_batch), panel_table.read
    )
