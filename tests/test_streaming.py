"""Tests that streaming results match batch results across micro-batch splits and restarts."""

from collections import Counter
from functools import reduce
from itertools import permutations
from operator import add

import pytest
from pyspark.sql import DataFrameReader

from tests.odd_city import make_edge_case_tables
from tests.odd_files import make_edge_case_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    write_data_folder,
    write_table,
)
from zonetide.jobs import sql
from zonetide.plans.indicators import RENT_PER_HOME, RENT_PER_M2, rent_by_zone
from zonetide.sinks.upsert import AdditiveUpsertTable
from zonetide.sources.landing import load_sources
from zonetide.sources.tables import SCHEMAS, read_label_lists, read_table
from zonetide.streaming import ingestion, panel, tables
from zonetide.streaming.arrivals import read_file_stream

RENT_MEASURES = (RENT_PER_HOME, RENT_PER_M2)


@pytest.fixture
def label_lists(spark, odd_dir):
    return read_label_lists(spark, odd_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one input file per list of rows, restart the stream, and return its result."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(build_stream, table_name, *batches):
        for rows in batches:
            write_table(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                table_name,
                rows,
            )
        stream_df = read_file_stream(
            spark, str(input_dir), table_name, files_per_batch=1
        )
        return build_stream(stream_df, str(tmp_path / "out")).catch_up()

    return run


@pytest.fixture
def deliver_with_a_crash(deliver, tmp_path):
    """Stream rows in three batches, deleting the second's checkpoint commit to force a replay."""

    def run(build_stream, table_name, rows):
        deliver(build_stream, table_name, rows[0::3], rows[1::3])
        for commit_file in (tmp_path / "out" / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        return deliver(build_stream, table_name, rows[2::3])

    return run


@pytest.mark.parametrize(
    ("name", "table"),
    [("rent_by_zone", "precio_alquiler"), ("active_places", "registros_lugares")],
)
def test_streaming_aggregates_match_batch(deliver_with_a_crash, odd_dir, name, table):
    result_df = deliver_with_a_crash(
        getattr(tables, name), table, make_edge_case_tables()[table]
    )
    assert_matches_sql(result_df, odd_dir, sql.build_query(name))


def test_mean_at_rounding_tie_is_order_independent(spark, deliver):
    prices = [0.01, 0.02, 0.04, 0.15]
    assert (
        len({round(reduce(add, order) / 4 * 100) for order in permutations(prices)})
        == 2
    )
    orders = list(enumerate(permutations(prices)))
    batches = [
        [
            (2015, 1, zone, "", measure, order[n])
            for zone, order in orders
            for measure in RENT_MEASURES
        ]
        for n in range(len(prices))
    ]
    expected = [(2015, zone, 0.06, 0.06) for zone, _ in orders]
    assert_same_rows(
        deliver(tables.rent_by_zone, "precio_alquiler", *batches), expected
    )
    batch_df = spark.createDataFrame(sum(batches, []), SCHEMAS["precio_alquiler"])
    assert_same_rows(rent_by_zone(batch_df.repartition(7)), expected)


def test_streaming_panel_matches_batch_after_every_run(spark, label_lists, tmp_path):
    source_rows = make_edge_case_tables()
    ingested = {name: [] for name in panel.INPUT_TABLES}
    # Reverse the rows so that earlier listings supersede later ones. The zone list arrives late.
    batches = {
        name: (
            source_rows[name][:0:-2],
            source_rows[name][-2:0:-2],
            source_rows[name][:1],
        )
        for name in ingested
    }
    batches["superficie"] = ([], source_rows["superficie"], [])
    for run in range(3):
        for name, rows in batches.items():
            write_table(tmp_path / "inbox" / name / f"{run}.parquet", name, rows[run])
            ingested[name] += rows[run]
        streams = {
            name: read_file_stream(spark, f"{tmp_path}/inbox/{name}", name)
            for name in ingested
        }
        panel_df = panel.zone_year_panel(
            streams, label_lists, f"{tmp_path}/out"
        ).catch_up()
        data_dir = write_data_folder(
            tmp_path / f"run{run}", categorias=source_rows["categorias"], **ingested
        )
        assert_matches_sql(panel_df, data_dir, sql.build_query("zone_year_panel"))
        # Delete the second batch's checkpoint commit to force a replay.
        for commit_file in (tmp_path / "out" / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()


def test_streaming_panel_reassigns_place_zones_without_state_store(
    spark, label_lists, tmp_path
):
    def make_listing(order, zone):
        date = "2015-01-01"
        return (
            order,
            "hoteles",
            None,
            date,
            date,
            "",
            zone,
            "",
            "Unlisted",
            0.0,
            0.0,
            41.5,
            2.2,
        )

    def ingest_and_count_hotels(run, **rows_by_table):
        input_dir = tmp_path / "inbox"
        for name in panel.INPUT_TABLES:
            write_table(
                input_dir / name / f"{run}.parquet", name, rows_by_table.get(name, [])
            )
        streams = {
            name: read_file_stream(spark, str(input_dir / name), name)
            for name in panel.INPUT_TABLES
        }
        panel_df = panel.zone_year_panel(
            streams, label_lists, f"{tmp_path}/out"
        ).catch_up()
        assert not list((tmp_path / "out" / "checkpoint").glob("state/*"))
        return dict(panel_df.select("id_barrio", "num_ubic_hoteles").collect())

    initial_rows = {
        "superficie": [(zone, "Nord", 1.0) for zone in (1, 2)],
        "incidentes": [(2015, 1, 5, "BARALLES", zone, "Nord", 3) for zone in (1, 2)],
    }
    assert ingest_and_count_hotels(
        0, registros_lugares=[make_listing(9, 1)], **initial_rows
    ) == {1: 0, 2: None}
    assert ingest_and_count_hotels(1, registros_lugares=[make_listing(8, 2)]) == {
        1: None,
        2: 0,
    }


def test_streaming_panel_reads_fact_tables_once_per_batch(
    spark, label_lists, tmp_path, monkeypatch
):
    read_counts = Counter()
    read_parquet = DataFrameReader.parquet

    def spy_read_parquet(reader, *paths):
        read_counts.update(paths)
        return read_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read_parquet)
    source_rows = make_edge_case_tables()
    ingested = {name: [] for name in panel.INPUT_TABLES}
    source_rows["superficie"] += [(None, "Nord", 1.0)] * 2
    source_rows["tasas"] += [("natalidad", 2015, None, None, 1.0)] * 2
    keyed_tables = ("superficie", "tasas", "ocupacion_media_piso")
    for run in range(2):
        for name in ingested:
            rows = source_rows[name][run::2]
            # Duplicate rows in keyed tables must not affect the result.
            input_rows = rows * 2 if name in keyed_tables else rows
            write_table(tmp_path / "inbox" / name / f"{run}.parquet", name, input_rows)
            ingested[name] += rows
        read_counts.clear()
        streams = {
            name: read_file_stream(spark, f"{tmp_path}/inbox/{name}", name)
            for name in ingested
        }
        panel_df = panel.zone_year_panel(
            streams, label_lists, f"{tmp_path}/out"
        ).catch_up()
        data_dir = write_data_folder(
            tmp_path / f"run{run}", categorias=source_rows["categorias"], **ingested
        )
        assert panel_df.count() > 0
        assert_matches_sql(panel_df, data_dir, sql.build_query("zone_year_panel"))
        for name in (
            "incidentes",
            "precio_alquiler",
            "renta",
            "natalidad",
            "superficie",
        ):
            assert read_counts[f"{tmp_path}/out/facts/{name}/batch={run}"] == 1


def test_additive_upsert_is_idempotent_across_snapshots_and_replays(spark, tmp_path):
    table = AdditiveUpsertTable(
        spark, str(tmp_path), "key int, n bigint", ["key"], snapshot_every=2
    )
    batches = [[(1, 1), (2, 5)], [(1, 10)], [(1, 100)], [(2, -5)]]
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.upsert(spark.createDataFrame(batches[batch_id], table.schema), batch_id)
        assert_same_rows(table.written_by(batch_id), batches[batch_id])
    assert_same_rows(table.read(), [(1, 111), (2, 0)])


def test_streaming_incident_totals_match_batch(
    deliver_with_a_crash, odd_dir, label_lists
):
    def build_stream(stream_df, output_dir):
        return tables.incidents_by_zone(stream_df, label_lists, output_dir)

    totals_df = deliver_with_a_crash(
        build_stream, "incidentes", make_edge_case_tables()["incidentes"]
    )
    assert_matches_sql(totals_df, odd_dir, sql.build_query("incidents_by_zone"))


def test_running_sum_is_treated_as_missing_only_while_minus_one(deliver, label_lists):
    def build_stream(stream_df, output_dir):
        return tables.incidents_by_zone(stream_df, label_lists, output_dir)

    def ingest_and_get_total(*incidents):
        rows = [
            (2015, 1, code, "BARALLES", 1, "Nord", count) for code, count in incidents
        ]
        return deliver(build_stream, "incidentes", rows).first().num_incidentes

    assert deliver(build_stream, "incidentes").collect() == []
    assert ingest_and_get_total((5, -1), (6, 10)) == 10
    assert ingest_and_get_total((6, 1)) == 11
    assert ingest_and_get_total((5, 4)) == 14
    assert ingest_and_get_total((6, -12)) == 3


def test_business_counts_deduplicate_redelivered_rows(
    deliver, deliver_with_a_crash, odd_dir, label_lists
):
    def build_stream(stream_df, output_dir):
        return tables.business_counts(stream_df, label_lists, output_dir)

    census_rows = make_edge_case_tables()["censo_negocios"]
    _, businesses = run_sql(odd_dir, sql.build_query("categorized_businesses"))
    counts = Counter(
        (zone, category) for *_, zone, _, category in businesses if zone is not None
    )
    expected = [(*key, count) for key, count in counts.items()]
    assert_same_rows(
        deliver_with_a_crash(build_stream, "censo_negocios", census_rows), expected
    )
    assert_same_rows(deliver(build_stream, "censo_negocios", census_rows), expected)


def test_each_file_is_ingested_exactly_once(spark, deliver_with_a_crash, odd_dir):
    stream_result = deliver_with_a_crash(
        ingestion.ingest_source_tables, "ficheros", make_edge_case_files()
    )
    batch_result = load_sources(read_table(spark, odd_dir, "ficheros"))
    for source in batch_result.sources:
        assert_same_rows(
            stream_result.table(source.name), batch_result.table(source.name)
        )
    stored_columns = spark.read.parquet(stream_result.path("renta")).columns
    assert stored_columns == [
        "id_fichero",
        "record_no",
        *batch_result.table("renta").columns,
        "part",
    ]
    assert_same_rows(stream_result.rejected_files(), batch_result.rejected_files())
    summary = {
        name: tuple(counts) for name, *counts in stream_result.summary().collect()
    }
    assert summary["renta"] == (3, 2, 2)
    assert summary["restaurantes"] == (1, 0, 1)
    assert summary["precio_alquiler"] == (1, 1, 0)
    assert not {"formas", "unheard_of", "inmigracion"} & set(summary)


def test_empty_input_produces_empty_ingestion_summary(deliver):
    assert deliver(ingestion.ingest_source_tables, "ficheros").summary().collect() == []
    assert (
        deliver(ingestion.ingest_source_tables, "ficheros", []).summary().collect()
        == []
    )


def test_output_is_readable_while_query_is_running(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_file_stream(spark, str(input_dir), "precio_alquiler")
    rent_table = tables.rent_by_zone(stream_df, str(tmp_path / "out"))
    query = rent_table.start(interval="0 seconds")

    def ingest_and_read(filename, measure, price):
        write_table(
            tmp_path / filename,
            "precio_alquiler",
            [(2015, 1, 1, "Nord", measure, price)],
        )
        (tmp_path / filename).rename(input_dir / filename)
        # Call twice because a directory listing may have started just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return rent_table.read()

    try:
        assert_same_rows(ingest_and_read("first.parquet", RENT_PER_HOME, 800.0), [])
        assert_same_rows(
            ingest_and_read("second.parquet", RENT_PER_M2, 12.5),
            [(2015, 1, 800.0, 12.5)],
        )
    finally:
        query.stop()
