"""End-to-end workflow tests covering outputs, restarts, reruns and incremental refreshes."""

import gzip
import json
from collections import Counter
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests import expected_layers
from tests.odd_city import make_edge_case_tables
from tests.odd_files import SQUARE
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    file_mtimes,
    read_csv_files,
    read_geojson_files,
    run_sql,
    override_conf,
    write_data_folder,
    write_table,
)
from zonetide import Study, cli
from zonetide.columns import KPIS
from zonetide.jobs import maps, panel, places, sql, workflow
from zonetide.plans.layers import CENSUS, build_layers_from_sources, first_layer
from zonetide.plans.panel import build_panel
from zonetide.plans.places import clean_places
from zonetide.plans.trends import kpi_evolution
from zonetide.sinks.layer import TableNotReadyError
from zonetide.sources.catalog import REGISTERS, SOURCES
from zonetide.sources.inputs import TableInputs
from zonetide.sources.tables import PLACE_REGISTERS, SCHEMAS
from zonetide.workflow import Workspace, run_steps
from zonetide.workflow.kept import SharedTableCache
from zonetide.workflow.refresh import refresh_year


def read_saved_rows(output_dir: Path, step: str, name: str) -> list:
    """Read one output's CSV records or GeoJSON features without Spark."""
    if step == "geo" or name == "kmeans_dataset":
        return read_geojson_files(output_dir / "maps" / name)
    paths_by_step = {
        "l1": (
            f"l1/registros_lugares/registro={name}"
            if name in REGISTERS
            else f"l1/{name}"
        ),
        "l2": f"l2/{name}",
        "kpi_evo": f"analysis/rankings/kpi={name}",
    }
    return read_csv_files(output_dir / paths_by_step.get(step, f"results/{name}"))[1]


@pytest.fixture(scope="module")
def full_run(spark, tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    steps = workflow.DEFAULT_STEPS[::-1]
    outputs_df = workflow.run_all_steps(
        spark, tiny_dir, steps=steps, output_dir=str(output_dir)
    )
    return output_dir, outputs_df.collect()


@pytest.fixture(scope="module")
def saved_layers(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("layers"))
    totals = workflow.build_l2_layer(spark, odd_dir, output_dir=output_dir).collect()
    return Workspace(spark, output_dir), totals


def test_run_reports_row_counts_of_saved_outputs(full_run):
    output_dir, outputs = full_run
    assert len(outputs) == 46
    for step, name, n_rows in outputs:
        expected = len(read_saved_rows(output_dir, step, name))
        assert n_rows == (
            None if name.startswith("dataset_clusters") else expected
        ), name


def test_materializing_intermediate_layers_does_not_change_panel(
    spark, tiny_dir, full_run
):
    saved_panel_df = Workspace(spark, str(full_run[0])).load_panel()
    assert_same_rows(saved_panel_df, panel.sources_to_panel(spark, tiny_dir))


def test_run_without_input_files_writes_empty_outputs(spark, empty_dir, tmp_path):
    outputs = workflow.run_all_steps(
        spark, empty_dir, output_dir=str(tmp_path)
    ).collect()
    assert len(outputs) == 46
    assert not any(
        n_rows or read_saved_rows(tmp_path, step, name)
        for step, name, n_rows in outputs
    )


def test_run_handles_malformed_files_and_duplicate_zones(spark, odd_dir):
    n_rows = {
        row[:2]: row.n_rows for row in workflow.run_all_steps(spark, odd_dir).collect()
    }
    assert n_rows["l3", "dataset"] == 6
    assert n_rows["geo", "dataset"] == 6
    assert n_rows["clustering", "kmeans_clusters"] == 3
    assert n_rows["clustering", "kmeans_dataset"] == 4
    assert (n_rows["kpi_evo", "renta"], n_rows["kpi_evo", "num_incidentes"]) == (1, 0)


def test_cli_runs_on_raw_files(spark, tiny_dir, full_run, tmp_path, capsys):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for file in pq.read_table(f"{tiny_dir}/ficheros.parquet").to_pylist():
        (data_dir / file["ruta"]).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / file["ruta"]).write_bytes(file["contenido"])
    pyarrow.csv.write_csv(
        pq.read_table(f"{tiny_dir}/categorias.parquet"), data_dir / "categorias.csv"
    )
    cli.main(
        f"--origin files --input {data_dir} --output {output_dir} --steps l1 l2".split()
    )
    cli.main(f"--output {output_dir} --steps diagnostics l3".split())
    assert "diagnostics\tcorrelations\t49" in capsys.readouterr().out
    clustering_args = "--steps clustering --cluster-features renta --cluster-counts 1 2"
    cli.main(
        f"--origin files --input {data_dir} --output {output_dir} {clustering_args}".split()
    )
    header, labels = read_csv_files(output_dir / "results" / "kmeans_clusters")
    assert header[2:] == ["cluster_k1", "cluster_k2"]
    assert {tuple(label[2:]) for label in labels} == {("0", "0"), ("0", "1")}
    from_files, from_landing = (
        Workspace(spark, str(path)) for path in (output_dir, full_run[0])
    )
    assert_same_rows(from_files.load_panel(), from_landing.load_panel())
    with pytest.raises(SystemExit, match="saved for the years 2015-2018"):
        cli.main(f"--output {output_dir} --steps l3 --max-year 2020".split())


def test_first_layer_is_cleaned_only_after_averaging(spark, odd_dir):
    totals = {
        row[:2]: row[2:] for row in workflow.build_l1_layer(spark, odd_dir).collect()
    }
    assert len({table for table, _ in totals}) == 20
    assert totals["renta", "importe_eur_anyo"] == (1, 0, 50.0)
    assert totals["incidentes", "num_incidentes"] == (3, 0, 15.0)
    assert totals["hoteles", "anyo"] == (6, 0, sum(range(2015, 2020)) + 2016)
    assert totals["hoteles", "tipo_lugar"] == (6, 1, None)
    assert totals["natalidad", "id_barrio"] == (3, 1, 4.0)
    assert totals["hospitales", "anyo"] == (0, 0, 0.0)


def test_second_layer_contains_conformed_tables(saved_layers, odd_dir):
    workspace, totals = saved_layers
    expected = expected_layers.second_layer(odd_dir)
    for name, (columns, rows) in expected.items():
        assert workspace.second_layer.load(name).columns == columns
        assert_same_rows(workspace.second_layer.load(name), rows)
    assert_same_rows(totals, expected_layers.expected_control_totals(expected))


def test_interrupted_run_resumes_from_saved_layers(spark, saved_layers, odd_dir):
    workspace, _ = saved_layers
    output_dir = Path(workspace.folder)
    mtimes_before = file_mtimes(output_dir / "l1") | file_mtimes(output_dir / "l2")
    partial_file = (
        output_dir / "results" / "dataset" / "by_anyo=2015" / "part-00000.csv"
    )
    partial_file.parent.mkdir(parents=True)
    # Simulate an interrupted write.
    partial_file.write_text("id_barrio,nom_barrio\n1,No")
    with pytest.raises(TableNotReadyError, match="unfinished"):
        run_steps(workspace, ["kpi_evo"])

    with override_conf(spark, LARGE_DATA_CONF):
        rankings_df = run_steps(workspace, ["kpi_evo", "l3"])["kpi_evo"].table
    assert_matches_sql(rankings_df, odd_dir, sql.build_query("kpi_evolution"))
    assert_matches_sql(
        workspace.load_panel(), odd_dir, sql.build_query("zone_year_panel")
    )
    assert (
        file_mtimes(output_dir / "l1") | file_mtimes(output_dir / "l2") == mtimes_before
    )
    ranked_rows = rankings_df.orderBy("position").collect()
    for kpi in KPIS:
        expected = [
            [row.nom_barrio or "", row.evolucion or ""]
            for row in ranked_rows
            if row.kpi == kpi
        ]
        actual = read_csv_files(output_dir / "analysis" / "rankings" / f"kpi={kpi}")
        assert actual == (["Barrio", "Evolución"], expected)


def test_run_steps_fails_fast_on_unknown_steps_and_missing_inputs(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown steps"):
        run_steps(workspace, ["l3", "l4"])
    with pytest.raises(ValueError, match="input folder"):
        run_steps(workspace, ["l3", "geo"])
    with pytest.raises(TableNotReadyError, match="missing"):
        run_steps(workspace, ["l3"])


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("--steps l3 --min-year 2020", "is after max_year"),
        ("--steps l3 --cluster-features poblacion", "cluster_features must"),
        ("--steps l3 --cluster-counts 0", "cluster_counts must"),
        ("--steps l1", "need the input folder"),
    ],
)
def test_cli_reports_invalid_arguments(arguments, message, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["--output", str(tmp_path), *arguments.split()])
    assert message in capsys.readouterr().err


def test_rerun_with_new_year_range_leaves_no_stale_rows(spark, odd_dir, tmp_path):
    panel_df = workflow.rerun_with_new_window(spark, odd_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        panel_df, odd_dir, sql.build_query("zone_year_panel", years=(2016, 2020))
    )
    assert len(read_saved_rows(tmp_path, "l3", "dataset")) == panel_df.count()


def test_rerun_rewrites_all_tables_but_aggregates_sources_once(
    spark, odd_dir, saved_layers, tmp_path, monkeypatch
):
    data_path = tmp_path / "data"
    output_dir = tmp_path / "output"
    aggregated_tables = (
        CENSUS,
        "incidentes",
        "precio_alquiler",
        "precio_compra_venta",
        "renta",
    )
    part_files_per_run = []

    def run_and_truncate_sources(*args):
        results = run_steps(*args)
        part_files_per_run.append(set(output_dir.rglob("part-*")))
        for name in aggregated_tables:
            write_table(data_path / f"{name}.parquet", name, [])
        return results

    monkeypatch.setattr(workflow, "run_steps", run_and_truncate_sources)
    data_dir = write_data_folder(data_path, **make_edge_case_tables())
    panel_df = workflow.rerun_with_new_window(
        spark, data_dir, output_dir=str(output_dir)
    )
    assert_matches_sql(
        panel_df, odd_dir, sql.build_query("zone_year_panel", years=(2016, 2020))
    )
    assert part_files_per_run[0].isdisjoint(part_files_per_run[1])
    rerun = Workspace(spark, str(output_dir), Study(min_year=2016, max_year=2020))
    single_run, _ = saved_layers
    for name in aggregated_tables:
        assert_same_rows(
            rerun.first_layer.load(name), single_run.first_layer.load(name)
        )
        assert_same_rows(
            rerun.second_layer.load(name), single_run.second_layer.load(name)
        )


def test_second_layer_does_not_reparse_cached_tables(spark, tmp_path):
    aggregated_tables = (
        CENSUS,
        "incidentes",
        "precio_alquiler",
        "precio_compra_venta",
        "renta",
    )
    source_rows = make_edge_case_tables()
    for name in aggregated_tables:
        source_rows[name] = [
            *source_rows[name],
            (None,) * len(source_rows[name][0]),
        ] * 2
    inputs = TableInputs(spark, write_data_folder(tmp_path / "data", **source_rows))
    cache = SharedTableCache()
    workspace = Workspace(spark, str(tmp_path / "output"))
    run_steps(workspace, ["l1"], inputs, cache)
    run_steps(workspace, ["l2"], inputs)
    uncached_rows = {
        name: workspace.second_layer.load(name).collect() for name in aggregated_tables
    }

    for name in aggregated_tables:
        for path in Path(workspace.first_layer.path(name)).glob("part-*"):
            # Corrupt the file so that any attempt to read it fails.
            path.write_text("not\nparsable\n")
    run_steps(workspace, ["l2"], inputs, cache)
    for name, expected in uncached_rows.items():
        assert expected
        assert_same_rows(workspace.second_layer.load(name), expected)

    other_years_workspace = Workspace(
        spark, workspace.folder, Study(min_year=2016, max_year=2020)
    )
    with pytest.raises(TableNotReadyError, match="was saved for"):
        cache.load(other_years_workspace.first_layer, "renta")


def test_rerun_replaces_uncompressed_layers_with_gzipped_csv(spark, odd_dir, tmp_path):
    (tmp_path / "l1" / "renta").mkdir(parents=True)
    (tmp_path / "l1" / "renta" / "part-00000.csv").write_text("anyo\n2015\n")
    workflow.rerun_with_new_window(spark, odd_dir, output_dir=str(tmp_path))
    assert {path.suffix for path in tmp_path.glob("l[12]/**/part-*")} == {".gz"}
    compressed = next((tmp_path / "l2" / "renta").glob("part-*.csv.gz")).read_bytes()
    assert gzip.decompress(compressed).startswith(b"anyo,id_barrio,renta\n")


def test_first_layer_explodes_listings_by_year_after_shuffle(spark, capsys):
    def make_row(n):
        start_date = f"{2010 + n * 7 % 19}-01-01"
        end_date = f"{2012 + n * 5 % 23}-01-01"
        place_key = (REGISTERS[n % 2], str(n % 9) if n % 9 else None)
        return (
            n * 37 % 101,
            *place_key,
            start_date,
            end_date,
            f" {n}",
            n,
            "Nord",
            "x",
            0.0,
            -1.0,
            None,
            2.0,
        )

    listings_df = spark.createDataFrame(
        map(make_row, range(100)), SCHEMAS[PLACE_REGISTERS]
    )
    result_df = first_layer(lambda _: listings_df)(PLACE_REGISTERS)
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )
    assert result_df.dtypes == clean_places(listings_df).dtypes
    assert_same_rows(result_df, clean_places(listings_df))


def test_panel_includes_vehicle_ages_when_enabled(spark, odd_dir, tmp_path):
    workspace = Workspace(spark, str(tmp_path), Study(vehicle_ages=True))
    panel_df = run_steps(workspace, ["l1", "l2", "l3"], TableInputs(spark, odd_dir))[
        "l3"
    ].table
    assert_matches_sql(panel_df, odd_dir, sql.build_query("panel_with_vehicle_ages"))


def test_refresh_year_rewrites_only_target_partition(spark, odd_dir, tmp_path):
    inputs = TableInputs(spark, odd_dir)
    workspace = Workspace(spark, str(tmp_path))
    late_row_filters = {
        "incidentes": "anyo = 2018 AND id_barrio = 1",
        "renta": "anyo = 2018",
    }

    def read_without_late_rows(name):
        return inputs.source(name).filter(
            f"({late_row_filters.get(name, 'false')}) IS NOT TRUE"
        )

    workspace.save_panel(
        build_panel(
            build_layers_from_sources(read_without_late_rows, inputs.label_lists)
        )
    )
    mtimes_before = file_mtimes(tmp_path / "results" / "dataset" / "by_anyo=2017")
    for added_zones in ({1}, set()):
        refreshed_df = refresh_year(workspace, inputs.source, inputs.label_lists, 2018)
        assert_matches_sql(
            refreshed_df.drop("refresh_action"),
            odd_dir,
            sql.build_query("zone_year_panel"),
        )
        for row in refreshed_df.collect():
            target_year_action = "added" if row.id_barrio in added_zones else "replaced"
            assert row.refresh_action == (
                target_year_action if row.anyo == 2018 else "kept"
            )
    assert (
        file_mtimes(tmp_path / "results" / "dataset" / "by_anyo=2017") == mtimes_before
    )


@pytest.mark.parametrize(
    ("job", "name", "zones"),
    [
        (maps.geo_panel, "dataset", "zone_year_panel"),
        (maps.cluster_map, "kmeans_dataset", "period_delta"),
    ],
)
def test_maps_contain_one_feature_per_shape_and_row(
    spark, sample_dir, tmp_path, job, name, zones
):
    rows = [
        row.asDict()
        for row in job(spark, sample_dir, output_dir=str(tmp_path)).collect()
    ]
    zone_ids = [zone for zone, *_ in run_sql(sample_dir, sql.build_query(zones))[1]]
    expected = []
    for shape in TableInputs(spark, sample_dir).shapes.features.collect():
        zone_code = int(shape.barri) if (shape.barri or "").isdigit() else None
        matches = [zone for zone in zone_ids if zone == zone_code] or [None]
        expected += [
            (shape.id_fichero, shape.feature_no, zone_code, zone) for zone in matches
        ]
    keys = ("id_fichero", "feature_no", "barri", "id_barrio")
    assert_same_rows([[row[key] for key in keys] for row in rows], expected)

    def to_canonical_json(geometry, properties):
        return json.dumps([geometry, properties], sort_keys=True, default=str)

    features = read_geojson_files(tmp_path / "maps" / name)
    assert sorted(
        to_canonical_json(feature["geometry"], feature["properties"])
        for feature in features
    ) == sorted(
        to_canonical_json(json.loads(row.pop("geometry") or "null"), row)
        for row in rows
    )


def test_first_layer_tables_load_by_source_name_and_match_report(spark, full_run):
    workspace = Workspace(spark, str(full_run[0]))
    report = workspace.reports.load("first_layer").collect()
    for source in SOURCES:
        df = workspace.first_layer.load(source.name)
        rows = df.collect()
        assert [row[1:5] for row in report if row.table_name == source.name] == [
            (name, dtype, len(rows), sum(row[name] is None for row in rows))
            for name, dtype in df.dtypes
        ]


def test_zone_with_two_names_is_ranked_once(spark):
    kpis_by_year = {2015: [2000] * len(KPIS), 2018: [3000] * len(KPIS)}
    rows = [
        (7, name, year, *kpis_by_year[year])
        for name in ("Sud bis", "Sud")
        for year in kpis_by_year
    ]
    panel_df = spark.createDataFrame(rows, ["id_barrio", "nom_barrio", "anyo", *KPIS])
    expected = [(kpi, 7, "Sud", 2000.0, 3000.0, 50.0, "+50.0%", 1) for kpi in KPIS]
    assert_same_rows(kpi_evolution(panel_df), expected)


def make_listing(line: int, register: str, zone: int, label: str) -> tuple:
    dates = "2015-01-01", "2015-12-31"
    return (
        line,
        register,
        str(line),
        *dates,
        "name",
        zone,
        "zone",
        label,
        1.0,
        1.0,
        41.5,
        2.25,
    )


def test_count_columns_are_derived_from_categories_in_data(spark, tmp_path):
    labels = [
        ("roba_amiga", 1, "Roba"),
        *[("hoteles", 1, "ROBA")] * 2,
        ("hoteles", 5, 'a,"b"'),
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        superficie=[(1, "Nord", 1.0), (2, "Sud", 1.0)],
        incidentes=[(2015, 1, 5, "BARALLES", zone, "", 10 * zone) for zone in (1, 2)],
        categorias=[("incidentes", "BARALLES", "contado"), ("lugares", "Roba", "roba")],
        registros_lugares=[
            make_listing(line, *label) for line, label in enumerate(labels)
        ],
    )
    columns = [*KPIS, "num_ubic_ROBA", 'num_ubic_a,"b"', "num_ubic_roba"]
    values = {1: [10.0, *[None] * 8, 2.0, 0.0, 1.0], 2: [20.0, *[None] * 11]}
    assert_same_rows(
        panel.panel_all_categories(spark, data_dir, output_dir=str(tmp_path / "out")),
        [
            (zone, 2015, columns[n], 4 + n, value)
            for zone in values
            for n, value in enumerate(values[zone])
        ],
    )
    assert read_csv_files(tmp_path / "out" / "results" / "dataset")[0][4:] == [
        *columns,
        "anyo_date",
    ]


def test_place_counts_pivot_high_cardinality_labels(spark, tmp_path):
    listings = [
        make_listing(line, "hoteles", 1 + line % 2, f"l{line}")
        for line in range(12_000)
    ]
    data_dir = write_data_folder(tmp_path / "data", registros_lugares=listings)
    counts_df = places.place_counts_all_labels(
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert Counter(row.n_places for row in counts_df.collect()) == {
        0: 12_000,
        1: 12_000,
    }
    header, records = read_csv_files(tmp_path / "out" / "results" / "place_counts")
    assert (len(header), len(records)) == (12_002, 2)


def test_maps_can_include_all_shape_properties(spark, tmp_path):
    shapes = [
        {
            "BARRI": "01",
            "NOM": ' a "b" ',
            "nom": 1.5,
            "anyo": [1, {"x": None}],
            "a.b": True,
        },
        {"BARRI": "s/n", "DISTRICTE": "01", "nom": {"y": 2}, "a.b": None},
    ]
    features = [{"properties": properties, "geometry": SQUARE} for properties in shapes]
    landing_rows = [
        (3, "formas", "", "utf-8", json.dumps({"features": features}).encode())
    ]
    data_dir = write_data_folder(
        tmp_path / "data", ficheros=landing_rows, **make_edge_case_tables()
    )
    property_rows = maps.maps_with_shape_properties(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    assert {row[2:4] + row[5:] for row in property_rows if row.json_type != "null"} == {
        (1, 1, "BARRI", "number", None, 1.0),
        (1, 1, "NOM", "string", ' a "b" ', None),
        (1, 1, "nom", "number", None, 1.5),
        (1, 1, "anyo_x", "array", None, None),
        (1, 1, "anyo", "array", None, None),
        (1, 1, "a.b", "boolean", None, None),
        (2, None, "DISTRICTE", "string", "01", None),
        (2, None, "nom", "object", None, None),
    }
    saved_features = read_geojson_files(tmp_path / "maps" / "dataset")
    assert len(property_rows) == 6 * (len(saved_features) + len(shapes))
    assert all(feature["geometry"] == SQUARE for feature in saved_features)
    (matched,) = (
        feature["properties"]
        for feature in saved_features
        if feature["properties"]["anyo_y"] == 2015
    )
    assert (matched["anyo_x"], matched["DISTRICTE"]) == (shapes[0]["anyo"], None)
    assert (matched["anyo_date"], matched["id_fichero"]) == ("2015-01-01", 3)
