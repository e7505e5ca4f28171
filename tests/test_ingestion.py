"""Test source file ingestion against Python's built-in CSV and JSON parsers."""

import csv
import gzip
import json
import random
import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests import brute_force, expected_layers
from tests.odd_city import LABELS
from tests.odd_files import FEATURES, make_edge_case_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_files,
    write_data_folder,
    write_table,
)
from zonetide import Study
from zonetide.functions.missing import NULL_TOKENS
from zonetide.jobs import ingestion, panel, sql, workflow
from zonetide.sources import catalog
from zonetide.sources.delimited import RECORDS_PER_CHUNK, CsvFiles
from zonetide.sources.folder import load_folder
from zonetide.sources.geojson import read_shapes
from zonetide.sources.landing import load_sources, read_landing_folder
from zonetide.sources.tables import SCHEMAS
from zonetide.streaming.arrivals import read_file_stream

SOURCES = {source.name: source for source in catalog.SOURCES}


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_landing_files(data_dir, source_names=tuple(SOURCES)):
    files = (
        pq.read_table(f"{data_dir}/ficheros.parquet").sort_by("id_fichero").to_pylist()
    )
    return [file for file in files if file["fuente"] in source_names]


def get_header_binding(file):
    header, *_ = brute_force.parse_file_records(file) or [[]]
    return brute_force.bind_header(header, SOURCES[file["fuente"]])


def expected_source_records(data_dir, name):
    source = SOURCES[name]
    label_index = list(catalog.REGISTER_SOURCES[0].types).index("tipo_lugar")
    return [
        record
        for file in read_landing_files(data_dir, [name])
        for record in brute_force.parse_typed_records(file, source)
        if name != "restaurantes" or record[label_index] == "Restaurants"
    ]


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (ingestion.scan_csv, catalog.BUSINESS_CENSUS),
        (ingestion.scan_csv_parts, catalog.INCOME),
        (ingestion.stack_sale_files, catalog.SALE_PRICES_WITH_QUARTER),
    ],
)
def test_scans_by_header_name(spark, data_dir, job, source):
    expected = [
        (file["id_fichero"], *record)
        for file in read_landing_files(data_dir, [source.name])
        for record in brute_force.parse_typed_records(file, source)
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_scan_falls_back_to_positions(spark, data_dir):
    expected = [
        (file["id_fichero"], get_header_binding(file)[0], *record)
        for file in read_landing_files(data_dir, ["incidentes"])
        for record in brute_force.parse_typed_records(file, catalog.INCIDENTS)
    ]
    assert_same_rows(ingestion.scan_positional_fallback(spark, data_dir), expected)


def test_register_records_are_numbered_in_file_order(spark, data_dir):
    expected = [
        (file["id_fichero"], record_no, file["fuente"], *record)
        for file in read_landing_files(data_dir, catalog.REGISTERS)
        for record_no, record in enumerate(
            brute_force.parse_typed_records(file, SOURCES["hoteles"]), 1
        )
    ]
    assert_same_rows(ingestion.scan_csv_encoded(spark, data_dir), expected)


def test_header_audit(spark, data_dir):
    expected = []
    for file in read_landing_files(data_dir):
        header, *records = brute_force.parse_file_records(file) or [[]]
        binding, n_missing, _ = get_header_binding(file)
        file_metadata = file["id_fichero"], file["fuente"], file["ruta"]
        expected.append((*file_metadata, binding, len(header), n_missing, len(records)))
    assert_same_rows(ingestion.source_header_audit(spark, data_dir), expected)


def test_control_totals_and_rejected_files(spark, data_dir, tmp_path):
    expected = []
    for name, source in SOURCES.items():
        records = expected_source_records(data_dir, name)
        for i, (column, dtype) in enumerate(source.types.items()):
            values = [record[i] for record in records if record[i] is not None]
            total = float(sum(map(len, values) if dtype == "string" else values))
            expected.append(
                (name, column, len(records), len(records) - len(values), total)
            )
    assert_same_rows(
        ingestion.load_sources(spark, data_dir, output_dir=str(tmp_path)), expected
    )
    _, reported = read_csv_files(tmp_path / "reports" / "rejected_files")
    rejected = [
        file["ruta"]
        for file in read_landing_files(data_dir)
        if get_header_binding(file)[0] == "rejected"
    ]
    assert sorted(path for *_, path in reported) == sorted(rejected)


def test_cast_failures(spark, data_dir):
    field_counts, file_counts = Counter(), Counter()
    for file in read_landing_files(data_dir):
        source = SOURCES[file["fuente"]]
        failures = [
            (source.name, column, text)
            for record in brute_force.parse_raw_records(file, source)
            for column, text in record.items()
            if text is not None
            and brute_force.cast_value(text, source.types[column]) is None
        ]
        field_counts.update(failures)
        file_counts.update(set(failures))
    expected = [
        (*failure, count, file_counts[failure])
        for failure, count in field_counts.items()
    ]
    assert_same_rows(ingestion.cast_failure_report(spark, data_dir), expected)


def test_inferred_types(spark, data_dir):
    def infer_type(values):
        if all(re.fullmatch(r" *[+-]?[0-9]+ *", value) for value in values):
            return "integer" if values else "empty"
        numbers = [brute_force.cast_value(value, "double") for value in values]
        return "text" if None in numbers else "float"

    expected = []
    for file in read_landing_files(data_dir):
        header, *records = brute_force.parse_file_records(file) or [[]]
        for i, name in enumerate(header):
            values = [
                row[i] for row in records if i < len(row) and row[i] not in NULL_TOKENS
            ]
            column_metadata = file["id_fichero"], file["fuente"], i, name
            expected.append((*column_metadata, infer_type(values), len(values)))
    assert_same_rows(ingestion.infer_source_types(spark, data_dir), expected)


def write_typed_tables(data_dir, output_dir):
    """Write the landing files' records as typed tables and return the new data folder."""
    tables = {name: expected_source_records(data_dir, name) for name in SOURCES}
    listings = [
        (name, *record) for name in catalog.REGISTERS for record in tables.pop(name)
    ]
    rates = [
        (name, *row)
        for name in ("natalidad", "inmigracion")
        for row in tables.pop(name)
    ]
    labels = pq.read_table(f"{data_dir}/categorias.parquet").to_pylist()
    return write_data_folder(
        output_dir,
        registros_lugares=[
            (line_no, *listing) for line_no, listing in enumerate(listings)
        ],
        tasas=rates,
        categorias=[tuple(label.values()) for label in labels],
        **tables,
    )


def test_panel_from_files_matches_panel_from_typed_tables(spark, data_dir, tmp_path):
    typed_dir = write_typed_tables(data_dir, tmp_path)
    query = sql.build_query("zone_year_panel")
    assert_matches_sql(panel.sources_to_panel(spark, data_dir), typed_dir, query)


def test_l1_layer_control_totals(spark, data_dir, tmp_path):
    expected = expected_layers.first_layer(write_typed_tables(data_dir, tmp_path))
    assert_same_rows(
        workflow.build_l1_layer(spark, data_dir),
        expected_layers.expected_control_totals(expected),
    )


def test_duplicate_join_keys_produce_one_panel_row_per_combination(spark, odd_dir):
    value_columns = [
        "num_incidentes",
        "tasa_natalidad_mil_habitantes",
        "num_ubic_gastronomia",
    ]
    panel_df = panel.sources_to_panel(spark, odd_dir).select(
        "nom_barrio", "anyo", *value_columns
    )
    south_rows = [
        (name, 2015, 3, rate, None)
        for name in ("Sud", "Sud bis")
        for rate in (1.01, 2.0)
    ]
    assert_same_rows(
        panel_df, [("Nord", 2015, 12, None, 3), ("Nord", 2018, 0, None, 3), *south_rows]
    )


def test_vehicle_ages_load_from_files(spark, tmp_path):
    content = (
        ",".join(catalog.VEHICLE_AGES.headers)
        + "\n2015,1,n,1 any,30\n2015,1,n,6 anys,10"
    )
    ages_file = (100, catalog.VEHICLE_AGES.name, "ages.csv", "utf-8", content.encode())
    data_dir = write_data_folder(
        tmp_path, ficheros=[*make_edge_case_files(), ages_file], categorias=LABELS
    )
    panel_df = panel.sources_to_panel(spark, data_dir, study=Study(vehicle_ages=True))
    shares = [
        row[-4:] for row in panel_df.filter("id_barrio = 1").orderBy("anyo").collect()
    ]
    assert shares == [(0.75, 0.25, None, None), (None, None, None, None)]


def test_only_valid_geojson_files_produce_features(spark, odd_dir, tmp_path):
    features = ingestion.scan_geojson(spark, odd_dir, output_dir=str(tmp_path))
    assert_same_rows(
        features.drop("geometry"),
        [
            (0, 1, "01", 'Gràcia "n"', None, "Polygon"),
            (0, 2, "1", None, "02", None),
            (0, 3, "s/n", None, None, "Polygon"),
            (0, 4, None, None, None, "MultiPolygon"),
        ],
    )
    geometries = [row.geometry for row in features.orderBy("feature_no").collect()]
    assert [json.loads(text or "null") for text in geometries] == [
        f["geometry"] for f in FEATURES
    ]
    _, unreadable = read_csv_files(tmp_path / "reports" / "unreadable_shapes")
    assert sorted(int(record[0]) for record in unreadable) == list(range(2, 9))


def test_corrupted_geojson_is_readable_iff_valid_json(spark):
    valid_json = json.dumps({"name": "x", "features": FEATURES[:2], "bbox": [1, 2.5]})
    # Synthetic corrupt input: truncate, delete a character or insert one at every position.
    documents = [
        valid_json[:i] + suffix
        for i in range(len(valid_json))
        for suffix in [
            "",
            valid_json[i + 1 :],
            *(char + valid_json[i:] for char in ',"]}0x\n'),
        ]
    ]

    def count_features(doc):
        try:
            return len(json.loads(doc)["features"])
        except (json.JSONDecodeError, KeyError):
            return None

    files = [
        (file_id, "formas", "", "utf-8", doc.encode())
        for file_id, doc in enumerate(documents)
    ]
    shapes = read_shapes(spark.createDataFrame(files, SCHEMAS["ficheros"]))
    counts = dict(shapes.features.groupBy("id_fichero").count().collect())
    assert [
        doc for n, doc in enumerate(documents) if counts.get(n) != count_features(doc)
    ] == []
    assert shapes.unreadable_files.count() == len(documents) - len(counts)


@pytest.mark.parametrize(
    "mistake",
    [
        {"headers": catalog.OCCUPANCY.headers[1:]},
        {"positions": (0, 1)},
        {"positions": (-1, 1, 2, 3, 4, 5)},
        {"schema": catalog.OCCUPANCY.schema.replace("double", "date")},
        {"keep": {"absent": ("x",)}},
        {"optional": ("Absent",)},
        {"separator": "||"},
    ],
)
def test_invalid_source_config_is_rejected(mistake):
    with pytest.raises(ValueError, match="ocupacion_media_piso"):
        replace(catalog.OCCUPANCY, **mistake)


def test_geojson_that_closes_its_json_wrapper_is_rejected(spark):
    # Synthetic corrupt input.
    suffixes = [", {}] junk", ', {"seal": null}] junk', ', {"seal": ""}]']
    documents = [json.dumps({"features": FEATURES}) + suffix for suffix in suffixes]
    files = [
        (file_id, "formas", "", "utf-8", doc.encode())
        for file_id, doc in enumerate(documents)
    ]
    shapes = read_shapes(spark.createDataFrame(files, SCHEMAS["ficheros"]))
    assert (shapes.features.count(), shapes.unreadable_files.count()) == (
        0,
        len(documents),
    )


def test_column_type_can_differ_between_sources(spark):
    sources = [
        catalog.CsvSource(dtype, ("Any",), f"anyo {dtype}")
        for dtype in ("int", "string")
    ]
    files = [
        (n, source.name, "", "utf-8", b"Any\n015") for n, source in enumerate(sources)
    ]
    landing_df = spark.createDataFrame(files, SCHEMAS["ficheros"])
    loaded = load_sources(landing_df, sources)
    assert [loaded.table(source.name).first().anyo for source in sources] == [15, "015"]
    with pytest.raises(ValueError, match="same columns"):
        CsvFiles(landing_df, sources).records()


@pytest.mark.parametrize(
    ("n_records", "splits", "streamed"),
    [
        (8 * RECORDS_PER_CHUNK - 1, 1, False),
        (8 * RECORDS_PER_CHUNK, 64, False),
        (40_000, 1, True),
    ],
)
def test_large_file_is_split_across_partitions_and_preserves_record_numbers(
    spark, tmp_path, n_records, splits, streamed
):
    def parse(landing_df):
        records = CsvFiles(
            landing_df, [catalog.CsvSource("long", ("N",), "n bigint")]
        ).records()
        return records.selectExpr("record_no", "n", "spark_partition_id() AS task")

    numbers = range(1, n_records + 1)
    content = "\n\n".join(["N,Text", *(f'{n},"a\nb"' for n in numbers)]).encode()
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    write_table(
        tmp_path / "inbox" / "0.parquet",
        "ficheros",
        [(1, "long", "", "utf-8", content)],
    )
    if streamed:
        stream_df = read_file_stream(spark, input_dir, "ficheros")
        writer = parse(stream_df).writeStream.trigger(availableNow=True)
        writer.start(
            output_dir, checkpointLocation=f"{output_dir}-log"
        ).awaitTermination()
        rows = spark.read.parquet(output_dir).collect()
    else:
        rows = parse(spark.read.parquet(input_dir).repartition(splits)).collect()
    assert sorted(row[:2] for row in rows) == [(n, n) for n in numbers]
    assert len({row.task for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_plain_files_load_like_a_landing_table(spark, data_dir, tmp_path):
    folder = tmp_path / "my files"
    encodings = {}
    rejected = []
    folder.mkdir()
    for file in read_landing_files(data_dir):
        path = f"{file['fuente']}/à+b %20{file['id_fichero']}.csv"
        (folder / path).parent.mkdir(exist_ok=True)
        (folder / path).write_bytes(file["contenido"])
        encodings[path] = file["codificacion"]
        rejected += [path] * (get_header_binding(file)[0] == "rejected")
    loaded = load_folder(spark, str(folder), encodings=encodings)
    for name in SOURCES:
        assert_same_rows(loaded.table(name), expected_source_records(data_dir, name))
    assert sorted(row.ruta for row in loaded.rejected_files().collect()) == sorted(
        rejected
    )
    assert loaded.files().count() == len(encodings)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16le", "utf-16"])
def test_load_folder_streams_files_with_special_characters(spark, tmp_path, encoding):
    rng = random.Random(0)
    tokens = [
        "a",
        "é",
        "🏠",
        " ",
        '"',
        ",",
        "\n",
        "\r\n",
        "\\",
        "#",
        "\N{REPLACEMENT CHARACTER}",
    ]
    rows = [(n, "x" + "".join(rng.choices(tokens, k=n % 90))) for n in range(50_000)]
    (tmp_path / "long").mkdir()
    with open(tmp_path / "long" / "good", "w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows([("N", "Text"), *rows])
    # Synthetic corrupt input: a file with an invalid trailing byte, and an empty file.
    (tmp_path / "long" / "bad").write_bytes(
        (tmp_path / "long" / "good").read_bytes() + b"\xff"
    )
    (tmp_path / "long" / "empty").touch()
    source = catalog.CsvSource(
        "long", ("N", "Text"), "n int, text string", encoding=encoding
    )
    loaded = load_folder(spark, str(tmp_path), [source])
    assert sorted(map(tuple, loaded.table("long").collect())) == rows
    assert_same_rows(
        loaded.rejected_files().select("ruta"), [("long/bad",), ("long/empty",)]
    )


def test_load_folder_coalesces_small_files(spark, tmp_path):
    n_files = 100 * spark.sparkContext.defaultParallelism
    (tmp_path / "tiny").mkdir()
    for file_id in range(n_files):
        (tmp_path / "tiny" / f"{file_id:06}.csv").write_text(f"N\n{file_id}\n")
    loaded = load_folder(
        spark, str(tmp_path), [catalog.CsvSource("tiny", ("N",), "n int")]
    )
    records_df = loaded.records("tiny").select("id_fichero", "n")
    assert_same_rows(records_df, [(file_id, file_id) for file_id in range(n_files)])
    assert len(loaded.rows.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("whole_bytes", [0, 200])
def test_streamed_reads_match_whole_file_reads(
    spark, odd_dir, tmp_path, monkeypatch, whole_bytes
):
    monkeypatch.setattr("zonetide.sources.folder.MAX_WHOLE_FILE_BYTES", whole_bytes)
    test_plain_files_load_like_a_landing_table(spark, odd_dir, tmp_path)


def test_load_folder_handles_gzip_encoding_overrides_and_special_filenames(
    spark, tmp_path
):
    (tmp_path / "odd").mkdir()
    (tmp_path / "odd" / "a[1] {2}*.csv.gz").write_bytes(gzip.compress(b"N\n1\n"))
    (tmp_path / "odd" / "b%20+?.csv").write_bytes(b"N\n2\n")
    (tmp_path / "odd" / "b%20+c.csv").write_bytes(b"N\n3\n")
    source = catalog.CsvSource("odd", ("N",), "n int")
    loaded = load_folder(spark, str(tmp_path), [source], {"odd/b%20+?.csv": "us-ascii"})
    assert_same_rows(loaded.table("odd"), [(1,), (2,), (3,)])


def test_sources_with_different_separators_are_read_together(spark):
    comma_source = catalog.CsvSource("comma", ("A (x)", "B"), "a string, b int")
    semicolon_source = replace(comma_source, name="semicolon", separator=";")
    files = [
        (1, "comma", "", "utf-8", b"A (x),B\np;q,1"),
        (2, "semicolon", "", "iso-8859-1", b"B;A (x)\n2;\xe0,q"),
    ]
    landing_df = spark.createDataFrame(files, SCHEMAS["ficheros"])
    records = CsvFiles(landing_df, [comma_source, semicolon_source]).records()
    assert_same_rows(records.select("a", "b"), [("p;q", 1), ("à,q", 2)])


def test_read_landing_folder_builds_landing_table(spark, tmp_path):
    paths = [
        "1/hoteles/a (1).csv",
        "1/hoteles/b.csv",
        "2/hoteles/à.csv",
        "renta/x.csv",
        "no/y",
    ]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(path.encode())
    files = (
        read_landing_folder(spark, str(tmp_path))
        .orderBy("fuente", "id_fichero")
        .collect()
    )
    assert (
        [file.ruta for file in files]
        == [file.contenido.decode() for file in files]
        == paths[:4]
    )
    assert [file.codificacion for file in files] == ["utf-16le"] * 3 + ["utf-8"]
    assert len({file.id_fichero for file in files}) == 4
