"""Tests for the layer, GeoJSON and upsert sinks."""

import datetime
import json
import math

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from tests.odd_files import SQUARE
from tests.support import (
    assert_same_rows,
    file_mtimes,
    read_csv_files,
    read_geojson_files,
    override_conf,
)
from zonetide.runtime.session import case_sensitive_session
from zonetide.sinks.geojson import write_feature_collections
from zonetide.sinks.layer import MANIFEST, Layer, PartitionedTables, TableNotReadyError
from zonetide.sinks.upsert import UpsertTable

TEXT = st.none() | st.text() | st.text(alphabet=' \t\r\n",\\#\0\N{BOM}NA')
ROW = st.tuples(
    TEXT, st.none() | st.floats(), st.none() | st.integers(-(2**63), 2**63 - 1), TEXT
)


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path), "these years")


def with_failing_columns(df):
    """Return a DataFrame with the same schema that fails on evaluation, like an interrupted job."""
    return df.filter(assert_true(col(df.columns[0]).isNull(), "stopped").isNull())


@hypothesis.settings(max_examples=8, deadline=None, database=None, derandomize=True)
@hypothesis.given(rows=st.lists(ROW, min_size=40, max_size=60))
def test_save_and_load_round_trips_arbitrary_values(spark, tmp_path_factory, rows):
    def normalize(value):
        return (
            None
            if value == "" or isinstance(value, float) and math.isnan(value)
            else value
        )

    layer = Layer(spark, str(tmp_path_factory.mktemp("layer")))
    df = spark.createDataFrame(rows, "a string, x double, n bigint, z string").coalesce(
        1
    )
    layer.save({"table": df})
    loaded = [tuple(row) for row in layer.load("table").collect()]
    assert loaded == [tuple(map(normalize, row)) for row in rows]
    _, records = read_csv_files(layer.path("table"))
    assert [(a, z) for a, _, _, z in records] == [
        (a or "", z or "") for a, _, _, z in rows
    ]


def test_single_column_table_preserves_null_and_blank_rows(spark, layer):
    rows = [("a",), (None,), (" ",)]
    text_df = spark.createDataFrame(rows, "x string")
    number_df = spark.sql("SELECT int(NULL) n")
    layer.save({"text": text_df, "n": number_df})
    assert_same_rows(layer.load("text"), rows)
    assert_same_rows(layer.load("n"), [(None,)])


def test_save_overwrites_only_the_given_tables(spark, layer):
    layer.save({"a": spark.range(50).repartition(5), "b": spark.range(2)})
    assert layer.save({"a": spark.range(0)})["a"].n_rows == 0
    assert (layer.load("a").count(), layer.load("b").count()) == (0, 2)
    assert read_csv_files(layer.path("a")) == (["id"], [])


def test_load_rejects_all_tables_from_failed_save(spark, layer):
    df = spark.range(3)
    layer.save({"a": df, "b": df, "c": df})
    with pytest.raises(SparkRuntimeException, match="stopped"):
        layer.save({"a": df, "b": with_failing_columns(df)})
    for name in "ab":
        with pytest.raises(TableNotReadyError, match="unfinished"):
            layer.load(name)
    assert layer.load("c").count() == 3


def test_load_rejects_missing_and_stale_tables(spark, layer):
    layer.save({"a": spark.range(1)})
    with pytest.raises(TableNotReadyError, match="missing"):
        layer.load("b")
    with pytest.raises(
        TableNotReadyError, match="saved for these years, not other years"
    ):
        Layer(spark, layer.folder, "other years").load("a")


def test_truncated_manifest_is_treated_as_empty(spark, layer, tmp_path):
    (tmp_path / "a").mkdir()
    # Simulate an interrupted write.
    (tmp_path / MANIFEST).write_text('{"a": {"sche')
    with pytest.raises(TableNotReadyError, match="unfinished"):
        layer.load("a")
    layer.save({"a": spark.range(1)})
    assert layer.load("a").count() == 1


def test_directories_with_unrelated_files_are_not_overwritten(spark, layer, tmp_path):
    notes_path = tmp_path / "a" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("mine")
    with pytest.raises(FileExistsError):
        layer.save({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        write_feature_collections(
            spark.sql("SELECT 1 id, 'null' geometry"), str(notes_path.parent)
        )
    for name in ("", "..", "a/b"):
        with pytest.raises(ValueError, match="name"):
            layer.save({name: spark.range(1)})
    assert notes_path.read_text() == "mine"


def test_partitioned_save_writes_a_partition_for_every_value(spark, layer, tmp_path):
    rows = [(1, "a"), (2, "a"), (3, "un/listed")]
    df = spark.createDataFrame(rows, "n int, kind string")
    saved = layer.save({"group": PartitionedTables(df, "kind", ["a", "b"])})["group"]
    assert (saved.n_rows, saved.parts) == (3, {"a": 2, "b": 0})
    assert read_csv_files(tmp_path / "group" / "kind=b") == (["n"], [])
    assert_same_rows(layer.load("group"), rows)
    assert_same_rows(layer.load_parts("group")["a"], [(1,), (2,)])


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_partitioned_overwrite_removes_stale_partitions(spark, layer, mode):
    with override_conf(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        for year in (2015, 2016):
            layer.save(
                {
                    "t": PartitionedTables(
                        spark.sql(f"SELECT 1 n, {year} year"), "year", [year]
                    )
                }
            )
    assert_same_rows(layer.load("t"), [(1, 2016)])


def test_replace_part_overwrites_one_partition_and_is_retryable(spark, layer, tmp_path):
    day = datetime.date(2015, 1, 1)
    old_df = spark.createDataFrame([(1, day), (2, day)], "year int, day date")
    new_df = spark.createDataFrame([(1, None), (2, None)], old_df.schema)
    layer.save({"t": PartitionedTables(old_df, "year", [1, 2], keep_column=True)})
    mtimes_before = file_mtimes(tmp_path / "t" / "by_year=1")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        layer.replace_part("t", 2, with_failing_columns(new_df))
    with pytest.raises(TableNotReadyError):
        layer.load("t")
    layer.replace_part("t", 2, new_df)
    assert_same_rows(layer.load("t"), [(1, day), (2, None)])
    assert file_mtimes(tmp_path / "t" / "by_year=1") == mtimes_before
    with pytest.raises(ValueError, match="no part 3"):
        layer.replace_part("t", 3, new_df)
    with pytest.raises(ValueError, match="columns"):
        layer.replace_part("t", 2, new_df.drop("day"))


def test_supports_case_sensitive_column_names(spark, layer, tmp_path):
    headers = ["ocio", "OCIO", 'a,"b"']
    layer = Layer(case_sensitive_session(spark), layer.folder)
    layer.save({"wide": layer.spark.sql("SELECT 1 x, 2 y, 3 z").toDF(*headers)})
    assert layer.load("wide").first().asDict() == dict(zip(headers, [1, 2, 3]))
    assert read_csv_files(layer.path("wide")) == (headers, [["1", "2", "3"]])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_large_geojson_output_is_split_into_valid_feature_collections(spark, tmp_path):
    rows = [(n, 'a "b"\n', json.dumps(SQUARE)) for n in range(40)] + [(40, None, None)]
    df = spark.createDataFrame(rows, "id int, name string, geometry string").coalesce(1)
    assert write_feature_collections(df, str(tmp_path), max_chars=1000) == len(rows)
    assert all(path.stat().st_size < 1100 for path in tmp_path.glob("part-*"))
    assert read_geojson_files(tmp_path) == [
        {
            "type": "Feature",
            "properties": {"id": n, "name": name},
            "geometry": geometry and SQUARE,
        }
        for n, name, geometry in rows
    ]
    assert write_feature_collections(df.filter("id < 0"), str(tmp_path)) == 0
    assert read_geojson_files(tmp_path) == []


def test_upsert_keeps_latest_row_across_snapshots_replays_and_failures(spark, tmp_path):
    schema = "value int, key string"
    table, expected = (
        UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2),
        {},
    )
    assert table.read().collect() == []
    for batch_id, keys in enumerate([["a", None], ["a", "b"], ["c"], [None]]):
        updates_df = spark.createDataFrame([(batch_id, key) for key in keys], schema)
        with pytest.raises(SparkRuntimeException, match="stopped"):
            table.upsert(with_failing_columns(updates_df), batch_id)
        assert {row.key: row.value for row in table.read().collect()} == expected
        table.upsert(updates_df, batch_id)
        table.upsert(updates_df, batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        assert_same_rows(
            table.read(), [(value, key) for key, value in expected.items()]
        )
    assert not any("batch=1" in path for path in table.read().inputFiles())
    assert_same_rows(table.lookup(spark.sql("SELECT 'a' key"), before=1), [(0, "a")])


def test_lookup_avoids_directory_listing_and_skips_batches_before_snapshot(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path), "value int, key string", ["key"])
    monkeypatch.delattr("zonetide.runtime.files.list_names")
    for batch_id, key in ((0, "a"), (16, "b"), (17, "a")):
        table.upsert(spark.sql(f"SELECT {batch_id} value, '{key}' key"), batch_id)
    matched_df = table.lookup(
        spark.sql("SELECT explode(array('a', 'b')) key"), before=18
    )
    assert_same_rows(matched_df, [(17, "a"), (16, "b")])
    assert not any("batch=0" in path for path in matched_df.inputFiles())
