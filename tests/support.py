"""Helpers for comparing tables and building small test data directories."""

import csv
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from zonetide.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
}

# Disable partition coalescing and auto-broadcast joins so small tables shuffle like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [f"{value:.6g}" for value in row if isinstance(value, float)]


def sorted_rows(table: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return a table's rows as tuples in a deterministic order."""
    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(tuple, rows), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or str(
            left
        ) == str(right)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        # Parquet min/max statistics exclude NaN, so DuckDB would assume there are no NaN values.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, rows)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the schema of `table_name`."""
    columns = map(str.split, SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_folder(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to `data_dir` and return its path. Other tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_csv_files(directory: str | Path) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files with the standard library and return the shared header and all records."""
    headers, records = set(), []
    for path in sorted(Path(directory).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        headers.add(tuple(header))
        records += rows
    assert len(headers) == 1
    return list(headers.pop()), records


def read_geojson_files(directory: str | Path) -> list[dict]:
    """Read GeoJSON part files with the standard library and return all features."""
    paths = sorted(Path(directory).glob("part-*"))
    assert paths and all(path.suffix == ".json" for path in paths)
    collections = [json.loads(path.read_text(encoding="utf-8")) for path in paths]
    assert all(collection["type"] == "FeatureCollection" for collection in collections)
    return [feature for collection in collections for feature in collection["features"]]


def file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
