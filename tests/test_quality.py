"""Tests for the data quality reports, checked against plain Python on the stored values."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.odd_files import make_edge_case_files
from tests.support import assert_same_rows, write_data_folder
from zonetide.jobs import maps, quality

TYPE_NAMES = {"int32": "int", "int64": "bigint", "double": "double", "string": "string"}


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def columns(data_dir, table_names):
    for name in table_names:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for field in table.schema:
            yield name, field.name, TYPE_NAMES[str(field.type)], table[
                field.name
            ].to_pylist()


def is_missing(value):
    if isinstance(value, str):
        return value.strip() in ("", "Desconegut")
    return value is None or value == -1 or np.isnan(value)


def test_profile_counts_missing_values_before_and_after_cleaning(spark, data_dir):
    expected = []
    for *column_metadata, values in columns(data_dir, quality.ALL_TABLES):
        n_rows = len(values)
        n_missing = int(sum(map(is_missing, values)))
        expected.append(
            (
                *column_metadata,
                n_rows,
                values.count(None),
                n_missing,
                n_rows - n_missing,
            )
        )
    assert_same_rows(quality.profile_sources(spark, data_dir), expected)


def test_approximate_statistics_are_within_tolerance(spark, data_dir):
    summary = {
        row[:2]: row
        for row in quality.summarize_sources_approx(spark, data_dir).collect()
    }
    for table, column, dtype, raw_values in columns(data_dir, quality.LARGE_TABLES):
        row = summary.pop((table, column))
        values = [
            x
            for x in raw_values
            if x is not None and (dtype == "string" or not np.isnan(x))
        ]
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.03)
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[-3:]):
            if dtype == "string" or not values:
                assert estimate is None
            else:
                assert estimate in values
                assert np.mean(np.less(values, estimate)) <= quantile + 0.01
                assert np.mean(np.less_equal(values, estimate)) >= quantile - 0.01
    assert not summary


def test_shape_coverage_reports_status_for_every_zone_and_code(spark, tmp_path):
    extra_geojson = json.dumps(
        {"features": [{"properties": {"BARRI": code}} for code in ("02", "07")]}
    )
    data_dir = write_data_folder(
        tmp_path,
        ficheros=[
            *make_edge_case_files(),
            (100, "formas", "more", "utf-8", extra_geojson.encode()),
        ],
        superficie=[
            (1, " Nord", 1.0),
            (2, "Sud", 1.0),
            (3, None, 1.0),
            (99, "Cap", 1.0),
        ],
    )
    expected = [
        (1, "Nord", 2, "several_shapes"),
        (2, "Sud", 1, "ok"),
        (3, None, 0, "no_shape"),
        (7, None, 1, "not_listed"),
        (None, None, 2, "no_code"),
    ]
    assert_same_rows(maps.shape_coverage(spark, data_dir), expected)
