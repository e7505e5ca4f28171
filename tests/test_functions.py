"""Test the column functions with hand-picked and generated values."""

import csv
import io
import sys
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, explode
from pyspark.sql.types import DoubleType, LongType, StringType

from tests import brute_force
from tests.support import override_conf
from zonetide.functions.missing import WHITE_SPACE, clean_column
from zonetide.functions.numbers import (
    change_label,
    parse_number,
    percent_change,
    round_half_even,
)
from zonetide.functions.predicates import all_in_allowed, not_listed
from zonetide.functions.text import split_csv_fields, split_csv_records, decode_text
from zonetide.functions.years import parse_iso_year, years_between


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, values):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(column).collect()
        ]

    return evaluate_column


def test_whitespace_matches_unicode_definition():
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_clean_column_trims_before_nulling_placeholders(evaluate):
    texts = [" Desconegut\xa0", WHITE_SPACE, "-1", "\t a  b\n", "desconegut", None]
    expected = [None, None, "-1", "a  b", "desconegut", None]
    assert evaluate(clean_column("x", StringType()), "x string", texts) == expected
    numbers = [-1.0, float("nan"), 0.0]
    assert evaluate(clean_column("x", DoubleType()), "x double", numbers) == [
        None,
        None,
        0.0,
    ]
    assert evaluate(clean_column("x", LongType()), "x long", [-1, -2]) == [None, -2]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", ["int", "bigint", "double"])
def test_parse_number_is_independent_of_ansi_mode(spark, evaluate, sql_type, ansi):
    texts = (
        "12|12.0|-12.7| +12 |.5|-.5|5.|1e3|1.5E-1|007|9007199254740993|9007199254740993.9|"
        "2147483647|2147483648|-2147483648.9|3e9|1e19|9223372036854775808|1e999|"
        "12,5|--|<5|\t12|12\n|1 2|1d|0x1F|inf|Infinity|NaN|.|e5|+|| |١٢"
    ).split("|")
    with override_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(parse_number("x", sql_type), "x string", texts)
    assert dict(zip(texts, parsed)) == {
        x: brute_force.cast_value(x, sql_type) for x in texts
    }


def test_round_half_even_matches_numpy(evaluate):
    values = [i / 1000 for i in range(-3000, 3000)]
    rounded = evaluate(round_half_even(col("x")), "x double", values)
    assert rounded == np.round(values, 2).tolist()
    assert "-0.0" not in map(str, rounded)


def test_change_label_formats_percent_change(evaluate):
    cases = {
        (100.0, 130.0): "+30.0%",
        (200.0, 119.0): "-40.5%",
        (5.0, 5.0): "+0.0%",
        (10000.0, 11235.0): "+12.35%",
        (-100.0, -95.0): "+-5.0%",
        (1.0, 1234568.0): "+123456700.0%",
        (0.0, 5.0): None,
        (None, 5.0): None,
        (5.0, None): None,
    }
    base, target = col("base"), col("target")
    label = change_label(base, target, percent_change(base, target))
    assert evaluate(label, "base double, target double", cases) == list(cases.values())


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_parse_iso_year_ignores_time_zones(spark, evaluate, zone):
    valid = ["2016-01-01T00:30:00+01:00", "2016-12-31 23:45:00.5-03:00", "2016-02-29"]
    invalid = [
        "2015-02-29",
        "2016-01-01T25:00:00",
        "2016-1-1",
        "2016",
        " 2016-01-01",
        "",
        None,
    ]
    with override_conf(spark, {"spark.sql.session.timeZone": zone}):
        years = evaluate(parse_iso_year("x"), "x string", valid + invalid)
    assert years == [2016] * len(valid) + [None] * len(invalid)


def test_years_between_never_returns_descending_range(evaluate):
    year_ranges = [(2013, 2016), (2012, 2013), (2018, 2016), (None, 2015), (2015, None)]
    years = evaluate(
        years_between(col("a"), col("b"), 2015), "a int, b int", year_ranges
    )
    assert years == [[2015, 2016], None, None, None, None]


def test_nulls_match_neither_allowlist_nor_denylist(evaluate):
    values = ["a", "b", None]
    assert evaluate(not_listed("x", ["a"]), "x string", values) == [False, True, True]
    assert evaluate(all_in_allowed({"x": ["a"]}), "x string", values) == [
        True,
        False,
        None,
    ]


def test_decode_text_returns_null_for_invalid_input(evaluate):
    text = "Gràcia 🏠 Ø"
    valid = [
        (text.encode("utf-8-sig"), "utf-8"),
        (text.encode("utf-16le"), "utf-16le"),
        (f"\N{BOM}{text}".encode("utf-16le"), "UTF-16LE"),
        (f"\N{BOM}{text}".encode("utf-16le"), "utf-16"),
        (f"\N{BOM}{text}".encode("utf-16be"), "utf-16"),
    ]
    # Deliberately corrupt bytes: invalid UTF-8, a truncated code unit, and unpaired surrogates.
    invalid = [
        (b"Gr\xe0cia", "utf-8"),
        (b"a\x00b", "utf-16le"),
        (b"\x3c\xd8a\x00", "utf-16le"),
        (b"\xfe\xff\xdc\x00", "utf-16"),
        (b"abc", "unheard-of"),
    ]
    texts = evaluate(
        decode_text("data", "charset"), "data binary, charset string", valid + invalid
    )
    assert texts == [text] * len(valid) + [None] * len(invalid)


def parse_csv(spark, texts, separator=","):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    records_df = df.select(
        "id", explode(split_csv_records(col("text"), separator)).alias("record")
    )
    parsed = [[] for _ in texts]
    for text_id, fields in records_df.select(
        "id", split_csv_fields("record", separator)
    ).collect():
        parsed[text_id].append(fields)
    return parsed


@pytest.mark.parametrize("separator", [",", "|", "\t"])
def test_csv_parsing_matches_stdlib_for_all_short_inputs(spark, separator):
    alphabet = ["é", '"', separator, "\n", "\r"]
    texts = [
        "".join(chars) for size in range(7) for chars in product(alphabet, repeat=size)
    ]
    for text, records in zip(texts, parse_csv(spark, texts, separator)):
        expected = csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        assert records == [record for record in expected if record], repr(text)


def test_csv_parsing_skips_whitespace_only_lines_and_preserves_field_padding(spark):
    assert parse_csv(spark, [" \n a ,\\\n\t \r\n , \n "]) == [
        [[" a ", "\\"], [" ", " "]]
    ]


def test_large_csv_fields_and_records_do_not_overflow_stack(spark):
    text = '"' + 'a""\n' * 200_000 + '"' + ',"x"' * 100_000
    assert parse_csv(spark, [text]) == [[['a"\n' * 200_000] + ["x"] * 100_000]]
