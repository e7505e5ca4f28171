"""Normalize the missing-value markers found in open data to null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from zonetide.functions.quoting import quote_identifier, quote_literal, quote_literals

# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Sentinels that data publishers use for unknown values.
TEXT_PLACEHOLDERS = ("", "Desconegut")
NUMBER_PLACEHOLDER = -1

# Tokens that export tools write for null CSV fields.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore hold NaN."""
    return isinstance(data_type, (DoubleType, FloatType))


def clean_column(column_name: str, data_type: DataType) -> Column:
    """Trim surrounding whitespace, then replace placeholders and NaN with null."""
    sql_expr = quote_identifier(column_name)
    if isinstance(data_type, StringType):
        sql_expr = f"btrim({sql_expr}, {quote_literal(WHITE_SPACE)})"
        for placeholder in TEXT_PLACEHOLDERS:
            sql_expr = f"nullif({sql_expr}, {quote_literal(placeholder)})"
    elif is_floating(data_type):
        sql_expr = f"nullif(nanvl({sql_expr}, NULL), {NUMBER_PLACEHOLDER})"
    elif isinstance(data_type, NumericType):
        sql_expr = f"nullif({sql_expr}, {NUMBER_PLACEHOLDER})"
    return expr(sql_expr)


def nan_as_null(column_name: str) -> Column:
    """Replace NaN with null in a floating-point column so that aggregates skip it."""
    return expr(f"nanvl({quote_identifier(column_name)}, NULL)")


def tokens_as_null(column_name: str) -> Column:
    """Replace `NULL_TOKENS` with null in a raw CSV column, leaving other values unchanged."""
    quoted = quote_identifier(column_name)
    return expr(
        f"CASE WHEN {quoted} NOT IN ({quote_literals(NULL_TOKENS)}) THEN {quoted} END"
    )
