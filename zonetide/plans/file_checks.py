"""Data quality checks to run on incoming CSV files before their records are used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from zonetide.functions.missing import tokens_as_null
from zonetide.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_number
from zonetide.functions.quoting import sql_constant
from zonetide.sources.catalog import COLUMN_TYPES
from zonetide.sources.delimited import CsvFiles, value_columns

# Ordered from narrowest to widest. A column takes the widest type among its values.
INFERRED_TYPES = ("empty", "integer", "float", "text")


def audit_headers(files: CsvFiles) -> DataFrame:
    """Report each file's column binding and its column, missing column and record counts."""
    return files.bound().selectExpr(
        "id_fichero",
        "fuente",
        "ruta",
        "binding",
        "size(header) AS n_columns",
        "n_missing",
        "bigint(greatest(size(records) - 1, 0)) AS n_records",
    )


def find_cast_failures(files: CsvFiles) -> DataFrame:
    """Find non-missing values in numeric columns that fail to parse and would load as null."""
    schemas = {
        source.name: [
            {"name": name, "type": sql_type} for name, sql_type in source.types.items()
        ]
        for source in files.sources
    }
    schema_sql = f"{sql_constant(schemas, 'map<string, array<struct<name: string, type: string>>>')}[fuente]"
    values = F.slice(array(*value_columns(files.sources)), 1, array_size("own"))
    fields = (
        files.raw_rows()
        .withColumn("own", expr(schema_sql))
        .select(
            "id_fichero",
            "fuente",
            "own",
            posexplode(values).alias("place", "raw_value"),
        )
        .selectExpr(
            "*", "own[place].name AS column_name", "own[place].type AS sql_type"
        )
    )
    cast_failed = coalesce(
        *(
            when(
                col("sql_type") == sql_type,
                parse_number("raw_value", sql_type).isNull(),
            )
            for sql_type in COLUMN_TYPES
            if sql_type != "string"
        )
    )
    return (
        fields.filter(tokens_as_null("raw_value").isNotNull() & cast_failed)
        .groupBy("fuente", "column_name", "raw_value")
        .agg(
            count("*").alias("n_fields"), count_distinct("id_fichero").alias("n_files")
        )
    )


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, including unused columns."""
    fields = (
        files.explode(files.split(), ["id_fichero", "fuente", "header"])
        .selectExpr(
            "*", "posexplode(slice(fields, 1, size(header))) AS (column_no, value)"
        )
        .withColumn("value", when(col("record_no") > 0, tokens_as_null("value")))
    )
    value = col("value")
    type_rank = (
        when(value.isNull(), INFERRED_TYPES.index("empty"))
        .when(value.rlike(INTEGER_PATTERN), INFERRED_TYPES.index("integer"))
        .when(value.rlike(DECIMAL_PATTERN), INFERRED_TYPES.index("float"))
        .otherwise(INFERRED_TYPES.index("text"))
    )
    return fields.groupBy(
        "id_fichero", "fuente", "column_no", expr("header[column_no] AS header")
    ).agg(
        get(lit(list(INFERRED_TYPES)), F.max(type_rank)).alias("inferred_type"),
        count(value).alias("n_values"),
    )
