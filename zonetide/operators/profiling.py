"""Data profiling for columns and keys. Column statistics take a single pass over the table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import NumericType, StringType, StructField

from zonetide.functions.missing import clean_column
from zonetide.functions.predicates import all_not_null
from zonetide.functions.quoting import quote_identifier, quote_literal
from zonetide.operators.cleaning import replace_nan_with_null
from zonetide.operators.grouping import total
from zonetide.operators.joins import union_tables

# 2**14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
SKETCH_PRECISION_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def union_table_reports(
    tables: Mapping[str, DataFrame],
    build_report: Callable[[DataFrame], DataFrame],
    name_col: str = "table_name",
) -> DataFrame:
    """Build a report for each table and union them, with the table name as the first column."""
    return union_tables(
        build_report(table).selectExpr(f"{quote_literal(name)} AS {name_col}", "*")
        for name, table in tables.items()
    )


def _aggregate_per_column(
    table: DataFrame,
    fields: Sequence[StructField],
    build_stats_sql: Callable[[StructField], str],
) -> DataFrame:
    """Return one row per field with the SQL aggregates that `build_stats_sql` generates for it."""
    structs = (
        f"struct({quote_literal(field.name)} column_name, {build_stats_sql(field)})"
        for field in fields
    )
    return table.selectExpr(f"array({', '.join(structs)}) AS report").selectExpr(
        "inline(report)"
    )


def compute_control_totals(table: DataFrame, measure_text: bool = False) -> DataFrame:
    """Return each column's row count, null count and sum, for reconciling a copy or a load.

    Non-numeric columns have a null sum. With `measure_text`, string columns sum their lengths.
    """

    def build_stats_sql(field: StructField) -> str:
        column = quote_identifier(field.name)
        if isinstance(field.dataType, NumericType):
            sum_sql = f"coalesce(sum(double({column})), 0)"
        elif measure_text and isinstance(field.dataType, StringType):
            sum_sql = f"coalesce(sum(length({column})), 0)"
        else:
            sum_sql = "NULL"
        return f"count(*) n_rows, count(*) - count({column}) n_null, double({sum_sql}) total"

    return _aggregate_per_column(table, table.schema.fields, build_stats_sql)


def profile_missing_values(table: DataFrame) -> DataFrame:
    """Return each column's data type, raw null count and missing-value count after cleaning."""

    def build_stats_sql(field: StructField) -> str:
        raw_col = quote_identifier(field.name)
        cleaned_col = quote_identifier(f"_clean_{field.name}")
        return (
            f"{quote_literal(field.dataType.simpleString())} data_type, count(*) n_rows, "
            f"count(*) - count({raw_col}) n_null, count(*) - count({cleaned_col}) n_missing, "
            f"count({cleaned_col}) n_present"
        )

    fields = table.schema.fields
    cleaned_cols = {
        f"_clean_{field.name}": clean_column(field.name, field.dataType)
        for field in fields
    }
    return _aggregate_per_column(
        table.withColumns(cleaned_cols), fields, build_stats_sql
    )


def sketch_columns(table: DataFrame) -> DataFrame:
    """Return each column's value count, approximate distinct count and approximate quartiles.

    Nulls and NaN are ignored. Only fixed-size sketches are shuffled, never the raw values.
    """

    def build_stats_sql(field: StructField) -> str:
        column = quote_identifier(field.name)
        hash_sql = f"CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END"
        quartiles_sql = "CAST(NULL AS array<double>)"
        if isinstance(field.dataType, NumericType):
            quartiles_sql = f"approx_percentile(double({column}), array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})"
        return (
            f"count({column}) n_values, {quartiles_sql} quartiles, "
            f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_PRECISION_BITS})) n_distinct"
        )

    return _aggregate_per_column(
        replace_nan_with_null(table), table.schema.fields, build_stats_sql
    ).selectExpr(
        "column_name",
        "n_values",
        "n_distinct",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
    )


def audit_keys(table: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Count null keys, duplicate keys and exact duplicate rows, grouped by the key column `by`.

    Aggregates by full row first and then by key, so that neither heavily duplicated rows nor hot
    keys cause skew.
    """
    row_counts_df = table.groupBy(*table.columns).agg(count("*").alias("_rows"))
    key_counts_df = row_counts_df.groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"), count("*").alias("_versions")
    )
    has_key = all_not_null(keys)
    row_count = col("_rows")
    return key_counts_df.groupBy(by).agg(
        total(row_count).alias("n_rows"),
        total(when(~has_key, row_count)).alias("n_null_key"),
        count_if(has_key).alias("n_keys"),
        count_if(has_key & (row_count > 1)).alias("n_repeated_keys"),
        total(when(has_key, row_count - col("_versions"))).alias("n_copies"),
    )
