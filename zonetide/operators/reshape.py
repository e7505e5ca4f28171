"""Pivot and unpivot operators, and column selection helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    map_from_entries,
    raise_error,
    struct,
    to_json,
    when,
)

from zonetide.functions.quoting import sql_constant, quote_identifier, quote_literal
from zonetide.operators.grouping import group_by_non_null
from zonetide.runtime.scratch import materialize


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Count rows per key, with one column for each of `values`, in a single shuffle.

    Rows with a null key or `pivot_col` are dropped. Categories outside `values` get no column,
    but a key that has only those categories still gets a row of zeros.
    """
    count_exprs = [
        expr(
            f"count_if({quote_identifier(pivot_col)} = {quote_literal(value)}) {quote_identifier(prefix + value)}"
        )
        for value in values
    ]
    return group_by_non_null(df.dropna(subset=pivot_col), keys).agg(*count_exprs)


def pivot_values(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    measure_col: str,
    prefix: str = "",
) -> DataFrame:
    """Pivot `measure_col` into one column for each of `values`, with null for missing cells.

    Duplicates are not aggregated: the job fails if a key has multiple rows for one of `values`.
    """
    key_json = to_json(struct(*keys))
    pivot_exprs = []
    for value in values:
        is_match = col(pivot_col) == value
        duplicate_error = raise_error(
            concat(lit(f"Repeated {pivot_col} {value} for "), key_json)
        )
        pivot_expr = when(count_if(is_match) > 1, duplicate_error).otherwise(
            F.max(when(is_match, col(measure_col)))
        )
        pivot_exprs.append(pivot_expr.alias(prefix + value))
    return df.groupBy(*keys).agg(*pivot_exprs)


def cross_tabulate(
    df: DataFrame, keys: Sequence[str], pivot_col: str, prefix: str
) -> DataFrame:
    """Count rows per key, with one column per distinct category, in code-point order.

    Counts are collected into a sparse map per key, so there is no limit on the number of
    categories. Categories that differ only in case require a case-sensitive session.
    """
    counts = materialize(group_by_non_null(df, [*keys, pivot_col]).count())
    categories = sorted(
        value for (value,) in counts.select(pivot_col).distinct().collect()
    )
    count_map = map_from_entries(collect_list(struct(pivot_col, "count"))).alias(
        "_counts"
    )
    count_exprs = (
        f"coalesce(_counts[{quote_literal(value)}], 0) AS {quote_identifier(prefix + value)}"
        for value in categories
    )
    return counts.groupBy(*keys).agg(count_map).selectExpr(*keys, *count_exprs)


def unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], sql_type: str
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name`, `column_no` (zero-based) and `cell_value`."""
    positions = {name: index for index, name in enumerate(df.columns)}
    headers_sql = sql_constant(
        [{"column_name": name, "column_no": positions[name]} for name in columns],
        "array<struct<column_name: string, column_no: int>>",
    )
    values_sql = (
        f"CAST(array({', '.join(map(quote_identifier, columns))}) AS array<{sql_type}>)"
    )
    exploded = df.selectExpr(
        *keys, f"inline(arrays_zip({headers_sql}, {values_sql})) AS (it, cell_value)"
    )
    return exploded.select(*keys, "it.*", "cell_value")


def columns_between(df: DataFrame, first_col: str, last_col: str) -> list[str]:
    """Return the column names from `first_col` to `last_col` inclusive, in schema order."""
    return df.columns[df.columns.index(first_col) : df.columns.index(last_col) + 1]


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with `prefix`, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]
