"""Clean every column of a table in a single projection."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from zonetide.functions.missing import clean_column, is_floating, nan_as_null


def clean(table: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Trim strings and replace placeholder values with null, except in the `keep` columns.

    The operation is idempotent and never drops or merges rows.
    """
    fields = [field for field in table.schema if field.name not in keep]
    return table.withColumns(
        {field.name: clean_column(field.name, field.dataType) for field in fields}
    )


def replace_nan_with_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, leaving other values unchanged."""
    float_cols = [field.name for field in table.schema if is_floating(field.dataType)]
    return (
        table.withColumns({name: nan_as_null(name) for name in float_cols})
        if float_cols
        else table
    )
