"""DataFrame helpers shared by the corpus operators: column naming, text columns and sampling."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonetide.functions.quoting import quote_identifier
from zonetide.llm.texts import iter_text_slices
from zonetide.runtime.shipping import ship_package

# Takes non-null texts and returns one value per text for each output column.
MeasureFn = Callable[[pa.Array], Mapping[str, Sequence]]


def column(name: str) -> Column:
    """Return the named column, quoting the name so that special characters are taken literally."""
    return col(quote_identifier(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting existing columns of the same name."""
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({name: column(struct_name)[name] for name in fields}).drop(
        struct_name
    )


def with_text_metrics(
    docs: DataFrame, text_col: str, measure_fn: MeasureFn, schema: str
) -> DataFrame:
    """Add the columns in `schema`, computed from each row's full text without a shuffle.

    Only the text column is sent to Python, where `measure_fn` receives it in size-bounded slices.
    """
    ship_package(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(measure_fn(text_slice)), arrow_schema)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so that a filter on its output doesn't evaluate it twice.
    metrics_udf = compute_metrics.asNondeterministic()
    results_col = unique_column_name("results", docs)
    return flatten_struct(
        docs.withColumn(results_col, metrics_udf(sanitize_text(text_col))), results_col
    )


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int, *keys: str
) -> DataFrame:
    """Sample up to `max_rows` of the DataFrame's `total_rows` by hashing the unique `keys`.

    Each task pre-filters its rows, so only about twice `max_rows` reach the final sort and limit.
    """
    hash_bucket = pmod(xxhash64(*keys), lit(max(total_rows, 1)))
    return (
        df.where(hash_bucket < 2 * max_rows).orderBy(hash_bucket, *keys).limit(max_rows)
    )
