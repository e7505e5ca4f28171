"""Grouping and deduplication with map-side partial aggregation, so hot keys shuffle few rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    explode_outer,
    get,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from zonetide.functions.predicates import all_not_null

YEARS_PER_BLOCK = 8


def group_by_non_null(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys`, excluding rows in which any key is null."""
    return df.filter(all_not_null(keys)).groupBy(*keys)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest `order_by` per key. Null keys are treated as equal.

    `order_by` must be unique within each key. An aggregate is used instead of a window so that a
    skewed key, such as the null id, never sends all its rows to one task, and so that the same
    plan runs on a stream. Unused columns are pruned before the shuffle.
    """
    first_values = (
        min_by(name, order_by).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*first_values).select(*df.columns)


def deduplicate_by_key_and_year(
    df: DataFrame, keys: Sequence[str], order_by: str, years_col: str, min_year: int
) -> DataFrame:
    """Like `deduplicate_by_key`, but per key and year in an array column of consecutive years.

    In the result, `years_col` holds a single year; a null array yields one null year. Rows are
    exploded to individual years only after the shuffle: until then, a key has one row per block of
    years, starting at `min_year`. All columns are shuffled, so this is best when all are needed.
    """
    first_year = get(years_col, 0)
    last_year = array_max(years_col)
    block_starts = sequence(
        first_year - (first_year - min_year) % YEARS_PER_BLOCK,
        last_year,
        lit(YEARS_PER_BLOCK),
    )
    row_struct = struct(*df.drop(*keys, years_col).columns).alias("_row")
    blocks_df = df.select(
        *keys,
        row_struct,
        first_year.alias("_from"),
        last_year.alias("_to"),
        explode_outer(block_starts).alias("_block")
    )

    def aggregate_year(offset: int) -> Column:
        year = col("_block") + offset
        covers_year = coalesce(year.between(col("_from"), col("_to")), lit(offset == 0))
        first_row = min_by("_row", when(covers_year, col("_row")[order_by])).alias(
            "_row"
        )
        return struct(
            year.alias(years_col), first_row, bool_or(covers_year).alias("_covered")
        )

    year_aggs = array(*map(aggregate_year, range(YEARS_PER_BLOCK))).alias("_slots")
    deduplicated_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(year_aggs)
        .select(*keys, inline("_slots"))
    )
    return (
        deduplicated_df.filter("_covered")
        .select(*keys, years_col, "_row.*")
        .select(*df.columns)
    )
