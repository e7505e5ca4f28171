"""Union, join and broadcast helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 << 20


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def left_join_all(
    spine_df: DataFrame, dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join each DataFrame to `spine_df`. Sharing join keys lets them reuse a partitioning."""
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), dfs, spine_df)


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint if the collected data fits within both `max_rows` and `max_bytes`.

    A larger DataFrame is returned unchanged, to fall back to a shuffle join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > max_bytes:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))
