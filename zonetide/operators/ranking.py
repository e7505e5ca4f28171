"""Distributed ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from zonetide.operators.joins import broadcast_if_small
from zonetide.runtime.scratch import materialize


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    few_groups: bool = False,
) -> DataFrame:
    """Add a 1-based `position` column that ranks the rows of each group by `order_by`.

    A `row_number` window would sort each group in a single task, and a ranking of all zones is one
    group. Instead, a global sort range-partitions the data evenly. A row's position is its rank
    within its partition plus its group's row count in earlier partitions, and only those counts,
    one per group and partition, go through a window.

    Set `few_groups` if the number of groups doesn't grow with the data. The counts are then
    broadcast without a size check, which guarantees that the output stays sorted.
    """
    # Range partition boundaries are sampled, so materialize the result before reading it twice.
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(*group_cols))
    counts_df = sorted_df.groupBy("_group", "_slice").agg(
        count("*").alias("_size"), F.max("_row").alias("_last_row")
    )
    last_position = F.sum("_size").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets_df = counts_df.select(
        "_group", "_slice", (last_position - col("_last_row")).alias("_shift")
    )
    offsets_df = broadcast(offsets_df) if few_groups else broadcast_if_small(offsets_df)
    # Every row has an offset, but a left join lets Spark prune the counts if `position` is unused.
    return sorted_df.join(offsets_df, ["_group", "_slice"], "left").select(
        *df.columns, (col("_row") + col("_shift")).alias("position")
    )
