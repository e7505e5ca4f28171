"""Column totals, and category shares per group and citywide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from zonetide.operators.grouping import total
from zonetide.operators.joins import broadcast_if_small
from zonetide.runtime.scratch import materialize


def sum_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, int | float]:
    """Return the sum of each of `columns`, or 0 for each if the DataFrame is empty."""
    return df.agg(*(total(name).alias(name) for name in columns)).first().asDict()


def add_local_and_city_shares(
    counts: DataFrame,
    group_col: str,
    category_col: str,
    count_col: str,
    period: str | None = None,
) -> DataFrame:
    """Add each category's `share` within its group and its `city_share` across all groups.

    `counts` must have one row per group, category and (if given) period, with no null keys. Both
    shares are ratios of sums within a period, and are null when the denominator is 0. Totals are
    aggregated and joined back, because a window would put a whole year into one task.
    """
    counts = materialize(counts)
    period_keys = [period] if period else []
    group_totals = counts.groupBy(*period_keys, group_col).agg(
        F.sum(count_col).alias("_part")
    )
    city_totals = counts.groupBy(*period_keys, category_col).agg(
        F.sum(count_col).alias("_category")
    )
    grand_totals = city_totals.groupBy(*period_keys).agg(
        F.sum("_category").alias("_whole")
    )
    city_totals = (
        city_totals.join(grand_totals, period_keys)
        if period
        else city_totals.withColumn("_whole", grand_totals.scalar())
    )
    return (
        counts.join(broadcast_if_small(city_totals), [*period_keys, category_col])
        .join(group_totals, [*period_keys, group_col])
        .select(
            *counts.columns,
            try_divide(count_col, "_part").alias("share"),
            try_divide("_category", "_whole").alias("city_share"),
        )
    )
