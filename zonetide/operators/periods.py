"""Comparisons between years, each computed with a single aggregation instead of a self-join."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from zonetide.columns import YEAR
from zonetide.functions.numbers import change_label, percent_change, round_half_even
from zonetide.functions.quoting import quote_identifier, quote_literal
from zonetide.operators.grouping import group_by_non_null
from zonetide.operators.ranking import rank_within_groups

Period = tuple[int, int]


def pair_years(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    periods: Sequence[Period],
    combine: Literal["max", "sum"] = "max",
    labels: Sequence[str] = (),
) -> DataFrame:
    """Pair each measure's base-year value with its target-year value for each period.

    Returns the keys, the target year, `measure`, `base` and `target`, for every period in which
    the key has a row for both years. `combine` aggregates multiple rows for the same year. Columns
    in `labels` are passed through, using their minimum value per key.
    """
    years = sorted({year for period in periods for year in period})
    agg_exprs = [f"bool_or({YEAR} = {year}) AS has_{year}" for year in years] + [
        f"{combine}({quote_identifier(measure)}) FILTER (WHERE {YEAR} = {year}) AS value_{i}_{year}"
        for year in years
        for i, measure in enumerate(measures)
    ]
    pair_exprs = [
        f"has_{base} AND has_{target}, {target}, {quote_literal(measure)}, "
        f"value_{i}_{base}, value_{i}_{target}"
        for base, target in periods
        for i, measure in enumerate(measures)
    ]
    stack_expr = expr(f"stack({len(pair_exprs)}, {', '.join(pair_exprs)})")
    return (
        df.filter(col(YEAR).isin(years))
        .groupBy(*keys)
        .agg(*map(expr, agg_exprs), *(F.min(label).alias(label) for label in labels))
        .select(
            *keys,
            *labels,
            stack_expr.alias("_paired", YEAR, "measure", "base", "target"),
        )
        .filter("_paired")
        .drop("_paired")
    )


def rank_by_change(
    pairs_df: DataFrame,
    group_cols: Sequence[str],
    tiebreakers: Sequence[str],
    few_groups: bool = False,
) -> DataFrame:
    """Add the percentage change from `base` to `target`, its label, and its rank in the group.

    Rows are ranked by magnitude, so -40% comes before +30%. Null percentages come last, and ties
    are broken by the `tiebreakers` columns. For `few_groups`, see `rank_within_groups`.
    """
    base = col("base")
    target = col("target")
    percent = col("diff_perc")
    changes_df = pairs_df.withColumn("diff_perc", percent_change(base, target))
    ranked_df = rank_within_groups(
        changes_df, group_cols, [percent.desc_nulls_last(), *tiebreakers], few_groups
    )
    return ranked_df.select(
        *changes_df.columns,
        change_label(base, target, percent).alias("evolucion"),
        "position",
    )


def period_delta(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    period: Period,
    require_both: bool = False,
) -> DataFrame:
    """Return each measure's target-year value minus its base-year value, rounded to 2 decimals.

    Rows with the same key and year are summed. By default a missing value counts as 0. With
    `require_both`, it makes the difference null instead, and keys missing either year are dropped.
    """

    def year_total_sql(measure: str, year: int) -> str:
        sum_sql = (
            f"sum(double({quote_identifier(measure)})) FILTER (WHERE {YEAR} = {year})"
        )
        return sum_sql if require_both else f"coalesce({sum_sql}, 0)"

    base, target = period
    deltas_df = group_by_non_null(df.filter(col(YEAR).isin(*period)), keys).agg(
        expr(f"bool_or({YEAR} = {base}) AND bool_or({YEAR} = {target}) AS _paired"),
        *(
            round_half_even(
                expr(f"{year_total_sql(name, target)} - {year_total_sql(name, base)}")
            ).alias(name)
            for name in measures
        ),
    )
    return (deltas_df.filter("_paired") if require_both else deltas_df).drop("_paired")
