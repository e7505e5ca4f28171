"""Map free-text labels to categories using a lookup table, called a label list.

A label list has the columns `etiqueta` (a unique label) and `categoria`. Matching is exact, so it
is sensitive to case, whitespace and Unicode normalization form.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col


def get_label_list(label_lists_df: DataFrame, list_name: str) -> DataFrame:
    """Select the named list from the table of all label lists, dropping rows with nulls."""
    return (
        label_lists_df.filter(col("lista") == list_name)
        .select("etiqueta", "categoria")
        .dropna()
    )


def categorize(table: DataFrame, label: str, labels: DataFrame, into: str) -> DataFrame:
    """Add the column `into` with each label's category, or null for unmatched labels."""
    lookup_df = labels.withColumnsRenamed({"etiqueta": "_label", "categoria": into})
    # Label lists have no nulls, so this is equivalent to `==`. With `==`, however, Spark would infer
    # a not-null filter and push it below any aggregate, cleaning every raw label just to test it.
    return table.join(lookup_df, col(label).eqNullSafe(col("_label")), "left").drop(
        "_label"
    )


def categorize_or_keep(
    table: DataFrame, label: str, labels: DataFrame, into: str
) -> DataFrame:
    """Like `categorize`, but use an unmatched label as its own category."""
    return categorize(table, label, labels, into).withColumn(
        into, coalesce(into, label)
    )


def categorize_or_drop(
    table: DataFrame, label: str, labels: DataFrame, into: str
) -> DataFrame:
    """Like `categorize`, but keep only rows whose label is listed or is already a category name."""
    categories_df = labels.select(col("categoria").alias("_category"))
    return categorize_or_keep(table, label, labels, into).join(
        categories_df, col(into) == col("_category"), "left_semi"
    )
