"""Split rows into valid and rejected sets using validation rules."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

# Maps each rejection reason to the predicate a row must satisfy. A null result counts as a failure.
Rules = Mapping[str, Column]


def passes_rules(rules: Rules) -> Column:
    """Return a predicate that is true when a row satisfies every rule."""
    return reduce(and_, rules.values())


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that satisfy every rule."""
    return df.filter(passes_rules(rules))


def filter_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail validation, with the `reason` of the first failed rule."""
    reasons = [when(rule, None).otherwise(reason) for reason, rule in rules.items()]
    return df.withColumn("reason", coalesce(*reasons)).dropna(subset="reason")
