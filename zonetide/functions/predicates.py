"""Filter predicates with explicit null and boundary handling."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from zonetide.functions.quoting import quote_identifier
from zonetide.study import BoundingBox


def all_not_null(col_names: Collection[str]) -> Column:
    """Check that all the given columns are non-null."""
    return expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in col_names)
    )


def all_in_allowed(allowed_values: Mapping[str, Collection]) -> Column:
    """Check that each column contains one of its allowed values. Nulls never match."""
    return reduce(
        and_, (col(name).isin(*values) for name, values in allowed_values.items())
    )


def not_listed(col_name: str, values: Collection) -> Column:
    """Check that the column is not in `values`. Unlike `NOT IN`, this is true for nulls."""
    return col(col_name).isNull() | ~col(col_name).isin(*values)


def in_bounding_box(bbox: BoundingBox, lat: Column, lon: Column) -> Column:
    """Check that a point lies strictly inside `bbox`."""
    return (
        (lat > bbox.south) & (lat < bbox.north) & (lon > bbox.west) & (lon < bbox.east)
    )
