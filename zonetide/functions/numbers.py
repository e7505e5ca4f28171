"""Column expressions for numeric parsing, averaging, rounding and percent change."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    rint,
    try_divide,
    when,
)

from zonetide.functions.quoting import quote_identifier, quote_literal

INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_PLAIN_DECIMAL_PATTERN = r"^ *[+-]?[0-9]++\.?[0-9]*+ *\z"

# Column names for the partial aggregates returned by `mean_parts`.
MEAN_PARTS = ("exact_sum", "rest_sum", "n_values")


def parse_number(col_name: str, sql_type: str) -> Column:
    """Parse a string column as `int`, `bigint` or `double`, returning null for invalid values.

    Signs, exponents and surrounding spaces are accepted. Integer types truncate the fraction.
    A plain cast would reject `12.0` as an integer, yet accept `Infinity` and `1d` as doubles.
    """
    quoted_col = quote_identifier(col_name)
    is_decimal = f"{quoted_col} RLIKE {quote_literal(DECIMAL_PATTERN)}"
    as_double = f"try_cast({quoted_col} AS double)"
    if sql_type == "double":
        return expr(
            f"CASE WHEN {is_decimal} AND abs({as_double}) < double('inf') THEN {as_double} END"
        )
    # Cast plain decimals directly: casting via double would corrupt IDs above 2**53.
    return expr(f"""
        CASE WHEN {quoted_col} RLIKE {quote_literal(_PLAIN_DECIMAL_PATTERN)}
             THEN try_cast(substring_index({quoted_col}, '.', 1) AS {sql_type})
             WHEN {is_decimal} THEN try_cast({as_double} AS {sql_type}) END""")


def exact_mean(value: Column) -> Column:
    """Compute the mean of a double column independently of row order, ignoring nulls.

    Values are summed exactly as decimals with scale 18, then divided once. Only values with a
    magnitude of 1e9 or more, which could overflow the decimal sum, are summed as doubles.
    """
    return mean_from_parts(*mean_parts(value))


def mean_parts(value: Column) -> tuple[Column, Column, Column]:
    """Return the partial aggregates for `exact_mean`: two sums and a count, additive over groups."""
    fits_decimal = F.abs(value) < 1e9
    exact_sum = F.sum(when(fits_decimal, value).cast("decimal(28, 18)"))
    return exact_sum, F.sum(when(~fits_decimal, value)), F.count(value)


def mean_from_parts(exact_sum: Column, rest_sum: Column, count: Column) -> Column:
    """Compute the mean from the partial aggregates returned by `mean_parts`."""
    exact_sum = exact_sum.cast("double")
    return try_divide(coalesce(exact_sum + rest_sum, exact_sum, rest_sum), count)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back.

    Spark's `round` and `bround` use the decimal representation instead and round 1.015 to 1.02,
    whereas this returns 1.01. Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale + 0.0


def percent_change(base: Column, target: Column) -> Column:
    """Return the absolute difference as a percentage of `base`, or null if `base` is 0."""
    base = base.cast("double")
    target = target.cast("double")
    return round_half_even(100 * try_divide(F.abs(target - base), base))


def change_label(base: Column, target: Column, percent: Column) -> Column:
    """Format a `percent_change` as a signed label, such as `+12.35%`, `-40.5%` or `+0.0%`."""
    sign = when(base <= target, "+").otherwise("-")
    return concat(sign, call_function("format_number", percent, lit("0.0#")), lit("%"))
