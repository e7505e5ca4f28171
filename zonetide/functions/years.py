"""Column expressions for parsing years, building year ranges and converting years to dates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit, make_date, sequence, when

from zonetide.functions.quoting import quote_identifier, quote_literal

_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = ":?[0-5][0-9]"
_TIME = f"{_HOUR}(?:{_MINUTE_OR_SECOND}(?:{_MINUTE_OR_SECOND}(?:[.,][0-9]+)?)?)?"
_OFFSET = f"(?:Z|[+-]{_HOUR}(?:{_MINUTE_OR_SECOND})?)"
_ISO_TIMESTAMP = (
    rf"^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[T ]{_TIME}{_OFFSET}?)?\z"
)


def parse_iso_year(col_name: str) -> Column:
    """Extract the year from an ISO date or timestamp string, returning null for other values.

    No time zone conversion is applied, so `2016-01-01T00:30:00+01:00` is 2016 in every session.
    """
    quoted_col = quote_identifier(col_name)
    return expr(
        f"CASE WHEN {quoted_col} RLIKE {quote_literal(_ISO_TIMESTAMP)} "
        f"THEN year(try_cast(left({quoted_col}, 10) AS date)) END"
    )


def years_between(
    first_year: Column, last_year: Column, min_year: int, max_year: int | None = None
) -> Column:
    """Return the inclusive range of years, clipped to the bounds, or null if it is empty."""
    start = greatest(first_year, lit(min_year))
    end = last_year if max_year is None else least(last_year, lit(max_year))
    return when((first_year <= last_year) & (start <= end), sequence(start, end))


def first_of_january(year_col: str) -> Column:
    """Convert a year to its January 1 date, as expected by map time sliders."""
    return make_date(year_col, lit(1), lit(1))
