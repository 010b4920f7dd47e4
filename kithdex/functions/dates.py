"""Parse ``month/day/year`` birth dates and calculate ages."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    current_date,
    dayofmonth,
    lit,
    make_date,
    substring_index,
    timestamp_diff,
    try_make_timestamp_ntz,
    when,
)

# Three unsigned integers short enough to be a month, a day and a year from 1 to 9999.
_DATE_PATTERN = r"^ *\+?0*\d{1,2} */ *\+?0*\d{1,2} */ *\+?0*[1-9]\d{0,3} *(/|\z)"
# Any two slash-separated fields followed by an integer.
_YEAR_PATTERN = r"^[^/]*/[^/]*/ *[+-]?\d+ *(/|\z)"


def _extract_date_part(text: Column, pos: int) -> Column:
    return substring_index(substring_index(text, "/", pos), "/", -1)


def _date_or_null(year: Column, month: Column, day: Column) -> Column:
    midnight = [lit(0)] * 3
    return try_make_timestamp_ntz(year, month, day, *midnight).cast("date")


def birth_date(text: Column) -> Column:
    """Parse a Gregorian date with optional padding, returning null if it is invalid.

    The year must be between 1 and 9999 and is not expanded, so ``1/2/96`` is in the year 96.
    """
    month, day, year = (
        _extract_date_part(text, pos).try_cast("int") for pos in (1, 2, 3)
    )
    return when(text.rlike(_DATE_PATTERN), _date_or_null(year, month, day))


def birth_year(text: Column) -> Column:
    """Extract the year (the third field) if it is an integer, even when the date is invalid."""
    return when(
        text.rlike(_YEAR_PATTERN), _extract_date_part(text, 3).try_cast("bigint")
    )


def age(dob: Column, as_of: date | None = None) -> Column:
    """Return the age in whole years on ``as_of`` (today by default), truncated toward zero.

    A 29 February birthday falls on 1 March in non-leap years.
    """
    end_date = current_date() if as_of is None else lit(as_of)
    return timestamp_diff(
        "YEAR", dob.cast("timestamp_ntz"), end_date.cast("timestamp_ntz")
    )


def birthday_in(dob: Column, year: Column) -> Column:
    """Return the birthday in the given year. 29 February maps to 1 March in non-leap years."""
    birthday = _date_or_null(year, F.month(dob), dayofmonth(dob))
    return when(dob.isNotNull(), coalesce(birthday, make_date(year, lit(3), lit(1))))
