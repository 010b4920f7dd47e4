"""Split delimited strings and parse integers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    instr,
    left,
    length,
    lit,
    lower,
    rtrim,
    split,
    substr,
    substring_index,
    trim,
    when,
)


def fields(text: Column, sep: str = ",") -> Column:
    """Split on ``sep`` and drop trailing empty fields. Quotes are treated as ordinary characters.

    An empty string yields one empty field; a string of only separators yields none.
    """
    if len(sep) != 1:
        raise ValueError(f"the separator must be one character, not {sep!r}")
    trimmed = rtrim(text, lit(sep))
    only_separators = text.startswith(sep) & (trimmed == "")
    return when(only_separators, array()).otherwise(split(trimmed, re.escape(sep)))


def integer(text: Column) -> Column:
    """Parse an optionally signed ASCII integer, ignoring surrounding spaces. Null if invalid."""
    # The cast alone would also accept tabs and control characters around the digits.
    return when(~text.rlike("[^0-9+ -]"), text.try_cast("bigint"))


def integers(text: Column) -> Column:
    """Parse comma-separated integers. Validate the result with :func:`is_complete`."""
    return when(~text.rlike("[^0-9+, -]"), split(text, ",").try_cast("array<bigint>"))


def is_complete(values: Column) -> Column:
    """Check that an integer array is non-null and has no null elements."""
    # ``array_contains`` returns null when there is no match and the array contains a null. Unlike
    # ``forall``, it supports codegen, which makes parsing almost twice as fast.
    return array_contains(array_remove(values, 0), 0).isNotNull()


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(text))


def before_last(text: Column, sep: str) -> Column:
    """Return the substring before the last ``sep``, or an empty string if ``sep`` is absent."""
    return left(text, length(text) - length(after_last(text, sep)) - len(sep))


def after_last(text: Column, sep: str) -> Column:
    """Return the substring after the last ``sep``, or the whole string if ``sep`` is absent."""
    return substring_index(text, sep, -1)


def after_first(text: Column, sep: str) -> Column:
    """Return the substring after the first ``sep``, which must be present."""
    return substr(text, instr(text, sep) + len(sep))
