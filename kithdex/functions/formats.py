"""Formatting helpers for report lines. Values are not quoted or escaped."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, concat_ws, lit

# Text report format: separators between key and value, list items and birth dates,
# and the placeholder for missing values.
KEY_SEPARATOR = "\t"
LIST_SEPARATOR = ", "
DATE_SEPARATOR = ",  "
MISSING = "null"


def wrap_in_brackets(items: Column) -> Column:
    """Wrap a string of joined items in square brackets."""
    return concat(lit("["), items, lit("]"))


def format_list(values: Column, sep: str = LIST_SEPARATOR) -> Column:
    """Format an array as ``[x, y]``, or ``[]`` if it is empty."""
    return wrap_in_brackets(array_join(values.cast("array<string>"), sep, MISSING))


def format_pair(first: Column, second: Column) -> Column:
    """Format two IDs as ``a,b``."""
    return concat_ws(",", first, second)


def format_report_line(key: Column, value: Column) -> Column:
    """Format a report line as ``key<TAB>value``."""
    return concat(key.cast("string"), lit(KEY_SEPARATOR), value.cast("string"))
