"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, rint


def round_for_comparison(value: Column, decimals: int) -> Column:
    """Round off floating-point error so that summation order cannot break a tie.

    Avoids Spark's ``round``, which converts every value to a decimal first.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, divisor)
