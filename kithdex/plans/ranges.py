"""Range partitioning by a string key, for rows that are too expensive to compute twice.

Spark computes range bounds by running the last stage an extra time to sample it. This module
samples a cheaper table with the same keys instead. Bounds only affect partition assignment, so
the output is complete and correctly ordered regardless of that table's contents.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, lit, split, when

from kithdex import settings

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLE_SIZE = 1_000_000


def _compute_range_bounds(keys: DataFrame, max_ranges: int) -> list[str]:
    """Return each range's lower bound except the first. Ranges are no smaller than a hot key."""
    n_keys = keys.count()
    n_ranges = min(
        max_ranges, math.ceil(n_keys / settings.HOT_KEY_ROWS.read(keys.sparkSession))
    )
    if n_ranges < 2:
        return []
    fraction = min(n_keys, _SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLE_SIZE) / n_keys
    sample = sorted(key for key, in keys.sample(fraction, seed=0).dropna().collect())
    step = max(1, math.ceil(len(sample) / n_ranges))
    return sample[step::step]


def _range_index(key: Column, bounds: list[str]) -> Column:
    """Count the bounds less than or equal to ``key`` using binary search."""
    # A single string literal needs one JVM call, whereas a list needs one call per bound.
    bounds_array = split(lit("\n".join(bounds)), "\n")
    strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance_index(acc: Column, stride: Column) -> Column:
        return when(get(bounds_array, acc + stride - 1) <= key, acc + stride).otherwise(
            acc
        )

    return aggregate(lit(strides).cast("array<int>"), lit(0), advance_index)


def repartition_by_key_ranges(
    rows: DataFrame, key: str, keys: DataFrame, max_ranges: int
) -> DataFrame:
    """Range-partition ``rows`` by ``key``, a string column that must not contain newlines.

    Ranges hold roughly equal shares of ``keys``, a single-column DataFrame that is scanned once.
    """
    bounds = _compute_range_bounds(keys, max_ranges)
    return rows.repartitionById(len(bounds) + 1, _range_index(col(key), bounds))
