"""Tuning settings, read from the Spark session.

They control how work is distributed across tasks and do not affect exact results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that ``--conf key=value`` or ``spark.conf.set`` can override."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate row count at which a key is considered hot and is spread across multiple tasks.
HOT_KEY_ROWS = Setting("spark.kithdex.hotKeyRows", 50_000)

# Target number of narrow rows per task, for steps whose output row count is known.
ROWS_PER_TASK = Setting("spark.kithdex.rowsPerTask", 500_000)

# Inputs below this size cannot overload a task, so hot key detection is skipped.
SMALL_INPUT_BYTES = Setting("spark.kithdex.smallInputBytes", 8 * 1024 * 1024)

# Approximate maximum size of a set held inline as one array. Larger sets are split into pages.
INLINE_SET_SIZE = Setting("spark.kithdex.inlineSetSize", 2048)

# Groups above this size are excluded from pair generation where that does not affect the result.
LARGE_GROUP_SIZE = Setting("spark.kithdex.largeGroupSize", 32)
