"""On-disk history, partitioned so that each batch reads only the data it needs.

Rows are grouped into *cells*, one per UTC day and key hash bucket. Data is partitioned by day and
sorted by cell. Partition pruning skips unneeded days, and Parquet statistics skip unneeded buckets.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kithdex.filesystem import Folder
from kithdex.functions.numbers import integer_divide
from kithdex.operators.sequences import to_micros
from kithdex.streaming.sink import BatchTable

MICROS_PER_DAY = to_micros(timedelta(days=1))

_NUM_BUCKETS = 256
# Maximum cell IDs in an IN filter. Device clock skew can spread a batch over any number of cells.
_MOST_NAMED_CELLS = 1 << 16


def to_epoch_day(micros: Column) -> Column:
    """Convert epoch microseconds to UTC days since the Unix epoch."""
    return integer_divide(
        micros - pmod(micros, lit(MICROS_PER_DAY)), lit(MICROS_PER_DAY)
    )


def compute_cell_id(day: Column, *key_columns: str | Column) -> Column:
    return (day * _NUM_BUCKETS + pmod(xxhash64(*key_columns), lit(_NUM_BUCKETS))).alias(
        "cell"
    )


def _is_in(column: str, values: Collection[int]) -> Column:
    return expr(f"{column} IN ({', '.join(map(str, values))})")


class HistoryTable(BatchTable):
    """A day-partitioned batch table that supports lookups by its ``cell`` column."""

    def _save(self, df: DataFrame, part: Folder) -> None:
        with_day = df.withColumn("on_day", floor(col("cell") / _NUM_BUCKETS))
        clustered = with_day.hint("rebalance", "on_day").sortWithinPartitions(
            "on_day", "cell"
        )
        clustered.write.partitionBy("on_day").parquet(part.path)

    def _rows_where(self, predicate: Column, through: int) -> DataFrame:
        paths = [part.path for part in self._parts(0, through)]
        if not paths:
            return self._scan([])
        reader = self.folder.spark.read.schema(f"{self.schema}, on_day BIGINT")
        # Each part is a separate partition root; reading several in one scan requires this option.
        df = reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)
        return df.filter(predicate).drop("on_day")

    def read_cells(self, cell_ids: Collection[int], through: int) -> DataFrame:
        """Read the given cells as of batch ``through``, inclusive."""
        if not cell_ids:
            return self._merged(self._scan([]))
        predicate = _is_in(
            "on_day", {cell // _NUM_BUCKETS for cell in cell_ids}
        ) & _is_in("cell", cell_ids)
        return self._merged(self._rows_where(predicate, through))

    def read_around(self, df: DataFrame, through: int, n_days: int = 0) -> DataFrame:
        """Read the cells in ``df``, plus the same buckets up to ``n_days`` before and after."""
        max_offset = n_days * _NUM_BUCKETS
        max_cells = _MOST_NAMED_CELLS // (2 * n_days + 1)
        input_cells = df.select("cell").distinct()
        cell_ids = [row.cell for row in input_cells.orderBy("cell").take(max_cells + 1)]
        if len(cell_ids) <= max_cells:
            offsets = range(-max_offset, max_offset + 1, _NUM_BUCKETS)
            return self.read_cells(
                {cell + offset for cell in cell_ids for offset in offsets}, through
            )
        history = self._rows_where(
            col("on_day") >= (cell_ids[0] - max_offset) // _NUM_BUCKETS, through
        )
        cell_range = sequence(
            col("cell") - max_offset, col("cell") + max_offset, lit(_NUM_BUCKETS)
        )
        matched = history.join(
            input_cells.select(explode(cell_range).alias("cell")), "cell", "left_semi"
        )
        return self._merged(matched.select(history.columns))
