"""Running aggregates and sorted lists over groups that are too large for one task.

Non-skewed groups use a plain window or aggregation. Rows with hot keys are range-partitioned
into consecutive slices, each slice is processed independently, and only the per-slice partial
aggregates are merged.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from kithdex import settings
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import (
    HotKeys,
    Keys,
    repartition_for_row_count,
    key_list,
    shuffle_partitions,
    estimate_task_count,
)

Order = Sequence[str | Column]


class MergeableAggregate(NamedTuple):
    """An aggregate and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = MergeableAggregate(F.max, greatest)
MIN = MergeableAggregate(F.min, least)


def _running_window(
    within: Sequence[str], order: Order, include_own: bool
) -> WindowSpec:
    window = Window.partitionBy(*within).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)


def exclusive_running_sum(
    value: str | Column, within: Sequence[str], order: Order
) -> Column:
    """Sum a group's preceding rows, returning 0 for the first. Only for groups of bounded size."""
    return coalesce(F.sum(value).over(_running_window(within, order, False)), lit(0))


def _assign_range_partitions(
    rows: DataFrame, order: Order, n_rows: int = 0
) -> DataFrame:
    spark = rows.sparkSession
    n_partitions = max(
        2 * shuffle_partitions(spark), estimate_task_count(spark, n_rows)
    )
    partitioned = rows.repartitionByRange(n_partitions, *order)
    return partitioned.withColumn("_slice", spark_partition_id())


def running(
    rows: DataFrame,
    name: str,
    fold: MergeableAggregate,
    value: Column,
    *,
    order: Order,
    within: Keys = (),
    include_own: bool = True,
    hot: HotKeys | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Add column ``name`` with the running aggregate of ``value``, per ``within`` key or globally.

    Pass ``hot`` if the hot keys are known from a source cheaper to scan than ``rows``, and
    ``n_rows``, if known, to limit the rows sorted per task. Keys must not be null.
    """
    keys = key_list(within)

    def aggregate_by_slice(hot_rows: DataFrame) -> DataFrame:
        # Range bounds are randomly sampled, so materialize to keep both reads consistent.
        sliced = materialize(
            _assign_range_partitions(hot_rows, [*keys, *order], n_rows)
        )
        slice_key = [*keys, "_slice"]
        prefix_agg = fold.aggregate(col("_total")).over(
            _running_window(keys, ["_slice"], False)
        )
        slice_prefixes = (
            sliced.groupBy(*slice_key)
            .agg(fold.aggregate(value).alias("_total"))
            .select(*slice_key, prefix_agg.alias("_carried"))
        )
        local_agg = fold.aggregate(value).over(
            _running_window(slice_key, order, include_own)
        )
        return (
            repartition_for_row_count(sliced, slice_key, n_rows)
            .withColumn("_local", local_agg)
            # Safe to broadcast at any input size: at most one row per slice plus one per hot key.
            .join(broadcast(slice_prefixes), slice_key)
            .select(
                *rows.columns, fold.combine(col("_carried"), col("_local")).alias(name)
            )
        )

    agg = fold.aggregate(value).over(_running_window(keys, order, include_own))
    if not keys:
        # All rows form one group, so compare the total row count with the hot key threshold.
        stage = Stage.save(rows)
        if stage.n_rows < settings.HOT_KEY_ROWS.read(rows.sparkSession):
            return stage.rows.withColumn(name, agg)
        return aggregate_by_slice(stage.rows)
    hot = HotKeys.find(rows, keys) if hot is None else hot
    is_hot = hot.contains(keys)
    non_skewed = repartition_for_row_count(
        rows.filter(~is_hot), keys, n_rows
    ).withColumn(name, agg)
    return (
        non_skewed.unionByName(aggregate_by_slice(rows.filter(is_hot)))
        if hot
        else non_skewed
    )


def number_rows(
    rows: DataFrame,
    name: str,
    *,
    order: Order,
    within: Keys = (),
    hot: HotKeys | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Add column ``name`` with consecutive 1-based row numbers, per ``within`` key or globally."""
    return running(
        rows, name, SUM, lit(1), order=order, within=within, hot=hot, n_rows=n_rows
    )


def _aggregate_sorted(
    rows: DataFrame,
    keys: list[str],
    value: str,
    finalize: Callable[[Column], Column],
    concatenate: Callable[[Column], Column],
    sums: Sequence[str],
    hot: HotKeys | None,
) -> DataFrame:
    totals = [F.sum(column).alias(column) for column in sums]
    items = finalize(sort_array(collect_list(value)))
    aggs = [items.alias("items"), count(value).alias("n_items"), *totals]
    hot = HotKeys.find(rows, keys) if hot is None else hot
    if not hot:
        return rows.groupBy(*keys).agg(*aggs)
    is_hot = hot.contains(keys)
    partials = (
        _assign_range_partitions(rows.filter(is_hot), [*keys, value])
        .groupBy(*keys, "_slice")
        .agg(*aggs)
    )
    sorted_slices = sort_array(collect_list(struct("_slice", "items")))["items"]
    merged = partials.groupBy(*keys).agg(
        concatenate(sorted_slices).alias("items"),
        F.sum("n_items").alias("n_items"),
        *totals,
    )
    return rows.filter(~is_hot).groupBy(*keys).agg(*aggs).unionByName(merged)


def collect_sorted(
    rows: DataFrame,
    keys: Keys,
    value: str,
    *,
    sums: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Collect each key's non-null values into a sorted ``items`` array of length ``n_items``.

    The columns in ``sums`` are also summed per key. A hot key's values are sorted in parallel, so
    the task that builds its row only concatenates presorted slices.
    """
    return _aggregate_sorted(
        rows, key_list(keys), value, lambda items: items, flatten, sums, hot
    )


def concat_sorted(
    rows: DataFrame,
    keys: Keys,
    value: str,
    sep: str,
    *,
    sums: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`collect_sorted`, but return ``items`` as a string delimited by ``sep``."""

    def concat_values(values: Column) -> Column:
        return array_join(values.cast("array<string>"), sep)

    return _aggregate_sorted(
        rows, key_list(keys), value, concat_values, concat_values, sums, hot
    )
