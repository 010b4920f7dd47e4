"""Top-k and ranking queries that avoid sorting a whole table in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
)

from kithdex.functions.numbers import integer_divide
from kithdex.plans.ordered import SUM, Order, number_rows, running
from kithdex.plans.scratch import materialize
from kithdex.plans.skew import HotKeys, Keys, key_list, skew_join

_VALUES_PER_PAGE = 32


def top_per_group(
    rows: DataFrame, within: Keys, order: Order, k: int, *, keep_ties: bool = False
) -> DataFrame:
    """Return the top ``k`` rows per group, with their rank in ``place``.

    Spark also applies the limit before the shuffle (for ``k`` up to 1000), so a skewed group
    shuffles only ``k`` rows per input partition.
    """
    window = Window.partitionBy(*key_list(within)).orderBy(*order)
    rank = (F.rank() if keep_ties else row_number()).over(window)
    top_rows = rows.withColumn("place", rank).filter(col("place") <= k)
    return top_rows.withColumn("place", col("place").cast("bigint"))


def top_overall(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows overall, with their rank in ``place``."""
    rank = row_number().over(Window.orderBy(*order)).cast("bigint")
    return rows.orderBy(*order).limit(k).withColumn("place", rank)


def top_k_with_ties(rows: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by score, including ties. Tied rows have the same ``place``."""
    ranks = (
        top_overall(rows.select(score_col), [desc(score_col)], k)
        .groupBy(score_col)
        .agg(F.min("place").alias("place"))
    )
    # Safe to broadcast: ``ranks`` has at most k rows, regardless of ties.
    return rows.join(broadcast(ranks), score_col).select(*rows.columns, "place")


def rank_by(rows: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, ranking by descending score with gaps. Only a histogram is sorted."""
    histogram = rows.groupBy(score_col).agg(count("*").alias("_tied"))
    cumulative = running(
        histogram, "_reached", SUM, col("_tied"), order=[desc(score_col)]
    )
    ranks = cumulative.select(
        score_col, (col("_reached") - col("_tied") + 1).alias(rank_col)
    )
    return skew_join(rows, ranks, score_col).select(*rows.columns, rank_col)


def _page_of(index: Column) -> Column:
    return integer_divide(index, lit(_VALUES_PER_PAGE))


class RankedLists:
    """An ascending list of values per key, for bulk lookups of the first few values.

    Lists are stored in small pages, so a long list is never held in one row or copied in full.
    """

    def __init__(
        self, entries: DataFrame, key: str, value: str, hot: HotKeys | None = None
    ):
        self._key, self._value = key, value
        self._pages = materialize(
            number_rows(
                entries.select(key, value), "_place", within=key, order=[value], hot=hot
            )
            .groupBy(key, _page_of(col("_place") - 1).alias("_page"))
            .agg(sort_array(collect_list(value)).alias("_values"))
        )

    def first(
        self, requests: DataFrame, count_col: str, *, may_be_hot: bool = True
    ) -> DataFrame:
        """Join each request to the first ``count_col`` values of its key's list, one row per value.

        Pass ``may_be_hot=False`` to skip the job that detects hot keys in the requests.
        """
        limit = col(count_col)
        pages = sequence(lit(0), _page_of(limit - 1))
        page_requests = requests.filter(limit > 0).withColumn("_page", explode(pages))
        join_keys = [self._key, "_page"]
        hot = HotKeys.find(page_requests, join_keys) if may_be_hot else HotKeys()
        return (
            hot.join(page_requests, self._pages, join_keys)
            .select(
                *page_requests.columns,
                posexplode("_values").alias("_offset", self._value)
            )
            .filter(col("_page") * _VALUES_PER_PAGE + col("_offset") < limit)
            .drop("_page", "_offset")
        )
