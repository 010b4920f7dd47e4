"""Set intersections for pairs of owners, with cost proportional to the smaller set.

Joining each pair to both full sets would copy a hub's set once for every pair it appears in.
Instead, small sets are stored as a single array and large sets are hash-partitioned into pages.
Each pair reads its smaller set and probes only the pages of the larger set that could match.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from kithdex import settings
from kithdex.plans.ordered import collect_sorted
from kithdex.plans.scratch import materialize
from kithdex.plans.skew import HotKeys

_PAGE_KEY = ["_owner", "_page"]
# Page number of an inline (unsplit) set. Pages of a large set are numbered from 1.
_UNSPLIT_PAGE = 0
# As fractions of the maximum inline set size: the mean page size, and the threshold above which
# a set's size is recorded so that the smaller set of a pair can be identified.
_PAGE_FRACTION = 1 / 64
_RECORDED_FRACTION = 1 / 8
# Expected number of sampled members for a set of the maximum inline size.
_SAMPLE_HITS_PER_INLINE_SET = 128
# Up to this many recorded sizes are embedded in the plan as literals to avoid a join.
_MAX_LITERAL_SIZES = 16
_PAGES_PER_CHUNK = 256
# Up to about this many comparisons, scanning two arrays is faster than building a hash set.
_MAX_COMPARISONS = 1024


def explode_intersection(
    df: DataFrame, first: str, second: str, output_col: str
) -> DataFrame:
    """Replace two arrays of distinct values with one row per common value, in ``output_col``."""
    is_large = F.size(first).cast("bigint") * F.size(second) > _MAX_COMPARISONS
    candidates = when(is_large, array_intersect(first, second)).otherwise(col(first))
    return (
        df.withColumn(output_col, explode(candidates))
        .filter(is_large | array_contains(second, col(output_col)))
        .drop(first, second)
    )


def _unsplit_page_column() -> Column:
    return lit(_UNSPLIT_PAGE).cast("bigint").alias("_page")


def _explode_pages(df: DataFrame) -> DataFrame:
    """Explode ``_n_pages`` into one row per ``_page``, in chunks to keep the arrays small."""
    n_pages = col("_n_pages")
    start = col("_start")
    chunk_starts = sequence(lit(1), n_pages, lit(_PAGES_PER_CHUNK))
    chunk_pages = sequence(start, least(start + _PAGES_PER_CHUNK - 1, n_pages))
    return (
        df.withColumn("_start", explode_outer(chunk_starts))
        .withColumn("_page", explode(coalesce(chunk_pages, lit([_UNSPLIT_PAGE]))))
        .drop("_n_pages", "_start")
    )


class SetTable:
    """One set of non-null members per owner, materialized once and reused across joins.

    ``entries`` is scanned twice. If it is expensive to compute, pass a cheaper table with the
    same row count per owner as ``sized_like``.
    """

    def __init__(
        self,
        entries: DataFrame,
        owner: str,
        member: str,
        sized_like: DataFrame | None = None,
    ):
        self._inline = settings.INLINE_SET_SIZE.read(entries.sparkSession)
        owners = (
            (entries if sized_like is None else sized_like).select(owner).toDF("_owner")
        )
        entries = entries.select(
            col(owner).alias("_owner"), col(member).alias("_member")
        )
        # Sizes only affect the storage layout, so an estimate is enough. Every member is stored.
        sample_interval = math.ceil(self._inline / _SAMPLE_HITS_PER_INLINE_SET)
        sizes = (
            owners.sample(1 / sample_interval, seed=0)
            .groupBy("_owner")
            .agg((sample_interval * count("*")).alias("_size"))
            .filter(
                isnotnull("_owner") & (col("_size") > _RECORDED_FRACTION * self._inline)
            )
        )
        top_sizes = sizes.orderBy(desc("_size")).take(_MAX_LITERAL_SIZES + 1)
        max_size = top_sizes[0]["_size"] if top_sizes else 0
        is_skewed = max_size >= settings.HOT_KEY_ROWS.read(entries.sparkSession)
        self._literal_sizes = dict(top_sizes)
        self._sizes = None
        if is_skewed or len(top_sizes) > _MAX_LITERAL_SIZES:
            self._sizes = materialize(sizes)
        self._may_have_pages = self._sizes is not None or max_size > self._inline
        self._hot_owners = (
            HotKeys.among(self._sizes, "_owner", "_size") if is_skewed else HotKeys()
        )
        if self._sizes is None:
            with_size = self._with_literal_size(entries, "_owner", "_size")
        else:
            with_size = self._hot_owners.join(entries, self._sizes, "_owner", "left")
        page = self._page_of(col("_member"), col("_size")).alias("_page")
        self._pages = materialize(
            with_size.groupBy("_owner", page).agg(
                collect_set("_member").alias("_members")
            )
        )

    def _n_pages(self, size: Column) -> Column:
        """Return the page count for a set of this size, or null for an inline set."""
        page_size = math.ceil(_PAGE_FRACTION * self._inline)
        return when(size > self._inline, ceil(size / page_size))

    def _page_of(self, member: Column, size: Column) -> Column:
        return coalesce(
            1 + pmod(xxhash64(member), self._n_pages(size)), lit(_UNSPLIT_PAGE)
        )

    def _with_literal_size(self, df: DataFrame, owner: str, size_col: str) -> DataFrame:
        sizes = [
            when(col(owner) == key, size) for key, size in self._literal_sizes.items()
        ]
        return df.withColumn(size_col, coalesce(*sizes, lit(0).cast("bigint")))

    def _with_size(
        self, pairs: DataFrame, owner: str, size_col: str, hot: HotKeys
    ) -> DataFrame:
        """Add the recorded size of the owner's set, or 0 if it was too small to record."""
        if self._sizes is None:
            return self._with_literal_size(pairs, owner, size_col)
        page = _unsplit_page_column()
        sizes = self._sizes.select(
            col("_owner").alias(owner), page, col("_size").alias(size_col)
        )
        with_size = hot.join(pairs.select("*", page), sizes, [owner, "_page"], "left")
        return with_size.drop("_page").fillna(0, [size_col])

    def _with_sizes(
        self, pairs: DataFrame, first: str, second: str, hot: HotKeys
    ) -> DataFrame:
        with_first_size = self._with_size(pairs, first, "_first_size", hot)
        return self._with_size(with_first_size, second, "_second_size", hot)

    def _by_size(
        self, pairs: DataFrame, first: str, second: str, hot: HotKeys
    ) -> DataFrame:
        """Add the smaller set's owner and page count, and the larger set's owner and size."""
        with_sizes = self._with_sizes(pairs, first, second, hot)
        first_is_smaller = col("_first_size") <= col("_second_size")
        return with_sizes.select(
            *pairs.columns,
            when(first_is_smaller, col(first)).otherwise(col(second)).alias("_owner"),
            self._n_pages(least("_first_size", "_second_size")).alias("_n_pages"),
            when(first_is_smaller, col(second)).otherwise(col(first)).alias("_larger"),
            greatest("_first_size", "_second_size").alias("_size"),
        )

    def _smaller_pages(self, by_size: DataFrame, hot: HotKeys) -> DataFrame:
        """Return one row per page of each pair's smaller set, with its ``_members``."""
        return hot.join(_explode_pages(by_size), self._pages, _PAGE_KEY)

    def _probes(
        self, pairs: DataFrame, first: str, second: str, hot: HotKeys
    ) -> DataFrame:
        """Split each pair's smaller set into probe rows keyed by page of the larger set."""
        is_paged = col("_size") > self._inline
        return (
            self._smaller_pages(self._by_size(pairs, first, second, hot), hot)
            .withColumn("_member", explode_outer(when(is_paged, col("_members"))))
            .select(
                *pairs.columns,
                col("_larger").alias("_owner"),
                self._page_of(col("_member"), col("_size")).alias("_page"),
                when(is_paged, array("_member"))
                .otherwise(col("_members"))
                .alias("_sought"),
            )
        )

    def _hot_pages(self, pairs: DataFrame, first: str, second: str) -> HotKeys:
        def get_page_keys(sample: DataFrame) -> DataFrame:
            unsplit = sample.select(explode(array(first, second)), lit(_UNSPLIT_PAGE))
            return (
                self._probes(sample, first, second, HotKeys())
                .select(_PAGE_KEY)
                .union(unsplit)
            )

        return HotKeys.find(pairs, _PAGE_KEY, get_page_keys)

    def shared_members(
        self, pairs: DataFrame, first: str, second: str, output_col: str
    ) -> DataFrame:
        """Return one row per input row and member common to both sets, in ``output_col``.

        ``pairs`` is scanned more than once, so materialize it if it is expensive to compute.
        """
        hot = self._hot_pages(pairs, first, second)
        joined = hot.join(
            self._probes(pairs, first, second, hot), self._pages, _PAGE_KEY
        )
        return explode_intersection(joined, "_sought", "_members", output_col).select(
            *pairs.columns, output_col
        )

    def hot_pairs(self, pairs: DataFrame, first: str, second: str) -> HotKeys:
        """Find which of the distinct ``pairs`` may have an intersection too large for one task."""
        if not self._hot_owners:
            return HotKeys()
        hub_pairs = pairs.filter(
            self._hot_owners.contains(first) & self._hot_owners.contains(second)
        )
        with_sizes = self._with_sizes(hub_pairs, first, second, HotKeys())
        min_size = least("_first_size", "_second_size").alias("_size")
        return HotKeys.among(
            with_sizes.select(first, second, min_size), [first, second], "_size"
        )

    def intersections(
        self, pairs: DataFrame, first: str, second: str, output_col: str
    ) -> DataFrame:
        """Return each pair of owners with their intersection as a sorted array in ``output_col``.

        Two inline sets are intersected within the joined row; only pairs with a paged set need
        another aggregation. ``pairs`` must be distinct, and both owners must have a set.
        """
        key = [first, second]
        pairs = pairs.select(key)
        hot = self._hot_pages(pairs, first, second)
        by_size = self._by_size(pairs, first, second, hot)
        is_paged = col("_size") > self._inline
        larger_owner = col("_larger").alias("_owner")
        inline_pairs = by_size.filter(~is_paged).select(
            *key, "_larger", "_owner", _unsplit_page_column()
        )
        inline_probes = hot.join(inline_pairs, self._pages, _PAGE_KEY).select(
            *key, larger_owner, "_page", col("_members").alias("_sought")
        )
        intersection = sort_array(array_intersect("_members", "_sought")).alias(
            output_col
        )
        inline_result = hot.join(inline_probes, self._pages, _PAGE_KEY).select(
            *key, intersection
        )
        if not self._may_have_pages:
            return inline_result
        paged_pairs = by_size.filter(is_paged)
        paged_probes = (
            self._smaller_pages(paged_pairs, hot)
            .select(*key, larger_owner, "_size", explode("_members").alias(output_col))
            .select(
                *key,
                output_col,
                "_owner",
                self._page_of(col(output_col), col("_size")).alias("_page"),
            )
        )
        matches = (
            hot.join(paged_probes, self._pages, _PAGE_KEY)
            .filter(array_contains("_members", col(output_col)))
            .select(*key, output_col)
        )
        members = matches.union(paged_pairs.select(*key, lit(None)))
        paged_result = collect_sorted(
            members, key, output_col, hot=self.hot_pairs(pairs, first, second)
        )
        return inline_result.union(paged_result.select(*key, "items"))

    def members_of_smaller(
        self, pairs: DataFrame, first: str, second: str, output_col: str, other_col: str
    ) -> DataFrame:
        """Explode each pair's smaller set into ``output_col``; ``other_col`` is the other owner.

        Sizes are estimates, so a large set is exploded only if the other is similar or larger.
        """
        hot = self._hot_pages(pairs, first, second)
        pages = self._smaller_pages(self._by_size(pairs, first, second, hot), hot)
        return pages.select(
            *pairs.columns,
            explode("_members").alias(output_col),
            col("_larger").alias(other_col),
        )

    def fan_out(
        self, df: DataFrame, owner: str, member: str, n_rows: int = 0
    ) -> DataFrame:
        """Replicate each row for every ``member`` of its owner's set. Requires few rows per owner.

        Sets are shuffled as arrays and a hub's pages are exploded across many tasks, making this
        an efficient way for an iterative job to propagate values along links. Pass the output
        row count as ``n_rows``, if known, to limit the rows per task.
        """
        pages = self._pages.select(col("_owner").alias(owner), "_members")
        joined = self._hot_owners.join(pages, df, owner, n_rows=n_rows)
        return joined.select(*df.columns, explode("_members").alias(member))
