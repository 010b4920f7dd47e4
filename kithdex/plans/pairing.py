"""Find members that share several groups, without generating all pairs in large groups.

This is a form of prefix filtering: each member *defers* its few largest groups. A pair is generated
only in groups that at least one member does not defer, and the groups both defer are counted by
intersecting two short arrays. Any pair sharing more groups than the deferral limit is therefore
found with its exact count, while a large group that all its members defer generates no pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kithdex import settings
from kithdex.plans.ranking import top_per_group
from kithdex.plans.scratch import materialize
from kithdex.plans.skew import HotKeys, shuffle_partitions

_LARGE_GROUPS_PER_TILE = 8
_MAX_UNROLLED = 8


def tiled_join(
    left: DataFrame, right: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    """Run a salted many-to-many join on ``group_col``, bounding each task's share of ``right``.

    Both sides must have the group size in ``size_col``, which sets the number of tiles (salts).
    """
    spark = left.sparkSession
    rows_per_tile = _LARGE_GROUPS_PER_TILE * settings.LARGE_GROUP_SIZE.read(spark)
    n_tiles = ceil(col(size_col) / rows_per_tile)
    salted = right.withColumn("_tile", pmod(xxhash64(*right.columns), n_tiles)).drop(
        size_col
    )
    replicated = left.withColumn("_tile", explode(sequence(lit(0), n_tiles - 1)))
    # The output is far larger than the input, so partitions must not be coalesced by input size.
    join_keys = [group_col, "_tile"]
    n_partitions = shuffle_partitions(spark)
    return (
        replicated.repartition(n_partitions, *join_keys)
        .join(salted.repartition(n_partitions, *join_keys), join_keys)
        .drop("_tile")
    )


class Memberships:
    """Distinct rows of ``member`` and ``group``, with the group's ``size`` and ``weight``.

    A group of weight ``w`` represents ``w`` identical groups, and is never deferred if ``w > 1``.
    ``deferred`` maps each ``member`` that defers groups to its ``deferred`` array, largest first.
    """

    def __init__(self, entries: DataFrame, max_deferred: int, hot_members: HotKeys):
        size_threshold = settings.LARGE_GROUP_SIZE.read(entries.sparkSession)
        deferrable = entries.filter(
            (col("size") > size_threshold) & (col("weight") == 1)
        )
        groups_by_size = sort_array(collect_list(struct("place", "group")))["group"]
        self.deferred = materialize(
            top_per_group(deferrable, "member", [desc("size"), "group"], max_deferred)
            .groupBy("member")
            .agg(groups_by_size.alias("deferred"))
        )
        self._large = size_threshold
        self._max_deferred = max_deferred
        self._entries = hot_members.join(entries, self.deferred, "member", "left")

    def _n_deferred_by_both(self) -> Column:
        if self._max_deferred > _MAX_UNROLLED:
            intersection = array_intersect("deferred", "other_deferred")
            return coalesce(array_size(intersection), lit(0))
        # Unroll the checks, because array_intersect would build two hash sets for every row.
        match_flags = (
            when(array_contains("other_deferred", get("deferred", index)), 1).otherwise(
                0
            )
            for index in range(self._max_deferred)
        )
        return sum(match_flags, lit(0))

    def _met_in_small_groups(self) -> DataFrame:
        """Self-join small groups. None are deferred, so both sides match and reuse one shuffle."""
        small_groups = self._entries.filter(col("size") <= self._large)
        left = small_groups.select("group", "weight", "member", "deferred").repartition(
            shuffle_partitions(small_groups.sparkSession), "group"
        )
        right = left.toDF("group", "other_weight", "other", "other_deferred")
        pairs = left.join(right, "group").filter(col("member") < col("other"))
        # The weights are equal. Reading both keeps column pruning identical on the two sides.
        return pairs.withColumn("weight", least("weight", "other_weight")).drop(
            "other_weight"
        )

    def _met_in_large_groups(self) -> DataFrame:
        large_groups = self._entries.filter(col("size") > self._large)
        is_deferred = coalesce(array_contains("deferred", col("group")), lit(False))
        right = large_groups.select(
            "group",
            "size",
            col("member").alias("other"),
            col("deferred").alias("other_deferred"),
            is_deferred.alias("other_defers"),
        )
        pairs = tiled_join(large_groups.filter(~is_deferred), right, "group", "size")
        return pairs.filter(col("other_defers") | (col("member") < col("other")))

    def meetings(self) -> DataFrame:
        """Return one row per group and pair ``member_a < member_b``, unless both defer the group.

        ``n_deferred`` is the number of groups that both defer. See :func:`count_shared_groups`.
        """
        small_group_pairs = self._met_in_small_groups()
        return small_group_pairs.union(
            self._met_in_large_groups().select(small_group_pairs.columns)
        ).select(
            least("member", "other").alias("member_a"),
            greatest("member", "other").alias("member_b"),
            "weight",
            self._n_deferred_by_both().alias("n_deferred"),
        )


def count_shared_groups() -> Column:
    """Count a pair's shared groups by aggregating its rows from :meth:`Memberships.meetings`."""
    return F.sum("weight") + F.max("n_deferred")
