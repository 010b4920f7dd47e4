"""All-pairs similarity join to find accounts with nearly identical friend lists.

With friend lists sorted by ascending popularity, two similar lists must share an entry in their
prefixes (Xiao et al., WWW 2008). Only prefix entries are joined, which has no false negatives.
When a prefix entry is itself a popular account, the two users must also share a MinHash band, with
a false negative rate of 0.1% at the threshold. A bitmap sketch of each list then prunes most
dissimilar pairs (Sandes et al., 2020), and the remaining pairs are verified exactly.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from kithdex import settings
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import PAIR, canonical_pair_columns
from kithdex.plans.ordered import number_rows
from kithdex.plans.pairing import tiled_join
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import skew_join

_MISS_PROBABILITY = 1e-3
# Use the longest bands for which a pair at the threshold has at least this collision probability.
_MIN_BAND_PROBABILITY = 0.1
_SKETCH_WORDS = 4


def _meets_ratio(value: Column, ratio: Fraction, total: Column) -> Column:
    """Check ``value >= ratio * total`` using integer arithmetic to avoid rounding errors."""
    return value * ratio.denominator >= total * ratio.numerator


def _build_parity_sketches(graph: FriendGraph) -> DataFrame:
    """Build XOR bitmaps whose Hamming distance is a lower bound on how many friends differ."""
    bit_index = pmod(F.hash("friend_id"), lit(64 * _SKETCH_WORDS))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    words = [
        bit_xor(when(shiftright(bit_index, 6) == word, mask).otherwise(0))
        for word in range(_SKETCH_WORDS)
    ]
    by_user = graph.edges.groupBy("user_id")
    return by_user.agg(count("*").alias("n_friends"), array(*words).alias("sketch"))


def _get_prefix_entries(
    graph: FriendGraph, threshold: Fraction, min_friends: int
) -> DataFrame:
    """Return each list's prefix: the entries that could be its first match with a similar list.

    ``n_left`` counts the entry and those after it, an upper bound on the resulting overlap.
    """
    popularity = graph.degrees.withColumnRenamed("n_friends", "popularity")
    eligible = _build_parity_sketches(graph).filter(col("n_friends") >= min_friends)
    entries = graph.hubs.join(graph.edges_with(popularity), eligible, "user_id")
    ranked = number_rows(
        entries,
        "place",
        within="user_id",
        order=["popularity", "friend_id"],
        hot=graph.hubs,
    )
    return (
        ranked.withColumn("n_left", col("n_friends") - col("place") + 1)
        .filter(_meets_ratio(col("n_left"), threshold, col("n_friends")))
        .drop("place")
    )


def _compute_minhash_bands(
    graph: FriendGraph, users: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute MinHash LSH ``band`` keys for the friend lists of ``users``."""
    similarity = min(float(threshold), 0.9)
    rows_per_band = max(1, math.floor(math.log(_MIN_BAND_PROBABILITY, similarity)))
    n_bands = math.ceil(math.log(_MISS_PROBABILITY, 1 - similarity**rows_per_band))
    minhashes = [
        F.min(xxhash64("band_no", lit(i), "friend_id")) for i in range(rows_per_band)
    ]
    return (
        graph.hubs.join(graph.edges, users, "user_id", "left_semi")
        .withColumn("band_no", explode(sequence(lit(1), lit(n_bands))))
        .groupBy("user_id", "band_no")
        .agg(xxhash64(*minhashes).alias("band"))
        .drop("band_no")
    )


def _split_by_band(
    graph: FriendGraph, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replace ``friend_id`` with a bucket key per band, and ``popularity`` with the bucket size."""
    bands = _compute_minhash_bands(
        graph, entries.select("user_id").distinct(), threshold
    )
    banded = materialize(
        graph.hubs.join(entries, bands, "user_id")
        .withColumn("friend_id", xxhash64("friend_id", "band"))
        .drop("band", "popularity")
    )
    bucket_sizes = banded.groupBy("friend_id").agg(count("*").alias("popularity"))
    return skew_join(banded, bucket_sizes.filter("popularity > 1"), "friend_id")


def candidate_pairs(
    graph: FriendGraph, threshold: Fraction, min_friends: int
) -> DataFrame:
    """Return distinct pairs that may meet the threshold, with their summed degree as ``n_both``."""
    overlap_ratio = threshold / (1 + threshold)
    # The shorter list of a pair must share a larger fraction of its entries, so its prefix shrinks.
    in_short_prefix = _meets_ratio(col("n_left"), 2 * overlap_ratio, col("n_friends"))
    is_popular = col("popularity") > settings.LARGE_GROUP_SIZE.read(
        graph.links.sparkSession
    )
    entries = Stage.save(
        _get_prefix_entries(graph, threshold, min_friends),
        n_popular=count_if(is_popular & in_short_prefix),
    )
    prefixes = entries.rows.filter(~is_popular)
    if entries.measures["n_popular"]:
        banded = _split_by_band(graph, entries.rows.filter(is_popular), threshold)
        prefixes = prefixes.unionByName(banded)
    other_prefixes = prefixes.withColumnsRenamed(
        {name: f"other_{name}" for name in ("user_id", "n_friends", "n_left", "sketch")}
    )
    degree_sum = col("n_friends") + col("other_n_friends")
    hamming_distance = sum(
        bit_count(col("sketch")[word].bitwiseXOR(col("other_sketch")[word]))
        for word in range(_SKETCH_WORDS)
    )
    return (
        tiled_join(
            prefixes.filter(in_short_prefix), other_prefixes, "friend_id", "popularity"
        )
        .filter(
            array("n_friends", "user_id") < array("other_n_friends", "other_user_id")
        )
        .filter(
            _meets_ratio(least("n_left", "other_n_left"), overlap_ratio, degree_sum)
        )
        .filter(
            _meets_ratio(degree_sum - hamming_distance, 2 * overlap_ratio, degree_sum)
        )
        .select(
            *canonical_pair_columns("user_id", "other_user_id"),
            degree_sum.alias("n_both"),
        )
        .distinct()
    )


def similar_friend_lists(
    graph: FriendGraph, min_jaccard: float = 0.7, min_friends: int = 5
) -> DataFrame:
    """Find pairs whose friend lists meet ``min_jaccard`` and each have at least ``min_friends``."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    union_size = col("n_both") - col("n_mutual")
    return (
        graph.mutual_counts(materialize(candidate_pairs(graph, threshold, min_friends)))
        .filter(_meets_ratio(col("n_mutual"), threshold, union_size))
        .select(*PAIR, "n_mutual", (col("n_mutual") / union_size).alias("jaccard"))
    )
