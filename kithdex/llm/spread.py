"""Skew-aware aggregations and joins over materialised tables."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from kithdex import settings
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import HotKeys, shuffle_partitions

_MIN_HOT_KEY_ROWS = 128
_MOST_BROADCAST_ROWS = 200_000
# The blocked Bloom filter has one 64-bit word per few keys. Each key sets bits in a single word.
_KEYS_PER_FILTER_WORD = 4
_BITS_PER_KEY = 4
_MOST_FILTER_WORDS = 1 << 21
# At this many keys per word, the filter is saturated and prunes fewer than half of the rows.
_KEYS_PER_FULL_WORD = 32


def detect_hot_keys(
    df: DataFrame,
    key: str,
    n_rows: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> HotKeys:
    """Find keys that would skew a shuffle of ``transform(df)``, which has ``n_rows`` rows."""
    spark = df.sparkSession
    rows_per_partition = max(_MIN_HOT_KEY_ROWS, n_rows // shuffle_partitions(spark))
    threshold = min(rows_per_partition, settings.HOT_KEY_ROWS.read(spark))
    return (
        HotKeys.find(df, key, transform, threshold)
        if n_rows >= threshold
        else HotKeys()
    )


def detect_stage_hot_keys(stage: Stage, key: str) -> HotKeys:
    return detect_hot_keys(stage.rows, key, stage.n_rows)


def with_totals(
    df: DataFrame, key: str, hot: HotKeys, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` to each row, computed over all rows sharing its non-null ``key``.

    Rows with hot keys are not shuffled. They are aggregated map-side, and the results are joined
    back by broadcast, which is safe because the number of hot keys is bounded.
    """
    window = Window.partitionBy(key)
    is_hot = hot.contains(key)
    non_hot_df = df.filter(~is_hot).withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if not hot:
        return non_hot_df
    hot_df = df.filter(is_hot)
    hot_totals_df = hot_df.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return non_hot_df.unionByName(hot_df.join(broadcast(hot_totals_df), key))


def broadcast_if_small(stage: Stage) -> DataFrame:
    """Return the stage's rows, with a broadcast hint if the count is small. Assumes narrow rows."""
    return broadcast(stage.rows) if stage.n_rows <= _MOST_BROADCAST_ROWS else stage.rows


def join_wide_rows(narrow_stage: Stage, wide_df: DataFrame, key: str) -> DataFrame:
    """Join ``narrow_stage`` to ``wide_df``, which must have one row per key.

    The narrow side is broadcast when small, to avoid shuffling the wide rows.
    """
    if narrow_stage.n_rows <= _MOST_BROADCAST_ROWS:
        return broadcast(narrow_stage.rows).join(wide_df, key)
    return detect_stage_hot_keys(narrow_stage, key).join(
        narrow_stage.rows, wide_df, key
    )


def split_by_bloom_filter(
    df: DataFrame, keys: Stage, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, by probing ``key`` against a Bloom filter of ``keys``.

    Returns the definite non-matches and the possible matches, which still need an exact join. The
    filter's size is capped, so its false positive rate rises beyond roughly ten million keys. If it
    would be saturated, all rows are returned as possible matches.
    """
    if not keys.n_rows:
        return df, df.limit(0)
    if keys.n_rows > _KEYS_PER_FULL_WORD * _MOST_FILTER_WORDS:
        return df.limit(0), df
    n_words = min(math.ceil(keys.n_rows / _KEYS_PER_FILTER_WORD), _MOST_FILTER_WORDS)
    key_hash, mask = xxhash64(key), lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(n_words)).alias(
        "_word"
    )
    bloom_df = materialize(
        keys.rows.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    )
    probed_df = df.select("*", word_index, mask.alias("_mask")).join(
        broadcast(bloom_df), "_word", "left"
    )
    might_contain = col("_bits").bitwiseAND(col("_mask")).eqNullSafe(col("_mask"))
    return tuple(
        probed_df.filter(condition).select(df.columns)
        for condition in (~might_contain, might_contain)
    )
