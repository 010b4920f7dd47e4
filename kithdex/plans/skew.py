"""Skew-aware joins that salt hot keys to distribute them across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kithdex import settings

# Only this many keys are salted, so any other key holds at most a thousandth of the rows.
_MAX_HOT_KEYS = 1000
# Expected number of sampled rows for a key at the threshold.
_EXPECTED_SAMPLE_HITS = 100
_PARTS_AT_THRESHOLD = 4
_PARTS_PER_PARTITION = 4

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for ``n_rows`` that limits the rows per task and keeps cores busy."""
    max_useful_tasks = math.ceil(n_rows / settings.HOT_KEY_ROWS.read(spark))
    parallelism = min(max_useful_tasks, spark.sparkContext.defaultParallelism)
    # A single partition would not count as partitioned by any key.
    return max(2, parallelism, math.ceil(n_rows / settings.ROWS_PER_TASK.read(spark)))


def is_small(df: DataFrame) -> bool:
    """Check plan statistics for whether every source of ``df`` is small, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    max_bytes = settings.SMALL_INPUT_BYTES.read(df.sparkSession)
    return all(
        leaves.apply(i).stats().sizeInBytes() < max_bytes for i in range(leaves.size())
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to keep the cluster busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


def repartition_for_row_count(df: DataFrame, keys: Keys, n_rows: int) -> DataFrame:
    """Repartition by ``keys`` for a stage that processes ``n_rows``, unless they fit in one task.

    By default, Spark sizes tasks by compressed input size, which is a poor proxy for row count.
    """
    if n_rows <= settings.ROWS_PER_TASK.read(df.sparkSession):
        return df
    return df.repartition(estimate_task_count(df.sparkSession, n_rows), *key_list(keys))


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table and the number of salt buckets for each.

    Keys are stored as hashes, so an instance can be reused for any columns of the same types. It
    only affects which task processes a row: results do not depend on which keys it holds.
    """

    parts_by_hash: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Keys,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        threshold: int | None = None,
    ) -> HotKeys:
        """Estimate the hot ``keys`` of ``transform(df)`` from a small sample of ``df``.

        A ``threshold`` in rows overrides the session setting and also applies to small inputs.
        """
        if threshold is None and is_small(df):
            return cls()
        threshold = threshold or settings.HOT_KEY_ROWS.read(df.sparkSession)
        fraction = min(1.0, _EXPECTED_SAMPLE_HITS / threshold)
        sample = transform(df.sample(fraction, seed=0))
        sizes = sample.groupBy(key_list(keys)).agg(
            ceil(count("*") / fraction).alias("_size")
        )
        return cls.among(sizes, keys, "_size", threshold)

    @classmethod
    def among(
        cls, sizes: DataFrame, keys: Keys, size_col: str, threshold: int | None = None
    ) -> HotKeys:
        """Select hot keys from a table with one row per key and its row count in ``size_col``."""
        threshold = threshold or settings.HOT_KEY_ROWS.read(sizes.sparkSession)
        counts_by_hash = dict(
            sizes.filter(col(size_col) >= threshold)
            .select(xxhash64(*key_list(keys)), size_col)
            .orderBy(desc(size_col))
            .take(_MAX_HOT_KEYS)
        )
        max_parts = _PARTS_PER_PARTITION * shuffle_partitions(sizes.sparkSession)
        parts_by_hash = {
            key: min(max_parts, math.ceil(_PARTS_AT_THRESHOLD * n_rows / threshold))
            for key, n_rows in counts_by_hash.items()
        }
        return cls(parts_by_hash)

    def __bool__(self) -> bool:
        return bool(self.parts_by_hash)

    def contains(self, keys: Keys) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        if not self:
            return lit(False)
        columns = ", ".join(f"`{key}`" for key in key_list(keys))
        hashes = ", ".join(f"{key}L" for key in self.parts_by_hash)
        return expr(f"xxhash64({columns}) IN ({hashes})")

    def _n_parts(self, keys: list[str]) -> Column:
        entries = ", ".join(
            f"{key}L, {n_parts}" for key, n_parts in self.parts_by_hash.items()
        )
        n_parts = expr(f"map({entries})")[xxhash64(*keys)]
        return when(self.contains(keys), n_parts).otherwise(1)

    def salted_keys(self, keys: Keys) -> list[str]:
        """Return the join keys for the outputs of :meth:`salted` and :meth:`repeated`."""
        return [*key_list(keys), "_salt"] if self else key_list(keys)

    def salted(self, skewed_df: DataFrame, keys: Keys, salt_cols: Keys) -> DataFrame:
        """Salt the rows of each hot key. Rows with equal ``salt_cols`` get the same salt."""
        if not self:
            return skewed_df
        n_parts = self._n_parts(key_list(keys))
        return skewed_df.withColumn(
            "_salt", pmod(F.hash(*key_list(salt_cols)), n_parts)
        )

    def repeated(self, lookup_df: DataFrame, keys: Keys) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        if not self:
            return lookup_df
        salts = sequence(lit(0), self._n_parts(key_list(keys)) - 1)
        return lookup_df.withColumn("_salt", explode(salts))

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        on: Keys,
        how: str = "inner",
        n_rows: int = 0,
    ) -> DataFrame:
        """Join ``skewed_df``, which may have hot keys, to ``lookup_df``, with few rows per key.

        Hot keys are salted in ``skewed_df`` and replicated once per salt value in ``lookup_df``.
        The salt is a hash of the row, so partitioning is deterministic across task retries.
        Floating-point columns are not hashed, because a recomputed sum may differ slightly.
        Duplicate rows get the same salt, so aggregate or deduplicate first if there can be many.
        Pass the resulting row count as ``n_rows``, if known, to limit the rows per task.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would return the repeated rows")
        keys = key_list(on)
        if self and skewed_df.select(keys).dtypes != lookup_df.select(keys).dtypes:
            raise TypeError(f"{keys} must have equal types on both sides to hash alike")
        salt_cols = [
            name for name, dtype in skewed_df.dtypes if dtype not in ("float", "double")
        ]
        salted, replicated = (
            repartition_for_row_count(side, self.salted_keys(keys), n_rows)
            for side in (
                self.salted(skewed_df, keys, salt_cols),
                self.repeated(lookup_df, keys),
            )
        )
        joined = salted.join(replicated, self.salted_keys(keys), how)
        return joined.drop("_salt") if self else joined


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, salting any hot keys detected in ``skewed_df``."""
    return HotKeys.find(skewed_df, on).join(skewed_df, lookup_df, on, how)
