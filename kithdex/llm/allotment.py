"""Assign each entity a unique, format-preserving surrogate that matches no real value.

Candidates are sampled with a keyed hash until an unused one is found. If all of an entity's many
candidates collide, its format is marked as *crowded*: it has few more values than there are
entities. The unused values of a crowded format are enumerated, permuted by the key and assigned in
order. Only entities that are still unassigned fall back to another format.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    sha2,
    when,
    xxhash64,
)

from kithdex.llm import formats, names
from kithdex.llm.check_digits import with_iban_digits, with_luhn_digit
from kithdex.llm.corpus import bind
from kithdex.plans.ordered import number_rows
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import shuffle_partitions

_INITIAL_DRAWS = 2
# With a quarter of a format's values in use, the probability that all draws collide is below 1e-14.
_RETRY_DRAWS = 24
_VALUES_PER_ROW = 4096

_ENTITY_KEY = ["kind", "identity"]
_SURROGATE_JOIN_KEY = ["kind", "surrogate"]
_FORMAT_KEY = ["kind", "format"]


def _keyed_hash(key: Column, *columns: str) -> Column:
    return sha2(concat(key, sha2(concat_ws("\0", key, *columns), 256)), 256)


def _make_valid_surrogate(value: Column) -> Column:
    """Fix the check digits of ``value``. Return null for a spelling variant of another name."""
    kind = col("kind")

    def apply_kind_rules(raw: Column) -> Column:
        return (
            when(kind == "card", with_luhn_digit(raw))
            .when(kind == "iban", with_iban_digits(raw))
            .when((kind != "name") | (names.stem(raw) == raw), raw)
        )

    return bind(value, apply_kind_rules).alias("surrogate")


def _filter_available(candidates: DataFrame, used: DataFrame) -> DataFrame:
    return (
        materialize(candidates)
        .dropna(subset="surrogate")
        .join(used, _SURROGATE_JOIN_KEY, "left_anti")
    )


def _propose_random_surrogates(
    pending: DataFrame, used: DataFrame, key: Column, attempt: int
) -> DataFrame:
    """Return each entity with its first unused random candidate, or null if there is none."""
    n_draws = _RETRY_DRAWS if attempt else _INITIAL_DRAWS
    value = formats.sample_value(
        col("format"), partial(xxhash64, "seed", lit(attempt), "draw")
    )
    candidates = (
        pending.withColumn("seed", _keyed_hash(key, *_ENTITY_KEY))
        .withColumn("draw", explode(sequence(lit(1), lit(n_draws))))
        .select(*_ENTITY_KEY, "draw", _make_valid_surrogate(value))
    )
    available = _filter_available(candidates, used).filter("surrogate != identity")
    first_available = available.groupBy(_ENTITY_KEY).agg(
        min_by("surrogate", "draw").alias("surrogate")
    )
    return pending.join(first_available, _ENTITY_KEY, "left")


def _assign_enumerated_surrogates(
    pending: DataFrame, used: DataFrame, key: Column
) -> DataFrame:
    """Return each entity with a distinct unused value, or null if its format is exhausted."""

    def rank_by_hash(df: DataFrame, column: str) -> DataFrame:
        ranked = materialize(
            df.withColumn("rank", _keyed_hash(key, *_FORMAT_KEY, column))
        )
        return number_rows(ranked, "seat", order=["rank"], within=_FORMAT_KEY).drop(
            "rank"
        )

    last_index = col("n_values") - 1
    chunk_start = col("first")
    indices = sequence(
        chunk_start, least(chunk_start + _VALUES_PER_ROW - 1, last_index)
    )
    candidates = (
        pending.select(
            *_FORMAT_KEY, formats.count_format_values(col("format")).alias("n_values")
        )
        .distinct()
        .withColumn(
            "first", explode(sequence(lit(0), last_index, lit(_VALUES_PER_ROW)))
        )
        .repartition(shuffle_partitions(pending.sparkSession), *_FORMAT_KEY, "first")
        .withColumn("number", explode(indices))
        .select(
            *_FORMAT_KEY,
            _make_valid_surrogate(formats.value_at_index(col("format"), col("number"))),
        )
    )
    available = rank_by_hash(_filter_available(candidates, used), "surrogate")
    return (
        rank_by_hash(pending, "identity")
        .join(available, [*_FORMAT_KEY, "seat"], "left")
        .drop("seat")
    )


def _prepare_retries(proposals: DataFrame, attempt: int) -> Stage:
    """Stage the rejected entities with their format and flags updated for the next attempt."""
    has_no_candidate = isnull("surrogate")
    was_crowded = col("is_crowded")
    is_exhausted = has_no_candidate & was_crowded
    current = col("format")
    relaxed = col("looser")
    fallback = when(relaxed != current, relaxed).otherwise(
        formats.extend_format(current)
    )
    rejected = proposals.filter("NOT granted").withColumn(
        "looser", formats.relax_format(current)
    )
    return Stage.save(
        rejected.select(
            *_ENTITY_KEY,
            when(is_exhausted, fallback).otherwise(current).alias("format"),
            (col("in_format") & ~(is_exhausted & (relaxed == current))).alias(
                "in_format"
            ),
            when(was_crowded, ~is_exhausted)
            .otherwise(has_no_candidate & (attempt > 0))
            .alias("is_crowded"),
        ),
        n_crowded=count_if("is_crowded"),
    )


def assign_surrogates(
    entities: DataFrame, real_values: DataFrame, key: Column
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct row of ``kind, identity, format``.

    Within a kind, surrogates are unique and never match an ``identity`` in ``real_values``. If a
    format is exhausted, a longer surrogate is assigned and ``in_format`` is false.
    """
    initial_flags = {"in_format": lit(True), "is_crowded": lit(False)}
    pending = entities.select(*_ENTITY_KEY, "format").withColumns(initial_flags)
    n_crowded = 0
    used = real_values = real_values.select(_ENTITY_KEY).toDF(*_SURROGATE_JOIN_KEY)
    # Partition null surrogates by identity to avoid skew, since there may be very many of them.
    window = Window.partitionBy(
        *_SURROGATE_JOIN_KEY, when(isnull("surrogate"), col("identity"))
    )
    is_granted = isnotnull("surrogate") & (
        row_number().over(window.orderBy("identity")) == 1
    )
    attempt_stages = []
    for attempt in count():
        proposals = _propose_random_surrogates(
            pending.filter("NOT is_crowded"), used, key, attempt
        )
        if n_crowded:
            proposals = proposals.unionByName(
                _assign_enumerated_surrogates(pending.filter("is_crowded"), used, key)
            )
        resolved = Stage.save(
            proposals.withColumn("granted", is_granted), n_granted=count_if("granted")
        )
        attempt_stages.append(resolved)
        granted = Stage.read_together(attempt_stages).filter("granted")
        if resolved.measures["n_granted"] == resolved.n_rows:
            return granted.select(*_ENTITY_KEY, "surrogate", "in_format")
        retries = _prepare_retries(resolved.rows, attempt)
        pending = retries.rows
        n_crowded = retries.measures["n_crowded"]
        used = real_values.union(granted.select(_SURROGATE_JOIN_KEY))
