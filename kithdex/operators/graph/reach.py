"""Seed user selection for announcements, using greedy maximum coverage of the friendship graph.

A user's marginal gain never increases as others are selected (Minoux, 1978), so one pass over the
graph can select many users. Uncovered users are grouped and counted by which top candidates cover
them. These counts give each candidate's exact gain after any selections among the candidates. A
batch ends when the best candidate ranks below the best non-candidate's gain from before the pass.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    col,
    count,
    lit,
    when,
)

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.plans.scratch import Stage

_CONTENDERS = 512
# Above this many groups, retry with half as many candidates. Sixteen candidates always fit.
_MOST_GROUPS = 1 << 16
_WORD_BITS = 64
_SCHEMA = "place BIGINT, user_id BIGINT, n_new BIGINT, n_reached BIGINT"


def _build_coverage_bitmaps(uncovered: DataFrame, candidates: list[int]) -> DataFrame:
    """Return a bitmap per candidate subset, with the ``count`` covered by exactly that subset."""
    bit_index = (
        array_position(lit(candidates).cast("array<bigint>"), col("user_id")) - 1
    )
    mask = call_function("shiftleft", lit(1).cast("bigint"), col("seat") % _WORD_BITS)
    words = [
        bit_or(
            when(col("seat").between(offset, offset + _WORD_BITS - 1), mask).otherwise(
                0
            )
        )
        for offset in range(0, len(candidates), _WORD_BITS)
    ]
    return (
        uncovered.filter(col("user_id").isin(candidates))
        .withColumn("seat", bit_index.cast("int"))
        .groupBy("friend_id")
        .agg(array(*words).alias("bitmap"))
        .groupBy("bitmap")
        .count()
    )


def _select_greedy_batch(uncovered: DataFrame, max_users: int) -> list[tuple[int, int]]:
    """Select the next 1 to ``max_users`` users, returning each id with its marginal gain."""
    gains = uncovered.groupBy("user_id").agg((-count("*")).alias("loss"))
    top_users = (
        gains.select("loss", "user_id").orderBy("loss", "user_id").take(_CONTENDERS + 1)
    )
    n_candidates = _CONTENDERS
    while True:
        candidates = sorted(row.user_id for row in top_users[:n_candidates])
        groups = _build_coverage_bitmaps(uncovered, candidates).take(_MOST_GROUPS + 1)
        if len(groups) <= _MOST_GROUPS:
            break
        n_candidates //= 2
    non_candidates = top_users[n_candidates:]
    bitmaps, sizes = (np.array(column, "<i8") for column in zip(*groups))
    coverage = np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(
        bool
    )
    marginal_gains = np.einsum("g,gc->c", sizes, coverage)
    selected = []
    while len(selected) < max_users and marginal_gains.any():
        best = marginal_gains.argmax()
        if non_candidates and (-marginal_gains[best], candidates[best]) > tuple(
            non_candidates[0]
        ):
            break
        selected.append((candidates[best], int(marginal_gains[best])))
        covered = coverage[:, best]
        marginal_gains -= np.einsum("g,gc->c", sizes[covered], coverage[covered])
        sizes[covered] = 0
    return selected


def select_max_coverage_users(graph: FriendGraph, max_users: int = 100) -> DataFrame:
    """Greedily select users, each time picking the one who covers the most uncovered users.

    Users cover themselves and their friends, and ties are broken by lowest id. Selection stops
    early once every user with a friend is covered. Each row has the rank (``place``), ``user_id``,
    marginal gain (``n_new``) and cumulative coverage (``n_reached``).
    """
    uncovered = Stage.save(
        graph.edges.union(graph.degrees.select("user_id", "user_id"))
    )
    selected: dict[int, int] = {}
    while uncovered.n_rows and len(selected) < max_users:
        selected.update(_select_greedy_batch(uncovered.rows, max_users - len(selected)))
        if len(selected) < max_users:
            covered = uncovered.rows.filter(col("user_id").isin(*selected)).select(
                "friend_id"
            )
            remaining = graph.hubs.join(
                uncovered.rows, covered.distinct(), "friend_id", "left_anti"
            )
            uncovered = uncovered.advance(remaining)
    uncovered.discard()
    rows = zip(
        range(1, max_users + 1),
        selected,
        selected.values(),
        accumulate(selected.values()),
    )
    return graph.links.sparkSession.createDataFrame(list(rows), _SCHEMA)
