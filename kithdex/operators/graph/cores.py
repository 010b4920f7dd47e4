"""K-core decomposition: the largest k for which each user is in a subgraph of minimum degree k.

Upper bounds are tightened iteratively, which is enough for most graphs. Long chains converge too
slowly, so the remainder is resolved by peeling: every user starts as a candidate for each level k
up to their bound, with ``support`` counting the friends who are also candidates. Candidates with
support below k are removed, and their friends' support is decremented. All levels are peeled in
parallel, and a level is finalized as soon as it is stable.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from kithdex.operators.graph.components import component_labels
from kithdex.operators.graph.core_bounds import core_bounds
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.links import PAIR, both_directions, canonical_pair_columns
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.sets import SetTable
from kithdex.plans.skew import skew_join

# Tightening bounds is much cheaper than peeling, so allow this many steps per peeling iteration.
_STEPS_PER_ITERATION = 8


def _edges_with_max_level(graph: FriendGraph, bounds: DataFrame) -> DataFrame:
    """Return each edge with the ``highest`` level at which both endpoints are candidates."""
    edges_with_bounds = graph.friendships_with(bounds)
    max_level = least("bound_a", "bound_b").alias("highest")
    return both_directions(materialize(edges_with_bounds.select(*PAIR, max_level)))


def _candidates(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy("user_id", "highest")
        .count()
        .withColumn("level", explode(sequence(lit(1), "highest")))
        .groupBy("user_id", "level")
        .agg(F.sum("count").alias("support"))
    )


def _has_insufficient_support() -> Column:
    return col("support") < col("level")


def _peel_candidates(candidates: DataFrame, edge_sets: SetTable) -> DataFrame:
    """Remove candidates with insufficient support and decrement their friends' support."""
    # A hub is removed from many levels at once. Only update friends whose bounds reach them.
    removed = (
        candidates.filter(_has_insufficient_support())
        .groupBy("user_id")
        .agg(F.min("level").alias("lowest"), collect_list("level").alias("levels"))
    )
    decrements = (
        edge_sets.fan_out(removed, "user_id", "tie")
        .filter(col("lowest") <= col("tie.highest"))
        .withColumn("level", explode("levels"))
        .filter(col("level") <= col("tie.highest"))
    )
    return (
        candidates.filter(~_has_insufficient_support())
        .union(decrements.select("tie.friend_id", "level", lit(-1)))
        .groupBy("user_id", "level")
        .agg(
            F.sum("support").alias("support"),
            (F.max("support") > 0).alias("is_candidate"),
        )
        .filter("is_candidate")
        .drop("is_candidate")
    )


def _cascade_removals(candidates: DataFrame, edge_sets: SetTable) -> DataFrame:
    """Set support to zero for candidates that cascading removals are certain to eliminate.

    A candidate with no excess support is removed as soon as one friend is, so a connected component
    of them can be removed at once. Peeling it would take iterations proportional to its diameter.
    """
    at_risk = candidates.filter(col("support") <= col("level")).select(
        "level", "user_id"
    )
    neighbours = (
        edge_sets.fan_out(at_risk, "user_id", "tie")
        .filter(col("level") <= col("tie.highest"))
        .filter(col("user_id") < col("tie.friend_id"))
        .select("level", *canonical_pair_columns("user_id", "tie.friend_id"))
    )
    pairs = skew_join(
        neighbours, at_risk.toDF("level", "user_b"), ["level", "user_b"], "left_semi"
    )
    labels = component_labels(materialize(pairs), ["level"])
    labelled = materialize(candidates.join(labels, ["user_id", "level"]))
    unstable_components = (
        labelled.filter(_has_insufficient_support()).select("level", "label").distinct()
    )
    to_remove = skew_join(
        labelled, unstable_components, ["level", "label"], "left_semi"
    )
    return (
        candidates.union(to_remove.select("user_id", "level", lit(0)))
        .groupBy("user_id", "level")
        .agg(F.min("support").alias("support"))
    )


def core_numbers(graph: FriendGraph, cascade_every: int = 48) -> DataFrame:
    """Compute the exact ``core_number`` of each user with friends, iterating until convergence.

    The bounds alone usually converge on a social graph without long chains. Otherwise, peeling
    removes whole chains at once in the first iteration and every ``cascade_every`` iterations.
    """
    bounds, converged = core_bounds(graph, _STEPS_PER_ITERATION * cascade_every)
    if converged:
        return graph.degrees.join(bounds.toDF("user_id", "core_number"), "user_id")
    # There are at most sqrt(2 * friendships) levels, so these sets are small.
    level_metrics = {
        "present": collect_set("level"),
        "unstable": collect_set(when(_has_insufficient_support(), col("level"))),
    }
    edges = _edges_with_max_level(graph, bounds)
    edge_sets = SetTable(
        edges.withColumn("tie", struct("friend_id", "highest")), "user_id", "tie"
    )
    state = Stage.save(_candidates(edges), **level_metrics)
    cores, iteration = [], 0
    while unstable_levels := state.measures["unstable"]:
        is_unstable = col("level").isin(unstable_levels)
        candidates = state.rows.filter(is_unstable)
        if iteration % cascade_every == 0:
            candidates = materialize(_cascade_removals(candidates, edge_sets))
        iteration += 1
        next_state = Stage.save(
            _peel_candidates(candidates, edge_sets), **level_metrics
        )
        if len(unstable_levels) < len(state.measures["present"]):
            cores.append(state.rows.filter(~is_unstable))
        else:
            state.discard()
        state = next_state
    members = reduce(DataFrame.union, cores, state.rows)
    max_levels = members.groupBy("user_id").agg(F.max("level").alias("core_number"))
    return graph.degrees.join(max_levels, "user_id")
