"""Connected components by randomised contraction (Bögeholz et al., ICDE 2020).

In each pass, every user points to the node with the lowest hash among their neighbours and
themself, and takes the node two pointers away as their label. Nodes with the same label are then
contracted. The graph shrinks by a constant factor, so the number of passes is logarithmic even for
a long chain.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.graph.triangles import TRIANGLE_VERTICES, triangles
from kithdex.operators.links import LINK, PAIR, both_directions, canonical_pair_columns
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import HotKeys, skew_join, estimate_task_count

# Reusing a seed lets a large group absorb its neighbours. Reseeding escapes poor hash orderings.
_PASSES_PER_SEED = 4


def _choose_groups(
    pairs: DataFrame, scope: Sequence[str], seed: int, hot: HotKeys
) -> DataFrame:
    user_hash, friend_hash = (xxhash64(lit(seed), endpoint) for endpoint in LINK)
    min_hash_id = when(user_hash <= F.min(friend_hash), col("user_id")).otherwise(
        min_by("friend_id", friend_hash)
    )
    pointers = (
        both_directions(pairs)
        .groupBy(*scope, "user_id")
        .agg(min_hash_id.alias("target"))
    )
    next_pointers = pointers.toDF(*scope, "target", "label")
    return hot.join(pointers, next_pointers, [*scope, "target"]).drop("target")


def _contract_graph(
    pairs: DataFrame, scope: Sequence[str], pass_no: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass and return each user's group and the edges between groups."""
    hot = HotKeys.find(pairs, [*scope, "user_id"], both_directions)
    groups = materialize(_choose_groups(pairs, scope, pass_no // _PASSES_PER_SEED, hot))
    for endpoint in PAIR:
        labels = groups.withColumnRenamed("user_id", endpoint)
        pairs = (
            hot.join(pairs, labels, [*scope, endpoint])
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    cross_group_edges = pairs.filter(col("user_a") != col("user_b"))
    return (
        groups,
        cross_group_edges.select(*scope, *canonical_pair_columns(*PAIR)).distinct(),
    )


def component_labels(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Assign each ``user_id`` in ``pairs`` a ``label``, the id of its component's representative.

    Rows with different ``scope`` values belong to separate graphs, which are processed together.
    Ids may be of any orderable type.
    """
    groups, edges = _contract_graph(pairs, scope, pass_no=0)
    groups_by_pass = [groups]
    remaining = Stage.save(edges)
    while remaining.n_rows:
        groups, edges = _contract_graph(remaining.rows, scope, len(groups_by_pass))
        groups_by_pass.append(groups)
        remaining = remaining.advance(edges)
    labels = groups_by_pass.pop()
    for groups in reversed(groups_by_pass):
        final_labels = labels.withColumnRenamed("label", "final").withColumnRenamed(
            "user_id", "label"
        )
        labels = skew_join(groups, final_labels, [*scope, "label"], "left").select(
            *scope, "user_id", coalesce("final", "label").alias("label")
        )
    return labels


def friend_components(graph: FriendGraph) -> DataFrame:
    """Return each user's component id (lowest member id) and size. Isolated users are singletons."""
    labelled = materialize(
        graph.users.join(component_labels(graph.friendships), "user_id", "left").select(
            "user_id", coalesce("label", "user_id").alias("label")
        )
    )
    components = labelled.groupBy("label").agg(
        F.min("user_id").alias("component_id"), count("*").alias("component_size")
    )
    return skew_join(labelled, components, "label").drop("label")


def _label_components_locally(ego_edges: DataFrame, n_tasks: int) -> DataFrame:
    """Compute :func:`component_labels` per ``owner_id`` in one shuffle, for small ego networks."""

    def label_partition(edges: pa.Table) -> pa.Table:
        owners, owner_idx = np.unique(edges["owner_id"], return_inverse=True)
        users, user_idx = np.unique(
            np.append(edges["user_a"], edges["user_b"]), return_inverse=True
        )
        composite_keys = np.tile(owner_idx, 2) * len(users) + user_idx
        nodes, endpoints = np.unique(composite_keys, return_inverse=True)
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        user_ids = users[nodes % len(users)]
        return pa.table(
            [owners[nodes // len(users)], user_ids, user_ids[roots]], schema.names
        )

    schema = ego_edges.toDF("owner_id", "user_id", "label").schema
    keyed_edges = ego_edges.withColumn(
        "part", pmod(xxhash64("owner_id"), lit(n_tasks)).cast("int")
    )
    return (
        keyed_edges.repartitionById(n_tasks, "part")
        .groupBy("part")
        .applyInArrow(label_partition, schema)
    )


def friend_circles(graph: FriendGraph) -> DataFrame:
    """Split each user's friends into circles that are connected without passing through the user.

    A triangle adds one edge to the ego network of each of its vertices. A non-hub user's edges are
    processed in a single task. The edges of all hubs are processed as one distributed graph.
    """
    edge_structs = [
        struct(
            col(owner).alias("owner_id"),
            *canonical_pair_columns(*(c for c in TRIANGLE_VERTICES if c != owner))
        )
        for owner in TRIANGLE_VERTICES
    ]
    ego_edges = materialize(triangles(graph).select(inline(array(*edge_structs))))
    hubs = HotKeys.find(ego_edges, "owner_id")
    is_hub = hubs.contains("owner_id")
    join_key = ["owner_id", "user_id"]
    labels = _label_components_locally(
        ego_edges.filter(~is_hub),
        estimate_task_count(ego_edges.sparkSession, ego_edges.count()),
    )
    if hubs:
        labels = labels.unionByName(
            component_labels(materialize(ego_edges.filter(is_hub)), ["owner_id"])
        )
    return (
        graph.edges.toDF(*join_key)
        .join(labels, join_key, "left")
        .groupBy("owner_id", coalesce("label", "user_id"))
        .agg(F.min("user_id").alias("circle_id"), count("*").alias("n_members"))
        .select(col("owner_id").alias("user_id"), "circle_id", "n_members")
    )
