"""Cluster near duplicates with MinHash LSH, Bayesian pruning and exact Jaccard verification.

Candidate pairs are never shuffled. Documents with identical shingle sets become one node, and nodes
are compared within tiles of bounded size, which emit only enough edges to connect them.

1. Each node is assigned to one tile of its home bucket, the largest LSH bucket it belongs to. The
   bucket's most central node is replicated to all of those tiles, which connects a cluster of any
   size in linear time.
2. A bucket that still spans several tiles and components is unresolved. Its nodes are compared
   again only if they share enough shingles with other components to possibly reach the threshold.
   That bound is exact, and it rules out documents that merely quote the same passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from kithdex.llm import batches, spread
from kithdex.llm.corpus import doc_id, doc_key
from kithdex.llm.minhash import MinHasher
from kithdex.operators.graph.components import component_labels
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import HotKeys

# Tiles are sized by load: a node's shingle count, with a minimum of _MIN_LOAD.
_MIN_LOAD = 1 << 11
_HOME_TILE_LOAD = 1 << 17
_BLOCK_LOAD = 1 << 20
_LARGE_TILE_BYTES = 1 << 20

_SKETCH_SCHEMA = "n_shingles BIGINT, set_id BINARY, bands ARRAY<BIGINT>"
_FEATURE_SCHEMA = (
    "n_shingles BIGINT, shingles BINARY, signature BINARY, bands ARRAY<BIGINT>"
)


def _link_tile(hasher: MinHasher, tile: pa.Table) -> pa.Table:
    """Return edges from each ``probes`` row to similar ``target`` rows in other components."""
    tile = tile.sort_by([("centrality", "descending")])
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    is_pending_target = tile["target"].to_numpy().copy()
    bands = batches.list_array_to_matrix(tile["bands"])
    signatures = batches.flatten_bytes(tile["signature"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    shingle_bytes, byte_offsets = batches.flatten_bytes(
        tile["shingles"].combine_chunks()
    )
    unique_shingles, shingle_ids = np.unique(
        shingle_bytes.view(np.uint64), return_inverse=True
    )
    starts = byte_offsets[:-1] // unique_shingles.itemsize
    sizes = np.diff(byte_offsets) // unique_shingles.itemsize
    probe_by_shingle = np.full(len(unique_shingles), -1, np.int32)
    edges = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        is_pending_target[probe] = False
        candidates = np.flatnonzero(is_pending_target & (labels != labels[probe]))
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        candidates = hasher.survivors(signatures, probe, candidates)
        if not len(candidates):
            continue
        probe_by_shingle[shingle_ids[starts[probe] : starts[probe] + sizes[probe]]] = (
            probe
        )
        is_shared = (
            probe_by_shingle[
                shingle_ids[
                    batches.concat_ranges(starts[candidates], sizes[candidates])
                ]
            ]
            == probe
        )
        intersection_sizes = np.add.reduceat(
            is_shared,
            batches.lengths_to_offsets(sizes[candidates])[:-1],
            dtype=np.int64,
        )
        matches = candidates[
            hasher.reaches_threshold(
                intersection_sizes, sizes[candidates] + sizes[probe]
            )
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        edges += [(nodes[probe], node) for node in nodes[matches[first_indices]]]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )


def _links(tile_assignments: DataFrame, hasher: MinHasher) -> Stage:
    def find_edges(tile: pa.Table) -> pa.Table:
        edges = _link_tile(hasher, tile)
        if tile.nbytes > _LARGE_TILE_BYTES:
            batches.release_memory()
        return edges

    return Stage.save(
        tile_assignments.groupBy("tile").applyInArrow(
            find_edges, "node BIGINT, other BIGINT"
        )
    )


def _label_components(*edge_stages: Stage) -> DataFrame:
    edges = Stage.read_together(edge_stages).toDF("user_a", "user_b")
    return materialize(component_labels(edges).withColumnRenamed("user_id", "node"))


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _assign_split(home: str, load: Column, capacity: int) -> Column:
    """Return a salted key that splits a home bucket into parts with a load near ``capacity``."""
    return xxhash64(home, pmod(xxhash64("node"), ceil(load / capacity)))


def _bucket_members(nodes: Stage, hasher: MinHasher) -> tuple[DataFrame, HotKeys]:
    """Return one row per (bucket, node), excluding singleton buckets, and the hot bucket keys."""

    def explode_buckets(df: DataFrame) -> DataFrame:
        load = greatest("n_shingles", lit(_MIN_LOAD)).alias("load")
        return df.select("node", load, explode("bands").alias("bucket"))

    hot = spread.detect_hot_keys(
        nodes.rows, "bucket", nodes.n_rows * hasher.n_bands, explode_buckets
    )
    members = spread.with_totals(
        explode_buckets(nodes.rows), "bucket", hot, size=count("*"), total=F.sum("load")
    )
    node_window = Window.partitionBy("node")
    member_stats = members.filter("size > 1").withColumns(
        {
            "largest": F.max(struct("size", "bucket", "total")).over(node_window),
            "centrality": F.sum("size").over(node_window),
        }
    )
    tile = _assign_split("largest.bucket", col("largest.total"), _HOME_TILE_LOAD).alias(
        "tile"
    )
    home = col("largest.bucket").alias("home")
    return (
        materialize(
            member_stats.select("bucket", "node", "load", "centrality", home, tile)
        ),
        hot,
    )


def _compute_candidate_features(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Recompute signatures and full shingle sets, only for nodes that have a candidate match."""
    home_members = members.filter("bucket = home").select("node")
    candidate_keys = Stage.save(
        nodes.select("node", "doc_key").join(home_members, "node")
    )
    texts = docs.select(doc_key(), "text").join(
        spread.broadcast_if_small(candidate_keys), "doc_key"
    )
    sketches = batches.map_texts(texts, ["node"], hasher.sketch, _FEATURE_SCHEMA)
    return materialize(sketches.dropDuplicates(["node"]))


def _assign_local_tiles(members: DataFrame, features: DataFrame) -> DataFrame:
    home_members = members.filter("bucket = home")
    pivots = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("pivot")
    )
    tile_pivots = (
        home_members.select("bucket", "tile").distinct().join(pivots, "bucket")
    )
    tile_assignments = home_members.select("tile", "centrality", "node").union(
        tile_pivots.select("tile", "pivot.*")
    )
    return spread.join_wide_rows(
        Stage.save(tile_assignments.distinct()), features, "node"
    ).withColumns({"label": col("node"), "probes": lit(True), "target": lit(True)})


def _unresolved_members(members: DataFrame, labels: DataFrame, hot: HotKeys) -> Stage:
    """Return the members of buckets containing a pair that is neither compared nor connected."""
    member_stats = spread.with_totals(
        _with_labels(members, labels),
        "bucket",
        hot,
        first_label=F.min("label"),
        last_label=F.max("label"),
        first_tile=F.min("tile"),
        last_tile=F.max("tile"),
    )
    unresolved = member_stats.filter(
        "first_label != last_label AND first_tile != last_tile"
    )
    return Stage.save(
        unresolved.select("bucket", "node", "label", "load", "centrality", "home")
    )


def _filter_link_candidates(
    unresolved: DataFrame, features: DataFrame, hasher: MinHasher
) -> Stage:
    """Select the nodes that could still gain an edge and partition them into blocks.

    At threshold ``t``, two similar sets each share at least a fraction ``t`` of their shingles, and
    the smaller at least ``2t / (1 + t)``. Only nodes that could be the smaller set need to probe.
    """

    @arrow_udf("ARRAY<BIGINT>")
    def unpack(shingles: pa.Array) -> pa.Array:
        shingle_bytes, byte_offsets = batches.flatten_bytes(shingles)
        return batches.list_array(
            shingle_bytes.view(np.int64), byte_offsets // np.int64().itemsize
        )

    def explode_shingles(df: DataFrame) -> DataFrame:
        return df.select(
            "node", "label", explode_outer(unpack("shingles")).alias("shingle")
        )

    nodes = Stage.save(unresolved.drop("bucket").distinct())
    shingle_sets = Stage.save(
        spread.join_wide_rows(nodes, features, "node").select(
            "node", "label", "shingles", "n_shingles"
        ),
        n_shingles=F.sum("n_shingles"),
    )
    hot = spread.detect_hot_keys(
        shingle_sets.rows,
        "shingle",
        shingle_sets.measures["n_shingles"],
        explode_shingles,
    )
    node_shingles = spread.with_totals(
        explode_shingles(shingle_sets.rows),
        "shingle",
        hot,
        first=F.min("label"),
        last=F.max("label"),
    )
    numerator, denominator = hasher.threshold.as_integer_ratio()
    n_cross_component = count_if(col("first") != col("last"))
    n_shingles = count("*")
    role_flags = node_shingles.groupBy("node").agg(
        (n_cross_component * denominator >= n_shingles * numerator).alias("contends"),
        (
            n_cross_component * (numerator + denominator) >= n_shingles * 2 * numerator
        ).alias("probes"),
    )
    candidates = Stage.save(nodes.rows.join(role_flags.filter("contends"), "node"))
    loads = spread.with_totals(
        candidates.rows,
        "home",
        spread.detect_stage_hot_keys(candidates, "home"),
        of_targets=F.sum("load"),
        of_probes=F.sum(when(col("probes"), col("load"))),
    )
    assign_block = partial(_assign_split, "home", capacity=_BLOCK_LOAD)
    return Stage.save(
        loads.select(
            "node",
            "label",
            "centrality",
            when(col("probes"), assign_block(col("of_probes"))).alias("probe_block"),
            assign_block(col("of_targets")).alias("target_block"),
        )
    )


def _assign_unresolved_tiles(
    unresolved: DataFrame, features: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Build a tile per probe/target block pair that spans components in an unresolved bucket."""
    candidates = _filter_link_candidates(unresolved, features, hasher)
    candidate_members = unresolved.select("bucket", "node").join(
        candidates.rows, "node"
    )

    def aggregate_blocks(side: str) -> DataFrame:
        unique_label = when(F.min("label") == F.max("label"), F.min("label"))
        by_block = candidate_members.dropna(subset=f"{side}_block").groupBy(
            "bucket", f"{side}_block"
        )
        return by_block.agg(unique_label.alias(f"{side}_label"))

    block_pairs = aggregate_blocks("probe").join(aggregate_blocks("target"), "bucket")
    tiles = materialize(
        block_pairs.filter("(probe_label = target_label) IS NOT TRUE")
        .select("probe_block", "target_block")
        .distinct()
        .withColumn("tile", xxhash64("probe_block", "target_block"))
    )
    candidate_features = spread.join_wide_rows(candidates, features, "node")

    def assign_tiles(side: str) -> DataFrame:
        tile_assignments = candidate_features.join(
            tiles.select("tile", f"{side}_block"), f"{side}_block"
        )
        role_flags = {"probes": lit(side == "probe"), "target": lit(side == "target")}
        return tile_assignments.drop("probe_block", "target_block").withColumns(
            role_flags
        )

    return assign_tiles("probe").unionByName(assign_tiles("target"))


def _node_labels(docs: DataFrame, nodes: Stage, hasher: MinHasher) -> DataFrame:
    members, hot = _bucket_members(nodes, hasher)
    features = _compute_candidate_features(docs, nodes.rows, members, hasher)
    local_edges = _links(_assign_local_tiles(members, features), hasher)
    labels = _label_components(local_edges)
    unresolved = _unresolved_members(members, labels, hot)
    if not unresolved.n_rows:
        return labels
    cross_tile_edges = _links(
        _assign_unresolved_tiles(unresolved.rows, features, hasher), hasher
    )
    return (
        _label_components(local_edges, cross_tile_edges)
        if cross_tile_edges.n_rows
        else labels
    )


def near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 2e-6,
) -> DataFrame:
    """Group documents into connected components over edges of Jaccard similarity >= ``threshold``.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle uses
    all its words as a single shingle; a null or blank text has no shingles and forms its own
    component. Every edge is verified on the full shingle sets, and any given edge is missed with
    probability at most ``miss_probability``. Texts are never truncated, and empty input produces
    no rows.

    Returns every input row, including duplicates, as ``doc_id``, ``doc_key``, ``n_shingles``,
    ``component_id`` (the component's smallest id, or null if all its ids are null) and ``kept``
    (whether the row's id equals ``component_id``, compared null-safely).
    """
    hasher = MinHasher.tuned(threshold, shingle_words, miss_probability)
    sketches = Stage.save(
        batches.map_texts(docs, [doc_id(), doc_key()], hasher.sketch, _SKETCH_SCHEMA)
    )
    representative_cols = [
        first(name).alias(name) for name in ("doc_key", "n_shingles", "bands")
    ]
    by_set = sketches.rows.filter("n_shingles > 0").groupBy("set_id")
    distinct_sets = by_set.agg(F.min("doc_id").alias("id"), *representative_cols)
    nodes = Stage.save(distinct_sets.withColumn("node", monotonically_increasing_id()))
    labels = _node_labels(docs, nodes, hasher)
    labelled_nodes = Stage.save(
        _with_labels(nodes.rows.select("node", "set_id", "id"), labels)
    )
    components = spread.with_totals(
        labelled_nodes.rows,
        "label",
        spread.detect_stage_hot_keys(labelled_nodes, "label"),
        smallest=F.min("id"),
    )
    component_id = coalesce("smallest", "doc_id")
    return (
        spread.detect_stage_hot_keys(sketches, "set_id")
        .join(
            sketches.rows.drop("bands"),
            components.select("set_id", "smallest"),
            "set_id",
            "left",
        )
        .select(
            "doc_id",
            "doc_key",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
    )
