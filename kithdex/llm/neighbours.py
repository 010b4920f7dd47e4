"""Approximate cosine nearest neighbour search over balanced posting lists (Chen et al., 2021).

All vectors start in one root *cell*. A task runs balanced clustering on a bounded sample of a cell
and builds a graph of the centroids. If the cell is small enough, each centroid gets a posting list,
and vectors near a boundary are replicated to several lists. Otherwise the centroids split the cell
recursively into child cells. The index therefore deepens as the table grows, at a stable list size.

A query traverses the graphs top down, keeping centroids within a ratio of the nearest centroid's
distance. The ratio is calibrated against brute-force search to reach a target recall on the data.
All posting lists of a vector are in one cell, so a query scores it once. Large cells are split into
pages and the queries of hot cells into blocks, which bounds the size of every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from kithdex.llm import batches
from kithdex.llm.centroids import CentroidGraph, unit_rows
from kithdex.llm.training import bounded_sample
from kithdex.llm.vectors import is_finite, vec_id
from kithdex.plans.ordered import exclusive_running_sum
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import skew_join
from kithdex.sources.tables import empty_table

_TILE_ROWS = 8192
_MIN_BEAM_WIDTH = 16
_MAX_CENTROIDS = 256
_SAMPLE_ROWS_PER_CENTROID = 12
# A cell with this fraction of its parent's rows is mostly duplicates, so it is not split again.
_UNSPLIT_FRACTION = 0.9
_SAMPLING_RANGE = 1 << 40
# Added to distances to avoid dividing by zero when a vector coincides with a centroid.
_DISTANCE_FLOOR = 0.02
# A matrix product may round equal cosines differently, but by far less than this.
_ROUNDING_TOLERANCE = 1e-9
_GRAPH_SCHEMA = "cell BIGINT, centroids ARRAY<ARRAY<FLOAT>>, edges ARRAY<ARRAY<BIGINT>>, is_leaf BOOLEAN"
_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, n_scored BIGINT"

# Called with a cell's graph, whether the cell is a leaf, and a batch of the rows routed to it.
GraphVisitor = Callable[[CentroidGraph, bool, pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class VectorIndex:
    """A hierarchical index. ``levels`` holds each depth's cell graphs and their cluster ``sizes``.

    ``vectors`` has one row per ``vec_id``, with its ``embedding``, its ``cell`` and its posting
    ``lists`` in that cell, nearest first.
    """

    dimensions: int
    levels: tuple[DataFrame, ...]
    vectors: DataFrame

    @property
    def postings(self) -> DataFrame:
        return self.vectors.select("vec_id", "cell", explode("lists").alias("part"))


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_valid_vector = is_finite() & exists("embedding", lambda x: x != 0)
    valid = df.filter(isnotnull("vec_id") & is_valid_vector)
    return valid.groupBy(vec_id()).agg(F.min("embedding").alias("embedding"))


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two so that squares cannot overflow."""
    vectors = batches.list_array_to_matrix(rows["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unit_rows(_to_scaled_matrix(rows)).astype(np.float32)


def _assign_root_cell(df: DataFrame) -> DataFrame:
    """Add the root ``cell`` and materialize, so the literal is not optimized out of join keys."""
    return materialize(df.withColumn("cell", lit(0).cast("long")))


def _subcell(part: Column) -> Column:
    return xxhash64("cell", part).alias("cell")


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _count_tiles_by_cell(df: DataFrame, name: str) -> DataFrame:
    """Count the tiles needed to hold each cell's rows."""
    return df.groupBy("cell").agg(ceil(count("*") / _TILE_ROWS).alias(name))


def _map_cell_graphs(
    df: DataFrame, graphs: DataFrame, visitor: GraphVisitor, schema: StructType | str
) -> DataFrame:
    """Apply ``visitor`` to each ``cell``'s graph and rows, splitting large cells into pages."""

    def process_page(page: pa.Table, graph_table: pa.Table) -> pa.Table:
        arrays = (
            batches.list_array_to_matrix(graph_table[name][0].values)
            for name in ("centroids", "edges")
        )
        graph = CentroidGraph(*arrays)
        is_leaf = graph_table["is_leaf"][0].as_py()
        row_bytes = graph.centroids[0].nbytes
        return pa.Table.from_batches(
            visitor(graph, is_leaf, chunk.select(columns))
            for batch in page.to_batches()
            for chunk in batches.slice_batch(batch, np.full(len(batch), row_bytes))
        )

    columns = df.columns
    page_counts = materialize(_count_tiles_by_cell(df, "n_pages"))
    pages = skew_join(df, page_counts, "cell").withColumn(
        "page", _hash_bucket("n_pages")
    )
    replicas = graphs.join(page_counts, "cell").withColumn(
        "page", _explode_buckets("n_pages")
    )
    pages, replicas = (
        side.drop("n_pages").groupBy("cell", "page") for side in (pages, replicas)
    )
    return materialize(pages.cogroup(replicas).applyInArrow(process_page, schema))


def _fit_graphs(
    df: DataFrame, cells: DataFrame, list_size: int, max_sample: int
) -> DataFrame:
    """Fit a centroid graph per cell. ``cells`` must have ``n_rows`` and ``divisible`` columns."""
    max_centroids = max(2, min(_MAX_CENTROIDS, max_sample // _SAMPLE_ROWS_PER_CENTROID))

    def fit_cell(sample: pa.Table) -> pa.Table:
        n_lists = -(-sample["n_rows"][0].as_py() // list_size)
        is_leaf = n_lists <= max_centroids or not sample["divisible"][0].as_py()
        # Size child cells at half capacity, so that few of them need splitting again.
        n_clusters = n_lists if is_leaf else -(-2 * n_lists // max_centroids)
        points = _to_unit_vectors(
            sample.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
        )
        graph = CentroidGraph.fit(
            points[:max_sample], min(n_clusters, max_centroids, len(points))
        )
        columns = [
            sample["cell"][:1],
            [list(graph.centroids)],
            [list(graph.edges)],
            [is_leaf],
        ]
        return pa.table(columns, names=["cell", "centroids", "edges", "is_leaf"])

    sample_key = (
        pmod(xxhash64("vec_id", "cell"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    )
    keyed = df.withColumn("draw", sample_key)
    sample = skew_join(keyed, cells, "cell").filter(
        col("draw") * col("n_rows") < max_sample
    )
    return materialize(sample.groupBy("cell").applyInArrow(fit_cell, _GRAPH_SCHEMA))


def build_index(
    embeddings: DataFrame,
    *,
    list_size: int = 256,
    max_replicas: int = 3,
    replica_ratio: float = 1.15,
    max_sample: int = 50_000,
) -> VectorIndex | None:
    """Index every valid row of ``vec_id, embedding``. Returns None if there are no valid rows.

    Rows are dropped if the id or the vector is null, or if the vector is zero, has a null or
    non-finite component, or is not of the most common length. Rows are deduplicated by id, keeping
    the minimum vector. Each cell's centroids are fitted on a uniform sample of at most
    ``max_sample`` of its rows. There is about one posting list per ``list_size`` rows of the table.
    """
    if max_sample < 100:
        raise ValueError("max_sample must be at least 100")
    valid = _assign_root_cell(_clean_embeddings(embeddings))
    length_counts = valid.groupBy(size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return None

    def assign_lists(
        graph: CentroidGraph, is_leaf: bool, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Assign posting lists, skipping centroids closer to a selected one than to the vector."""
        list_ids, distances = graph.search(_to_unit_vectors(batch), _MIN_BEAM_WIDTH)
        ratios = (distances + _DISTANCE_FLOOR) / (distances[:, :1] + _DISTANCE_FLOOR)
        selected = ratios <= replica_ratio
        centroids = graph.centroids[list_ids]
        pair_distances = 1 - centroids @ centroids.transpose(0, 2, 1)
        for rank in range(1, list_ids.shape[1]):
            occluded = selected[:, :rank] & (
                pair_distances[:, rank, :rank] < distances[:, [rank]]
            )
            selected[:, rank] &= ~occluded.any(axis=1)
        selected &= selected.cumsum(axis=1) <= (max_replicas if is_leaf else 1)
        lists = batches.list_array(
            list_ids[selected], batches.lengths_to_offsets(selected.sum(axis=1))
        )
        batch = batch.append_column("lists", lists)
        return batch.append_column("is_leaf", pa.repeat(is_leaf, len(batch)))

    rows = valid.filter(size("embedding") == most_common["length"])
    cells = rows.groupBy("cell").agg(
        count("*").alias("n_rows"), lit(True).alias("divisible")
    )
    schema = StructType(
        [*rows.schema, *StructType.fromDDL("lists ARRAY<BIGINT>, is_leaf BOOLEAN")]
    )
    cells = Stage.save(cells)
    nearest = col("lists")[0]
    levels = []
    leaves = []
    while cells.n_rows:
        graphs = _fit_graphs(rows, cells.rows, list_size, max_sample)
        assigned = _map_cell_graphs(rows, graphs, assign_lists, schema)
        cluster_counts = assigned.groupBy(
            "cell", "is_leaf", nearest.alias("part")
        ).count()
        sizes = map_from_entries(collect_list(struct("part", "count"))).alias("sizes")
        levels.append(
            materialize(graphs.join(cluster_counts.groupBy("cell").agg(sizes), "cell"))
        )
        leaves.append(assigned.filter("is_leaf").drop("is_leaf"))
        parent_fraction = col("count") / F.sum("count").over(Window.partitionBy("cell"))
        cell_stats = {
            "n_rows": col("count"),
            "divisible": parent_fraction < _UNSPLIT_FRACTION,
        }
        child_cells = cluster_counts.filter("NOT is_leaf").withColumns(cell_stats)
        cells = cells.advance(child_cells.select(_subcell(col("part")), *cell_stats))
        rows = assigned.filter("NOT is_leaf").select(
            "vec_id", "embedding", _subcell(nearest)
        )
    return VectorIndex(
        most_common["length"], tuple(levels), reduce(DataFrame.union, leaves)
    )


def _prune_probes(probes: DataFrame, k: int, width: int, max_ratio: float) -> DataFrame:
    """Keep probes within the beam width and distance ratio, plus any needed for ``k`` results."""
    order = ["distance", "cell", "part"]
    by_distance = Window.partitionBy("vec_id").orderBy(*order)
    distance = col("distance") + _DISTANCE_FLOOR
    ratio = greatest("ratio", distance / first(distance).over(by_distance))
    is_near = (row_number().over(by_distance) <= width) & (ratio <= max_ratio)
    is_needed = is_near | (exclusive_running_sum("size", ["vec_id"], order) <= k)
    return probes.withColumns({"ratio": ratio, "is_needed": is_needed}).filter(
        "is_needed"
    )


def _probes(
    index: VectorIndex, queries: DataFrame, k: int, width: int, max_ratio: float
) -> DataFrame:
    """Return the ``cell`` and ``part`` of each list to probe, with its path's maximum ``ratio``."""

    def search_graph(
        graph: CentroidGraph, is_leaf: bool, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        cluster_ids, distances = graph.search(
            _to_unit_vectors(batch), max(width, k + 1)
        )
        is_found = np.isfinite(distances)
        visited = batch.drop_columns("embedding").take(np.nonzero(is_found)[0])
        return visited.append_column(
            "part", pa.array(cluster_ids[is_found])
        ).append_column("distance", pa.array(distances[is_found]))

    schema = "vec_id BIGINT, cell BIGINT, ratio DOUBLE, part BIGINT, distance DOUBLE"
    frontier = queries.withColumn("ratio", lit(1.0))
    leaves = []
    query_vectors = queries.drop("cell")
    for graphs in index.levels:
        visited = _map_cell_graphs(frontier, graphs.drop("sizes"), search_graph, schema)
        visited = skew_join(visited, graphs.select("cell", "is_leaf", "sizes"), "cell")
        visited = visited.withColumn("size", try_element_at("sizes", "part")).drop(
            "sizes"
        )
        leaves.append(visited.filter("is_leaf"))
        children = _prune_probes(
            visited.filter("NOT is_leaf AND size > 0"), k, width, max_ratio
        )
        frontier = query_vectors.join(
            children.select("vec_id", _subcell(col("part")), "ratio"), "vec_id"
        )
    probes = _prune_probes(reduce(DataFrame.union, leaves), k, width, max_ratio)
    return probes.select("vec_id", "cell", "part", "ratio")


def _top_k_matches(
    queries: pa.Table,
    rows: pa.Table | pa.RecordBatch,
    candidates: Iterator[np.ndarray],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` matches. ``candidates`` yields row indices in query order."""
    ids = rows["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(rows)
    norms = np.linalg.norm(vectors, axis=1)
    matches = []
    for query_id, query, indices in zip(
        queries["vec_id"].to_numpy(), _to_scaled_matrix(queries), candidates
    ):
        indices = indices[ids[indices] != query_id]
        # Unlike a matrix product, einsum sums every row the same way, so duplicates tie exactly.
        products = np.einsum("rd,d->r", vectors.take(indices, axis=0), query)
        scores = products / (norms[indices] * np.linalg.norm(query))
        threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        top = np.flatnonzero(scores >= threshold)
        top = top[np.lexsort((ids[indices[top]], -scores[top]))[:k]]
        n_scored = len(indices) * (np.arange(len(top)) == 0)
        matches.append(
            (np.full(len(top), query_id), ids[indices[top]], scores[top], n_scored)
        )
    names = ["query_id", "vec_id", "score", "n_scored"]
    return pa.table(list(map(np.concatenate, zip(*matches))), names=names)


def _probed_candidates(queries: pa.Table, page: pa.Table) -> Iterator[np.ndarray]:
    """Yield the deduplicated indices of the rows in each query's probed ``lists``."""
    list_ids, offsets = batches.flatten_lists(page["lists"])
    sizes = np.bincount(list_ids, minlength=_MAX_CENTROIDS)
    postings = np.repeat(np.arange(len(page)), np.diff(offsets))[
        np.argsort(list_ids, kind="stable")
    ]
    starts = batches.lengths_to_offsets(sizes)
    last_seen = np.empty(len(page), np.int64)
    for probed in (query_lists.values.to_numpy() for query_lists in queries["lists"]):
        candidates = postings[batches.concat_ranges(starts[probed], sizes[probed])]
        positions = np.arange(len(candidates))
        last_seen[candidates] = positions
        yield candidates[last_seen[candidates] == positions]


def _shortlist_candidates(
    queries: pa.Table, batch: pa.RecordBatch, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k + 1`` row indices by matrix product, plus ties within rounding."""
    query_vectors = unit_rows(_to_scaled_matrix(queries))
    vectors = unit_rows(_to_scaled_matrix(batch))
    kth = max(0, len(batch) - k - 1)
    for block in np.array_split(query_vectors, -(-len(query_vectors) // 256)):
        for cosines in block @ vectors.T:
            yield np.flatnonzero(
                cosines >= np.partition(cosines, kth)[kth] - _ROUNDING_TOLERANCE
            )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    by_score = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(by_score).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def _brute_force_search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded sample of queries in one scan of all vectors."""

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            if len(queries):
                yield from _top_k_matches(
                    queries, batch, _shortlist_candidates(queries, batch, k), k
                ).to_batches()

    return _rank_matches(
        vectors.select("vec_id", "embedding").mapInArrow(scan_partition, _MATCH_SCHEMA),
        k,
    )


def _calibrate_search(
    index: VectorIndex, k: int, recall: float, n_trials: int
) -> tuple[int, float]:
    """Find a beam width and the smallest distance ratio that reach ``recall`` on sampled rows."""
    vectors = index.vectors.select("vec_id", "embedding")
    sample = _assign_root_cell(
        bounded_sample(vectors, n_trials, by=["embedding", "vec_id"])
    )
    ground_truth = broadcast(_brute_force_search(vectors, sample.toArrow(), k))
    true_postings = materialize(
        index.postings.join(ground_truth, "vec_id").drop("vec_id")
    )
    width = _MIN_BEAM_WIDTH
    while True:
        probes = _probes(index, sample, k, width, np.inf).withColumnRenamed(
            "vec_id", "query_id"
        )
        joined = true_postings.join(probes, ["query_id", "cell", "part"], "left")
        min_ratios = joined.groupBy("query_id", "rank").agg(F.min("ratio")).collect()
        ratios = [ratio or np.inf for *_, ratio in min_ratios] or [1.0]
        if np.isfinite(ratio := np.quantile(ratios, recall, method="higher")):
            return width, float(ratio)
        width *= 4


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, n_trials: int
) -> DataFrame:
    """Return each query's top matches per tile, with the tile's ``n_scored`` on the first match."""
    queries = _assign_root_cell(
        _clean_embeddings(queries).filter(size("embedding") == index.dimensions)
    )
    probes = _probes(index, queries, k, *_calibrate_search(index, k, recall, n_trials))
    probes_by_cell = probes.groupBy("vec_id", "cell").agg(
        collect_list("part").alias("lists")
    )
    routed_queries = materialize(queries.drop("cell").join(probes_by_cell, "vec_id"))
    n_pages = _count_tiles_by_cell(index.vectors, "n_pages")
    n_blocks = _count_tiles_by_cell(routed_queries, "n_blocks")
    tile_counts = materialize(n_pages.join(n_blocks, "cell"))

    def group_by_tile(df: DataFrame, page: Column, block: Column):
        tiled = skew_join(df, tile_counts, "cell").select(
            "cell",
            "vec_id",
            "embedding",
            "lists",
            page.alias("page"),
            block.alias("block"),
        )
        return tiled.groupBy("cell", "page", "block")

    def score_tile(block: pa.Table, page: pa.Table) -> pa.Table:
        if not (len(block) and len(page)):
            return pa.table({})
        return _top_k_matches(block, page, _probed_candidates(block, page), k)

    blocks = group_by_tile(
        routed_queries, _explode_buckets("n_pages"), _hash_bucket("n_blocks")
    )
    pages = group_by_tile(
        index.vectors, _hash_bucket("n_pages"), _explode_buckets("n_blocks")
    )
    return blocks.cogroup(pages).applyInArrow(score_tile, _MATCH_SCHEMA)


def nearest_neighbours(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.98,
    n_trials: int = 512,
) -> DataFrame:
    """Find ``k`` approximate neighbours per ``vec_id, embedding`` row, or all if there are fewer.

    A query never matches its own id. Queries that are invalid for indexing return no rows, and the
    result is empty if ``index`` is None. The search is calibrated to reach ``recall`` on
    ``n_trials`` rows sampled from the index.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``,
    the cosine similarity of the original vectors in double precision.
    """
    if index is None:
        return _rank_matches(empty_table(queries.sparkSession, _MATCH_SCHEMA), k)
    return _rank_matches(_search_index(index, queries, k, recall, n_trials), k)


def count_scored_pairs(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.98,
    n_trials: int = 512,
) -> int:
    """Count the query-vector pairs that :func:`nearest_neighbours` scores."""
    return (
        _search_index(index, queries, k, recall, n_trials)
        .agg(F.sum("n_scored"))
        .first()[0]
        or 0
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    matches: DataFrame,
    k: int = 5,
    max_queries: int = 1024,
) -> float:
    """Measure the recall of ``matches`` on a sample of at most ``max_queries`` queries."""
    valid = _clean_embeddings(queries).filter(size("embedding") == index.dimensions)
    sample = bounded_sample(valid, max_queries, by=["vec_id"]).toArrow()
    hits = matches.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = _brute_force_search(index.vectors, sample, k).join(
        hits, ["query_id", "vec_id"], "left"
    )
    n_hits, n_true = joined.agg(count("hit"), count("*")).first()
    return n_hits / n_true if n_true else 1.0
