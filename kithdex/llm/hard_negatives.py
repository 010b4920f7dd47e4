"""Mine hard negatives for contrastive training: rows of other labels scoring close to a positive.

Scores are exact integer inner products from :mod:`kithdex.llm.packed_products`. Candidates are
partitioned into pages and anchors into blocks. Both are bounded in size and hashed by ID, so a
frequent label or vector causes no skew. Each block is scored against every page twice: first for
positives, then for negatives within each positive's score range. Each page returns only its top-k
rows. Blocks run sequentially, which limits live shuffle files to a few times the table size.
"""

import math
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from kithdex.llm import batches
from kithdex.llm.packed_products import score_rows
from kithdex.llm.vectors import is_finite, quantise_embedding, vec_id
from kithdex.plans.ranking import top_per_group
from kithdex.plans.scratch import Stage

# Approximate number of vector components per block or page (32 MB).
_TILE_COMPONENTS = 1 << 22
# Per-row overhead beyond the vector itself, mostly for results, measured in components.
_ROW_COMPONENTS = 64
# Minimum page size when shrinking pages to use all cores.
_MIN_PAGE_ROWS = 512

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_TRIPLET_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


class _Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _as_arrays(block: pa.Table, page: pa.Table) -> list[_Rows]:
    """Convert both tables to NumPy, zero-padding vectors and encoding labels (-1 if no anchor)."""
    labels = block["label"].unique()
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (block, page)
    )

    def convert(table: pa.Table) -> _Rows:
        components, offsets = batches.flatten_lists(table["vector"])
        vectors = np.zeros((len(table), n_dims), np.int64)
        vectors[np.arange(n_dims) < np.diff(offsets)[:, None]] = components
        label_codes = pc.index_in(table["label"], labels).fill_null(-1)
        return _Rows(table["vec_id"].to_numpy(), label_codes.to_numpy(), vectors)

    return [convert(block), convert(page)]


def _argsort_eligible_desc(scores: np.ndarray, eligible: np.ndarray) -> np.ndarray:
    """Return the indices of the eligible scores, highest score first. The sort is stable."""
    indices = np.flatnonzero(eligible)
    return indices[np.argsort(-scores[indices], kind="stable")]


def _to_arrow_table(names: tuple[str, ...], chunks: Iterable[tuple]) -> pa.Table:
    columns = [
        np.empty((len(names), 0), np.int64),
        *(np.broadcast_arrays(*chunk) for chunk in chunks),
    ]
    return pa.table(list(np.concatenate(columns, axis=1)), names=names)


def _find_positives(block: pa.Table, page: pa.Table, k: int) -> Iterable[tuple]:
    """Yield each anchor's top ``k`` positives, scoring only candidates with the same label."""
    anchors, candidates = _as_arrays(block.sort_by("label"), page.sort_by("vec_id"))
    label_order = np.argsort(candidates.labels, kind="stable")
    labels = np.arange(anchors.labels.max(initial=-1) + 2)
    anchor_offsets = anchors.labels.searchsorted(labels)
    candidate_offsets = candidates.labels[label_order].searchsorted(labels)
    for label in np.flatnonzero(np.diff(candidate_offsets)):
        anchor_slice = slice(*anchor_offsets[label : label + 2])
        candidate_idx = label_order[slice(*candidate_offsets[label : label + 2])]
        ids = candidates.ids[candidate_idx]
        products = score_rows(
            anchors.vectors[anchor_slice], candidates.vectors[candidate_idx]
        )
        for anchor_id, scores in zip(anchors.ids[anchor_slice], products):
            top_idx = _argsort_eligible_desc(scores, ids != anchor_id)[:k]
            yield anchor_id, ids[top_idx], scores[top_idx]


def _percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``scores * percent // 100`` without overflowing the intermediate product."""
    quotient, remainder = np.divmod(scores, 100)
    return quotient * percent + remainder * percent // 100


def _find_negatives(
    block: pa.Table, page: pa.Table, k: int, min_percent: int, max_percent: int
) -> Iterable[tuple]:
    """Yield the top ``k`` negatives for each positive.

    Each anchor's scores are sorted once, then binary-searched for each positive's score range.
    """
    anchors, candidates = _as_arrays(block, page.sort_by("vec_id"))
    positive_ids, offsets = batches.flatten_lists(block["positive_id"])
    positive_scores, _ = batches.flatten_lists(block["positive_score"])
    min_scores = -_percent_of(-positive_scores, min_percent)
    max_scores = _percent_of(positive_scores, max_percent)
    for anchor_idx, scores in enumerate(
        score_rows(anchors.vectors, candidates.vectors)
    ):
        positive_idx = np.arange(offsets[anchor_idx], offsets[anchor_idx + 1])
        in_range = (scores >= min_scores[positive_idx].min()) & (
            scores <= max_scores[positive_idx].max()
        )
        ranked = _argsort_eligible_desc(
            scores, in_range & (candidates.labels != anchors.labels[anchor_idx])
        )
        starts = np.searchsorted(-scores[ranked], -max_scores[positive_idx])
        counts = np.clip(
            np.searchsorted(-scores[ranked], -min_scores[positive_idx], "right")
            - starts,
            0,
            k,
        )
        positive_idx = np.repeat(positive_idx, counts)
        top_idx = ranked[batches.concat_ranges(starts, counts)]
        positives = positive_ids[positive_idx], positive_scores[positive_idx]
        yield anchors.ids[anchor_idx], *positives, candidates.ids[top_idx], scores[
            top_idx
        ]


def _map_pages(
    block: DataFrame,
    candidates: DataFrame,
    n_pages: int,
    search_fn: Callable[[pa.Table, pa.Table], Iterable[tuple]],
    names: tuple[str, ...],
) -> DataFrame:
    """Apply ``search_fn`` to the block and each page, one task per page, with columns ``names``."""

    def group_by_page(df: DataFrame, page: Column):
        paged = df.withColumn("page", page)
        return paged.repartitionById(n_pages, "page").groupBy("page")

    def search_page(anchors: pa.Table, page: pa.Table) -> pa.Table:
        return _to_arrow_table(
            names, search_fn(anchors, page) if len(anchors) and len(page) else []
        )

    replicated_anchors = group_by_page(
        block, explode(sequence(lit(0), lit(n_pages - 1)))
    )
    pages = group_by_page(candidates, pmod(F.hash("vec_id"), lit(n_pages)))
    return replicated_anchors.cogroup(pages).applyInArrow(
        search_page, ", ".join(f"{name} BIGINT" for name in names)
    )


def _prepare_embeddings(embeddings: DataFrame, is_anchor: Column, scale: int) -> Stage:
    content = struct("label", quantise_embedding(scale)).alias("content")
    deduplicated = (
        embeddings.filter(isnotnull("vec_id") & isnotnull("label") & is_finite())
        .select(vec_id(), content, is_anchor.alias("is_anchor"))
        .groupBy("vec_id")
        .agg(F.min("content").alias("content"), F.max("is_anchor").alias("is_anchor"))
    )
    return Stage.save(
        deduplicated.select("vec_id", "content.*", "is_anchor"),
        n_anchors=count_if("is_anchor"),
        width=coalesce(F.max(size("vector")), lit(0)),
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Mine training triplets for each ``is_anchor`` row from all ``vec_id, embedding, label`` rows.

    Each component ``x`` is quantised to ``floor(scale * x)``, and a row's score is its inner
    product with the anchor. Rows are ranked by descending score, then ascending ID. An anchor's
    positives are the top ``n_positives`` other rows with the same label. Each positive is paired
    with the top ``n_negatives`` rows that have a different label and score between ``min_percent``
    and ``max_percent`` of its score. Rows above that range are likely mislabelled. A positive that
    scores below zero gets no negatives.

    Rows are dropped if the ID, label or vector is null, or any component is null or non-finite.
    Rows are deduplicated by ID, keeping the smallest (label, vector). Shorter vectors are
    zero-padded and extra columns are ignored. The result is empty if there are no valid rows or no
    anchors. The job fails if vectors are large enough that a score could overflow 64 bits.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (one-based, per positive), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    if not 0 <= min_percent < max_percent <= 100 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "percentages must rise within 0 to 100, and counts must be positive"
        )
    prepared = _prepare_embeddings(embeddings, is_anchor, scale)
    tile_rows = max(
        1, _TILE_COMPONENTS // (prepared.measures["width"] + _ROW_COMPONENTS)
    )
    n_blocks = max(1, math.ceil(prepared.measures["n_anchors"] / tile_rows))
    n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    parallelism = min(n_cores, prepared.n_rows // _MIN_PAGE_ROWS)
    n_pages = max(1, parallelism, math.ceil(prepared.n_rows / tile_rows))
    find_positives = partial(_find_positives, k=n_positives)
    find_negatives = partial(
        _find_negatives, k=n_negatives, min_percent=min_percent, max_percent=max_percent
    )

    def mine_block(block_idx: int) -> Stage:
        in_block = pmod(xxhash64("vec_id"), lit(n_blocks)) == block_idx
        block = Stage.save(prepared.rows.filter(col("is_anchor") & in_block))
        matches = _map_pages(
            block.rows, prepared.rows, n_pages, find_positives, _POSITIVE_COLUMNS
        )
        order_by = [desc("positive_score"), "positive_id"]
        positives = (
            top_per_group(matches, "anchor_id", order_by, n_positives)
            .groupBy(col("anchor_id").alias("vec_id"))
            .agg(
                collect_list(struct("positive_id", "positive_score")).alias("positives")
            )
            .select("vec_id", "positives.positive_id", "positives.positive_score")
        )
        block = block.advance(block.rows.join(positives, "vec_id"))
        matches = _map_pages(
            block.rows, prepared.rows, n_pages, find_negatives, _TRIPLET_COLUMNS
        )
        order_by = [desc("negative_score"), "negative_id"]
        return block.advance(
            top_per_group(matches, ["anchor_id", "positive_id"], order_by, n_negatives)
        )

    triplets = Stage.read_together(
        [mine_block(block_idx) for block_idx in range(n_blocks)]
    )
    prepared.discard()
    rank = col("place").cast("int").alias("rank")
    return triplets.select(
        "anchor_id",
        "positive_id",
        rank,
        "negative_id",
        "positive_score",
        "negative_score",
    )
