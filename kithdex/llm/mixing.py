"""Mix sources in given proportions using systematic sampling (Madow, 1949).

Within a source, a cumulative sum of expected copy counts assigns each document an interval. All
intervals are shifted by one random offset, and a document is emitted once per integer in its
interval, so its copy count is its expected count rounded up or down. Documents are sorted by size,
which limits a source's deviation from its target to the size of its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from kithdex.llm import spread
from kithdex.llm.corpus import WORD_PATTERN, doc_id, doc_key, text_or_empty
from kithdex.llm.selection import select_documents
from kithdex.plans.ordered import SUM, number_rows, running
from kithdex.plans.scratch import Stage, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Copy counts are summed in fixed point so that results do not depend on summation order.
_FRACTION_BITS = 24


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_name = col("source_key.source")
    if isinstance(weights, Mapping):
        weight = lit(0.0)
        for source, source_weight in weights.items():
            weight = when(
                source_name.eqNullSafe(source), float(source_weight)
            ).otherwise(weight)
        return sources.withColumn("weight", weight)
    weight_array = lit([float(weight) for weight in weights])
    numbered = number_rows(sources, "place", order=[asc_nulls_last(source_name)])
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn("weight", weight_array[weight_index]).drop("place")


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget across sources by weighted water-filling.

    Each target is ``min(cap, scale * weight)``, with ``scale`` chosen so the targets sum to the
    budget. Sources reach their caps in order of ``cap / weight``. Treating any prefix of that order
    as capped gives a lower bound on the scale, and the largest such bound is the scale itself.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * max_repeats
    sources = Stage.save(sources, total=coalesce(F.sum(size), lit(0)))
    order = [cap / weight, col("source_key")]
    weighted_sources = sources.rows.filter(weight > 0)
    weighted_sources = running(
        weighted_sources, "capped", SUM, cap, order=order, include_own=False
    )
    weighted_sources = running(
        weighted_sources,
        "open_weight",
        SUM,
        weight,
        order=[key.desc() for key in order],
    )
    remaining_budget = budget * sources.measures["total"] - coalesce("capped", lit(0))
    scale = (
        weighted_sources.agg(F.max(remaining_budget / col("open_weight"))).first()[0]
        or 0.0
    )
    target = least(cap.cast("double"), weight * scale)
    return sources.rows.select("source_key", "source_size", target.alias("target"))


def _cumulative_sample_count(position: Column, seed: int) -> Column:
    offset = pmod(xxhash64(lit(seed), "source_key"), lit(1 << _FRACTION_BITS))
    return shiftright(position + offset, _FRACTION_BITS)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0
) -> DataFrame:
    """Compute the number of ``copies`` of each row, deterministically for any partitioning.

    A document's ``size`` is its word count, or 0 for null text. A total of ``budget`` times the
    corpus size is allocated across ``source`` values according to ``weights``. Weights are either a
    mapping by source name, with 0 for unlisted sources, or a sequence cycled over the sources in
    code point order, nulls last. Each target is capped at ``max_repeats`` times the source's size,
    and the excess is redistributed. A source with no words gets no copies. Rows are planned
    individually, regardless of id. Texts are never truncated, so a source can miss its target by up
    to the size of its longest document. Empty input produces no rows.

    Returns ``doc_id``, ``doc_key``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0:
        raise ValueError("give at least one weight, and no negative weight or budget")
    doc_sizes = Stage.save(
        docs.select(
            doc_id(),
            doc_key("source"),
            # Wrap the source in a struct to make the join key null-safe.
            struct(col("source").cast("string").alias("source")).alias("source_key"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    sources = doc_sizes.rows.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    targets = _with_targets(_with_weights(sources, weights), budget, max_repeats)
    hot = spread.detect_stage_hot_keys(doc_sizes, "source_key")
    sampling_rate = col("target") / greatest("source_size", lit(1))
    expected_copies = F.round(sampling_rate * (1 << _FRACTION_BITS)).cast("long")
    intervals = running(
        materialize(hot.join(doc_sizes.rows, targets, "source_key")),
        "end",
        SUM,
        expected_copies,
        order=["size", xxhash64(lit(seed), "doc_key"), "doc_key"],
        within="source_key",
        hot=hot,
    )
    copies = _cumulative_sample_count(col("end"), seed) - _cumulative_sample_count(
        col("end") - expected_copies, seed
    )
    return intervals.select(
        "doc_id",
        "doc_key",
        "source_key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to the copy counts in their complete ``plan``."""
    return select_documents(docs, plan, F.sum("copies"), "source")
