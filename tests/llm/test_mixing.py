import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from kithdex.llm import mixing, queries
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
    generate_text,
)


def compute_redistributed_targets(sizes, weights, budget=1, max_repeats=3):
    targets, remaining, uncapped = (
        {},
        budget * sum(sizes.values()),
        {s for s in sizes if weights.get(s)},
    )
    while uncapped:
        size_per_weight = Fraction(remaining) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if size_per_weight * weights[source] > max_repeats * sizes[source]
        }
        targets |= {
            s: min(size_per_weight * weights[s], max_repeats * sizes[s])
            for s in capped or uncapped
        }
        remaining -= sum(targets[source] for source in capped)
        uncapped -= capped or uncapped
    return {source: targets.get(source, 0) for source in sizes}


def assert_plan_matches_targets(plan, rows, weights, budget=1):
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    plan_rows = plan.collect()
    assert sort_rows(
        (row.doc_id, row.source, row.size) for row in plan_rows
    ) == sort_rows(doc_sizes)
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    if not isinstance(weights, dict):
        weights = dict(
            zip(sorted(source_sizes, key=lambda s: (s is None, s)), cycle(weights))
        )
    for source, target in compute_redistributed_targets(
        source_sizes, weights, budget
    ).items():
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = target / max(1, source_sizes[source])
        (totals,) = {(row.source_size, row.target) for row in source_rows}
        assert totals == (source_sizes[source], pytest.approx(float(target), rel=1e-12))
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "Web", "", None, "￿", "😀", "b"], [60, 1, 9, 9, 2, 9, 9], k=600
    )
    regular_rows = [
        (n, generate_text(n, rng.randrange(300)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        *((*row, "web") for row in make_edge_case_rows()),
        (700, None, "wordless"),
    ]


def test_mix_meets_capped_targets_and_is_deterministic(spark, rows):
    docs = make_corpus(spark, rows)
    plan = mixing.plan_mix(docs, (5, 2, 1))
    assert_plan_matches_targets(plan, rows, (5, 2, 1))
    copies = collect_columns(plan, "doc_id", "copies")
    rerun_plan = mixing.plan_mix(make_corpus(spark, rows[::-1]).coalesce(1), (5, 2, 1))
    assert collect_columns(rerun_plan, "doc_id", "copies") == copies
    mixed = mixing.apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert collect_columns(mixed, "doc_id") == sort_rows(
        (doc_id,) for doc_id, n_copies in copies for _ in range(n_copies)
    )


@pytest.mark.parametrize("budget", [0.01, 0.5, 4])
def test_accepts_weights_by_source_name(spark, rows, budget):
    weights = {"web": 1, None: 3, "absent": 2}
    plan = mixing.plan_mix(make_corpus(spark, rows), weights, budget=budget)
    assert_plan_matches_targets(plan, rows, weights, budget)


def test_query_meets_targets(spark, medium_dir):
    rows = collect_columns(
        queries.read(spark, medium_dir, "documents"), "doc_id", "text", "source"
    )
    assert_plan_matches_targets(queries.source_mix(spark, medium_dir), rows, (5, 2, 1))


def test_empty_input(spark):
    docs = make_corpus(spark, [])
    assert mixing.apply_mix(docs, mixing.plan_mix(docs, (1,))).count() == 0
