import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kithdex.llm import batches, near_dedup, queries, spread
from kithdex.llm.minhash import MinHasher
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
    generate_text,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(rows, threshold_pct):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_edge_case_rows_and_pairs_at_threshold_boundary(spark):
    words = [f"w{n}" for n in range(104)]
    other_words = [f"v{n}" for n in range(104)]
    texts = [
        words,
        words[:89],
        other_words,
        other_words[:88],
        ["A", "b"],
        ["a\tB"],
        ["É"],
        ["é"],
        ["a"] * 9,
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        *make_edge_case_rows(),
        (20, generate_text(-1, 59_000)),
        (None, "a b"),
    ]
    result = near_dedup.near_duplicates(make_corpus(spark, rows), threshold=0.85)
    assert collect_columns(result, *COLUMNS) == brute_force_near_dedup(rows, 85)
    assert {(1, 0), (3, 3)} <= set(collect_columns(result, "doc_id", "component_id"))


def test_components_are_correct_after_task_failures(spark, failures):
    rng = random.Random(2)
    rows = [
        (n, apply_random_edits(generate_text(n % 20, 150), rng.randrange(4), rng))
        for n in range(80)
    ]
    failures.inject()
    result = collect_columns(
        near_dedup.near_duplicates(make_corpus(spark, rows)), *COLUMNS
    )
    assert len(failures) > 10 and result == brute_force_near_dedup(rows, 80)


def test_splitting_skewed_buckets_into_small_tiles_preserves_components(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_HOME_TILE_LOAD", 2 * near_dedup._MIN_LOAD)
    monkeypatch.setattr(near_dedup, "_BLOCK_LOAD", 16 * near_dedup._MIN_LOAD)
    monkeypatch.setattr(spread, "_MOST_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    variants = [
        apply_random_edits(generate_text(1, 200), rng.randrange(8), rng)
        for _ in range(250)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 80)} {generate_text(100 + n // 2, rng.randrange(12, 30))}"
        for n in range(200)
    ]
    edit_chain = [generate_text(3, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    texts = variants + shared_prefix_texts + edit_chain + [generate_text(4, 50)] * 150
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = near_dedup.near_duplicates(make_corpus(spark, rows))
    assert collect_columns(result, *COLUMNS) == brute_force_near_dedup(rows, 80)


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_columns(
        queries.read(spark, medium_dir, "documents"), "doc_id", "text"
    )
    result = queries.near_duplicate_groups(spark, medium_dir)
    assert collect_columns(result, *COLUMNS) == brute_force_near_dedup(rows, 85)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    result = near_dedup.near_duplicates(make_corpus(spark, rows))
    assert collect_columns(result, *COLUMNS) == brute_force_near_dedup(rows, 80)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_banding_and_pruning_meet_false_negative_bound(threshold):
    hasher = MinHasher.tuned(threshold, 5, 1e-5)
    band_miss_prob = (1 - threshold**hasher.band_rows) ** hasher.n_bands
    prune_prob = sum(
        math.comb(n, matches) * threshold**matches * (1 - threshold) ** (n - matches)
        for n, min_matches in hasher.tests
        for matches in range(min_matches)
    )
    assert band_miss_prob + prune_prob <= 1e-5


def test_signatures_estimate_similarity_and_prune_dissimilar_pairs():
    hasher = MinHasher.tuned(0.85, 1, 1e-6)
    overlaps = [1000, 950, 850, 600, 300]
    sketch = hasher.sketch(pa.array([" ".join(map(str, range(n))) for n in overlaps]))
    signatures = batches.flatten_bytes(sketch["signature"])[0].reshape(
        len(overlaps), -1
    )
    assert np.allclose(
        (signatures == signatures[0]).mean(axis=1) * 1000, overlaps, atol=90
    )
    assert hasher.survivors(signatures, 0, np.arange(1, 5)).tolist() == [1, 2]
