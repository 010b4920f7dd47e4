import math
import random
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from kithdex.llm import hard_negatives, queries
from kithdex.llm.hard_negatives import mine_hard_negatives
from kithdex.llm.packed_products import PackedVectors, score_rows
from tests.llm.corpora import sort_rows, collect_columns, table

COLUMNS = [
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
]


def make_labelled_embeddings(spark, rows, label_type=pa.int32()):
    embedding_type = pa.list_(pa.float64())
    vectors = table(
        spark, rows, vec_id=pa.int64(), embedding=embedding_type, label=label_type
    )
    conflicting_cols = [*COLUMNS, "page", "vector", "content", "is_anchor", "place"]
    return vectors.repartition(3).withColumns(
        dict.fromkeys(conflicting_cols, lit("extra"))
    )


def brute_force_hard_negatives(rows, anchor_stride):
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (-sum(map(mul, anchor, vector)), vec_id, label)
            for vec_id, vector, label in rows
        )
        positives = [
            (vec_id, -cost)
            for cost, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -cost) for cost, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[:5]:
            candidates = [
                (vec_id, score)
                for vec_id, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (vec_id, score) in enumerate(candidates[:3], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return sort_rows(triplets)


def collect_hard_negatives(embeddings, anchor_stride):
    return collect_columns(
        mine_hard_negatives(embeddings, col("vec_id") % anchor_stride == 0), "*"
    )


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(0, 6), st.integers(0, 30), st.integers(0, 30))
def test_packed_scores_are_exact_at_every_field_width(
    data, width, anchor_bits, candidate_bits
):
    def draw_matrix(bits):
        values = st.integers(-(2**bits), 2**bits) | st.sampled_from(
            [-(2**bits), 2**bits]
        )
        return data.draw(
            arrays(np.int64, (data.draw(st.integers(0, 9)), width), elements=values)
        )

    anchors = draw_matrix(anchor_bits)
    candidates = draw_matrix(candidate_bits)
    expected = [
        [sum(map(mul, a, c)) for c in candidates.tolist()] for a in anchors.tolist()
    ]
    assert [scores.tolist() for scores in score_rows(anchors, candidates)] == expected


def test_packs_three_unit_vectors_per_word_and_raises_on_overflow():
    vectors = np.random.default_rng(0).normal(size=(300, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(
        np.int64
    )
    assert PackedVectors.of(vectors, vectors).words.shape == (100, 64)
    with pytest.raises(OverflowError):
        PackedVectors.of(vectors << 24, vectors << 24)


def test_stored_embeddings_match_brute_force(spark, medium_dir):
    embeddings = queries.read(spark, medium_dir, "embeddings")
    expected = brute_force_hard_negatives(
        collect_columns(embeddings, "vec_id", "embedding", "label"), 10
    )
    assert collect_hard_negatives(embeddings, 10) == expected != []


def test_ties_duplicates_and_label_skew_across_blocks_and_pages(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_TILE_COMPONENTS", 4000)
    rng = random.Random(0)
    rows = [
        (
            vec_id,
            [rng.randrange(-4, 5) / 256 for _ in range(3)],
            rng.choice(["hot"] * 3 + [*"abc"]),
        )
        for vec_id in range(-60, 150)
    ]
    rows += [
        (vec_id, [4 / 256, 0.0, 2 / 256], rng.choice("ab"))
        for vec_id in range(150, 250)
    ]
    rows += [
        (1000, [1.0, 1.0, 1.0], "alone"),
        (1002, [1.0], "two"),
        (1003, [-1.0], "two"),
    ]
    assert collect_hard_negatives(
        make_labelled_embeddings(spark, rows, pa.string()), 2
    ) == brute_force_hard_negatives(rows, 2)


def test_recovers_from_task_failures(spark, failures):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(4)], vec_id % 3)
        for vec_id in range(100)
    ]
    failures.inject()
    assert (
        collect_hard_negatives(make_labelled_embeddings(spark, rows), 10)
        == brute_force_hard_negatives(rows, 10)
        != []
    )
    assert len(failures) > 3


def test_score_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 96, 3: 95, 4: 50, 5: 49}
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [x / 256], int(vec_id > 1)) for vec_id, x in scores.items()),
    ]
    assert collect_hard_negatives(make_labelled_embeddings(spark, rows), 50) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


def test_edge_case_rows_match_brute_force(spark):
    valid_rows = [
        (0, [1.0, 0.5], 1),
        (1, [1.0], 1),
        (2, [0.5, 0.5, 9.0], 2),
        (3, [], 1),
        (4, [0.0], 3),
    ]
    valid_rows += [(2**63 - 1, [0.6, 1e6], 1), (-(2**63), [0.7, 6e5], 2)]
    invalid_vectors = [None, [0.8, None], [0.8, float("nan")], [0.8, float("-inf")]]
    ignored_rows = [(10 * i, vector, 2) for i, vector in enumerate(invalid_vectors, 1)]
    ignored_rows += [
        (None, [0.8], 2),
        (50, [0.8], None),
        valid_rows[1],
        (2, [0.9], 2),
        (2, [0.1], 3),
    ]
    assert (
        collect_hard_negatives(
            make_labelled_embeddings(spark, valid_rows + ignored_rows), 2
        )
        == brute_force_hard_negatives(valid_rows, 2)
        != []
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, None, 1)], [(0, [1.0], 1)], [(1, [1.0], 1)] * 2]
)
def test_returns_empty_result_without_valid_triplets(spark, rows):
    result = mine_hard_negatives(
        make_labelled_embeddings(spark, rows), col("vec_id") == 0
    )
    assert (result.columns, result.count()) == (COLUMNS, 0)
