import hashlib
import random
from collections import defaultdict

import pytest

from kithdex.llm import queries
from kithdex.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
    generate_text,
)

BANNER = "Subscribe to our newsletter for more of the SAME"


def brute_force_line_dedup(rows, select_owner, owner_keeps_repeats):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)].add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = []
        seen_keys = set()
        for line, key in zip(lines, map(normalize_line, lines)):
            is_common = len(key) >= 40 and len(doc_ids_by_key[key]) >= 5
            owner_can_keep = owner_keeps_repeats or key not in seen_keys
            if not is_common or (
                owner_can_keep and doc_id == select_owner(doc_ids_by_key[key] - {None})
            ):
                kept_lines.append(line)
            seen_keys.add(key)
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return sort_rows(result)


@pytest.mark.parametrize(
    ("owner", "choose", "repeats"), [("largest", max, True), ("smallest", min, False)]
)
def test_matches_brute_force_with_skewed_line_frequencies(
    spark, owner, choose, repeats
):
    rng = random.Random(1)
    edge_cases = ["é" * 39, "é" * 40, "É" * 40, "😀" * 39, ""]
    edge_cases += [f"\t{BANNER.lower()} \r", f"\xa0{BANNER}"]
    line_pool = [
        *edge_cases,
        *[BANNER] * 40,
        *(generate_text(n, 12) for n in range(300)),
    ]
    ids = [*range(300), 7, None, None, -(2**63), 2**63 - 1]
    rows = [(n, "\n".join(rng.choices(line_pool, k=rng.randrange(12)))) for n in ids]
    rows += [
        *make_edge_case_rows(),
        rows[5],
        (400, "\n".join([BANNER, "x"] * 3000)),
        (401, BANNER),
    ]
    docs = make_corpus(spark, rows)
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, owner=owner, owner_keeps_repeats=repeats)
    )
    assert collect_columns(
        deduplicated, *deduplicated.columns
    ) == brute_force_line_dedup(rows, choose, repeats)


def test_query_digests_match_brute_force(spark, medium_dir):
    rows = collect_columns(
        queries.read(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in brute_force_line_dedup(rows, max, owner_keeps_repeats=True)
    ]
    result = queries.deduplicated_lines(spark, medium_dir)
    assert collect_columns(
        result, "doc_id", "n_lines", "n_dropped", "kept_sha256"
    ) == sort_rows(expected)
    assert any(n_dropped for _, _, n_dropped, _ in expected)


def test_bitmaps_run_length_encode_kept_lines(spark):
    docs = make_corpus(spark, [(1, "ad"), (2, "AD\na\nb\nad\n ad\nc"), (3, "d")])
    bitmaps = build_keep_bitmaps(docs, min_chars=2, min_docs=2)
    assert collect_columns(bitmaps, "doc_id", "n_lines", "n_dropped", "keep_runs") == [
        (2, 6, 3, [(1, 2), (5, 1)])
    ]


def test_empty_input(spark):
    docs = make_corpus(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).count() == 0
