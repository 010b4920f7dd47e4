import hashlib
import re
from collections import defaultdict

import pytest

from kithdex.llm import exact_dedup, queries
from kithdex.llm.selection import keep_documents
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
    generate_text,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_exact_dedup(rows, blanks="[ \t-\r]"):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(blanks, "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sort_rows(
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_text(-1, 60_000)
    rows = [
        *make_edge_case_rows(),
        (1, long_text + " "),
        (2, long_text + "."),
        (3, "é é"),
        (4, "éé\n"),
        (5, "Éé"),
    ]
    docs = make_corpus(spark, rows)
    result = exact_dedup.exact_duplicates(docs, block_bytes=1 << 15)
    assert collect_columns(result, *COLUMNS) == brute_force_exact_dedup(rows)
    deduplicated = keep_documents(docs, result)
    assert deduplicated.columns == docs.columns
    assert collect_columns(deduplicated, "doc_id") == sort_rows(
        (r[0],) for r in brute_force_exact_dedup(rows) if r[3]
    )


def test_block_ids_stay_unique_under_bucket_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKET_BITS", 1)
    texts = (
        [format(n, "b")[1:] for n in range(1, 256)]
        + ["01 01 01"] * 150
        + ["\0", "\0\0\0"]
    )
    rows = list(enumerate(texts))
    result = exact_dedup.exact_duplicates(make_corpus(spark, rows), block_bytes=2)
    assert collect_columns(result, *COLUMNS) == brute_force_exact_dedup(rows)


def test_identities_do_not_depend_on_partitioning(spark):
    rows = [(n, generate_text(n % 7, 3) + " " * (n % 2)) for n in range(30)]
    first, second = (
        exact_dedup.exact_duplicates(docs, ignore_blanks=False, block_bytes=8)
        for docs in (
            make_corpus(spark, rows),
            make_corpus(spark, rows[::-1]).coalesce(1),
        )
    )
    assert collect_columns(first, "doc_id", "identity") == collect_columns(
        second, "doc_id", "identity"
    )
    assert collect_columns(first, *COLUMNS) == brute_force_exact_dedup(
        rows, blanks="^$"
    )


def test_empty_input(spark):
    assert exact_dedup.exact_duplicates(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.deduplicated_lines]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(
        query(spark, medium_dir), queries.get_reference_sql(query.__name__), medium_dir
    )
