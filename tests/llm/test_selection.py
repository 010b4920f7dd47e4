from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from kithdex.llm import spread
from kithdex.llm.corpus import doc_key
from kithdex.llm.selection import keep_documents, select_documents
from kithdex.plans.scratch import Stage, materialize
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
    generate_text,
)

ROWS = [
    *((n, generate_text(n, 4)) for n in range(300)),
    *[(7, "often")] * 150,
    *make_edge_case_rows(),
]


@pytest.mark.parametrize(
    ("usual", "n_filter_words"),
    [(1, 1000), (0, 2), (2, 1)],
    ids=["a roomy filter", "a filter that often errs", "no filter"],
)
def test_emits_requested_number_of_copies_per_key(
    spark, monkeypatch, usual, n_filter_words
):
    monkeypatch.setattr(spread, "_MOST_FILTER_WORDS", n_filter_words)
    docs = make_corpus(spark, ROWS)
    remainder = pmod("doc_id", lit(20))
    copies = when(remainder < 4, remainder).otherwise(usual).alias("copies")
    selected = select_documents(docs, docs.select(doc_key(), copies), F.sum("copies"))
    expected = Counter()
    for doc_id, text in ROWS:
        expected[doc_id, text] += (
            usual if doc_id is None or doc_id % 20 >= 4 else doc_id % 20
        )
    assert selected.columns == docs.columns
    assert collect_columns(selected, "doc_id", "text") == sort_rows(expected.elements())


def test_duplicate_key_resolves_to_same_row_regardless_of_order_and_partitioning(spark):
    rows = [
        (1, "same", "b"),
        (1, "same", "a"),
        (1, "same", "c"),
        (2, "own", "d"),
        (3, "gone", "e"),
    ]
    for docs in (make_corpus(spark, rows), make_corpus(spark, rows[::-1]).coalesce(1)):
        decisions = docs.select(doc_key(), col("source").isin("c", "d").alias("kept"))
        assert collect_columns(keep_documents(docs, decisions), "doc_id", "source") == [
            (1, "a"),
            (2, "d"),
        ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    non_matches, candidates = spread.split_by_bloom_filter(
        df, Stage.save(df.filter("id % 10 = 0")), "id"
    )
    assert non_matches.filter("id % 10 = 0").isEmpty()
    assert 2000 <= candidates.count() == 20_000 - non_matches.count() < 2300


@pytest.mark.usefixtures("as_if_large")
class TestWithoutBroadcastJoins:
    def test_shuffles_only_bloom_filter_candidates_and_non_default_decisions(
        self, spark, capsys
    ):
        docs = materialize(make_corpus(spark, ROWS))
        decisions = docs.select(doc_key(), (col("doc_id") % 10 > 0).alias("kept"))
        keep_documents(docs, decisions).explain()
        assert capsys.readouterr().out.count(" Exchange hashpartitioning") == 2
