"""Test joining token occurrences to their vectors, with and without broadcasting."""

from kithdex.operators.learning import occurrences
from kithdex.plans.skew import HotKeys
from tests.comparing import collect_sorted_rows


def test_with_vectors_matches_plain_join_for_common_and_rare_tokens(spark, monkeypatch):
    monkeypatch.setattr(occurrences, "_BROADCAST_NUMBERS", 20)
    entries = spark.range(900).selectExpr(
        "id % 70 AS line_no", "string(int(sqrt(id))) AS token"
    )
    vectors = spark.range(2, 28).selectExpr(
        "string(id) AS token", "array(id / 2, 1D) AS point"
    )
    hot_keys = HotKeys.find(entries, "token", threshold=25)
    result = occurrences.Occurrences(entries, hot_keys, width=2).with_vectors(vectors)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        entries.join(vectors, "token").select(result.columns)
    )
