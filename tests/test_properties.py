"""Property-based tests comparing report operators to plain Python across inputs and partitionings."""

from collections import defaultdict

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from kithdex.operators import birthdates, index, mutual
from kithdex.sources.tables import LINES_SCHEMA, SCHEMAS
from kithdex.sources.text import number_lines
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

TABLE_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
users = st.integers(-2, 12)
link_tables = st.lists(st.tuples(users, users), min_size=100, max_size=160, unique=True)
partition_counts = st.integers(1, 6)


def shared_values_by_pair(links: list[tuple], value_fn) -> dict[tuple, set]:
    """Return each linked pair's shared friend values (empty for one-way links and self-loops)."""
    values_by_user = defaultdict(set)
    for user, friend in links:
        values_by_user[user].add(value_fn(friend))
    return {
        (min(a, b), max(a, b)): (
            values_by_user[a] & values_by_user[b]
            if a != b and (b, a) in links
            else set()
        )
        for a, b in links
    }


@TABLE_SETTINGS
@given(link_tables, partition_counts)
def test_mutual_friends(spark, links, n_partitions):
    links_df = spark.createDataFrame(
        [*links, *links[:9], (1, None)], SCHEMAS["friend_links"]
    )
    expected = [
        (*pair, sorted(ids)) for pair, ids in shared_values_by_pair(links, int).items()
    ]
    assert collect_sorted_rows(
        mutual.mutual_friends(links_df.repartition(n_partitions))
    ) == sorted(expected)


@TABLE_SETTINGS
@given(link_tables, st.dictionaries(users, st.integers(1992, 1999), min_size=8))
def test_shared_birthdates(spark, links, years):
    dob_by_user = {user: f"1/2/{year}" for user, year in years.items()}
    result = birthdates.shared_friend_birthdates(
        spark.createDataFrame(links, SCHEMAS["friend_links"]),
        spark.createDataFrame(dob_by_user.items(), "user_id BIGINT, dob_raw STRING"),
    )
    expected = []
    for pair, dates in shared_values_by_pair(links, dob_by_user.get).items():
        known_dates = sorted(dates - {None})
        n_after_cutoff = sum(date > "1/2/1995" for date in known_dates)
        expected.append((*pair, [*known_dates, *(dates & {None})], n_after_cutoff))
    assert collect_sorted_rows(result) == sorted(expected)


@TABLE_SETTINGS
@given(
    st.lists(st.text("ab ,", max_size=8), min_size=60, max_size=120), partition_counts
)
def test_inverted_index_includes_every_occurrence(spark, texts, n_partitions):
    line_rows = [(f"file-{i // 25}", i << 19, text) for i, text in enumerate(texts)]
    lines = number_lines(
        spark.createDataFrame(line_rows, LINES_SCHEMA).repartition(n_partitions)
    )
    postings = defaultdict(list)
    for line_no, text in enumerate(texts, start=1):
        for token in [] if set(text) == {","} else text.rstrip(",").split(","):
            postings[token].append(str(line_no))
    expected = [
        (token, f"[{', '.join(sorted(line_nos))}]")
        for token, line_nos in postings.items()
    ]
    assert collect_sorted_rows(index.collect_postings(index.tokenize(lines))) == sorted(
        expected
    )
