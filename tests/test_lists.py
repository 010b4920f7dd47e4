"""Test friend list and posting list operators against hand-computed results.

All users and input lines are synthetic.
"""

import pytest
from pyspark.sql.functions import lit

from kithdex.operators import birthdates, index, links, mutual
from kithdex.sources.parsers import parse_friend_lines
from kithdex.sources.readers import read_adjacency
from kithdex.sources.tables import SCHEMAS
from tests.comparing import collect_sorted_rows

LISTS_SCHEMA = "line_no BIGINT, user_id BIGINT, friends ARRAY<BIGINT>"
FRIENDLESS_LINES = ["", "7", "7\t", "7\t,,", "\t", "7\t\t8", "not an id\t,"]


class TestDropFriendless:
    def test_drops_lines_without_friends_regardless_of_user_id(self, spark):
        lines = spark.createDataFrame(
            [[line] for line in [*FRIENDLESS_LINES, "7\t8,"]], "line STRING"
        )
        filtered = links.drop_friendless(parse_friend_lines(lines))
        assert collect_sorted_rows(filtered.select("line", "user_id", "friends")) == [
            ("7\t8,", 7, [8])
        ]

    def test_strict_reader_skips_friendless_lines(self, spark, tmp_path):
        (tmp_path / "friends.txt").write_text("\n".join([*FRIENDLESS_LINES, "7\t7"]))
        assert collect_sorted_rows(
            read_adjacency(spark, str(tmp_path)).select("friends")
        ) == [([7],)]

    def test_drops_empty_and_null_arrays(self, spark):
        lists = spark.createDataFrame(
            [(1, 7, []), (2, 7, None), (3, 7, [8]), (3, 7, [8])], LISTS_SCHEMA
        )
        assert collect_sorted_rows(links.drop_friendless(lists)) == [(3, 7, [8])] * 2


def test_deduplicate_lists_preserves_first_occurrence_order(spark):
    friend_lists = [[3, 1, 3, 10, 2, 1, 10], [5, 5, 5], [], None]
    lists = spark.createDataFrame(
        [(line_no, 7, friends) for line_no, friends in enumerate(friend_lists)],
        LISTS_SCHEMA,
    )
    deduplicated = [
        friends for *_, friends in collect_sorted_rows(links.deduplicate_lists(lists))
    ]
    assert deduplicated == [[3, 1, 10, 2], [5], [], None]


def test_deduplicate_lists_compares_raw_dates_and_keeps_one_null(spark):
    dates = ["1/1/1996", None, "01/1/1996", "1/1/1996", None]
    lists = spark.createDataFrame([[dates]], "birthdates ARRAY<STRING>")
    assert links.deduplicate_lists(lists, "birthdates").first()[0] == [
        "1/1/1996",
        None,
        "01/1/1996",
    ]


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        ("text", [[1, 10, 2], [10, 10, 2, 2, 9], [], [-1, -10, 2**32, 5]]),
        ("numeric", [[1, 2, 10], [2, 2, 9, 10, 10], [], [-10, -1, 5, 2**32]]),
    ],
)
def test_sort_postings_uses_text_or_numeric_order_and_keeps_duplicates(
    spark, order, expected
):
    postings = [[2, 10, 1], [10, 2, 9, 2, 10], [], [5, -10, 2**32, -1]]
    lists = spark.createDataFrame(
        zip("abcd", postings), "token STRING, postings ARRAY<BIGINT>"
    )
    assert collect_sorted_rows(index.sort_postings(lists, order)) == list(
        zip("abcd", expected)
    )


def test_select_pairs_returns_each_requested_pair_once_regardless_of_id_order(spark):
    expected = [
        (1, 2, "reversed"),
        (1, 3, "repeated"),
        (2, 10, "numeric"),
        (4, 4, "self"),
    ]
    unrequested = [(1, 4, "not asked"), (5, 5, "asked with a null")]
    pairs = spark.createDataFrame(
        expected + unrequested, "user_a BIGINT, user_b BIGINT, note STRING"
    )
    requested_pairs = [(2, 1), (1, 3), (1, 3), (3, 1), (10, 2), (4, 4)]
    requested_pairs += [(5, None), (None, 5), (None, None), (2, 3), (1, 1), (888, 1)]
    requests = [(i, *request) for i, request in enumerate(requested_pairs)]
    requests = spark.createDataFrame(requests, SCHEMAS["pair_requests"])
    assert collect_sorted_rows(links.select_pairs(pairs, requests)) == expected
    assert collect_sorted_rows(links.select_pairs(pairs, requests.limit(0))) == []


class TestJoinedLists:
    def test_birthdates_preserve_order_duplicates_and_unknown_friends(self, spark):
        dates = [
            (2, "9/9/1999"),
            (3, "1/1/1990"),
            (4, "1/1/1990"),
            (5, None),
            (6, "no date"),
        ]
        profiles = spark.createDataFrame(dates, "user_id BIGINT, dob_raw STRING")
        lists = [
            (1, 1, [2, 99, 3, 2, 4]),
            (2, 1, [6, 5]),
            (3, 2, [99, 98]),
            (4, 3, [3, 2] * 40),
        ]
        result = birthdates.collect_friend_birthdates(
            spark.createDataFrame(lists, LISTS_SCHEMA), profiles
        )
        assert collect_sorted_rows(result) == [
            (1, 1, ["9/9/1999", None, "1/1/1990", "9/9/1999", "1/1/1990"]),
            (2, 1, ["no date", None]),
            (3, 2, [None, None]),
            (4, 3, ["1/1/1990", "9/9/1999"] * 40),
        ]

    def test_returns_one_birthdate_row_per_input_row(self, spark):
        dates = [(2, "9/9/1999"), (3, "1/1/1990")]
        profiles = spark.createDataFrame(dates, "user_id BIGINT, dob_raw STRING")
        lists = [(1, [2, 3]), (1, [2, 3]), (1, [3]), (4, []), (5, None), (6, [None, 2])]
        lists = spark.createDataFrame(lists, "user_id BIGINT, friends ARRAY<BIGINT>")
        conflicting_columns = dict.fromkeys(
            ["pos", "friend_id", "dob_raw", "row", "row_no"], lit("own")
        )
        result = birthdates.collect_friend_birthdates(
            lists.withColumns(conflicting_columns), profiles
        )
        assert result.columns == ["user_id", *conflicting_columns, "birthdates"]
        rows = result.orderBy("user_id", "birthdates").collect()
        assert {row[name] for row in rows for name in conflicting_columns} == {"own"}
        assert [(row.user_id, row.birthdates) for row in rows] == [
            (1, ["1/1/1990"]),
            (1, ["9/9/1999", "1/1/1990"]),
            (1, ["9/9/1999", "1/1/1990"]),
            (4, []),
            (5, None),
            (6, [None, "9/9/1999"]),
        ]

    def test_pair_neighborhoods_handles_one_way_links_self_loops_and_hubs(self, spark):
        adjacency = {1: [2, 3, 9, 2, None], 2: [1, 3], 3: [3, 9], 4: [1, 2], 5: [None]}
        adjacency |= {
            50: [60, *range(100, 160)],
            60: [50, *range(140, 180)],
            150: [50, 60, 151],
        }
        rows = [
            (user, friend) for user, friends in adjacency.items() for friend in friends
        ]
        result = mutual.pair_neighborhoods(
            spark.createDataFrame(rows, SCHEMAS["friend_links"])
        )
        assert result.columns[2:] == [
            "reciprocal",
            "n_listed_a",
            "n_listed_b",
            "n_shared",
        ]
        assert collect_sorted_rows(result) == sorted(
            [
                (1, 2, True, 3, 2, 1),
                (1, 3, False, 3, 2, 2),
                (1, 4, False, 3, 2, 1),
                (1, 9, False, 3, 0, 0),
                (2, 3, False, 2, 2, 1),
                (2, 4, False, 2, 2, 1),
                (3, 3, False, 2, 2, 2),
                (3, 9, False, 2, 0, 0),
                (50, 60, True, 61, 41, 20),
                (50, 150, True, 61, 3, 2),
                (60, 150, True, 41, 3, 2),
                (150, 151, False, 3, 0, 0),
                *(
                    (50, user, False, 61, 0, 0)
                    for user in range(100, 160)
                    if user != 150
                ),
                *(
                    (60, user, False, 41, 0, 0)
                    for user in range(140, 180)
                    if user != 150
                ),
            ]
        )


@pytest.mark.usefixtures("as_if_large")
class TestJoinedListsWithHotKeys(TestJoinedLists):
    """Rerun the same cases with hub keys salted and their lists split into pages."""
