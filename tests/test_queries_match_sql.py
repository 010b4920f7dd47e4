"""Test that every query with an exact result matches its SQL definition."""

import pytest

from kithdex.queries import catalog
from kithdex.queries.definitions import sql_definitions
from tests.comparing import assert_same_rows, checking_concurrently, get_selected_names
from tests.plain_answers import EXPECTED_RESULTS

QUERIES = catalog()
DEFINITIONS = sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
class TestOnTheSmallDataSet:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, small_dir):
        cases = {
            name: (QUERIES[name], DEFINITIONS[name])
            for name in get_selected_names(request)
        }
        with checking_concurrently(spark, small_dir, cases) as checks:
            yield checks

    def test_matches_sql(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize("name", DEFINITIONS)
class TestOnOddRowsWithHotKeys:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, odd_dir, as_if_large):
        cases = {
            name: (QUERIES[name], DEFINITIONS[name])
            for name in get_selected_names(request)
        }
        with checking_concurrently(spark, odd_dir, cases) as checks:
            yield checks

    def test_matches_sql_and_reference_result_if_available(self, checks, name):
        rows = checks[name].result()
        if name in EXPECTED_RESULTS:
            assert rows
            assert_same_rows(rows, EXPECTED_RESULTS[name]())
