"""Test that intersecting packed birthdate lists gives exact results."""

import pytest

from kithdex.operators import birthdates
from tests.linked_pairs import shared_values_by_pair, make_edge_case_links
from tests.traffic import measured, random_links, make_materialized_graph

# Synthetic birthdates, missing for every seventh user.
DATES = {
    user: f"{user % 12 + 1}/2/{1990 + user % 9}" for user in range(1000) if user % 7
}
DATES |= {3: "", 4: "über 30", 5: "01/2/1990"}


def collect_shared_birthdates(spark, links) -> dict[tuple, list]:
    profiles = spark.createDataFrame(
        list(DATES.items()), "user_id LONG, dob_raw STRING"
    )
    rows = birthdates.shared_friend_birthdates(links, profiles).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row.birthdates for row in rows}


def test_link_rows_are_shuffled_only_for_birthdate_lookup(spark, tmp_path):
    links = random_links(1000, 10_000)
    links_df = make_materialized_graph(spark, links).links
    with measured(spark, tmp_path, rows_per_task=4000) as metrics:
        result = collect_shared_birthdates(spark, links_df)
    assert result == shared_values_by_pair(links, DATES.get)
    assert metrics.shuffled_rows < 1.3 * len(links)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("most_date_bytes", [10, 10_000])
def test_edge_case_links_match_reference_with_and_without_packing(
    spark, monkeypatch, most_date_bytes
):
    monkeypatch.setattr(birthdates, "_MOST_DATE_BYTES", most_date_bytes)
    links = make_edge_case_links()
    assert collect_shared_birthdates(
        spark, make_materialized_graph(spark, links).links
    ) == shared_values_by_pair(links, DATES.get)
