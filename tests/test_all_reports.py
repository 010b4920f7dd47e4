"""Test that a restarted run of the pair reports stays within its shuffle row budget."""

from kithdex.jobs import all_reports
from tests import brute_force
from tests.linked_pairs import shared_values_by_pair
from tests.traffic import measured, random_links


def test_pair_reports_shuffle_pairs_only_for_output_sort(spark, tmp_path):
    links = random_links(500, 8000)
    friend_lists = brute_force.build_adjacency(links).items()
    (tmp_path / "friends").write_text(
        "\n".join(f"{a}\t{','.join(map(str, b))}" for a, b in friend_lists)
    )
    (tmp_path / "empty").touch()
    paths = [str(tmp_path / name) for name in ("friends", "empty", "empty", "out")]
    with measured(spark, tmp_path, rows_per_task=4000) as metrics:
        for n_reports in (1, 2):
            reports = all_reports.REPORTS[:n_reports]
            assert all_reports.run_all_reports(spark, *paths, only=reports) == [
                reports[-1]
            ]
    parts = sorted((tmp_path / "out" / "mutual_friends").glob("part-*"))
    expected = sorted(
        f"{a},{b}\t{shared}" for (a, b), shared in shared_values_by_pair(links).items()
    )
    assert [
        line for part in parts for line in part.read_text().splitlines()
    ] == expected
    assert metrics.shuffled_rows < 2.5 * len(links)
