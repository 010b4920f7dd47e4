"""Test that jobs produce the same results when failed tasks are retried."""

import random

import pytest

from kithdex.jobs import reports
from tests import plain_answers


def read_output_lines(folder) -> list[str]:
    part_files = sorted(folder.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def test_line_numbers_are_stable_across_task_retries(spark, tmp_path, failures):
    rng, lines = random.Random(0), []
    (tmp_path / "in").mkdir()
    for name in "abcde":
        file_lines = [",".join(rng.choices("tuvwxyz", k=3)) for _ in range(200)]
        (tmp_path / "in" / name).write_text("\n".join(file_lines))
        lines += file_lines
    occurrences = (
        (token, str(line_no))
        for line_no, line in enumerate(lines, 1)
        for token in line.split(",")
    )
    postings = plain_answers.group_by_key(sorted(occurrences))

    failures.inject()
    failures.inject(reports, "write_results")
    reports.inverted_index(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert len(failures) > 5
    assert read_output_lines(tmp_path / "out") == [
        f"{t}\t[{', '.join(line_nos)}]" for t, line_nos in postings.items()
    ]


@pytest.mark.usefixtures("as_if_large")
class TestWithHotKeys:
    def test_multi_file_pair_report_recovers_from_task_failures(
        self, spark, tmp_path, failures
    ):
        rng = random.Random(0)
        adjacency = {user: {0, *rng.sample(range(40), 12)} for user in range(1, 40)}
        adjacency[0] = set(adjacency)
        lines = [
            f"{user}\t{','.join(map(str, friends))}"
            for user, friends in adjacency.items()
        ]
        (tmp_path / "in").write_text("\n".join(lines))
        pairs = {
            tuple(sorted([user, friend]))
            for user in adjacency
            for friend in adjacency[user]
        }
        expected = []
        for a, b in pairs:
            are_friends = a != b and a in adjacency[b] and b in adjacency[a]
            expected.append(
                f"{a},{b}\t{sorted(adjacency[a] & adjacency[b]) if are_friends else []}"
            )

        failures.inject()
        failures.inject(reports, "write_results")
        reports.mutual_friends(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert len(failures) > 5 and len(list((tmp_path / "out").glob("part-*"))) > 5
        assert read_output_lines(tmp_path / "out") == sorted(expected)
