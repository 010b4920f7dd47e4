"""End-to-end CLI tests with text input and output. All profiles and records are synthetic."""

from itertools import groupby
from pathlib import Path

import pytest

from kithdex.cli import main
from kithdex.jobs.all_reports import REPORTS
from kithdex.sources.readers import read_index
from kithdex.sources.tables import table_path
from tests import odd_tables, plain_answers
from tests.brute_force import read_table_rows
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

FRIENDS = ["1\t2,3,4,10", "2\t1,3,4,5", "3\t1,2", "4\t1,2", "5\t2", "7\t", "10\t1"]
BIRTH_DATES = {
    1: "6/15/1980",
    2: "12/31/1995",
    3: "1/1/1996",
    4: "1/1/1996",
    5: "2/29/1992",
    10: "2/29/1992",
}
PROFILES = [
    f"{user},a,b,c,d,e,f,g,h,{birth_date}" for user, birth_date in BIRTH_DATES.items()
]
RECORDS = [
    "a,US",
    "b,US,US",
    "",
    ",x",
    "c,,",
    ",,",
    "us",
    " US",
    "New York,a",
    "US,a",
    "a",
]

EXPECTED = {
    "mutual_friends": [
        "1,10\t[]",
        "1,2\t[3, 4]",
        "1,3\t[2]",
        "1,4\t[2]",
        "2,3\t[1]",
        "2,4\t[1]",
        "2,5\t[]",
    ],
    "shared_friend_birthdates": [
        "1,10\t[], 0",
        "1,2\t[1/1/1996,  2/29/1992], 1",
        "1,3\t[12/31/1995], 0",
        "1,4\t[12/31/1995], 0",
        "2,3\t[6/15/1980], 0",
        "2,4\t[6/15/1980], 0",
        "2,5\t[], 0",
    ],
    "youngest_friend_age": ["1\t24", "10\t40", "2\t24", "3\t25", "4\t25", "5\t25"],
    "inverted_index": [
        "\t[3, 4]",
        " US\t[8]",
        "New York\t[9]",
        "US\t[1, 10, 2, 2]",
        "a\t[1, 10, 11, 9]",
        "b\t[2]",
        "c\t[5]",
        "us\t[7]",
        "x\t[4]",
    ],
    "most_frequent_tokens": ["[US, a]\t4"],
}


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_output_lines(folder: Path) -> list[str]:
    parts = sorted(folder.glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


@pytest.fixture
def text_folder(tmp_path):
    """Return a factory that writes lines to a new folder, split across two files."""

    def write_lines(name: str, lines: list[str]) -> Path:
        folder = tmp_path / name
        midpoint = len(lines) // 2
        folder.mkdir()
        for file_name, file_lines in [
            ("a.txt", lines[:midpoint]),
            ("b.txt", lines[midpoint:]),
        ]:
            (folder / file_name).write_text("".join(f"{line}\n" for line in file_lines))
        return folder

    return write_lines


def test_failed_run_resumes_without_rewriting_completed_reports(text_folder, tmp_path):
    out = tmp_path / "out"
    inputs = [
        text_folder("friends", FRIENDS),
        text_folder("users", PROFILES),
        tmp_path / "records",
    ]
    command = ["all-reports", *inputs, out, "--as-of", "2020-12-31"]
    assert run(*command) == 1, "the records are missing, so the fourth report fails"
    mtimes_after_failure = get_file_mtimes(out)
    (out / "inverted_index").mkdir()
    (out / "inverted_index" / "part-00000").write_text("half a li")
    text_folder("records", RECORDS)

    assert run(*command) == 0
    assert {name: read_output_lines(out / name) for name in REPORTS} == EXPECTED
    assert mtimes_after_failure.items() <= get_file_mtimes(out).items()
    assert [read_output_lines(path) for path in (out / "_unfinished").iterdir()] == [
        ["half a li"]
    ]
    mtimes_after_resume = get_file_mtimes(out)
    assert run(*command) == 0
    assert get_file_mtimes(out) == mtimes_after_resume


def test_birth_dates_can_be_matched_by_mutual_friend_id(text_folder, tmp_path):
    inputs = text_folder("friends", FRIENDS), text_folder("users", PROFILES)
    flags = ["--match-on", "id", "--after-year", 1990, "--single-file"]
    assert run("shared-friend-birthdates", *inputs, tmp_path / "out", *flags) == 0
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert read_output_lines(tmp_path / "out")[1:3] == [
        "1,2\t[1/1/1996,  1/1/1996], 2",
        "1,3\t[12/31/1995], 1",
    ]


def test_malformed_lines_are_quarantined_with_file_and_offset(spark, tmp_path):
    source = tmp_path / "friends.txt"
    out = tmp_path / "out"
    source.write_text("1\t1,2\nuser\tfriends\n2\t1,3\n3\t2,x\n")
    assert run("mutual-friends", source, out) == 0
    assert read_output_lines(out) == ["1,1\t[]", "1,2\t[1]", "2,3\t[]"]
    assert collect_sorted_rows(
        spark.read.parquet(str(out / "_quarantine" / "friend_lines"))
    ) == [
        (f"file:{source}", 6, "user\tfriends", "bad_user"),
        (f"file:{source}", 25, "3\t2,x", "bad_friend"),
    ]


@pytest.mark.parametrize(
    ("command", "inputs", "complaint"),
    [
        ("mutual-friends", [[*FRIENDS, "1\tx"]], "bad_friend"),
        ("shared-friend-birthdates", [FRIENDS, [*PROFILES, "1,a"]], "short"),
        ("youngest-friend-age", [[*FRIENDS, "1\t8"], PROFILES], "friend 8"),
        (
            "youngest-friend-age",
            [FRIENDS, [*PROFILES, "5,,,,,,,,,2/30/1996"]],
            "friend 5",
        ),
        ("most-frequent-tokens", [["a\t[1]", "b"]], "no_tab"),
    ],
)
def test_strict_mode_fails_before_writing_output(
    text_folder, tmp_path, caplog, command, inputs, complaint
):
    paths = [text_folder(f"input{i}", lines) for i, lines in enumerate(inputs)]
    assert run(command, *paths, tmp_path / "out", "--strict") == 1
    assert complaint in caplog.text
    assert not (tmp_path / "out").exists()


def test_strict_mode_accepts_valid_input(text_folder, tmp_path):
    inputs = text_folder("friends", FRIENDS), text_folder("users", PROFILES)
    assert run("youngest-friend-age", *inputs, tmp_path / "out", "--strict") == 0
    assert len(read_output_lines(tmp_path / "out")) == len(
        EXPECTED["youngest_friend_age"]
    )


def test_existing_output_path_is_rejected(text_folder):
    existing_dir = text_folder("taken", ["keep me"])
    mtimes_before = get_file_mtimes(existing_dir)
    assert run("inverted-index", text_folder("records", RECORDS), existing_dir) == 1
    assert get_file_mtimes(existing_dir) == mtimes_before


def test_long_posting_lists_can_be_split_across_lines(text_folder, tmp_path):
    records = text_folder("records", ["a|b"] + ["a"] * 4)
    index = tmp_path / "index"
    assert (
        run(
            "inverted-index", records, index, "--sep", "|", "--max-postings-per-line", 2
        )
        == 0
    )
    assert read_output_lines(index) == ["a\t[1, 2]", "a\t[3, 4]", "a\t[5]", "b\t[1]"]
    assert run("most-frequent-tokens", index, tmp_path / "each") == 0
    assert read_output_lines(tmp_path / "each") == ["[a, a]\t2"]
    assert run("most-frequent-tokens", index, tmp_path / "summed", "--sum-lines") == 0
    assert read_output_lines(tmp_path / "summed") == ["[a]\t5"]


@pytest.mark.usefixtures("as_if_large")
def test_hot_token_is_written_as_single_index_line(text_folder, tmp_path):
    records = text_folder("records", ["a,a,a,b"] * 20)
    out = tmp_path / "out"
    assert (
        run("all-reports", "unused", "unused", records, out, "--only", *REPORTS[-2:])
        == 0
    )
    assert [line[0] for line in read_output_lines(out / "inverted_index")] == ["a", "b"]
    assert read_output_lines(out / "most_frequent_tokens") == ["[a]\t60"]
    assert (
        run("append-to-index", out / "inverted_index", records, tmp_path / "merged")
        == 0
    )
    assert [
        (line[0], line.count(",") + 1)
        for line in read_output_lines(tmp_path / "merged")
    ] == [
        ("a", 120),
        ("b", 40),
    ]


def test_token_with_leading_byte_order_mark_is_preserved(spark, tmp_path):
    records = tmp_path / "records.txt"
    index = tmp_path / "index"
    records.write_text("😀,\ufeffa,\ufeffa,\ufeffb\n")
    assert run("inverted-index", records, index) == 0
    tokens = collect_sorted_rows(read_index(spark, str(index)).select("token"))
    assert tokens == [("\ufeffa",), ("\ufeffb",), ("😀",)]
    assert run("most-frequent-tokens", index, tmp_path / "top") == 0
    assert read_output_lines(tmp_path / "top") == ["[\ufeffa]\t2"]


def test_chosen_pairs_are_deduplicated_and_written_in_request_order(
    text_folder, tmp_path
):
    requests = [(10, 2, 1), (2, 5, 2), (3, 1, 5), (4, None, 1), (11, 1, 2), (9, 1, 3)]
    odd_tables.write_rows(tmp_path / "asked.parquet", "pair_requests", requests)
    friends = text_folder("friends", [*FRIENDS, "1\tx"])
    command = ["chosen-pairs", friends, tmp_path / "asked.parquet"]
    assert run(*command, tmp_path / "out", "--strict") == 1
    assert run(*command, tmp_path / "out") == 0
    assert read_output_lines(tmp_path / "out") == ["2,5\t[]", "1,3\t[2]", "1,2\t[3, 4]"]
    assert run(*command, tmp_path / "out") == 1


def test_friend_list_export_supports_single_file_and_never_overwrites(
    odd_dir, tmp_path
):
    inputs = table_path(odd_dir, "friend_links"), table_path(odd_dir, "user_profiles")
    out = tmp_path / "out"
    assert run("export-friend-lists", *inputs, out, "--single-file") == 0
    assert len(list(out.glob("part-*"))) == 1
    assert read_output_lines(out) == [
        line for *_, line in plain_answers.export_clean_friend_lists()
    ]
    mtimes_before = get_file_mtimes(out)
    assert run("export-friend-lists", *inputs, out) == 1
    assert get_file_mtimes(out) == mtimes_before


def test_all_reports_match_for_text_and_parquet_input(medium_dir, tmp_path):
    names = ("friend_lines", "user_lines", "record_lines")
    for name in names:
        (tmp_path / name).mkdir()
        for file_name, rows in groupby(
            sorted(read_table_rows(medium_dir, name)), lambda row: row[0]
        ):
            (tmp_path / name / file_name).write_text(
                "".join(f"{row[2]}\r\n" for row in rows)
            )
    assert (
        run("all-reports", *(tmp_path / name for name in names), tmp_path / "texts")
        == 0
    )
    tables = [table_path(medium_dir, name) for name in names]
    assert (
        run("all-reports", *tables, tmp_path / "tables", "--line-format", "parquet")
        == 0
    )
    for report in REPORTS:
        assert (
            read_output_lines(tmp_path / "texts" / report)
            == read_output_lines(tmp_path / "tables" / report)
            != []
        )


def test_empty_index_has_no_most_frequent_token(text_folder, tmp_path):
    assert run("most-frequent-tokens", text_folder("index", []), tmp_path / "out") == 0
    assert read_output_lines(tmp_path / "out") == ["[]\t0"]


def test_query_command_writes_parquet_table(spark, odd_dir, tmp_path):
    assert run("query", "max_frequency", odd_dir, tmp_path / "out") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(3,)]
