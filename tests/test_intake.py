"""Test that a job reads its raw input only once. The malformed lines are synthetic."""

from kithdex.filesystem import Folder
from kithdex.jobs.intake import DEFAULT_OPTIONS, InputReader, quarantine_folder
from kithdex.sources.parsers import select_valid_lines
from tests.comparing import collect_sorted_rows


def read_quarantined_rows(spark, reader: InputReader, output_path) -> list[tuple]:
    output = Folder(spark, str(output_path))
    reader.write_quarantine(output)
    return collect_sorted_rows(
        spark.read.parquet(quarantine_folder(output, "friend_lines").path)
    )


def test_reads_raw_input_only_once(spark, tmp_path):
    source = tmp_path / "friends.txt"
    reader = InputReader(spark, DEFAULT_OPTIONS)
    source.write_bytes(b"1\t2\r\n2\tx\r\n3\t1,2\r\n")
    reader.friend_lines(str(source))
    source.write_bytes(b"replaced after the first pass\n")

    valid_df = select_valid_lines(reader.located(reader.friend_lines(str(source))))
    assert collect_sorted_rows(valid_df.drop("file_name")) == [
        (0, 1, [2]),
        (10, 3, [1, 2]),
    ]
    assert read_quarantined_rows(spark, reader, tmp_path / "out") == [
        (f"file:{source}", 5, "2\tx", "bad_friend")
    ]


def test_valid_input_writes_empty_readable_quarantine(spark, tmp_path):
    source = tmp_path / "friends.txt"
    reader = InputReader(spark, DEFAULT_OPTIONS)
    source.write_text("1\t2\n7\n")
    reader.friend_lines(str(source))
    assert read_quarantined_rows(spark, reader, tmp_path / "out") == []
