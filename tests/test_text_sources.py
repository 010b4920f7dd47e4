"""Tests for reading and writing text files. All malformed lines are synthetic."""

import gzip
import random
import time
from itertools import accumulate
from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, spark_partition_id, udf

from kithdex.sources import line_ends, readers, text
from kithdex.streaming.inbox import Inbox
from tests.comparing import collect_sorted_rows


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 211)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def splits_by_core(spark):
    """Size input splits by bytes scanned per core, as Spark does for larger inputs."""
    conf = {"spark.sql.files.openCostInBytes": 1, "spark.sql.files.minPartitionNum": 7}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture
def several_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("tiny_splits")
def test_offsets_and_line_numbers_are_exact_across_files_splits_and_line_endings(
    spark, tmp_path
):
    rng, expected = random.Random(0), []
    for name in ["B.txt", "a b.txt", "a+b.txt", "a10.txt", "a2.txt.gz"]:
        lines = rng.choices(["", "x", "é,\U0001f600", "y" * 250], [4, 8, 8, 1], k=40)
        content = (
            "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines) + "last"
        )
        data, offset = content.encode(), 0
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
        for line in data.splitlines(keepends=True):
            position = (len(expected) + 1, f"file:{tmp_path / name}", offset)
            expected.append((*position, line.rstrip(b"\r\n").decode()))
            offset += len(line)
    (tmp_path / "empty.txt").touch()
    (tmp_path / "_SUCCESS").write_text("not data\n")

    assert (
        collect_sorted_rows(text.read_numbered_lines(spark, str(tmp_path))) == expected
    )
    assert (
        collect_sorted_rows(text.number_lines(text.read_lines(spark, str(tmp_path))))
        == expected
    )


@pytest.mark.usefixtures("tiny_splits")
def test_large_file_with_cr_line_endings_is_read_in_parallel(spark, tmp_path):
    cr_text = "".join(f"é{n}\r\r" for n in range(100))
    mixed_text = f"{cr_text}x\r\ny\n\nz\r\n\r{cr_text}last"
    expected = []
    for name, content in [("a b.txt", mixed_text), ("b.txt", "lf\n" * 99)]:
        (tmp_path / name).write_bytes(content.encode())
        lines = content.encode().splitlines(keepends=True)
        for offset, line in zip(accumulate(map(len, lines), initial=0), lines):
            expected.append((len(expected) + 1, offset, line.rstrip(b"\r\n").decode()))
    assert (
        collect_sorted_rows(
            text.read_numbered_lines(spark, str(tmp_path)).drop("file_name")
        )
        == expected
    )
    scanned_df = text.scan_lines(spark, str(tmp_path / "a b.txt"))
    assert scanned_df.select(spark_partition_id()).distinct().count() >= 5


def write_files(folder, contents: dict[str, str]) -> list[tuple]:
    """Write the files and return (line number, file URI, byte offset, text) for each line."""
    expected = []
    for name, content in sorted(contents.items()):
        data = content.encode()
        (folder / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
        lines = data.splitlines(keepends=True)
        for offset, line in zip(accumulate(map(len, lines), initial=0), lines):
            position = (len(expected) + 1, f"file:{folder / name}", offset)
            expected.append((*position, line.rstrip(b"\r\n").decode()))
    return expected


def make_numeric_lines(line_ending: str, count: int = 200) -> str:
    return "".join(f"{n * n}{line_ending}" for n in range(count))


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group = f"counted-{random.random()}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.usefixtures("tiny_splits")
def test_large_files_are_split_on_detected_line_endings(spark, tmp_path):
    cr = make_numeric_lines("\r")
    lf = make_numeric_lines("\n")
    cr_files = {"cr": cr, "cr.gz": cr, "unended": f"{cr}é", "final lf": f"{cr}x\n"}
    mixed_files = {"one crlf": f"{cr}\n{cr}"}
    others = {
        "lf": lf,
        "lf.gz": lf,
        "crlf": make_numeric_lines("\r\n"),
        "small": "a\rb\r",
    }
    others |= {
        "long line": f"a\n{'y' * 900}\nb",
        "final crlf": f"{cr}\n",
        "first lf": f"\n{cr}",
    }
    expected = write_files(
        tmp_path, cr_files | mixed_files | others | {"half and half": lf + cr}
    )

    detected = line_ends.find_large_cr_files(
        spark.read.text(str(tmp_path)), str(tmp_path)
    )
    names = [{unquote(uri).rpartition("/")[2] for uri in files} for files in detected]
    assert names == [set(cr_files), set(mixed_files)]
    assert (
        collect_sorted_rows(text.read_numbered_lines(spark, str(tmp_path))) == expected
    )
    scanned_df = text.scan_lines(spark, str(tmp_path / "cr"))
    assert (
        max(n for _, n in scanned_df.groupBy(spark_partition_id()).count().collect())
        < 70
    )


@pytest.mark.usefixtures("tiny_splits")
def test_files_are_opened_only_on_executors(spark, tmp_path):
    # The deliberately invalid checksum makes any read of the file's first bytes fail.
    write_files(tmp_path, {"cr": make_numeric_lines("\r")})
    (tmp_path / ".cr.crc").write_bytes(b"crc\0" + (512).to_bytes(4) + bytes(12))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        text.scan_lines(spark, str(tmp_path))


@pytest.mark.usefixtures("splits_by_core")
@pytest.mark.parametrize(
    ("line_format", "end"), [("text", "\n"), ("text", "\r"), ("text-crlf", "\r\n")]
)
def test_filtering_by_file_name_preserves_offsets(spark, tmp_path, line_format, end):
    contents = {"a": make_numeric_lines(end, 300), "b": make_numeric_lines(end, 500)}
    expected = write_files(tmp_path, contents)
    file_uri = f"file:{tmp_path / 'b'}"
    df = text.read_lines(spark, str(tmp_path), line_format).filter(
        col("file_name") == file_uri
    )
    assert set(map(tuple, df.collect())) == {
        row[1:] for row in expected if row[1] == file_uri
    }


def test_inconsistent_input_splits_raise_instead_of_losing_offsets(spark, tmp_path):
    write_files(tmp_path, {"a": "x\n"})
    unstable_block_udf = udf(lambda: time.time_ns(), "long").asNondeterministic()
    scanned_df = text.scan_lines(spark, str(tmp_path)).withColumn(
        "_block", unstable_block_udf()
    )
    with pytest.raises(SparkRuntimeException, match="split in two ways"):
        text.with_offsets(scanned_df).collect()


def test_small_files_skip_line_ending_detection(spark, tmp_path):
    write_files(
        tmp_path, {"cr": make_numeric_lines("\r"), "lf": make_numeric_lines("\n")}
    )
    assert count_spark_jobs(spark, lambda: text.read_lines(spark, str(tmp_path))) == 0


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize(
    ("line_format", "end"),
    [("text-lf", "\n"), ("text-crlf", "\r\n"), ("text-cr", "\r")],
)
def test_explicit_line_ending_skips_detection(spark, tmp_path, line_format, end):
    content = f"{end}é{end}{end}{make_numeric_lines(end)}{'y' * 500}{end}"
    expected = write_files(
        tmp_path, {"a": content, "b.gz": content, "c": f"{content}last"}
    )
    assert (
        count_spark_jobs(
            spark, lambda: text.read_lines(spark, str(tmp_path), line_format)
        )
        == 0
    )
    assert count_spark_jobs(spark, lambda: text.read_lines(spark, str(tmp_path))) > 0
    assert (
        collect_sorted_rows(text.read_numbered_lines(spark, str(tmp_path), line_format))
        == expected
    )


def test_incorrect_explicit_line_ending_drops_no_lines(spark, tmp_path):
    write_files(tmp_path, {"a": "one\ntwo\r\n\rfour"})
    lines_df = text.read_numbered_lines(spark, str(tmp_path), "text-cr").select(
        "line_no", "line"
    )
    assert collect_sorted_rows(lines_df) == [
        (1, "one"),
        (2, "two"),
        (3, ""),
        (4, "four"),
    ]


@pytest.mark.parametrize("line_format", ["text", "text-cr"])
def test_stream_reads_cr_line_endings(spark, tmp_path, line_format):
    (tmp_path / "in").mkdir()
    contents = dict.fromkeys(["a", "b.gz"], make_numeric_lines("\r"))
    expected = write_files(tmp_path / "in", contents)
    actual = []
    inbox = Inbox(str(tmp_path / "in"), line_format=line_format)
    writer = inbox.stream(spark, "record_lines").writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda df, _: actual.extend(collect_sorted_rows(inbox.lines(df)))
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert [row[1:] for row in actual] == [row[2:] for row in expected]


def test_selecting_only_line_text_avoids_shuffle(spark, tmp_path, capsys):
    (tmp_path / "a.txt").write_text("x\n")
    lines_df = text.read_lines(spark, str(tmp_path))
    lines_df.select("line").explain()
    text.number_lines(lines_df).select("line").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_text_lines_are_numbered_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "a.txt").write_text("x\n")
    text.read_numbered_lines(spark, str(tmp_path)).select("line_no", "line").explain()
    assert " Exchange" not in capsys.readouterr().out


@pytest.mark.usefixtures("several_files")
def test_output_is_sorted_by_key_across_part_files(spark, tmp_path):
    numbers_df = spark.range(500).select(
        col("id").alias("key"), lit(' "v" ').alias("value")
    )
    text.write_results(numbers_df, str(tmp_path / "out"))
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert len(parts) > 1
    actual = "".join(part.read_text() for part in parts)
    assert actual == "".join(f'{key}\t "v" \n' for key in sorted(map(str, range(500))))


@pytest.mark.usefixtures("several_files")
def test_hot_key_is_split_across_part_files_in_order(spark, tmp_path):
    pages_df = spark.range(500).select(
        lit("hot").alias("key"), col("id").alias("value"), "id"
    )
    text.write_results(pages_df, str(tmp_path / "out"))
    parts = [part.read_text() for part in sorted((tmp_path / "out").glob("part-*"))]
    assert max(part.count("\n") for part in parts) < 125
    assert "".join(parts) == "".join(f"hot\t{page_no}\n" for page_no in range(500))


@pytest.mark.usefixtures("as_if_large")
class TestRangesFromATableOfKeys:
    KEYS = [*map(str, range(-300, 3000)), "", " ", "é", "\uffff", "\U0001f600"]

    def parts(self, spark, output_dir, sampled: list[str]) -> list[list[str]]:
        def make_keys_df(keys):
            return spark.createDataFrame([[key] for key in keys], "key STRING")

        results_df = make_keys_df(self.KEYS).withColumn("value", lit("v"))
        text.write_results(results_df, str(output_dir), keys=make_keys_df(sampled))
        files = sorted(output_dir.glob("part-*"))
        parts = [file.read_text(encoding="utf-8").splitlines() for file in files]
        assert sum(parts, []) == [
            f"{key}\tv" for key in sorted(self.KEYS, key=str.encode)
        ]
        return parts

    def test_part_files_are_sorted_and_balanced(self, spark, tmp_path):
        sizes = list(map(len, self.parts(spark, tmp_path / "out", self.KEYS)))
        assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)

    @pytest.mark.parametrize("sampled", [[], ["5"] * 200, KEYS[-5:] * 40])
    def test_unrepresentative_key_sample_preserves_rows_and_order(
        self, spark, tmp_path, sampled
    ):
        self.parts(spark, tmp_path / "out", sampled)

    def test_results_are_computed_once(self, spark, tmp_path):
        n_calls = spark.sparkContext.accumulator(0)
        counting_udf = udf(lambda key: n_calls.add(1) or key)
        keys_df = spark.range(500).select(col("id").cast("string").alias("key"))
        results_df = keys_df.withColumn("value", counting_udf("key"))
        text.write_results(results_df, str(tmp_path / "out"), keys=keys_df)
        assert n_calls.value == 500


@pytest.mark.parametrize(
    ("read", "good", "bad"),
    [
        (readers.read_adjacency, "1\t2", "1\tx"),
        (readers.read_profiles, "1,a,b,c,d,e,f,g,h,i", "1,a"),
        (readers.read_index, "a\t[1]", "a"),
    ],
)
def test_readers_fail_on_malformed_lines_only_in_strict_mode(
    spark, tmp_path, read, good, bad
):
    (tmp_path / "good.txt").write_text(f"{good}\n")
    assert read(spark, str(tmp_path)).count() == 1
    (tmp_path / "bad.txt").write_text(f"{bad}\n")
    assert read(spark, str(tmp_path), strict=False).count() == 1
    with pytest.raises(SparkRuntimeException, match="bad.txt"):
        read(spark, str(tmp_path)).count()
