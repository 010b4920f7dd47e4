"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_key row place score size kept ids node label bucket hash pos kind value words start "
    "content name license family target copies end edits features n_lines a.b"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    letters = str.maketrans("0123456789", "aeioklmnrs")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(letters) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows that cover text and id edge cases.

    Includes null, blank and very long texts; null, min/max and duplicate ids; and a duplicate row.
    """
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c "),
        (first_id + 3, "Ünï 漢字 😀  x\x00y\u0085"),
        (first_id + 4, generate_text(-1, 60_000)),
        (first_id + 5, "z" * 50_000),
        (first_id + 6, generate_text(-9002, 30)),
        (first_id + 6, generate_text(-9002, 30)),
        (first_id + 6, generate_text(-9003, 30)),
        (None, generate_text(-9004, 30)),
        (None, None),
        (-(2**63), generate_text(-9005, 30)),
        (2**63 - 1, generate_text(-9005, 30)),
    ]


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    return docs.repartition(3).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_columns(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
