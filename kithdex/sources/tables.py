"""Parquet tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from kithdex.filesystem import Folder

LINES_SCHEMA = "file_name STRING, byte_offset BIGINT, line STRING"

# The fields that follow the user id in a profile line, in file order.
PROFILE_FIELDS = (
    "first_name",
    "last_name",
    "street",
    "city",
    "province",
    "postcode",
    "country",
    "username",
    "dob_raw",
)

SCHEMAS = {
    "friend_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "record_lines": LINES_SCHEMA,
    "index_lines": LINES_SCHEMA,
    "friend_links": "user_id BIGINT, friend_id BIGINT",
    "user_profiles": "line_no BIGINT, user_id BIGINT, "
    + ", ".join(f"{name} STRING" for name in PROFILE_FIELDS),
    "link_events": "event_id BIGINT, user_id BIGINT, friend_id BIGINT, op STRING, "
    "event_time TIMESTAMP, received_at TIMESTAMP",
    "pair_requests": "request_id BIGINT, user_id BIGINT, other_id BIGINT",
    "saved_searches": "search_id BIGINT, terms ARRAY<STRING>, banned_terms ARRAY<STRING>",
    "documents": "doc_id BIGINT, text STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, like: str) -> DataFrame:
    """Read Parquet files using the schema of the table named by ``like``."""
    return spark.read.schema(SCHEMAS[like]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), like=name)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets Spark optimize it away without running tasks."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table, mark it complete, and read it back."""
    folder = Folder(df.sparkSession, path).require_absent()
    df.write.parquet(path)
    folder.mark_complete()
    return df.sparkSession.read.schema(df.schema).parquet(path)
