"""Load text exports into typed Parquet tables.

Each load writes valid lines to a new table, quarantines malformed lines under the table directory,
and returns every input line with its ``status`` for auditing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithdex.filesystem import Folder
from kithdex.jobs.intake import DEFAULT_OPTIONS, InputReader, JobOptions
from kithdex.operators.index import recover_records
from kithdex.operators.profiles import latest_profiles
from kithdex.sources.parsers import select_valid_lines
from kithdex.sources.tables import PROFILE_FIELDS
from kithdex.sources.text import POSITION_COLUMNS


def _write_output(df: DataFrame, reader: InputReader, output: Folder) -> None:
    df.write.parquet(output.path)
    reader.write_quarantine(output)
    output.mark_complete()


def load_friend_lines(
    spark: SparkSession,
    friends_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load friend lists into a table with one row per valid line."""
    output = Folder(spark, output_path).require_absent()
    reader = InputReader(spark, options)
    parsed = reader.located(reader.friend_lines(friends_path))
    _write_output(select_valid_lines(parsed), reader, output)
    return parsed


def load_profile_lines(
    spark: SparkSession,
    profiles_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the latest valid profile line for each user into a table.

    In the returned audit DataFrame, ``is_current`` flags the lines that were loaded.
    """
    output = Folder(spark, output_path).require_absent()
    reader = InputReader(spark, options)
    parsed = reader.located(reader.profile_lines(profiles_path))
    latest = latest_profiles(
        select_valid_lines(parsed),
        [*PROFILE_FIELDS, *POSITION_COLUMNS],
        POSITION_COLUMNS,
    )
    _write_output(latest, reader, output)
    loaded = spark.read.schema(latest.schema).parquet(output.path)
    current_flags = loaded.select(*POSITION_COLUMNS, lit(True).alias("is_current"))
    return parsed.join(current_flags, POSITION_COLUMNS, "left").fillna(False)


def load_index_lines(
    spark: SparkSession,
    index_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load index files into a table of tokens and posting lists."""
    output = Folder(spark, output_path).require_absent()
    reader = InputReader(spark, options)
    parsed = reader.located(reader.index_lines(index_path))
    _write_output(select_valid_lines(parsed), reader, output)
    return parsed


def records_from_index(
    spark: SparkSession,
    index_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Reconstruct each record's tokens from an inverted index and write them to a table.

    Unlike the load jobs, this returns the output table rather than an audit DataFrame.
    """
    output = Folder(spark, output_path).require_absent()
    reader = InputReader(spark, options)
    records = recover_records(select_valid_lines(reader.index_lines(index_path)))
    _write_output(records, reader, output)
    return spark.read.schema(records.schema).parquet(output.path)
