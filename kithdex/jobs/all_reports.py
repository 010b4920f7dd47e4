"""Run the five text reports as one restartable job."""

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from kithdex.filesystem import Folder
from kithdex.jobs import reports
from kithdex.jobs.intake import DEFAULT_OPTIONS, InputReader, JobOptions

_log = logging.getLogger(__name__)

# In execution order: most_frequent_tokens reads the output of inverted_index.
REPORTS = (
    "mutual_friends",
    "shared_friend_birthdates",
    "youngest_friend_age",
    "inverted_index",
    "most_frequent_tokens",
)


def run_all_reports(
    spark: SparkSession,
    friends_path: str,
    profiles_path: str,
    records_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    as_of: date | None = None,
    only: Collection[str] = REPORTS,
) -> list[str]:
    """Write each pending report to its own subdirectory of the output path.

    Rerun to resume after an interruption. Completed reports are skipped; partial output is moved to
    ``_unfinished`` and the report is rebuilt. Returns the names of the reports that were written.
    """
    root = Folder(spark, output_path)
    profile_args = (spark, friends_path, profiles_path)
    shared_kwargs = {"options": options, "intake": InputReader(spark, options)}
    jobs: dict[str, Callable[[str], None]] = {
        "mutual_friends": partial(
            reports.mutual_friends, spark, friends_path, **shared_kwargs
        ),
        "shared_friend_birthdates": partial(
            reports.shared_friend_birthdates, *profile_args, **shared_kwargs
        ),
        "youngest_friend_age": partial(
            reports.youngest_friend_age, *profile_args, as_of=as_of, **shared_kwargs
        ),
        "inverted_index": partial(
            reports.inverted_index, spark, records_path, options=options
        ),
        "most_frequent_tokens": partial(
            reports.most_frequent_tokens,
            spark,
            (root / "inverted_index").path,
            options=replace(options, line_format="text-lf"),
        ),
    }
    pending = [
        name for name in REPORTS if name in only and not (root / name).is_complete()
    ]
    for name in pending:
        output = root / name
        if output.exists():
            output.move_to(root / "_unfinished" / f"{name}-{uuid4().hex}")
        _log.info("writing %s", output.path)
        jobs[name](output.path)
    return pending


def report_sizes(spark: SparkSession, output_path: str) -> DataFrame:
    """Return ``n_lines`` and ``n_bytes`` for each report, counting one newline byte per line."""

    def get_report_size(name: str) -> DataFrame:
        return spark.read.text((Folder(spark, output_path) / name).path).agg(
            lit(name).alias("job"),
            count("*").alias("n_lines"),
            coalesce(F.sum(octet_length("value") + 1), lit(0)).alias("n_bytes"),
        )

    return reduce(DataFrame.union, map(get_report_size, REPORTS))
