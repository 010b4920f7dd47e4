"""Read job inputs and quarantine malformed records.

Lines are read and parsed in a single pass that materializes the typed columns the job needs and the
raw text of malformed lines. Validation, quarantine and the job itself read that staging table.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from kithdex.errors import BadInputError
from kithdex.filesystem import Folder
from kithdex.operators.events import filter_invalid_events, filter_valid_events
from kithdex.operators.index import posting_counts
from kithdex.plans.scratch import Stage
from kithdex.sources import parsers, text
from kithdex.sources.tables import PROFILE_FIELDS, read_parquet

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOptions:
    """Input and output options for a job.

    ``strict`` fails on malformed input instead of quarantining it. ``line_format`` specifies
    whether inputs are Parquet tables of lines or text files, and optionally the line ending.
    ``single_file`` writes a text report as one file.
    """

    strict: bool = False
    line_format: text.LineFormat = "text"
    single_file: bool = False


DEFAULT_OPTIONS = JobOptions()


def quarantine_folder(output: Folder, dataset: str) -> Folder:
    """Return a dataset's quarantine directory, which Spark skips when reading ``output``."""
    return output / "_quarantine" / dataset


class InputReader:
    """Reads and parses the inputs of one run and tracks rejected rows.

    Parsed lines have a ``status`` and the ``reading_order`` columns, which form a unique sort key.
    Only jobs that report byte offsets need :meth:`located`.
    """

    def __init__(self, spark: SparkSession, options: JobOptions):
        self._spark = spark
        self._options = options
        self._rejected: dict[str, DataFrame] = {}
        self._admitted: dict[tuple[str, ...], DataFrame] = {}
        self.reading_order = text.scan_order(options.line_format)

    def _reject(self, dataset: str, df: DataFrame) -> None:
        if not self._options.strict:
            self._rejected[dataset] = df
        elif example := df.drop("line").first():
            raise BadInputError(f"malformed {dataset}, such as {example.asDict()}")

    def _scan(self, path: str) -> DataFrame:
        return text.scan_lines(self._spark, path, self._options.line_format)

    def _save(self, dataset: str, parsed: DataFrame) -> DataFrame:
        malformed_text = when(parsers.is_malformed(), col("line"))
        staged = Stage.save(
            parsed.withColumn("line", malformed_text), n_bad=count("line")
        )
        n_malformed = staged.measures["n_bad"]
        _log.info(
            "read %d %s, of which %d are malformed", staged.n_rows, dataset, n_malformed
        )
        malformed = parsers.select_malformed_lines(self.located(staged.rows))
        self._reject(dataset, malformed if n_malformed else malformed.limit(0))
        return staged.rows.drop("line")

    def _admit(self, dataset: str, path: str, parsed: DataFrame) -> DataFrame:
        cache_key = (path, *parsed.columns)
        if cache_key not in self._admitted:
            self._admitted[cache_key] = self._save(dataset, parsed)
        return self._admitted[cache_key]

    def located(self, parsed: DataFrame) -> DataFrame:
        """Return ``parsed`` with ``file_name`` and ``byte_offset``. Pass all lines of the input."""
        return (
            parsed
            if self._options.line_format == "parquet"
            else text.with_offsets(parsed)
        )

    def friend_lines(self, path: str) -> DataFrame:
        """Parse friend-list lines into ``user_id`` and ``friends``."""
        return self._admit(
            "friend_lines", path, parsers.parse_friend_lines(self._scan(path))
        )

    def profile_lines(
        self, path: str, fields: Collection[str] = PROFILE_FIELDS
    ) -> DataFrame:
        """Parse profile lines into ``user_id`` and the given ``fields``."""
        unused_cols = [name for name in PROFILE_FIELDS if name not in fields]
        parsed = parsers.parse_profile_lines(self._scan(path))
        return self._admit("profile_lines", path, parsed.drop(*unused_cols))

    def index_lines(self, path: str) -> DataFrame:
        """Parse index lines into ``token`` and ``postings``."""
        return self._admit(
            "index_lines", path, parsers.parse_index_lines(self._scan(path))
        )

    def index_counts(self, path: str) -> DataFrame:
        """Parse index lines into ``token`` and ``n_occurrences``, dropping the postings."""
        parsed = parsers.parse_index_lines(self._scan(path))
        return self._admit("index_lines", path, posting_counts(parsed))

    def record_lines(self, path: str) -> DataFrame:
        """Read arbitrary text with line numbers. No lines are rejected."""
        return text.read_numbered_lines(self._spark, path, self._options.line_format)

    def link_events(self, path: str) -> DataFrame:
        """Read a Parquet event log, reject invalid events and return the valid ones."""
        events = read_parquet(self._spark, path, like="link_events")
        self._reject("link_events", filter_invalid_events(events))
        return filter_valid_events(events)

    def write_quarantine(self, output: Folder) -> None:
        """Write rejected rows under the output directory, one table per input dataset."""
        for dataset, df in self._rejected.items():
            df.write.parquet(quarantine_folder(output, dataset).path)
