"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from kithdex.errors import KithdexError
from kithdex.filesystem import Folder
from kithdex.jobs import all_reports, loads, merges, reports, streams
from kithdex.jobs.intake import JobOptions
from kithdex.plans.scratch import scratch_scope
from kithdex.queries import catalog
from kithdex.session import build_session
from kithdex.sources.tables import write_table
from kithdex.sources.text import LineFormat

_log = logging.getLogger("kithdex")


def run_query(spark: SparkSession, query: str, data_dir: str, output_path: str) -> None:
    """Run a predefined query on a data directory and write the result as a Parquet table."""
    Folder(spark, output_path).require_absent()
    write_table(catalog()[query](spark, data_dir), output_path)


_COMMANDS: dict[str, Callable] = {
    "mutual-friends": reports.mutual_friends,
    "chosen-pairs": reports.chosen_pairs,
    "shared-friend-birthdates": reports.shared_friend_birthdates,
    "youngest-friend-age": reports.youngest_friend_age,
    "inverted-index": reports.inverted_index,
    "most-frequent-tokens": reports.most_frequent_tokens,
    "all-reports": all_reports.run_all_reports,
    "append-to-index": reports.append_to_index,
    "export-friend-lists": reports.export_friend_lists,
    "load-friend-lines": loads.load_friend_lines,
    "load-profile-lines": loads.load_profile_lines,
    "load-index-lines": loads.load_index_lines,
    "records-from-index": loads.records_from_index,
    "upsert-profiles": merges.upsert_profiles,
    "apply-link-events": merges.apply_link_events,
    "refresh-mutual-friends": merges.refresh_mutual_friends,
    "merge-duplicate-accounts": merges.merge_duplicate_accounts,
    "stream": streams.run_stream,
    "query": run_query,
}

_EXCLUDED_PARAMETERS = ("spark", "intake")
# argparse settings for the other job parameters. Required ones are positional; the rest are flags.
_ARGUMENTS: dict[str, dict] = {
    "friends_path": {"help": "friend-list lines: a file or a folder"},
    "profiles_path": {"help": "profiles: a file or a folder"},
    "records_path": {"help": "delimited records: a file or a folder"},
    "index_path": {"help": "index lines: a file or a folder"},
    "links_path": {"help": "Parquet table of links"},
    "requests_path": {"help": "Parquet table of requested pairs"},
    "events_path": {"help": "Parquet table of link events"},
    "table_path": {"help": "folder of the table to update"},
    "output_path": {"help": "folder to write"},
    "data_dir": {"help": "folder of Parquet tables"},
    "query": {
        "choices": sorted(catalog()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stream": {
        "choices": streams.STREAMS,
        "metavar": "stream",
        "help": "one of: %(choices)s",
    },
    "inbox_path": {"help": "folder in which files arrive"},
    "home_path": {
        "help": "folder for the job's checkpoint and tables; reuse it to resume"
    },
    "files_per_batch": {
        "type": int,
        "help": "most files in one batch (default: %(default)s)",
    },
    "every": {
        "help": "keep running, with batches at this interval, such as '1 minute'"
    },
    "seed_path": {"help": "Parquet data to start from while the table has no version"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "day on which ages are taken (default: today)",
    },
    "after_year": {
        "type": int,
        "help": "count births after this year (default: %(default)s)",
    },
    "match_on": {
        "choices": ["value", "id"],
        "help": "share date texts, or mutual friends",
    },
    "min_mutual": {
        "type": int,
        "help": "mutual friends needed to merge (default: %(default)s)",
    },
    "sep": {"help": "the character between fields (default: comma)"},
    "order": {"choices": ["text", "numeric"], "help": "how postings are sorted"},
    "max_postings_per_line": {
        "type": int,
        "help": "continue longer lists on further lines",
    },
    "sum_lines": {"action": "store_true", "help": "add up the lines of each token"},
    "only": {
        "nargs": "+",
        "choices": all_reports.REPORTS,
        "help": "write just these reports",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "line_format": {
        "choices": get_args(LineFormat),
        "help": "text files with any or with stated line ends, or tables of lines",
    },
    "single_file": {"action": "store_true", "help": "write a text report as one file"},
}


def _add_arguments(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        if name in _EXCLUDED_PARAMETERS:
            continue
        if name == "options":
            _add_arguments(parser, JobOptions)
        elif parameter.default is not parameter.empty:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(flag, default=parameter.default, **_ARGUMENTS[name])
        else:
            parser.add_argument(name, **_ARGUMENTS[name])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kithdex", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in _COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    job = _COMMANDS[args.pop("command")]
    if "options" in inspect.signature(job).parameters:
        option_names = inspect.signature(JobOptions).parameters
        args["options"] = JobOptions(**{name: args.pop(name) for name in option_names})
    logging.basicConfig(format="%(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            job(spark, **args)
    except (KithdexError, PySparkException) as error:
        _log.error("%s", error)
        return 1
    return 0
