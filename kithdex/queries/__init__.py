"""Built-in queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds the tables defined in :mod:`kithdex.sources.tables`. Queries that run a job write
its output to the scratch folder; call the job directly to choose the output path.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithdex.queries import (
    lists,
    maintenance,
    network,
    people,
    records,
    reports,
    streams,
    textfiles,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    maintenance,
    textfiles,
    lists,
    people,
    network,
    records,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
