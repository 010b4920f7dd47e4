"""Concurrent execution of independent job steps, so that none waits on another's stragglers."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def _inherit_thread_properties(
    spark: SparkSession, step: Callable[[], Any]
) -> Callable[[], Any]:
    """Wrap ``step`` with a copy of the thread-local properties that track Spark's active query.

    When pinned thread mode is off, PySpark provides no wrapper and there is nothing to inherit.
    """
    decorator = inheritable_thread_target(spark)
    return decorator(step) if callable(decorator) else step


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` concurrently in the caller's job group and scratch scope; return their results.

    If any fail, wait for all to finish and raise the first error in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, _inherit_thread_properties(spark, step))
            for step in steps
        ]
    return [future.result() for future in futures]
