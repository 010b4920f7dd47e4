"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage, protects it from executor loss, and
gives the optimizer accurate size statistics, so that joins broadcast it only when it is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from kithdex.errors import ScratchFolderError
from kithdex.filesystem import Folder

_scope_name = ContextVar("scope_name", default=f"kithdex-{uuid4().hex}")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ScratchFolderError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kithdex-"))
    return sc.getCheckpointDir()


def _scope_folder(spark: SparkSession) -> Folder:
    return Folder(spark, _shared_root(spark)) / _scope_name.get()


def _delete_scratch_paths(folder: Folder) -> None:
    fs, path = folder.hadoop_handles()
    fs.delete(path, True)


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique folder in the current scratch scope, without creating it."""
    return _scope_folder(spark) / f"{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block on exit.

    Write or collect results before exiting: DataFrames built in the block may read those tables.
    """
    token = _scope_name.set(f"kithdex-{uuid4().hex}")
    try:
        folder = _scope_folder(spark)
        try:
            yield
        finally:
            _delete_scratch_paths(folder)
    finally:
        _scope_name.reset(token)


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table once and return a DataFrame that reads it."""
    return _write_and_read(rows, scratch_folder(rows.sparkSession, "table"))


def bucketed(
    rows: DataFrame, n_buckets: int, keys: Sequence[str], **options: str
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so joining or grouping by ``keys`` avoids a shuffle.

    ``rows`` should already be partitioned by ``keys``, or every task writes a file per bucket.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    table_name = f"kithdex_{uuid4().hex}"
    path = scratch_folder(spark, "table").path
    rows.write.bucketBy(n_buckets, *keys).saveAsTable(
        table_name, "parquet", path=path, **options
    )
    saved = spark.table(table_name)
    # Safe to drop: the scan has resolved its bucket spec, and the external table's files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return saved


@dataclass(frozen=True)
class Stage:
    """A checkpoint of an iterative job, with aggregate metrics observed during the write."""

    rows: DataFrame
    n_rows: int
    measures: dict[str, Any]
    _folder: Folder

    @classmethod
    def save(cls, rows: DataFrame, **measures: Column) -> Stage:
        """Write ``rows`` and evaluate the aggregates in ``measures`` in the same pass."""
        folder = scratch_folder(rows.sparkSession, "stage")
        observation = Observation()
        metric_exprs = [measure.alias(name) for name, measure in measures.items()]
        observed = rows.observe(observation, count("*").alias("n_rows"), *metric_exprs)
        saved = _write_and_read(observed, folder)
        metrics = observation.get
        return cls(saved, metrics.pop("n_rows"), metrics, folder)

    @staticmethod
    def read_together(stages: Sequence[Stage]) -> DataFrame:
        """Read one or more stages with the same schema in a single scan."""
        first_df = stages[0].rows
        paths = [stage._folder.path for stage in stages]
        return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)

    def advance(self, rows: DataFrame, **measures: Column) -> Stage:
        """Save the next stage and discard this one, keeping storage constant across iterations."""
        next_stage = Stage.save(rows, **measures)
        self.discard()
        return next_stage

    def discard(self) -> None:
        """Delete the saved table. Its ``rows`` cannot be read afterwards."""
        _delete_scratch_paths(self._folder)
