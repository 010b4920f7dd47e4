"""A Parquet sink that commits each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from kithdex.filesystem import Folder
from kithdex.sources.tables import empty_table


@dataclass(frozen=True)
class BatchTable:
    """A table that writes one part per batch, visible to readers only once marked complete.

    Batches are appended by default. With ``merge``, they are upserted using merge-on-read: each
    batch writes only its own rows, and ``merge`` reduces rows from several batches to the current
    state. It must give the same result regardless of how its input is grouped.

    Every ``fan_in`` parts are compacted into one, recursively. Reads therefore open few
    directories, and each row is rewritten only a logarithmic number of times.

    Parts are stored at ``<last batch>/<number of batches>-<attempt>``.
    """

    folder: Folder
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{batch_id:012d}"

    def _parts_ending_at(self, batch_id: int) -> dict[int, Folder]:
        """Return committed parts ending at ``batch_id``, keyed by the number of batches spanned."""
        batch_dir = self._batch_folder(batch_id)
        committed_names = (
            name for name in batch_dir.names() if (batch_dir / name).is_complete()
        )
        return {
            int(name.partition("-")[0]): batch_dir / name for name in committed_names
        }

    def _parts(self, first_batch_id: int, last_batch_id: int) -> list[Folder]:
        """Return the fewest parts that cover the given inclusive range of batch IDs."""
        parts = []
        while last_batch_id >= first_batch_id:
            parts_by_span = self._parts_ending_at(last_batch_id)
            span = max(parts_by_span, default=1)
            if parts_by_span:
                parts.append(parts_by_span[span])
            last_batch_id -= span
        return parts

    def _scan(self, folders: list[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return empty_table(spark, self.schema)
        paths = [folder.path for folder in folders]
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df

    def _save(self, df: DataFrame, part: Folder) -> None:
        df.write.parquet(part.path)

    def _write(self, df: DataFrame, batch_id: int, span: int) -> Folder:
        part = self._batch_folder(batch_id) / f"{span}-{uuid4().hex}"
        self._save(df, part)
        part.mark_complete()
        return part

    def _combine(self, batch_id: int) -> None:
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span not in self._parts_ending_at(batch_id):
            df = self._scan(self._parts(batch_id + 1 - span, batch_id))
            self._write(self._merged(df), batch_id, span)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of batch ``through``, inclusive. Defaults to the latest batch."""
        if through is None:
            through = max(
                map(int, filter(str.isdigit, self.folder.names())), default=-1
            )
        return self._merged(self._scan(self._parts(0, through)))

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless an earlier attempt committed it, and return the committed rows."""
        part = self._parts_ending_at(batch_id).get(1) or self._write(
            df, batch_id, span=1
        )
        self._combine(batch_id)
        return self._scan([part])
