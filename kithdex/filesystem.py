"""Directory operations on any file system supported by Spark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from kithdex.errors import OutputExistsError

_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Folder:
    """A path on local disk, HDFS or an object store. It need not exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop_handles(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this directory."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop_handles()
        return fs.exists(path)

    def require_absent(self) -> Folder:
        """Return ``self``, or raise :class:`OutputExistsError` if the path already exists."""
        if self.exists():
            raise OutputExistsError(f"{self.path} already exists")
        return self

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        fs, path = self.hadoop_handles()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def move_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not exist."""
        fs, source = self.hadoop_handles()
        _, destination = target.require_absent().hadoop_handles()
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def mark_complete(self) -> None:
        """Create the marker file indicating that all output has been written."""
        fs, marker = (self / _COMPLETE_MARKER).hadoop_handles()
        fs.create(marker, False).close()

    def is_complete(self) -> bool:
        return (self / _COMPLETE_MARKER).exists()
