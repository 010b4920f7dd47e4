"""Versioned Parquet tables that are replaced atomically and stay readable during writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kithdex.filesystem import Folder

_PREFIX = "version-"


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as a directory of numbered versions. Reads use the latest complete version.

    An interrupted write leaves a version without a completion marker, which readers skip.
    Older versions are kept; expiring them is left to the owner's retention policy.
    """

    folder: Folder

    def _versions(self) -> list[int]:
        names = self.folder.names()
        return [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]

    def _version(self, number: int) -> Folder:
        return self.folder / f"{_PREFIX}{number:08d}"

    def _current(self) -> Folder | None:
        versions_desc = map(self._version, reversed(self._versions()))
        return next(filter(Folder.is_complete, versions_desc), None)

    def exists(self) -> bool:
        """Return whether a complete version exists."""
        return self._current() is not None

    def current(self) -> Folder:
        """Return the directory of the latest complete version."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"{self.folder.path} has no complete version")
        return current

    def read(self) -> DataFrame:
        """Read the latest complete version."""
        return self.folder.spark.read.parquet(self.current().path)

    @contextmanager
    def new_version(self) -> Iterator[Folder]:
        """Yield a directory for a new version and commit it if the block exits without error."""
        version = self._version(max(self._versions(), default=0) + 1)
        yield version
        version.mark_complete()
