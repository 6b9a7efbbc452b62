"""Atomic folder creation and replacement.

A replacement is staged next to its target and renamed into place once it is complete. The replaced
folder is retained as an earlier version. Assumes a single writer per folder.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from beatbook import storage

VERSIONS_FOLDER = "_versions"

Writer = Callable[[str], None]


@dataclass(frozen=True)
class VersionedFolder:
    """A folder at `path` whose pending and earlier versions are stored under `versions`."""

    spark: SparkSession
    path: str
    versions: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "VersionedFolder":
        """Return an instance for `parent/name`, with its versions in `parent/_versions/name`."""
        path = storage.qualify_uri(spark, path)
        parent, name = posixpath.split(path)
        return cls(spark, path, f"{parent}/{VERSIONS_FOLDER}/{name}")

    @property
    def _ready(self) -> str:
        return f"{self.versions}/ready"

    def replace(self, write_fn: Writer) -> None:
        """Replace the folder with the output of `write_fn`. A failed write leaves it unchanged."""
        self.settle()
        with storage.staging_folder(self.spark, self.versions) as staging_path:
            write_fn(staging_path)
            self.swap_in(staging_path)

    def swap_in(self, staging_path: str) -> None:
        """Promote a fully written staging folder. Its first rename is the commit point."""
        self.settle()
        storage.rename(self.spark, staging_path, self._ready)
        self.settle()

    def settle(self) -> None:
        """Finalize a committed replacement, including one left by an interrupted run."""
        if not storage.exists(self.spark, self._ready):
            return
        if storage.exists(self.spark, self.path):
            archive_path = f"{self.versions}/{storage.generate_unique_name('until')}"
            storage.rename(self.spark, self.path, archive_path)
        storage.rename(self.spark, self._ready, self.path)

    def current(self) -> str:
        """Return the current version's path, even between the two renames of a replacement."""
        if not storage.exists(self.spark, self.path) and storage.exists(
            self.spark, self._ready
        ):
            return self._ready
        return self.path

    def earlier_versions(self) -> list[str]:
        """Return the paths of earlier versions, oldest first."""
        names = storage.list_folder(self.spark, self.versions)
        return [
            f"{self.versions}/{name}" for name in names if name.startswith("until-")
        ]


def create_folder_atomically(spark: SparkSession, path: str, write_fn: Writer) -> None:
    """Create `path`, which must not exist yet. It becomes visible only if `write_fn` succeeds."""
    with storage.staging_folder(
        spark, f"{posixpath.dirname(path)}/{VERSIONS_FOLDER}"
    ) as staging_path:
        write_fn(staging_path)
        storage.rename(spark, staging_path, path)
