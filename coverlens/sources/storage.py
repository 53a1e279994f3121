"""Publish results so that an interrupted job never exposes a partially written table.

Output is written to a staging location and then renamed into place, so a published folder contains
only the current files and works with any reader. Nothing is overwritten or deleted: replaced
versions are archived in a sibling ``_history`` folder, with retention left to its owner.

Flat object stores have no atomic folder rename. There, each version stays in place and is committed
by an empty pointer file, which also avoids read downtime between versions. The session setting
named by ``PUBLISH_MODE_KEY`` selects either mode on any file system, and :meth:`Folder.current`
resolves the latest version in both. Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverlens.workspace import new_scratch_path

VERSION_COLUMN = "version"
PUBLISH_MODE_KEY = "spark.coverlens.publishBy"

# URI schemes of object stores where a folder rename is a non-atomic, file-by-file copy.
_FLAT_STORES = frozenset("gs oss s3 s3a s3n wasb wasbs".split())
_COMMITS_DIR = "commits"
_PUBLISHED = "_PUBLISHED"
_CENTURY_DURATION = "36500d"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(str(self.path))

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, usable from other sessions."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        entries = self._file_system.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, key: str) -> list[int]:
        """Return the partition values of entries named ``<key>=<number>``, in ascending order."""
        parts = (name.partition("=") for name in self.names())
        return sorted(int(number) for prefix, _, number in parts if prefix == key)

    def staging(self) -> Self:
        """Return a unique staging path inside this folder, hidden from readers."""
        return self / "_staging" / uuid.uuid4().hex

    def adopt(self, name: str, staged: Self) -> Self:
        """Atomically rename a fully written staging path to ``name`` in this folder."""
        target = self / name
        self._file_system.mkdirs(self._location)
        if target.exists() or not self._file_system.rename(
            staged._location, target._location
        ):
            raise FileExistsError(
                f"{target.path} could not be added; is another job writing it?"
            )
        return target

    def add(self, name: str, write_fn: Callable[[Self], object]) -> Self:
        """Atomically create the entry ``name`` with the content written by ``write_fn``."""
        staged = self.staging()
        write_fn(staged)
        return self.adopt(name, staged)

    def publish(self, write_fn: Callable[[Self], object]) -> Self:
        """Publish a new version that fully replaces the current one, and return its location.

        ``write_fn`` writes the content. A folder already in pointer mode stays in that mode
        regardless of the session setting.
        """
        if self._has_pointers():
            return Releases(self).commit(write_fn)
        if not self.wants_pointers():
            return self._rename_into_place(write_fn)
        if self.exists():
            raise FileExistsError(
                f"{self.path} was not published by pointer; name a new folder."
            )
        # Write the marker first so a retry accepts files left by an interrupted first run.
        (self / _COMMITS_DIR / _PUBLISHED).touch()
        return Releases(self).commit(write_fn)

    def _has_pointers(self) -> bool:
        return not self.is_file() and (self / _COMMITS_DIR / _PUBLISHED).exists()

    def wants_pointers(self) -> bool:
        """Return whether new output should be committed by pointer instead of by rename."""
        is_flat_store = self._file_system.getUri().getScheme() in _FLAT_STORES
        mode = self.spark.conf.get(
            PUBLISH_MODE_KEY, "pointer" if is_flat_store else "rename"
        )
        if mode not in ("pointer", "rename"):
            raise ValueError(
                f"{PUBLISH_MODE_KEY} must be 'pointer' or 'rename', not {mode!r}."
            )
        return mode == "pointer"

    def _rename_into_place(self, write_fn: Callable[[Self], object]) -> Self:
        if self.exists() and not self._is_marked():
            raise FileExistsError(
                f"{self.path} is not a published result, so it is not replaced."
            )
        staged = self._parent.staging()
        write_fn(staged)
        (staged / _PUBLISHED).touch()
        if self.exists():
            next_version = max(self.history.numbers(VERSION_COLUMN), default=0) + 1
            self.history.adopt(f"{VERSION_COLUMN}={next_version}", self)
        self._parent.adopt(self._location.getName(), staged)
        return self

    @property
    def history(self) -> Self:
        """The archive folder for replaced versions: ``version=1``, ``version=2`` and so on."""
        return self._parent / "_history" / self._location.getName()

    def is_published(self) -> bool:
        """Return whether a complete version is available to read."""
        if self._has_pointers():
            return bool(Releases(self).versions())
        return self._is_marked() or bool(self.history.numbers(VERSION_COLUMN))

    def current(self) -> Self:
        """Return the location of the latest complete version, even after an interrupted publish."""
        if self._has_pointers():
            return Releases(self).current()
        if self.exists():
            return self
        if versions := self.history.numbers(VERSION_COLUMN):
            return self.history / f"{VERSION_COLUMN}={versions[-1]}"
        raise FileNotFoundError(f"Nothing has been published at {self.path}.")

    @cached_property
    def _parent(self) -> Self:
        parent = self._file_system.makeQualified(self._location).getParent()
        return type(self)(self.spark, parent.toString())

    def _is_marked(self) -> bool:
        return (self / _PUBLISHED).exists()

    def stream(
        self, schema: StructType | str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from this folder, regardless of their modification time."""
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", _CENTURY_DURATION
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.path)

    def touch(self) -> None:
        """Create a new, empty file."""
        self._file_system.create(self._location, False).close()

    def write_json(self, value: Any) -> None:
        """Write a small JSON document, such as settings, to a new file."""
        stream = self._file_system.create(self._location, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Read a JSON document written by :meth:`write_json`."""
        stream = self._file_system.open(self._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


@dataclass(frozen=True)
class Releases:
    """Versioned storage in a folder, with one pointer file per commit."""

    folder: Folder

    def versions(self) -> list[Folder]:
        """Return the locations of all committed versions, oldest first."""
        return [
            self.folder / name.partition("-")[2]
            for name in (self.folder / _COMMITS_DIR).names()
        ]

    def current(self) -> Folder:
        """Return the location of the latest committed version."""
        if versions := self.versions():
            return versions[-1]
        raise FileNotFoundError(f"Nothing has been committed in {self.folder.path}.")

    def commit(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Atomically commit a new version with the content written by ``write_fn``."""
        name = f"v{uuid.uuid4().hex[:16]}"
        write_fn(self.folder / name)
        (self.folder / _COMMITS_DIR / f"{len(self.versions()) + 1:010d}-{name}").touch()
        return self.folder / name


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return ``output_dir`` as a folder, defaulting to a new path in the shared scratch space."""
    return Folder(spark, output_dir or new_scratch_path(spark, "output"))


def publish_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Publish ``df`` as a Parquet table and read the result back."""
    version = folder.publish(lambda staged: df.write.parquet(staged.path))
    return folder.spark.read.schema(df.schema).parquet(version.path)


def read_table(folder: Folder) -> DataFrame:
    """Read the current version of a published Parquet table."""
    return folder.spark.read.parquet(folder.current().path)
