"""File system access to a folder on shared storage, usable from Spark tasks.

Spark's writers generate their own file names, and its readers skip empty files and mishandle characters
that occur in brand names. Study files need exact names, so tasks access them through Arrow's file
systems: mounted paths, ``hdfs://``, ``s3://`` or ``s3a://``, ``gs://`` and ``abfs://``.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelfit.functions.paths import STUDY_SEPARATOR, split_study_path

# Files are staged under this prefix and moved into place once fully written.
STAGING_PREFIX = "_unfinished-"
# Prefix of the subfolders that hold table data.
DATA_PREFIX = "write="

_GENERATED_PATH_PATTERN = re.compile(
    rf"(^|/)({STAGING_PREFIX}|{DATA_PREFIX})[0-9a-f]{{32}}"
)


def new_data_folder() -> str:
    return DATA_PREFIX + uuid.uuid4().hex


def qualified(location: str) -> str:
    """Return the fully qualified URI. As in Spark, a location without a scheme uses the default file system."""
    location = str(location)
    if not location.startswith("file:"):
        if "://" in location:
            return location
        if not (default_fs := default_file_system()).startswith("file:"):
            if not location.startswith("/"):
                raise ValueError(
                    f"{location!r} must be an absolute path on {default_fs}, or name its file system"
                )
            return default_fs.removesuffix("/") + location
    return "file://" + os.path.abspath(re.sub(r"^file:(//)?", "", location))


def default_file_system() -> str:
    sc = SparkContext._active_spark_context
    return sc._jsc.hadoopConfiguration().get("fs.defaultFS") if sc else "file:///"


class FileEntry(NamedTuple):
    """A directory listing entry. ``size`` and ``modified`` (in nanoseconds) are set only for files."""

    path: str
    size: int | None = None
    modified: int | None = None

    @classmethod
    def of(cls, path: str, info: fs.FileInfo) -> FileEntry:
        return cls(path, info.size, info.mtime_ns or 0) if info.is_file else cls(path)


class Folder:
    """A folder whose methods take and return paths relative to its root. ``uri`` is its location for Spark."""

    def __init__(self, location: str) -> None:
        location = qualified(location)
        if location.startswith("file://"):
            self._system = fs.LocalFileSystem()
            self._root = location.removeprefix("file://")
            self.uri = location
        else:
            self._system, root = fs.FileSystem.from_uri(
                quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
            )
            self._root = root.rstrip("/")
            self.uri = location.rstrip("/")

    @staticmethod
    def of(location: str | Folder) -> Folder:
        return location if isinstance(location, Folder) else Folder(location)

    def mounted_path(self, path: str = "") -> str | None:
        """Return the absolute local path of ``path``, or ``None`` if the storage is not mounted."""
        return (
            self._full(path) if isinstance(self._system, fs.LocalFileSystem) else None
        )

    def path_to(self, other: Folder) -> str | None:
        """Return the relative path to ``other``: ``""`` if it is this folder, ``None`` if it is outside."""
        base_uri = f"{self.uri}/"
        other_uri = f"{other.uri}/"
        return (
            other_uri.removeprefix(base_uri) if other_uri.startswith(base_uri) else None
        )

    def entries(self, path: str = "", recursive: bool = False) -> list[FileEntry]:
        """List the entries under ``path``, excluding staging files and table data."""
        infos = self._system.get_file_info(
            fs.FileSelector(self._full(path), allow_not_found=True, recursive=recursive)
        )
        entries = (
            FileEntry.of(info.path[len(self._root) :].lstrip("/"), info)
            for info in infos
        )
        return [
            entry for entry in entries if not _GENERATED_PATH_PATTERN.search(entry.path)
        ]

    def subfolders(self) -> list[str]:
        infos = self._system.get_file_info(
            fs.FileSelector(self._root, allow_not_found=True)
        )
        return sorted(info.base_name for info in infos if not info.is_file)

    def exists(self, path: str = "") -> bool:
        return self._system.get_file_info(self._full(path)).type != fs.FileType.NotFound

    def entry(self, path: str = "") -> FileEntry:
        return FileEntry.of(path, self._system.get_file_info(self._full(path)))

    def open(self, path: str) -> pa.NativeFile:
        return self._system.open_input_file(self._full(path))

    def read_text(self, path: str) -> str:
        with self.open(path) as source:
            return source.read().decode()

    def write_text(self, path: str, text: str) -> None:
        with self.create(path) as sink:
            sink.write(text.encode())

    @contextmanager
    def create(self, path: str, workspace: str = "") -> Iterator[pa.NativeFile]:
        """Open an output stream that is staged in ``workspace`` and atomically moved to ``path`` on success."""
        target_path = self._full(path)
        staging_path = self._full(f"{workspace}/{STAGING_PREFIX}{uuid.uuid4().hex}")
        self._system.create_dir(posixpath.dirname(target_path))
        try:
            with self._system.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as sink:
                yield sink
            self._system.move(staging_path, target_path)
        except BaseException:
            with suppress(OSError):
                self._system.delete_file(staging_path)
            raise

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a staging subfolder, excluded from listings. It is deleted on exit, with any files from lost tasks."""
        name = STAGING_PREFIX + uuid.uuid4().hex
        staging_dir = self._full(name)
        self._system.create_dir(staging_dir)
        try:
            yield name
        finally:
            with suppress(OSError):
                self._system.delete_dir(staging_dir)

    def _full(self, path: str) -> str:
        parts = [part for part in path.split("/") if part]
        if ".." in parts:
            raise ValueError(f"{path!r} leads out of {self.uri}")
        return posixpath.join(self._root, *parts)


class MultiStudyFolder(Folder):
    """A study folder that also resolves paths in other studies, so that one job can process them all."""

    def __init__(self, location: str) -> None:
        super().__init__(location)
        self._default = qualified("/").removesuffix("/")
        self._opened = {"": Folder(location)}

    def qualified(self, location: Column) -> Column:
        """Column version of :func:`qualified`, for absolute paths and URIs."""
        return F.when(
            location.startswith("/"), F.concat(F.lit(self._default), location)
        ).otherwise(location)

    def entries(self, path: str = "", recursive: bool = False) -> list[FileEntry]:
        folder, prefix, relative_path = self._locate(path)
        return [
            entry._replace(path=prefix + entry.path)
            for entry in folder.entries(relative_path, recursive)
        ]

    def exists(self, path: str = "") -> bool:
        folder, _, relative_path = self._locate(path)
        return folder.exists(relative_path)

    def entry(self, path: str = "") -> FileEntry:
        folder, _, relative_path = self._locate(path)
        return folder.entry(relative_path)._replace(path=path)

    def open(self, path: str) -> pa.NativeFile:
        folder, _, relative_path = self._locate(path)
        return folder.open(relative_path)

    def create(
        self, path: str, workspace: str = ""
    ) -> AbstractContextManager[pa.NativeFile]:
        """Stage another study's files in its own folder, since ``workspace`` may be on a different file system."""
        folder, prefix, relative_path = self._locate(path)
        return folder.create(relative_path, "" if prefix else workspace)

    def _locate(self, path: str) -> tuple[Folder, str, str]:
        study, relative_path = split_study_path(path)
        if study not in self._opened:
            self._opened[study] = Folder(
                self._default + study if study.startswith("/") else study
            )
        return self._opened[study], study and study + STUDY_SEPARATOR, relative_path
