"""List and move files and manage small metadata files on any file system Spark is configured for.

This module only handles paths and small JSON records. Table data is always read and written by Spark tasks.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder at the time it was listed."""

    path: str
    name: str
    size: int
    modified_ms: int
    is_folder: bool


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def parent(path: str) -> str:
    return posixpath.dirname(join(path)) or "."


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def build_glob(folder: str, patterns: Iterable[str]) -> str:
    """Build a glob for the entries in a folder that match any of the name patterns."""
    return join(literal_path(folder), "{" + ",".join(patterns) + "}")


class Storage:
    """Wrapper around the Hadoop FileSystem API for a Spark session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Convert a listed path to the encoded URI that Spark reports in `_metadata.file_path`."""
        return self._path_class(path).toUri().toString()

    def names(self, folder: str) -> list[str]:
        """Return sorted entry names, excluding the hidden ones Spark skips. A missing folder is treated as empty."""
        names = (status.getPath().getName() for status in self._statuses(folder))
        return sorted(name for name in names if _is_visible(name))

    def entries(self, folder: str) -> list[FileEntry]:
        """Like `names`, but include the full path, size and modification time. A file path returns its own entry."""
        entries = []
        for status in self._statuses(folder):
            path = status.getPath().toString()
            name = path.rsplit("/", 1)[1]
            if _is_visible(name):
                entries.append(
                    FileEntry(
                        path,
                        name,
                        status.getLen(),
                        status.getModificationTime(),
                        status.isDirectory(),
                    )
                )
        return sorted(entries, key=lambda entry: entry.name)

    def _statuses(self, folder: str) -> list:
        fs, hadoop_path = self._locate(folder)
        return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)

    def move(self, source: str, destination: str) -> None:
        """Rename a path within one file system. Raise if the destination already exists."""
        fs, target = self._locate(destination)
        if fs.exists(target):
            raise FileExistsError(destination)
        self.make_folder(target.getParent().toString())
        if not fs.rename(self._path_class(source), target):
            raise OSError(f"could not move {source} to {destination}")

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
            )
        finally:
            stream.close()

    def write_json(self, path: str, record: Any) -> None:
        """Create a new JSON file atomically by writing a temporary file and renaming it."""
        temp_path = join(parent(path), f"_draft-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def new_folder(self, parent_dir: str) -> ManagedFolder:
        """Create a uniquely named folder under `parent_dir` that persists unless this run discards it."""
        path = join(parent_dir, uuid.uuid4().hex)
        return ManagedFolder(path, *self._locate(path))

    def temporary_folder(self, parent_dir: str) -> TemporaryFolder:
        """Create a uniquely named temporary folder under `parent_dir`."""
        path = join(parent_dir, f"_temporary-{uuid.uuid4().hex}")
        return TemporaryFolder(path, *self._locate(path))


class ManagedFolder:
    """A folder created by the current run. These are the only folders the library deletes."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self.name = posixpath.basename(path)
        self._system = fs
        self._location = hadoop_path
        fs.mkdirs(hadoop_path)

    def discard(self) -> None:
        self._system.delete(self._location, True)

    def discard_part(self, relative_path: str) -> None:
        """Delete a subfolder written by the current run."""
        self._system.delete(self._location.suffix(f"/{relative_path}"), True)


class TemporaryFolder(ManagedFolder):
    """A folder that is deleted when its `with` block exits or the application ends."""

    def __init__(self, path: str, fs, hadoop_path):
        super().__init__(path, fs, hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        super().discard()
        self._system.cancelDeleteOnExit(self._location)


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
