"""File system operations that Spark's readers and writers do not cover.

They use the Hadoop FileSystem API, so any URI that Spark can read is supported.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession

_FILE_THREADS = 8
# Spark's readers treat a path containing these characters as a glob pattern.
_GLOB_CHARACTERS = frozenset("*?[]{}")
_RENAME_LOCK = threading.Lock()


class Storage:
    """File operations under a root path, tracking the paths that this instance creates.

    All deletes in the library go through `discard`, which only deletes tracked paths.
    Data written by an earlier run or another program is never deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        if _GLOB_CHARACTERS.intersection(root):
            raise ValueError(f"{root!r} would be read as a file pattern")
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(self._settings)
        self._made: set[str] = set()
        self.root: str = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def modification_times(self, pattern: str) -> dict[str, int]:
        """Map each path that matches a glob pattern to its modification time in epoch milliseconds."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in statuses
        }

    def walk(self, path: str) -> Iterator[tuple[str, int, datetime]]:
        """Yield the path, size and modification time of every file at or under `path`, including hidden files."""
        statuses = self._fs.listFiles(self._path(path), True)
        while statuses.hasNext():
            status = statuses.next()
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            yield status.getPath().toString(), status.getLen(), modified_at

    def parquet_footers(
        self, directory: str, max_files: int
    ) -> list[tuple[str, int, int]] | None:
        """Return the name, size and row count of each Parquet part file, or None if there are more than `max_files`."""
        statuses = self._fs.globStatus(self._path(directory, "part-*"))
        if len(statuses) > max_files:
            return None
        read_footer = self._apache.parquet.hadoop.ParquetFileReader.readFooter
        files = []
        for status in statuses:
            row_groups = read_footer(self._settings, status).getBlocks().toArray()
            files.append(
                (
                    status.getPath().getName(),
                    status.getLen(),
                    sum(group.getRowCount() for group in row_groups),
                )
            )
        return files

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_once(self, path: str, content: str | bytes) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False.

        This is safe across processes on file systems with hard links or a non-overwriting rename,
        such as HDFS. On other stores it is safe only across the threads of one process.
        """
        directory, _, name = path.rpartition("/")
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        self._made.add(temp_path)
        try:
            with closing(self._fs.create(self._path(temp_path), False)) as stream:
                stream.write(content.encode() if isinstance(content, str) else content)
            is_posix = os.name == "posix" and self.root.startswith("file:")
            return (
                self._link(temp_path, path)
                if is_posix
                else self._rename(temp_path, path)
            )
        finally:
            self.discard(temp_path)

    def _link(self, temp_path: str, path: str) -> bool:
        """Commit via a hard link, as POSIX rename overwrites. Fall back to rename on network mounts without links."""
        try:
            os.link(temp_path.removeprefix("file:"), path.removeprefix("file:"))
        except FileExistsError:
            return False
        except OSError:
            return self._rename(temp_path, path)
        return True

    def _rename(self, temp_path: str, path: str) -> bool:
        with _RENAME_LOCK:
            if self.exists(path):
                return False
            renamed = self._fs.rename(self._path(temp_path), self._path(path))
        if not renamed and not self.exists(path):
            raise OSError(f"could not create {path}")
        return renamed

    def new_folder(self, parent: str) -> str:
        """Reserve and track a directory path under `parent` that is unique across runs."""
        directory = f"{parent}/{uuid.uuid4().hex}"
        self._made.add(directory)
        return directory

    def record_written(self, directory: str, names: Iterable[str]) -> None:
        """Track files just written to a directory from `new_folder`, or to one of its immediate subdirectories."""
        if self._made.isdisjoint([directory, directory.rpartition("/")[0]]):
            raise ValueError(f"{directory} was not made by this run")
        self._made.update([f"{directory}/{name}" for name in names])

    def move_files(self, names: Iterable[str], source: str, target: str) -> None:
        """Move files between two directories reserved by `new_folder`."""
        if not {source, target} <= self._made:
            raise ValueError(f"{source} and {target} were not both made by this run")
        self._fs.mkdirs(self._path(target))
        with ThreadPoolExecutor(_FILE_THREADS) as pool:
            moved = pool.map(
                lambda name: self._fs.rename(
                    self._path(source, name), self._path(target, name)
                ),
                names,
            )
        if not all(moved):
            raise OSError(f"could not move every file from {source} to {target}")

    def made_under(self, directory: str) -> list[str]:
        """Return the tracked paths under `directory`."""
        return [path for path in tuple(self._made) if path.startswith(f"{directory}/")]

    def discard(self, path: str) -> bool:
        """Delete `path` if this instance created it. Return whether it was deleted."""
        if path not in self._made:
            return False
        self._made.discard(path)
        return self._fs.delete(self._path(path), True)

    def discard_files(self, paths: Sequence[str]) -> int:
        """Discard files in parallel, then their empty parent directories. Return the number of files deleted."""
        with ThreadPoolExecutor(_FILE_THREADS) as pool:
            n_removed = sum(pool.map(self.discard, paths))
        for directory in {path.rpartition("/")[0] for path in paths}:
            if not self.names(directory):
                self.discard(directory)
        return n_removed
