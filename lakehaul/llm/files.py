"""File writes and byte-range reads from tasks, on any Arrow-supported filesystem: POSIX, HDFS, S3, GCS or Azure."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from lakehaul.storage import Storage


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder. Raises FileExistsError if it is not empty."""
    storage = Storage(spark, folder)
    if storage.names(storage.root):
        raise FileExistsError(f"{folder} is not empty")
    return storage.root


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_whole(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task never leaves a partial file at `uri`."""
    filesystem, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
