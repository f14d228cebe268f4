"""Executor-side file system access, for files that Spark's built-in readers and writers cannot handle."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from curveledger.sources import folders

LOCAL_SCHEME = "file:"


def create_shared_root(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return a qualified path that executors can pass to ``open_filesystem``."""
    folders.create(spark, folder)
    return folders.qualify_path(spark, folder)


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an existing, qualified path to a PyArrow file system and the path within it."""
    if not path.startswith(LOCAL_SCHEME):
        return fs.FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe="/:@")
        )
    local_path = "/" + path.removeprefix(LOCAL_SCHEME).lstrip("/")
    if not os.path.exists(local_path):
        raise FileNotFoundError(
            f"This executor does not see {local_path}. Local paths must be on a shared mount."
        )
    return fs.LocalFileSystem(), local_path


@contextmanager
def new_file(
    store: fs.FileSystem, path: str, modified_micros: int | None = None
) -> Iterator[pa.NativeFile]:
    """Yield a stream for writing a file atomically. The modification time is set only on mounted file systems."""
    parent_dir, filename = posixpath.split(path)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    store.create_dir(parent_dir)
    with store.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    if modified_micros is not None and isinstance(store, fs.LocalFileSystem):
        os.utime(temp_path, ns=(modified_micros * 1000, modified_micros * 1000))
    store.move(temp_path, path)
