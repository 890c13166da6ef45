"""File I/O on any Spark-accessible file system: small files on the driver, large files in executor tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from burnshed.workspace import resolve_hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_uri(spark: SparkSession, path: str) -> str:
    """Return a folder's fully qualified URI, as expected by :func:`task_file` and :func:`resolve_arrow_path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI (see :func:`get_folder_uri`)."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return get_folder_uri(spark, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target path must not already exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}.")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small binary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def task_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream in a task. Writes to a temp file and renames it on success, so task retries are safe."""
    fs, folder = resolve_arrow_path(folder_uri)
    temp_path = f"{folder}/.{name}.{TaskContext.get().taskAttemptId()}"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")
