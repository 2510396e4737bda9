"""Helpers for reading and writing files on shared storage from Spark tasks."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that commits the file atomically, so task retries are safe."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def distribute_folder(spark: SparkSession, folder: str) -> None:
    """Make a fully written folder available to :func:`memory_map_file`.

    The folder name must be unique among distributed folders. If the storage is not mounted, Spark
    downloads one copy per executor, including replacement executors, which its workers share.
    """
    if not _is_mounted(folder):
        spark.sparkContext.addFile(quote(folder, safe="/:@"), recursive=True)


def memory_map_file(uri: str) -> pa.Buffer:
    """Memory-map a file from a folder registered with :func:`distribute_folder`."""
    if _is_mounted(uri):
        _, path = fs.FileSystem.from_uri(uri)
    else:
        path = SparkFiles.get(posixpath.join(*uri.split("/")[-2:]))
    with pa.memory_map(path) as file:
        return file.read_buffer()


def _is_mounted(uri: str) -> bool:
    return urlsplit(uri).scheme in ("", "file")
