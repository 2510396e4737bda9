"""A text file sink that takes file names from a column, which Spark's writers do not support."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from ratehouse.sources.filesystem import Location


def write_files_lazily(
    df: DataFrame, folder: str, name_col: str, content_col: str
) -> DataFrame:
    """Return ``df`` without ``content_col``, writing files as a side effect when it is evaluated.

    Each non-null ``content_col`` value is written to ``<folder>/<name_col value>``. Executors write
    to a hidden temporary file and then rename it, so readers never see partial files and task
    retries are idempotent. A path that escapes the folder fails the job.
    """
    uri = Location(df.sparkSession, folder).as_arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        created_dirs = set()
        for batch in batches:
            for relative_path, content in zip(
                batch[name_col].to_pylist(), batch[content_col]
            ):
                if not content.is_valid:
                    continue
                if {"", ".", ".."} & set(relative_path.split("/")):
                    raise ValueError(f"Not a plain relative path: {relative_path!r}")
                path = f"{root}/{relative_path}"
                parent = posixpath.dirname(path)
                if parent not in created_dirs:
                    filesystem.create_dir(parent)
                    created_dirs.add(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, path)
            yield batch.drop_columns([content_col])

    return df.mapInArrow(write_partition, df.drop(content_col).schema)


def write_files(df: DataFrame, folder: str, name_col: str, content_col: str) -> int:
    """Write the files eagerly and return the row count. See :func:`write_files_lazily`."""
    return write_files_lazily(
        df.select(name_col, content_col), folder, name_col, content_col
    ).count()
