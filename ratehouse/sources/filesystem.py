"""Path operations on any storage the session can access, using the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession


class Location:
    """A fully qualified file or folder path for metadata operations. Use Spark for data I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped so that Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self))

    def as_arrow_uri(self) -> str:
        """Return the path as a URI for PyArrow file systems, which tasks use for whole-file I/O."""
        return re.sub(r"^s3[an]:", "s3:", quote(str(self), safe="/:@"))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def matching_folders(self) -> list[Location]:
        """Expand this path as a glob pattern and return the matching folders."""
        matches = self._fs.globStatus(self._path) or []
        return [
            Location(self._spark, m.getPath().toString())
            for m in matches
            if m.isDirectory()
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits. The path must not exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def for_a_while(self) -> Iterator[Location]:
        """Create a temporary folder and delete it on context exit. The path must not exist."""
        self.make_temporary_folder()
        try:
            yield self
        finally:
            self._fs.delete(self._path, True)
            self._fs.cancelDeleteOnExit(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically replace the file's contents so that readers never see a partial write."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        is_local = self._path.toUri().getScheme() == "file"
        # Bypass local checksums: the sidecar file cannot be updated atomically with the data file.
        filesystem = self._fs.getRawFileSystem() if is_local else self._fs
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if is_local and filesystem.rename(temp_path, self._path):
            return
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._path.toUri(), filesystem.getConf()
        )
        context.rename(temp_path, self._path, options)
