"""A minimal wrapper around the Hadoop FileSystem API, with the file system resolved per path."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


class FileStatus(NamedTuple):
    """Metadata for a file or folder. Folders have size 0."""

    name: str
    is_folder: bool
    bytes: int


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._fs.isDirectory(self._path)

    def status(self) -> FileStatus:
        """Return the file status of this path."""
        return _to_file_status(self._fs.getFileStatus(self._path))

    def children(self) -> list[FileStatus]:
        """Return the file status of each entry in this folder."""
        return list(map(_to_file_status, self._fs.listStatus(self._path)))

    def has_fewer_names(self, limit: int) -> bool:
        """Return whether this folder has under ``limit`` entries, fetching at most that many."""
        statuses = self._fs.listStatusIterator(self._path)
        for _ in range(limit):
            if not statuses.hasNext():
                return True
            statuses.next()
        return False

    def first_bytes(self, count: int) -> bytes:
        """Read up to ``count`` bytes from the start of this file."""
        with closing(self._fs.open(self._path)) as file:
            return bytes(file.readNBytes(count))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this path is not a folder."""
        if not self.is_folder():
            return []
        return [
            path.rpartition("/")[2]
            for path in self._paths(self._fs.listStatus(self._path))
        ]

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self._fs.globStatus(self._path)
        return [] if statuses is None else self._paths(statuses)

    def create_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def create_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self.create(b"")

    def create(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as file:
            file.write(content)

    def create_from(self, parts: Sequence[Location]) -> None:
        """Create this file by concatenating ``parts``, which may be deleted in the process.

        The parts must be non-empty and in the same folder as this file. HDFS concatenates their
        blocks in place. On other file systems, their bytes are streamed into the new file.
        """
        # Use the raw file system to avoid a local checksum file that other tools won't maintain.
        fs = (
            self._fs.getRawFileSystem()
            if "getRawFileSystem" in dir(self._fs)
            else self._fs
        )
        use_concat = bool(parts) and fs.hasPathCapability(
            self._path, _CONCAT_CAPABILITY
        )
        with closing(fs.create(self._path, False)) as output_stream:
            for part in () if use_concat else parts:
                with closing(fs.open(part._path)) as input_stream:
                    input_stream.transferTo(output_stream)
        if use_concat:
            path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
            paths = self.spark.sparkContext._gateway.new_array(path_class, len(parts))
            paths[:] = [part._path for part in parts]
            fs.concat(self._path, paths)

    def rename(self, target: Location) -> None:
        """Rename this file or folder, failing if ``target`` already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def _paths(self, statuses: object) -> list[str]:
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(joined.split("\0")) if joined else []


class TemporaryFolder(Location):
    """A temporary folder, deleted when :meth:`remove` is called or the application exits.

    It is the only kind of path the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/trigauge-{uuid4().hex}")
        self.create_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def _to_file_status(found: object) -> FileStatus:
    is_folder = found.isDirectory()
    return FileStatus(
        found.getPath().getName(), is_folder, 0 if is_folder else found.getLen()
    )
