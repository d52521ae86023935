"""Distributed file listing, streaming and moving, run as Spark jobs to scale to many files.

Python tasks cannot use Hadoop's file system clients, so they use Arrow's, which support local disk,
HDFS, S3, Google Cloud Storage and Azure. If Arrow lacks a client or credentials for a path, the
same operations fall back to Hadoop on the driver.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame

from trigauge.plans.scratch import create_local_table, materialize
from trigauge.plans.skew import get_rows_per_shard
from trigauge.plans.tasks import Batches, map_batches
from trigauge.sources.filesystem import Location, FileStatus

_ARROW_SCHEMES = {"s3a": "s3"}
# Object stores have no directory rename, and unlike Hadoop, Arrow does not emulate it.
_HIERARCHICAL_FS_SCHEMES = ("file:", "hdfs:", "viewfs:")
_LISTING_SCHEMA = "path string, is_folder boolean, bytes long"
_ROWS_PER_BATCH = 10_000
_ROWS_PER_LISTED_NAME = 50
_BUFFER_BYTES = 1 << 20


class TaskLocation:
    """An Arrow-backed equivalent of :class:`Location` for use in Spark tasks."""

    def __init__(self, filesystem: FileSystem, path: str):
        self._files, self._path = filesystem, path

    @classmethod
    def of(cls, location: str) -> TaskLocation:
        """Create an instance from the string form of a :class:`Location`."""
        scheme, host, path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", location
        ).groups("")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
        return cls(*FileSystem.from_uri(uri))

    def __truediv__(self, name: str) -> TaskLocation:
        return TaskLocation(self._files, f"{self._path}/{name}") if name else self

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.get_file_info(self._path).type != FileType.NotFound

    def status(self) -> FileStatus:
        """Return the file status of this path."""
        return _to_file_status(self._files.get_file_info(self._path))

    def children(self) -> list[FileStatus]:
        """Return the status of each entry in this folder."""
        return list(
            map(_to_file_status, self._files.get_file_info(FileSelector(self._path)))
        )

    def open(self) -> BinaryIO:
        """Open this file for sequential binary reading, without decompression."""
        return io.BufferedReader(
            self._files.open_input_stream(self._path, None), _BUFFER_BYTES
        )

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of this file."""
        with self._files.open_input_file(self._path) as file:
            return file.read(num_bytes)

    def last_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the end of this file."""
        with self._files.open_input_file(self._path) as file:
            return file.read_at(num_bytes, max(file.size() - num_bytes, 0))

    def create_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.create_dir(self._path)

    def create_marker(self) -> None:
        """Create an empty marker file, failing if the path already exists."""
        self.create(b"")

    def create(self, content: bytes) -> None:
        """Create a small file, failing if the path already exists."""
        self._require_free()
        with self._files.open_output_stream(self._path, None) as file:
            file.write(content)

    def put(self, name: str, chunks: Iterable[bytes]) -> None:
        """Atomically write the file ``name`` in this folder. Safe under task retries."""
        self.create_folder()
        temp_file = self / f".{uuid4().hex}"
        with self._files.open_output_stream(temp_file._path, None) as file:
            file.writelines(chunks)
        self._files.move(temp_file._path, (self / name)._path)

    def rename(self, target: TaskLocation) -> None:
        """Move this file or folder to ``target``, failing if it already exists."""
        target._require_free()
        self._files.move(self._path, target._path)

    def _require_free(self) -> None:
        if self.exists():
            raise FileExistsError(self._path)


AnyLocation = Location | TaskLocation


def is_accessible_from_tasks(location: Location) -> bool:
    """Return whether tasks can access ``location``, which must exist."""
    try:
        return TaskLocation.of(str(location)).exists()
    except (OSError, pa.ArrowException):
        return False


def run_file_tasks(
    root: Location,
    df: DataFrame,
    func: Callable[[AnyLocation, dict], Iterable[tuple]],
    schema: str,
    renames_folders: bool = False,
) -> DataFrame:
    """Flat-map ``func(root, row)`` over ``df``, returning a DataFrame with the given ``schema``.

    Tasks may be retried, so ``func`` must be idempotent.
    """
    spark, root_uri = df.sparkSession, str(root)
    if not is_accessible_from_tasks(root) or (
        renames_folders and not root_uri.startswith(_HIERARCHICAL_FS_SCHEMES)
    ):
        rows = (row.asDict() for row in df.toLocalIterator())
        return create_local_table(
            spark, [result for row in rows for result in func(root, row)], schema
        )

    def process_partition(batches: Batches) -> Iterator[list]:
        task_root = TaskLocation.of(root_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (result for row in rows for result in func(task_root, row))
        while result_batch := list(islice(results, _ROWS_PER_BATCH)):
            yield list(zip(*result_batch, strict=True))

    return map_batches(df, process_partition, schema)


def write_text_files(root: Location, text_df: DataFrame) -> None:
    """Write each row's ``lines`` to ``<root>/<folder>/<name>``.

    This bypasses the job commit, in which the driver would move files one at a time. ``root`` must
    therefore be a new folder that passes :func:`is_accessible_from_tasks` and is not visible to
    readers until this function returns.
    """
    root_uri, file_key = str(root), ("folder", "name")

    def write_partition(batches: Batches) -> Iterator[list]:
        task_root = TaskLocation.of(root_uri)
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for (folder, name), file_rows in groupby(rows, itemgetter(*file_key)):
            (task_root / folder).put(
                name, (f"{row['lines']}\n".encode() for row in file_rows)
            )
            yield [[folder]]

    sorted_df = text_df.hint("rebalance", *file_key).sortWithinPartitions(*file_key)
    materialize(map_batches(sorted_df, write_partition, "folder string"))


def repartition_across_cores(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing across all cores. Rows are small, but each incurs I/O latency."""
    return files_df.repartition(files_df.sparkSession.sparkContext.defaultParallelism)


def list_tree(root: Location, subpath: str = "") -> DataFrame:
    """Recursively list ``root`` as a materialized DataFrame of ``path, is_folder, bytes``.

    Paths are relative to ``root``. Empty files and folders are included; hidden ones are skipped.
    One task lists ``root``, and its subfolders are distributed across tasks. If ``subpath`` is set,
    only that path in each subfolder is listed. If ``root`` is a file, the result is a single row
    with an empty path.
    """
    if not root.is_folder():
        return create_local_table(
            root.spark, [root.status()._replace(name="")], _LISTING_SCHEMA
        )

    def list_subtree(base: AnyLocation, child: FileStatus) -> Iterator[FileStatus]:
        path = f"{child.name}/{subpath}"
        if not subpath:
            yield from _walk_tree(base, child)
        elif child.is_folder and (base / path).exists():
            yield from _walk_tree(base, (base / path).status()._replace(name=path))

    # Try the driver first: launching tasks takes longer than listing a small tree.
    driver_limit = get_rows_per_shard(root.spark) // _ROWS_PER_LISTED_NAME
    if root.has_fewer_names(driver_limit):
        driver_root = (
            TaskLocation.of(str(root)) if is_accessible_from_tasks(root) else root
        )
        entries = (
            entry
            for child in _list_visible_children(driver_root)
            for entry in list_subtree(driver_root, child)
        )
        if len(first_entries := list(islice(entries, driver_limit))) < driver_limit:
            return create_local_table(root.spark, first_entries, _LISTING_SCHEMA)

    single_row_df = root.spark.range(1, numPartitions=1)
    children_df = repartition_across_cores(
        run_file_tasks(
            root,
            single_row_df,
            lambda base, _: _list_visible_children(base),
            _LISTING_SCHEMA,
        )
    )
    listing_df = run_file_tasks(
        root,
        children_df,
        lambda base, row: list_subtree(base, FileStatus(*row.values())),
        _LISTING_SCHEMA,
    )
    return materialize(listing_df)


def _walk_tree(root: AnyLocation, entry: FileStatus) -> Iterator[FileStatus]:
    yield entry
    for child in _list_visible_children(root / entry.name) if entry.is_folder else ():
        yield from _walk_tree(root, child._replace(name=f"{entry.name}/{child.name}"))


def _list_visible_children(folder: AnyLocation) -> list[FileStatus]:
    return [
        child for child in folder.children() if not child.name.startswith(("_", "."))
    ]


def _to_file_status(info: FileInfo) -> FileStatus:
    return FileStatus(info.base_name, info.type == FileType.Directory, info.size or 0)
