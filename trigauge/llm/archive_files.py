"""Read and write files of length-prefixed records on any file system that Spark supports."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from operator import length_hint
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, nullif, zeroifnull
from pyspark.sql.types import StructType

from trigauge.plans.scratch import materialize
from trigauge.plans.tasks import Batches, map_batches
from trigauge.sources.filesystem import Location
from trigauge.sources.task_files import (
    AnyLocation,
    TaskLocation,
    list_tree,
    is_accessible_from_tasks,
    run_file_tasks,
)

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 1 << 20
_BYTES_PER_TASK = 1 << 25
_ROWS_PER_BATCH = 64
_COMPRESSED_CHUNK_BYTES = 1 << 13
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    record_schema: str,
) -> DataFrame:
    """Read each plain or gzip file at ``path``, using ``parse`` to extract ``record_schema`` fields.

    Each row also has its source ``archive``, its ``record_no`` in that file and a null ``error``.
    A corrupt file yields the records before the corruption, then one row with ``error`` set and
    null record fields. Tasks stream their files one record at a time. Spark loads whole files
    only if tasks cannot open ``path`` directly or if it is a glob pattern.
    """
    schema = f"archive string, record_no long, {record_schema}, error string"
    column_names = StructType.fromDDL(schema).names

    def parse_partition(batches: Batches) -> Iterator[dict]:
        for archive, stream in _open_archives(batches):
            with stream:
                for record_no, record in enumerate(_parse_archive(stream, parse)):
                    yield {"archive": archive, "record_no": record_no, **record}

    return map_batches(
        _files(spark, path),
        lambda batches: _columns(parse_partition(batches), column_names),
        schema,
    )


def write_records(
    df: DataFrame,
    serialise: Callable[[Iterator[dict]], Iterator[bytes]],
    folder: str,
    extension: str,
    records_per_file: int = 0,
    compression_level: int = 1,
) -> None:
    """Apply ``serialise`` to each partition and write the records to files in a new ``folder``.

    Each record is a separate gzip member, so other tools can seek to it. Files are written with
    Spark's text writer, whose commit protocol handles failed and retried tasks safely.
    """

    def compress_partition(batches: Batches) -> Iterator[dict]:
        for record in serialise(_rows(batches)):
            member = gzip.compress(record, compression_level, mtime=0)
            # The writer appends a NUL separator to each row, which supplies the final zero byte
            # of any member under 16 MiB. Larger members are padded with an empty member.
            padding = gzip.compress(b"", mtime=0) if member[-1] else b""
            yield {"member": (member + padding)[:-1]}

    compressed = map_batches(
        df,
        lambda batches: _columns(compress_partition(batches), ["member"]),
        "member binary",
    )
    writer = compressed.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    output_dir = Location(df.sparkSession, folder)

    def rename_part_file(
        directory: AnyLocation, part_file: dict
    ) -> Iterator[tuple[str]]:
        name = f"{part_file['path'].removesuffix('.txt')}.{extension}.gz"
        if not (directory / name).exists():
            (directory / part_file["path"]).rename(directory / name)
        yield (name,)

    materialize(
        run_file_tasks(
            output_dir, list_tree(output_dir), rename_part_file, "name string"
        )
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length cannot over-allocate memory."""
    block = io.BytesIO()
    while remaining := length - block.tell():
        if remaining < 0 or not block.write(stream.read(min(remaining, _BATCH_BYTES))):
            raise ValueError(f"a record declares {length} bytes and has {block.tell()}")
    return block.getvalue()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the blank line) and body.

    Non-HTTP content is returned as the body, with empty headers.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _END_OF_HTTP_HEADERS.search(block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompresses concatenated gzip members. Used because ``gzip.open`` is slow on small members."""

    def __init__(self, stream: BinaryIO):
        self._pieces = self._unpack(stream)
        self._pending = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._pending or memoryview(next(filter(None, self._pieces), b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._pending = pending[:size], pending[size:]
        return size

    @staticmethod
    def _unpack(stream: BinaryIO) -> Iterator[bytes]:
        decompressor = None
        while chunk := stream.read(_COMPRESSED_CHUNK_BYTES):
            # Zero bytes between members are padding.
            while chunk := chunk if decompressor else chunk.lstrip(b"\0"):
                decompressor = decompressor or zlib.decompressobj(zlib.MAX_WBITS | 16)
                yield decompressor.decompress(chunk)
                chunk = decompressor.unused_data
                decompressor = None if decompressor.eof else decompressor
        if decompressor:
            raise ValueError("the file ends within a gzip member")


def _files(spark: SparkSession, path: str) -> DataFrame:
    """List ``archive`` paths partitioned across tasks, with ``content`` if tasks cannot open them."""
    root = Location(spark, path)
    if not is_accessible_from_tasks(root):
        binary_files = spark.read.format("binaryFile").load(
            path, recursiveFileLookup=True
        )
        return binary_files.select(col("path").alias("archive"), "content")
    files = list_tree(root).filter(col("bytes") > 0)
    num_files, total_bytes = files.agg(count("*"), zeroifnull(F.sum("bytes"))).first()
    num_partitions = min(
        num_files,
        max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK),
    )
    archive = concat_ws("/", lit(str(root)), nullif("path", lit(""))).alias("archive")
    return files.select(archive).repartitionByRange(max(num_partitions, 1), "archive")


def _open_archives(batches: Batches) -> Iterator[tuple[str, io.BufferedReader]]:
    for batch in batches:
        for index, archive in enumerate(batch["archive"].to_pylist()):
            if "content" in batch.column_names:
                yield archive, io.BufferedReader(
                    pa.BufferReader(batch["content"][index].as_buffer())
                )
            else:
                yield archive, TaskLocation.of(archive).open()


def _parse_archive(
    stream: io.BufferedReader, parse: Callable[[BinaryIO], Iterator[dict]]
) -> Iterator[dict]:
    is_gzip = stream.peek().startswith(_GZIP_MAGIC)
    try:
        yield from parse(
            io.BufferedReader(_MultiMemberGzipReader(stream)) if is_gzip else stream
        )
    except (ValueError, zlib.error) as exc:
        yield {"error": str(exc)}


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _columns(records: Iterable[dict], column_names: list[str]) -> Iterator[list]:
    """Group ``records`` into columnar batches of about 1 MiB each."""
    buffered_rows, buffered_bytes = [], 0
    for record in records:
        buffered_rows.append(list(map(record.get, column_names)))
        buffered_bytes += sum(map(length_hint, buffered_rows[-1]))
        if buffered_bytes >= _BATCH_BYTES:
            yield list(zip(*buffered_rows, strict=True))
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield list(zip(*buffered_rows, strict=True))
