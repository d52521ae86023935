"""Reader for ARC, the web archive format that preceded WARC (Burner and Kahle, 1996).

Each record is a header line ending in a length, followed by that many bytes. A file's first record
has a ``filedesc:`` URL and declares the version, which determines the header fields.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from trigauge.llm.archive_files import read_block, read_records, split_http

FILE_DESCRIPTION = "filedesc:"

# Header line patterns for each version. Old crawlers left spaces in URLs and content types, omitted
# the content type, and wrote timestamps with missing or fractional seconds.
_COMMON_FIELDS = (
    r"(?P<url>.+?) (?P<ip_address>\S+) (?P<date>[0-9]{12,18})(?: (?P<content_type>.*))?"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS} [0-9]+"),
    2: re.compile(
        rf"{_COMMON_FIELDS} (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) "
        r"(?P<offset>[0-9]+) (?P<filename>\S+) [0-9]+"
    ),
}
_UNDECODED_BYTES = re.compile("[\udc80-\udcff]+")
_RECORD_SCHEMA = (
    "version int, url string, ip_address string, date timestamp, content_type string, "
    "result_code string, checksum string, location string, http_headers binary, "
    "payload_bytes long, payload_sha256 string"
)


def read_arc(
    spark: SparkSession, path: str, include_payloads: bool = True
) -> DataFrame:
    """Read the ARC v1 or v2 files at ``path``, including their file description records.

    In addition to the :func:`read_records` columns, each row has its ``version``, header fields,
    ``http_headers``, and payload size and digest. The ``payload`` column is present only if
    ``include_payloads`` is true. Invalid dates are null, as are fields that the version lacks or
    that are set to ``-``. Header bytes that are not valid UTF-8 are percent-encoded.
    """
    record_schema = (
        f"{_RECORD_SCHEMA}, payload binary" if include_payloads else _RECORD_SCHEMA
    )
    return read_records(spark, path, parse_arc, record_schema)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one ARC file or of several concatenated files."""
    version = None
    while raw_line := stream.readline():
        line = _decode_header(raw_line)
        if not line:
            continue
        length = line.rpartition(" ")[2]
        if not length.isdecimal():
            raise ValueError(f"a header line must end in a length: {line[:100]!r}")
        block = read_block(stream, int(length))
        if line.startswith(FILE_DESCRIPTION):
            version = int(block[:16].partition(b" ")[0])
        if version not in _HEADER_PATTERNS:
            raise ValueError(
                "an ARC file must begin by describing itself as version 1 or 2"
            )
        header = _HEADER_PATTERNS[version].fullmatch(line)
        if header is None:
            raise ValueError(f"not a header line of version {version}: {line[:100]!r}")
        record = {
            name: value for name, value in header.groupdict().items() if value != "-"
        }
        http_headers, payload = split_http(block)
        yield record | {
            "version": version,
            "date": _parse_timestamp(header["date"]),
            "http_headers": http_headers,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_sha256": hashlib.sha256(payload).hexdigest(),
        }


def _decode_header(raw_line: bytes) -> str:
    line = raw_line.rstrip(b"\r\n").decode("utf-8", "surrogateescape")
    return _UNDECODED_BYTES.sub(
        lambda match: quote(match[0], errors="surrogateescape"), line
    )


def _parse_timestamp(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None
