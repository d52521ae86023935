"""Convert ARC files to WARC 1.1 (ISO 28500), and read and write WARC files.

ARC records have no ID, type or digest. The converter derives them from each record's position,
URL and content, so the conversion is deterministic.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    length,
    lit,
    nullif,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    timestamp_seconds,
    translate,
    unix_seconds,
    when,
    xxhash64,
)

from trigauge.llm.arc import FILE_DESCRIPTION, read_arc
from trigauge.llm.archive_files import (
    read_block,
    read_records,
    split_http,
    write_records,
)
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.skew import HotKeys, lookup

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000

# Maps each column to its WARC header field, in write order.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_CONTENT_COLUMNS = ("http_headers", "payload")
_DATE_COLUMNS = ("date", "refers_to_date")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE = "application/http;msgtype=response"
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")


class ArchiveError(ValueError):
    """Raised when an archive is truncated or contains a malformed record."""


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | str = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert the ARC files at ``source`` to WARC files in the new folder ``target``.

    File descriptions become ``warcinfo`` records, HTTP and DNS responses become ``response``
    records, and everything else becomes a ``resource``. Missing dates default to the Unix epoch.

    Responses with identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: one
    keeps the payload and the rest become ``revisit`` records that refer to it. The original is the
    first in ascending order of ``precedence``, an expression over the :func:`read_arc` header
    columns, with nulls last and ties broken by file and record number.

    Returns one row per ``archive`` with its ``records`` count and the ``error`` that stopped
    parsing, if any.
    """
    records, headers = (
        _to_warc_records(
            read_arc(spark, source, include_payloads), precedence, min_revisit_bytes
        )
        for include_payloads in (True, False)
    )
    with scratch_scope(spark) as keep:
        index = materialize(headers.drop("http_headers"))
        originals = materialize(_find_originals(index))
        joined = lookup(
            records, originals, ["key"], "left", HotKeys(index.select("key"))
        )
        write_warc(_mark_revisits(joined.filter(col("error").isNull())), target)
        valid_count = count_if(col("error").isNull()).alias("records")
        return keep(
            index.groupBy("archive").agg(valid_count, F.max("error").alias("error"))
        )


def convert_and_read_back(
    spark: SparkSession, source: str, target: str, key: Column
) -> DataFrame:
    """Run :func:`convert_arc_to_warc` and return :func:`list_captures` for the output files.

    ``key`` is an expression over the header columns that identifies a capture and sets its
    deduplication precedence. Raises :class:`ArchiveError` if any file is corrupt.
    """
    _raise_on_archive_error(convert_arc_to_warc(spark, source, target, precedence=key))
    return list_captures(spark, target, key)


def list_captures(spark: SparkSession, path: str, key: Column) -> DataFrame:
    """Return one row per record in the WARC files at ``path``, excluding ``warcinfo`` records.

    The columns are ``key``, the full payload's ``payload_bytes`` and hex SHA-256 ``payload_digest``,
    ``record_type``, and ``refers_to`` (the original's key, for revisits). Revisits take their payload
    columns from the original, or null if it is not in these files. Records with duplicate or null
    keys are all kept. Raises :class:`ArchiveError` if any file is corrupt.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    record_id = coalesce("record_id", concat_ws(" ", "archive", "record_no"))
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    with scratch_scope(spark) as keep:
        records = materialize(
            read_warc(spark, path)
            .filter(~col("record_type").eqNullSafe("warcinfo"))
            .select(
                key.alias("key"),
                payload_bytes,
                sha2("payload", 256).alias("payload_digest"),
                "record_type",
                coalesce(when(is_revisit, col("refers_to")), record_id).alias("holder"),
                "archive",
                "record_no",
                "error",
            )
        )
        _raise_on_archive_error(records)
        payload_cols = ("payload_bytes", "payload_digest")
        originals = records.filter(~is_revisit).select(
            "holder", *payload_cols, col("key").alias("first")
        )
        captures = records.select("key", "record_type", "record_no", "holder")
        captures = lookup(captures, originals, ["holder"], "left")
        refers_to = when(is_revisit, col("first")).alias("refers_to")
        return keep(captures.select("key", *payload_cols, "record_type", refers_to))


def write_warc(
    records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``records``, which follow the :func:`read_warc` schema, as ``.warc.gz`` files.

    Null or missing header columns are omitted, and null content is written as empty. Control
    characters in header values are percent-encoded to prevent header injection.
    """
    warc_cols = [*_HEADER_FIELDS, *_CONTENT_COLUMNS]
    selected = records.select([name for name in warc_cols if name in records.columns])
    write_records(
        selected, lambda rows: map(warc_bytes, rows), folder, "warc", records_per_file
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into a DataFrame with one row per record.

    In addition to the :func:`read_records` columns, each row has the WARC header fields (null if
    absent) and the content split into ``http_headers`` and ``payload``.
    """
    header_ddl = (
        f"{name} {'timestamp' if name in _DATE_COLUMNS else 'string'}"
        for name in _HEADER_FIELDS
    )
    schema = ", ".join([*header_ddl, "http_headers binary", "payload binary"])
    return read_records(spark, path, parse_warc, schema)


def warc_bytes(record: dict) -> bytes:
    """Serialise a record to WARC format, adding its content length and block digest."""
    block = (record.get("http_headers") or b"") + (record.get("payload") or b"")
    headers = ((field, record.get(name)) for name, field in _HEADER_FIELDS.items())
    lines = [
        "WARC/1.1",
        *(
            f"{field}: {_escape_header_value(value)}"
            for field, value in headers
            if value is not None
        ),
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    return b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Parse a single WARC file and yield its records."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:100]!r}")
        headers = _read_headers(stream)
        if "content-length" not in headers:
            raise ValueError("a WARC record must declare its length")
        block = read_block(stream, int(headers["content-length"]))
        record = {
            name: headers.get(field.lower()) for name, field in _HEADER_FIELDS.items()
        }
        is_http = (record["content_type"] or "").startswith("application/http")
        record["http_headers"], record["payload"] = (
            split_http(block) if is_http else (b"", block)
        )
        yield record | {name: _parse_timestamp(record[name]) for name in _DATE_COLUMNS}


def _raise_on_archive_error(df: DataFrame) -> None:
    if error_row := df.select("archive", "error").dropna().first():
        raise ArchiveError(f"{error_row.archive}: {error_row.error}")


def _to_warc_records(
    arc_records: DataFrame, precedence: Column | str, min_revisit_bytes: int
) -> DataFrame:
    """Map ARC records to WARC fields, adding a precedence ``rank`` and a deduplication ``key``."""
    records = arc_records.select(
        *(
            name
            for name in arc_records.columns
            if name in ("archive", "error", *_CONTENT_COLUMNS)
        ),
        *_warc_fields(),
        _precedence_rank(precedence).alias("rank"),
        xxhash64("archive", "record_no").alias("salt"),
        (col("payload_bytes") >= min_revisit_bytes).alias("is_long"),
    )
    is_dedup_candidate = (col("record_type") == "response") & col("is_long")
    # Give all other records a salted key to avoid skew on a single null key.
    key = when(is_dedup_candidate, col("payload_digest")).otherwise(
        col("salt").cast("string")
    )
    return records.withColumn("key", key)


def _warc_fields() -> list[Column]:
    """Build the WARC header columns from the :func:`read_arc` columns."""
    url = col("url")
    is_http = length("http_headers") > 0
    is_capture = ~coalesce(url.startswith(FILE_DESCRIPTION), lit(False))
    capture_type = when(is_http | url.startswith("dns:"), "response").otherwise(
        "resource"
    )
    content_type = coalesce(
        nullif("content_type", lit("")), lit("application/octet-stream")
    )
    date = coalesce("date", timestamp_seconds(lit(0)))
    digest = concat(lit("sha256:"), "payload_sha256")
    filename = substring_index("archive", "/", -1)
    fields = {
        "record_type": when(is_capture, capture_type).otherwise("warcinfo"),
        "record_id": _uuid5_urn(
            concat_ws(" ", filename, "record_no", url, unix_seconds(date), digest)
        ),
        "date": date,
        "url": when(is_capture, replace(url, lit(" "), lit("%20"))),
        "ip_address": when(~col("ip_address").isin("0", "0.0.0.0"), col("ip_address")),
        "payload_digest": when(is_capture, digest),
        "content_type": when(is_http, _HTTP_RESPONSE).otherwise(content_type),
    }
    return [value.alias(name) for name, value in fields.items()]


def _uuid5_urn(name: Column) -> Column:
    """Return the version 5 UUID (RFC 9562) of ``name``, formatted as a WARC record ID."""
    digest = sha1(concat(lit(NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    leading_parts = (digest.substr(*span) for span in ((1, 8), (9, 4), (14, 3)))
    trailing_parts = (digest.substr(*span) for span in ((18, 3), (21, 12)))
    return format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *leading_parts, variant, *trailing_parts
    )


def _precedence_rank(precedence: Column | str) -> Column:
    value = col(precedence) if isinstance(precedence, str) else precedence
    return struct(
        value.isNull().alias("unranked"), value.alias("value"), "archive", "record_no"
    )


def _find_originals(index: DataFrame) -> DataFrame:
    """Return the first record by ``rank`` for each duplicated ``key``, as ``original``."""
    original = F.min(struct("rank", "record_id", "url", "date")).alias("original")
    candidates = index.filter(col("key") == col("payload_digest"))
    groups = candidates.groupBy("key").agg(original, count("*").alias("records"))
    return groups.filter(col("records") > 1).drop("records")


def _mark_revisits(records: DataFrame) -> DataFrame:
    is_revisit = col("rank") != col("original.rank")
    return records.withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
            "refers_to": when(is_revisit, col("original.record_id")),
            "refers_to_url": when(is_revisit, col("original.url")),
            "refers_to_date": when(is_revisit, col("original.date")),
            "profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "payload": when(is_revisit, None).otherwise(col("payload")),
        }
    )


def _escape_header_value(value: str | datetime) -> str:
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat().replace("+00:00", "Z")
    return _CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), value)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the first blank line, lowercasing names and joining continuation lines."""
    headers, name = {}, ""
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {line.strip()}".lstrip()
        else:
            field, _, value = line.partition(":")
            name = field.lower()
            headers[name] = value.strip(" \t")
    return headers


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        return datetime.fromisoformat(text) if text else None
    except ValueError:
        return None
