"""Tests for ARC to WARC conversion. All archives are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import gzip
import zlib
from datetime import UTC, datetime
from hashlib import sha256
from io import BytesIO
from uuid import NAMESPACE_URL, uuid5

import pytest
from pyspark.sql.functions import col, substring

from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from trigauge.llm.arc import parse_arc, read_arc
from trigauge.llm.warc import (
    ArchiveError,
    convert_and_read_back,
    convert_arc_to_warc,
    list_captures,
    parse_warc,
    read_warc,
    write_warc,
)
from trigauge.plans.scratch import create_local_table

HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload with non-text bytes and lines that resemble record headers.
EDGE_CASE_PAYLOAD = (
    bytes(range(256)) + b"\n\nhttp://x 0 19990101000000 a/b 3\nWARC/1.1\r\n\r\n"
)


def make_arc_record(
    version, url, block, date="19961104142103", content_type="text/html"
):
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version, *captures):
    file_header = make_arc_record(
        version, "filedesc://old.arc", b"%d 0 Test\nlegend\n" % version
    )
    return [file_header, *(make_arc_record(version, *capture) for capture in captures)]


def convert(spark, tmp_path, files):
    (tmp_path / "arc").mkdir()
    for name, content in files.items():
        (tmp_path / "arc" / name).write_bytes(content)
    report_df = convert_arc_to_warc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    )
    report_by_file = {
        archive.rpartition("/")[2]: outcome
        for archive, *outcome in collect_sorted_rows(report_df)
    }
    return (
        report_by_file,
        read_warc(spark, str(tmp_path / "warc")).toArrow().to_pylist(),
    )


@pytest.mark.parametrize("version", [1, 2])
def test_parse_arc_splits_records_by_declared_length(version):
    captures = [
        (
            "http://a/b c",
            HEADERS + EDGE_CASE_PAYLOAD,
            "19961104142103",
            "text/html; x=1",
        ),
        ("x:", b""),
    ]
    _, page, empty = parse_arc(BytesIO(b"".join(make_arc_file(version, *captures))))
    assert (page["url"], page["content_type"]) == ("http://a/b c", "text/html; x=1")
    assert (page["http_headers"], page["payload"], empty["payload"]) == (
        HEADERS,
        EDGE_CASE_PAYLOAD,
        b"",
    )
    assert page["date"] == datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC)
    assert (page["version"], page.get("result_code")) == (
        version,
        "200" if version == 2 else None,
    )


@pytest.mark.parametrize("version", [1, 2])
def test_parse_arc_preserves_records_and_urls_from_legacy_crawlers(version):
    legacy_records = [
        make_arc_record(version, "http://a/minutes", b"1", "199611041421"),
        make_arc_record(version, "http://a/fractions", b"2", "19961104142103250"),
        make_arc_record(version, "http://a/untyped", b"3").replace(b" text/html", b""),
        make_arc_record(version, "http://a/é/caf?", b"4").replace(
            b"?", "é".encode("latin-1")
        ),
    ]
    _, *records = parse_arc(BytesIO(b"".join(make_arc_file(version) + legacy_records)))
    assert [
        (r["url"], f"{r['date']:%T}", r["content_type"], r["payload"]) for r in records
    ] == [
        ("http://a/minutes", "14:21:00", "text/html", b"1"),
        ("http://a/fractions", "14:21:03", "text/html", b"2"),
        ("http://a/untyped", "14:21:03", None, b"3"),
        ("http://a/é/caf%E9", "14:21:03", "text/html", b"4"),
    ]


def test_conversion_generates_record_ids_dates_types_and_digests(spark, tmp_path):
    v1_records = make_arc_file(
        1,
        ("http://a/b c", HEADERS + EDGE_CASE_PAYLOAD),
        ("dns:a", b"answer", "19969999000000"),
    )
    v2_records = make_arc_file(
        2, ("ftp://a/f", b"file", "20000229235959", "text/plain")
    )
    files = {
        "1.arc": b"".join(v1_records),
        "2.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    report, records = convert(spark, tmp_path, files)
    assert report == {"1.arc": [3, None], "2.arc.gz": [2, None]}
    records_by_url = {record["url"]: record for record in records}
    assert {
        url: (r["record_type"], r["date"].isoformat())
        for url, r in records_by_url.items()
    } == {
        None: ("warcinfo", "1996-11-04T14:21:03+00:00"),
        "http://a/b%20c": ("response", "1996-11-04T14:21:03+00:00"),
        "dns:a": ("response", "1970-01-01T00:00:00+00:00"),
        "ftp://a/f": ("resource", "2000-02-29T23:59:59+00:00"),
    }
    page = records_by_url["http://a/b%20c"]
    digest = f"sha256:{sha256(EDGE_CASE_PAYLOAD).hexdigest()}"
    assert (page["http_headers"], page["payload"]) == (HEADERS, EDGE_CASE_PAYLOAD)
    assert page["payload_digest"] == digest
    uuid_name = f"1.arc 1 http://a/b c 847117263 {digest}"
    assert page["record_id"] == f"<urn:uuid:{uuid5(NAMESPACE_URL, uuid_name)}>"
    assert len({record["record_id"] for record in records}) == 5


@pytest.mark.usefixtures("either_size")
def test_deduplicates_long_payloads_as_revisits_of_earliest_capture(spark, tmp_path):
    long_block = HEADERS + b"x" * 100
    short_block = HEADERS + b"x" * 99
    duplicates = [(f"http://copy/{n}", long_block, "20010101000000") for n in range(60)]
    earliest = [
        (url, long_block, "20000101000000") for url in ("http://first", "http://tied")
    ]
    short_captures = [("http://short", short_block)] * 2
    files = {
        "1.arc": make_arc_file(1, *duplicates),
        "2.arc": make_arc_file(2, *earliest, *short_captures),
    }
    _, records = convert(
        spark, tmp_path, {name: b"".join(files[name]) for name in files}
    )
    responses = [record for record in records if record["record_type"] == "response"]
    responses.sort(key=lambda record: record["url"])
    assert [record["url"] for record in responses] == [
        "http://first",
        "http://short",
        "http://short",
    ]
    fields = (
        "refers_to",
        "refers_to_url",
        "refers_to_date",
        "payload_digest",
        "payload",
    )
    revisits = [
        [r[name] for name in fields] for r in records if r["record_type"] == "revisit"
    ]
    original = [
        responses[0][name] for name in ("record_id", "url", "date", "payload_digest")
    ]
    assert revisits == [[*original, b""]] * 61


@pytest.mark.usefixtures("either_file_system")
def test_corrupt_files_are_reported_and_partially_converted(spark, tmp_path):
    valid_arc = b"".join(
        make_arc_file(1, ("http://a", HEADERS + b"one"), ("http://b", HEADERS + b"two"))
    )
    files = {
        "sound": valid_arc,
        "cut": valid_arc[:-3],
        "cut.gz": gzip.compress(valid_arc) + gzip.compress(valid_arc)[:12],
        "huge": valid_arc + b"http://c 0 19990101000000 a/b 999999999999999\n",
        "headless": make_arc_record(1, "http://a", b""),
        "future": b"".join(make_arc_file(3)),
        "text": b"not an archive",
    }
    report, records = convert(spark, tmp_path, files)
    converted_counts = {name: count for name, (count, _) in report.items() if count}
    assert converted_counts == {"sound": 3, "cut": 2, "cut.gz": 3, "huge": 3}
    assert {name for name, (_, error) in report.items() if error} == files.keys() - {
        "sound"
    }
    assert [record["error"] for record in records] == [None] * 11


def test_round_trip_preserves_captures_after_very_long_url(spark, tmp_path):
    urls = [f"http://{n:02}/" + "a" * (5 << 20) * (n == 2) for n in range(20)]
    bodies = [b"%d" % (n % 4) * (98 + n % 4) for n in range(20)]
    captures = [(url, HEADERS + body) for url, body in zip(urls, bodies, strict=True)]
    (tmp_path / "old.arc").write_bytes(b"".join(make_arc_file(2, *captures[::-1])))
    expected = []
    for n, body in enumerate(bodies):
        original_index = bodies.index(body) if len(body) >= 100 else n
        type_and_reference = (
            ("response", None) if original_index == n else ("revisit", original_index)
        )
        expected.append((n, len(body), sha256(body).hexdigest(), *type_and_reference))
    key = substring("url", 8, 2).try_cast("int")
    source_path = str(tmp_path / "old.arc")
    result_df = convert_and_read_back(spark, source_path, str(tmp_path / "warc"), key)
    assert_rows_equal(collect_sorted_rows(result_df), expected)
    assert "binaryFile" not in get_physical_plan(read_arc(spark, source_path))


def test_reading_captures_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut").write_bytes(
        b"".join(make_arc_file(1, ("http://a", b"body")))[:-3]
    )
    with pytest.raises(ArchiveError, match="cut: a record declares 4 bytes"):
        convert_and_read_back(
            spark, str(tmp_path / "cut"), str(tmp_path / "warc"), col("url")
        )
    with pytest.raises(ArchiveError, match="not the start of a WARC record"):
        list_captures(spark, str(tmp_path / "cut"), col("url"))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert convert(spark, tmp_path, {"empty.arc": b""}) == ({}, [])
    assert collect_sorted_rows(read_arc(spark, str(tmp_path / "arc"))) == []


def test_writes_one_gzip_member_per_record_of_any_size(spark, tmp_path):
    rows = [
        ("a\r\nWARC-Type: x", EDGE_CASE_PAYLOAD),
        (None, None),
        ("large", b"\n\0" * (9 << 20)),
        ("é", b""),
    ]
    df = create_local_table(spark, rows, "url string, payload binary").coalesce(1)
    write_warc(df, str(tmp_path / "out"))
    expected = [("a%0D%0AWARC-Type: x", EDGE_CASE_PAYLOAD), (None, b""), *rows[2:]]
    assert_rows_equal(
        collect_sorted_rows(read_warc(spark, str(tmp_path / "out")), "url", "payload"),
        expected,
    )
    (warc_path,) = (tmp_path / "out").glob("*.warc.gz")
    member = zlib.decompressobj(wbits=31).decompress(warc_path.read_bytes())
    assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
        EDGE_CASE_PAYLOAD + b"\r\n\r\n"
    )
    assert (
        f"WARC-Block-Digest: sha256:{sha256(EDGE_CASE_PAYLOAD).hexdigest()}".encode()
        in member
    )


def test_parse_warc_ignores_header_case_and_unfolds_lines():
    lines = [b"WARC/1.0", b"CONTENT-TYPE: a;", b"\tb", b"content-length:2", b"", b"hi"]
    (record,) = parse_warc(BytesIO(b"\r\n".join(lines)))
    assert (record["content_type"], record["payload"]) == ("a; b", b"hi")
