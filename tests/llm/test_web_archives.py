"""Tests for ARC and WARC handling, using synthetic archives (some deliberately corrupted)."""

from __future__ import annotations

import gzip
import io
from pathlib import Path
from random import Random

import pytest

from quayside.llm.arc_format import read_arc
from quayside.llm.warc_format import from_arc, read_warc
from quayside.llm.web_archives import convert_arc_files, list_archives, read_warc_files
from tests.support import assert_rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def _build_arc_record(
    version, url, content, date="19961104142103", content_type="text/html"
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 x.arc" if version == 2 else ""
    )
    header = f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n"
    return header.encode("latin-1") + content + b"\n"


def _build_arc_file(version, *records):
    version_block = ("filedesc://x.arc", b"%d 0 Test\nURL IP-address\n" % version)
    return b"".join(
        _build_arc_record(version, *record) for record in (version_block, *records)
    )


def _convert_to_warc_records(arc_bytes):
    records = (
        from_arc(record, "x.arc", n)
        for n, record in enumerate(read_arc(io.BytesIO(arc_bytes)))
    )
    return list(
        read_warc(io.BytesIO(b"".join(record.to_bytes() for record in records)))
    )


@pytest.mark.parametrize("version", [1, 2])
def test_conversion_preserves_content_and_adds_warc_fields(version):
    record_like_payload = (
        b"\n"
        + _build_arc_record(version, "http://inner.example/", b"x")
        + b"\r\n\r\nWARC/1.1\xff"
    )
    arc_bytes = _build_arc_file(
        version,
        ("http://a.example/caf\xe9 menu", HTTP_HEADERS + record_like_payload),
        ("http://b.example/", HTTP_HEADERS, "19961104", "text/html; charset=utf-8"),
        ("dns:a.example", b"192.0.2.1", "19961104142103999", "text/dns"),
        ("ftp://a.example/f", b"plain", "19961399000000", "no-type"),
    )
    info, page, empty, dns, ftp = records = _convert_to_warc_records(arc_bytes)
    expected_types = ["warcinfo", "response", "response", "response", "resource"]
    assert [record.fields["WARC-Type"] for record in records] == expected_types
    assert (page.http_head, page.payload, ftp.payload) == (
        HTTP_HEADERS,
        record_like_payload,
        b"plain",
    )
    assert page.fields["WARC-Target-URI"] == "http://a.example/caf%E9%20menu"
    assert (
        page.fields["WARC-IP-Address"] == "192.0.2.1"
        and "WARC-Target-URI" not in info.fields
    )
    assert page.fields.get("ARC-Result-Code") == ("200" if version == 2 else None)
    assert page.fields["WARC-Date"] == dns.fields["WARC-Date"] == "1996-11-04T14:21:03Z"
    assert empty.fields["WARC-Date"] == "1996-11-04T00:00:00Z"
    assert ftp.fields["WARC-Date"] == "1970-01-01T00:00:00Z"
    assert empty.fields["WARC-Payload-Digest"] == EMPTY_DIGEST
    assert len({record.fields["WARC-Record-ID"] for record in records}) == 5
    assert records == _convert_to_warc_records(arc_bytes)


def test_corrupt_data_is_skipped_flagged_or_rejected():
    arc_bytes = (
        _build_arc_file(1)
        + b"rubbish\n"
        + _build_arc_record(1, "http://a.example/", HTTP_HEADERS + b"whole")
    )
    arc_bytes += (
        b"http://b.example/ 192.0.2.1 19961104142103 text/html 999999999999999\ncut"
    )
    actual = [
        (r.skipped, r.is_truncated, r.content[-3:])
        for r in read_arc(io.BytesIO(arc_bytes))
    ]
    assert actual[1:] == [(8, False, b"ole"), (0, True, b"cut")]
    warc_bytes = _convert_to_warc_records(arc_bytes)[1].to_bytes()
    for corrupt_bytes in (
        warc_bytes.replace(b"whole", b"wrong"),
        warc_bytes[:-6],
        warc_bytes[:40],
        b"no archive",
    ):
        with pytest.raises(ValueError):
            list(read_warc(io.BytesIO(corrupt_bytes)))


def test_deduplicates_payloads_across_files(spark, like_a_cluster, tmp_path):
    source_dir = tmp_path / "old files"
    large_payload = b"x" * 5_000_000
    source_dir.mkdir()
    v1_records = [
        ("http://late/", HTTP_HEADERS + large_payload, "20010101000000"),
        ("http://tiny1/", HTTP_HEADERS + b"t"),
    ]
    v2_records = [
        ("http://early/", HTTP_HEADERS + large_payload, "19990101000000"),
        ("http://tiny2/", HTTP_HEADERS + b"t"),
    ]
    (source_dir / "a.arc").write_bytes(_build_arc_file(1, *v1_records))
    (source_dir / "a.arc.gz").write_bytes(
        gzip.compress(_build_arc_file(2, *v2_records))
    )
    files_df = list_archives(spark, str(source_dir))
    manifest_df = convert_arc_files(
        files_df.union(files_df), f"{tmp_path}/new files", min_revisit_bytes=2
    )
    assert_rows(
        manifest_df.select("records", "revisits", "truncated"), [(3, 1, 0), (3, 0, 0)]
    )

    records_by_url = {row.url: row for row in read_warc_files(manifest_df).collect()}
    original = records_by_url["http://early/"]
    revisit = records_by_url["http://late/"]
    assert (original.record_type, original.payload, original.refers_to) == (
        "response",
        large_payload,
        None,
    )
    assert (revisit.record_type, revisit.payload, revisit.refers_to) == (
        "revisit",
        b"",
        original.record_id,
    )
    assert (revisit.payload_digest, revisit.http_head) == (
        original.payload_digest,
        HTTP_HEADERS.decode(),
    )
    assert (
        records_by_url["http://tiny1/"].payload
        == records_by_url["http://tiny2/"].payload
        == b"t"
    )
    assert len(list(Path(tmp_path, "new files").glob("*/*"))) == 2
    assert (
        read_warc_files(convert_arc_files(files_df.limit(0), str(tmp_path))).collect()
        == []
    )


def test_priority_header_selects_capture_that_stores_payload(spark, tmp_path):
    headers = [
        b"HTTP/1.0 200 OK\nRank: %b\n\n" % rank
        for rank in (b"9", b"10", b"-11", b"none")
    ]
    (tmp_path / "a.arc").write_bytes(
        _build_arc_file(1, *((f"http://{n}/", h) for n, h in enumerate(headers)))
    )
    files_df = list_archives(spark, str(tmp_path))
    records_df = read_warc_files(
        convert_arc_files(files_df, str(tmp_path), priority_header="rank")
    )
    assert_rows(
        records_df.filter("record_type = 'response'").select("url"), [("http://1/",)]
    )


def test_reports_trailing_corruption_and_preserves_complete_records(spark, tmp_path):
    random_payload = Random(1).randbytes(400_000)
    intact_records = _build_arc_file(1), _build_arc_record(
        1, "http://whole/", HTTP_HEADERS + b"x" * 900_000
    )
    gzip_members = b"".join(map(gzip.compress, intact_records))
    last_member = gzip.compress(
        _build_arc_record(1, "http://last/", HTTP_HEADERS + random_payload)
    )
    contents = {
        "in-content.arc.gz": gzip_members + last_member[:-1000],
        "in-header.arc.gz": gzip_members + last_member[:5],
        "padded.arc.gz": gzip_members + last_member + bytes(40_000),
        "rubbish.arc": b"".join(intact_records) + b"rubbish",
        "no-archive.arc": b"rubbish\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    manifest_df = convert_arc_files(
        list_archives(spark, str(tmp_path)), f"{tmp_path}/new"
    )
    report_exprs = (
        "substring_index(arc_path, '/', -1)",
        "records",
        "truncated",
        "skipped_bytes",
    )
    expected = [
        ("in-content.arc.gz", 3, 1, 0, True),
        ("in-header.arc.gz", 2, 0, 0, True),
        ("padded.arc.gz", 3, 0, 0, False),
        ("rubbish.arc", 2, 0, 7, False),
        ("no-archive.arc", 0, 0, 8, False),
    ]
    assert_rows(manifest_df.selectExpr(*report_exprs, "gzip_ends_early"), expected)
    payloads_df = (
        read_warc_files(manifest_df)
        .filter("url = 'http://last/'")
        .orderBy("payload_bytes")
    )
    truncated, complete = (row.payload for row in payloads_df.collect())
    assert (
        complete == random_payload
        and random_payload.startswith(truncated)
        and len(truncated) > len(random_payload) - 1100
    )


def test_warc_field_names_are_case_insensitive():
    record = _convert_to_warc_records(
        _build_arc_file(1, ("http://a.example/", HTTP_HEADERS + b"text"))
    )[1]
    warc_bytes = record.to_bytes()
    for name in record.fields:
        warc_bytes = warc_bytes.replace(
            f"\n{name}:".encode(), f"\n{name.lower()}:".encode(), 1
        )
    assert list(read_warc(io.BytesIO(warc_bytes))) == [record]
