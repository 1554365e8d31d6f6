"""Parse and serialize WARC 1.1 (ISO 28500) records, and convert ARC records to WARC."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from quayside.llm.arc_format import ArcRecord

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n|\Z")
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Standard WARC field names, matched case-insensitively when reading.
_FIELD_NAMES = """Content-Length Content-Type WARC-Block-Digest WARC-Concurrent-To WARC-Date
    WARC-Filename WARC-Identified-Payload-Type WARC-IP-Address WARC-Payload-Digest WARC-Profile
    WARC-Record-ID WARC-Refers-To WARC-Refers-To-Date WARC-Refers-To-Target-URI WARC-Segment-Number
    WARC-Segment-Origin-ID WARC-Segment-Total-Length WARC-Target-URI WARC-Truncated WARC-Type
    WARC-Warcinfo-ID"""
_CANONICAL_FIELD_NAMES = {name.lower(): name for name in _FIELD_NAMES.split()}


class WarcRecord(NamedTuple):
    """A WARC record whose block is ``http_head`` (possibly empty) followed by ``payload``."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes

    def http_header(self, name: str) -> str | None:
        match = re.search(
            rb"\n%b:(.*)" % re.escape(name.encode()), self.http_head, re.IGNORECASE
        )
        return match and match[1].strip().decode("latin-1")

    def as_revisit(self, record_id: str, url: str, date: str) -> WarcRecord:
        """Return a revisit record that omits the payload and refers to the given original."""
        fields = self.fields | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord(fields, self.http_head, b"")

    def to_bytes(self) -> bytes:
        block = self.http_head + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def from_arc(record: ArcRecord, file_name: str, record_idx: int) -> WarcRecord:
    """Convert the record at position ``record_idx`` in an ARC file to a WARC record.

    The file header maps to ``warcinfo``, HTTP and DNS responses to ``response``, and everything
    else to ``resource``. The record ID is a deterministic, name-based UUID. Invalid dates fall back
    to the Unix epoch. ARC-specific fields are preserved with an ``ARC-`` prefix.
    """
    content_type = _percent_encode(record.content_type, " ")
    if record.url.startswith("filedesc:"):
        record_type = "warcinfo"
    elif record.content.startswith(b"HTTP/"):
        record_type = "response"
        content_type = _HTTP_RESPONSE_CONTENT_TYPE
    else:
        record_type = "response" if record.url.startswith("dns:") else "resource"
    http_head, payload = _split_block(record.content, content_type)
    payload_digest = digest(payload)
    uuid_name = f"{file_name} {record_idx} {record.date} {record.url} {payload_digest}"
    is_capture = record_type != "warcinfo"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        "WARC-Date": _to_iso_date(record.date),
        "WARC-Target-URI": is_capture and _percent_encode(record.url),
        "WARC-IP-Address": is_capture
        and record.address.strip("0.")
        and _percent_encode(record.address),
        "WARC-Payload-Digest": is_capture and payload_digest,
        "WARC-Truncated": record.is_truncated and "unspecified",
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
        "ARC-Result-Code": record.status,
        "ARC-Checksum": record.checksum and _percent_encode(record.checksum),
        "ARC-Location": record.location and _percent_encode(record.location),
    }
    populated_fields = {
        name: value for name, value in fields.items() if value and value != "-"
    }
    return WarcRecord(populated_fields, http_head, payload)


def read_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield WARC records, raising ValueError on an incomplete record or block digest mismatch."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields, name = {}, None
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = _CANONICAL_FIELD_NAMES.get(name.lower(), name)
                fields[name] = value.strip()
        if not fields.get("Content-Length", "").isdecimal():
            raise ValueError(
                f"The WARC record {fields.get('WARC-Record-ID')} states no length"
            )
        block = stream.read(length := int(fields["Content-Length"]))
        expected = fields.get("WARC-Block-Digest", "")
        if len(block) < length or (
            re.fullmatch("sha1:.{32}", expected) and expected != digest(block)
        ):
            raise ValueError(
                f"The WARC record {fields.get('WARC-Record-ID')} is damaged"
            )
        yield WarcRecord(fields, *_split_block(block, fields.get("Content-Type", "")))


def _split_block(block: bytes, content_type: str) -> tuple[bytes, bytes]:
    is_http = content_type.startswith("application/http")
    header_end = _HTTP_HEADER_END_PATTERN.search(block).end() if is_http else 0
    return block[:header_end], block[header_end:]


def _percent_encode(text: str, extra_safe_chars: str = "") -> str:
    return quote(text, safe=string.punctuation + extra_safe_chars, encoding="latin-1")


def _to_iso_date(arc_date: str) -> str:
    """Convert a UTC ARC date to ISO 8601. It may omit the time or include fractional seconds."""
    arc_date = arc_date.ljust(14, "0")
    try:
        return (
            f"{datetime.fromisoformat(f'{arc_date[:8]}T{arc_date[8:14]}').isoformat()}Z"
        )
    except ValueError:
        return _UNKNOWN_DATE
