"""Reader for versions 1 and 2 of the ARC web archive format, the predecessor of WARC."""

from __future__ import annotations

import re
from collections.abc import Generator
from typing import BinaryIO, NamedTuple

# Record header patterns for each version. Old crawlers left spaces in URLs and content types.
_HEADER_PREFIX_PATTERN = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_HEADER_V2_FIELDS_PATTERN = (
    rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_HEADER_SUFFIX_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS_BY_VERSION = {
    1: re.compile(_HEADER_PREFIX_PATTERN + _HEADER_SUFFIX_PATTERN),
    2: re.compile(
        _HEADER_PREFIX_PATTERN + _HEADER_V2_FIELDS_PATTERN + _HEADER_SUFFIX_PATTERN
    ),
}

_MAX_HEADER_LINE_BYTES = 2**20
_READ_CHUNK_BYTES = 2**24


class ArcRecord(NamedTuple):
    """A parsed ARC record. ``skipped`` counts the corrupt bytes before it, excluding separators."""

    url: str
    address: str
    date: str
    content_type: str
    content: bytes
    is_truncated: bool
    skipped: int
    status: str | None = None
    checksum: str | None = None
    location: str | None = None


def read_arc(stream: BinaryIO) -> Generator[ArcRecord, None, int]:
    """Yield a file's records, starting with the ``filedesc:`` record that declares its version.

    Content is read by its declared length, regardless of what it contains. After corrupt data,
    parsing resumes at the next valid header line. A record cut off by EOF is marked as truncated.
    The generator returns the number of corrupt bytes after the last record.
    """
    version, skipped_bytes = None, 0
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        is_filedesc = line.startswith(b"filedesc:")
        versions = (2, 1) if is_filedesc or not version else (version,)
        header = next(
            filter(
                None, (_HEADER_PATTERNS_BY_VERSION[n].fullmatch(line) for n in versions)
            ),
            None,
        )
        if not header:
            skipped_bytes += len(line) if line.strip() else 0
            continue
        # The format doesn't specify a header encoding; Latin-1 decodes the bytes losslessly.
        fields = {
            name: value.decode("latin-1") for name, value in header.groupdict().items()
        }
        length = int(fields.pop("length"))
        content = _read_up_to(stream, length)
        if is_filedesc:
            version = {b"1 ": 1, b"2 ": 2}.get(content[:2])
        is_truncated = len(content) < length
        yield ArcRecord(
            content=content, is_truncated=is_truncated, skipped=skipped_bytes, **fields
        )
        skipped_bytes = 0
    return skipped_bytes


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length can't cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
