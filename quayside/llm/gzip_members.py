"""Read multi-member gzip files, tolerating a final member truncated by an interrupted crawler."""

from __future__ import annotations

import io
import zlib
from typing import BinaryIO

GZIP_WBITS = 31

# Read in small chunks because zlib copies any input left over after the end of a member.
_READ_CHUNK_BYTES = 2**14


class MultiMemberGzipReader(io.RawIOBase):
    """Decompress all members as one stream, skipping zero padding and raising on corrupt data.

    After reading to EOF, ``ends_early`` indicates whether the last member was truncated.
    """

    def __init__(self, compressed: BinaryIO):
        self._compressed = compressed
        self._member = None
        self._pending = b""

    @property
    def ends_early(self) -> bool:
        return self._member is not None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content, has_input = b"", True
        while has_input and not content:
            self._pending = self._pending or self._compressed.read(_READ_CHUNK_BYTES)
            has_input = bool(self._pending)
            content = self._inflate(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def _inflate(self, max_length: int) -> bytes:
        if self._member is None:
            self._pending = self._pending.lstrip(b"\0")
            if not self._pending:
                return b""
            self._member = zlib.decompressobj(GZIP_WBITS)
        content = self._member.decompress(self._pending, max_length)
        if self._member.eof:
            self._pending, self._member = self._member.unused_data, None
        else:
            self._pending = self._member.unconsumed_tail
        return content
