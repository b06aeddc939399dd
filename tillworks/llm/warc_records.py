"""Encode WARC 1.1 records as gzip members, and read the records that start in a byte range of a file."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
# Some servers end lines with a bare LF instead of CRLF, and archives store responses verbatim.
_END_OF_HEAD = re.compile(rb"\n\r?\n")
_HTTP_START_LINE = re.compile(rb"HTTP/\d|[A-Z-]+ [^\r\n ]+ HTTP/\d")
# Deflate stores incompressible data verbatim, so an archive nested in a record's payload can expose valid
# gzip members. A stored block ends after at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_STEP_BYTES = 16 << 10


class Record(NamedTuple):
    """A WARC record and the byte range of its gzip member. ``headers`` is None for a corrupt region."""

    offset: int
    end: int
    headers: dict[str, str] | None
    block: bytes


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_FRAMING,
    )


def has_http_head(block: bytes) -> bool:
    """Return whether a block starts with an HTTP request or status line and has a blank line after its headers."""
    return bool(_HTTP_START_LINE.match(block) and _END_OF_HEAD.search(block))


def split_head(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, headers (keyed by lowercase name) and body."""
    head, body, *_ = *_END_OF_HEAD.split(message, 1), b""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace"))
    start_line, *lines = (line.removesuffix("\r") for line in unfolded.split("\n"))
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields, body


class Archive:
    """Reader for a gzip-compressed WARC archive in a seekable file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._size = file, file.seek(0, 2)
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in a byte range, even if they extend past its end.

        Ranges that partition a file yield each record exactly once. A corrupt region yields one record without
        headers. A reader that starts among the last members before the corruption can't distinguish them from
        false positives, so they are assigned to the earlier range that reaches them sequentially.
        """
        position = 0 if start == 0 else self._first_member(start, end)
        while position is not None and position < self._size:
            if position >= end and self._is_member(position):
                return
            if record := self._record_at(position):
                yield record
                position = record.end
            else:
                yield Record(position, position, None, b"")
                position = self._first_member(position + 1, end)

    def _first_member(self, start: int, end: int) -> int | None:
        for window_start in range(start, end, _STEP_BYTES):
            window = self._read(
                window_start,
                min(_STEP_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1,
            )
            for match in re.finditer(_GZIP_MAGIC, window):
                if self._is_member(window_start + match.start()):
                    return window_start + match.start()
        return None

    def _is_member(self, offset: int) -> bool:
        """Return whether valid records run from ``offset`` to EOF, or for longer than a nested archive's could."""
        position = offset
        while position < self._size and position - offset <= _MAX_STORED_BLOCK_BYTES:
            if not (record := self._record_at(position)):
                return False
            position = record.end
        return True

    def _record_at(self, offset: int) -> Record | None:
        """Return the record at ``offset``, or None if its checksum, version line or content length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        parts = []
        position = offset
        while not decompressor.eof:
            if not (data := self._read(position, _STEP_BYTES)):
                return None
            try:
                parts.append(decompressor.decompress(data))
            except zlib.error:
                return None
            if not b"WARC/".startswith(parts[0][:5]):
                return None
            position += len(data) - len(decompressor.unused_data)
        message = b"".join(parts)
        _, headers, body = split_head(message)
        length = headers.get("content-length", "")
        if not (
            _VERSION_LINE.match(message)
            and length.isdecimal()
            and body[int(length) :] == _BLANK_LINE
        ):
            return None
        return Record(offset, position, headers, body[: int(length)])

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - size
        ):
            self._file.seek(offset)
            self._buffer, self._buffer_start = self._file.read(_READ_BYTES), offset
        buffer_offset = offset - self._buffer_start
        return self._buffer[buffer_offset : buffer_offset + size]
