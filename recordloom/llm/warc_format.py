"""Serialize and parse WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
# Magic bytes of a deflate-compressed gzip member (RFC 1952).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BYTES_PER_READ = 16 << 10


class GzipMemberReader(io.RawIOBase):
    """Decompress gzip members from offset ``start``, with support for skipping corrupt ones."""

    def __init__(self, file: BinaryIO, start: int = 0) -> None:
        self._file = file
        self._start = start
        self._inflater = None
        file.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            if self._inflater and not self._inflater.eof:
                compressed = self._inflater.unconsumed_tail or self._file.read(
                    _BYTES_PER_READ
                )
            elif not (compressed := self._begin_member()):
                return 0
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not self._inflater.eof:
                raise ValueError("a gzip member is cut off")

    def after_damage(self) -> GzipMemberReader | None:
        """Return a reader at the next gzip magic bytes past the current member's start, if any."""
        offset = self._file.seek(self._start + 1)
        while len(chunk := self._file.read(_BYTES_PER_READ)) >= len(_GZIP_MAGIC):
            if _GZIP_MAGIC in chunk:
                return GzipMemberReader(self._file, offset + chunk.index(_GZIP_MAGIC))
            offset = self._file.seek(offset + len(chunk) - len(_GZIP_MAGIC) + 1)
        return None

    def _begin_member(self) -> bytes:
        compressed = (self._inflater and self._inflater.unused_data) or self._file.read(
            _BYTES_PER_READ
        )
        if compressed:
            self._start = self._file.tell() - len(compressed)
            self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return compressed


def record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + 2 * _CRLF


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (lowercase keys) and block. Raise ``ValueError`` if malformed."""
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        headers, name = {}, None
        while field := stream.readline().rstrip().decode(errors="replace"):
            if name and field[0] in " \t":
                headers[name] += f" {field.strip()}"
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.strip()
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a record has no length or is cut off")
        yield headers, block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to a payload."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, decoding it if chunked. Raise ``ValueError`` if malformed."""
    headers, separator, body = message.partition(2 * _CRLF)
    if not separator:
        raise ValueError("the HTTP headers do not end")
    if not _CHUNKED_HEADER_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        stop = size_line.end() + size
        if body[stop : stop + 2] != _CRLF:
            break
        chunks.append(body[size_line.end() : stop])
        offset = stop + 2
    raise ValueError("the chunked framing is broken")
