"""Encode WARC 1.1 records (ISO 28500) as gzip members, and read them from any byte offset of an archive."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"

# Maximum size of a stored (uncompressed) deflate block, after which deflate inserts another block header.
_MAX_STORED_BLOCK_BYTES = 65_535

_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13


class CorruptArchiveError(ValueError):
    """Raised when an archive is not a contiguous sequence of gzip members with one WARC record each."""


class WarcRecord(NamedTuple):
    """A WARC record and its byte range in the archive. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, without the status line and headers if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_member(
    headers: Mapping[str, str | None], block: bytes, level: int = 6
) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is None."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    raw_header = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([raw_header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


class WarcReader:
    """Byte-range reader for a compressed WARC file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer_start, self._buffer = 0, b""

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, end)``, reading past ``end`` if needed to finish the last one.

        Each range validates that the next one will resume where it stops, so ranges that cover an archive either
        yield each record exactly once or one of them raises :class:`CorruptArchiveError`.
        """
        end = min(end, self._size)
        offset = (
            next(filter(self._is_boundary, self._candidates(start, end)), end)
            if start
            else 0
        )
        while offset < end:
            record = self._record_at(offset)
            if record is None or (
                record.end >= end and not self._is_boundary(record.end)
            ):
                raise CorruptArchiveError(
                    f"{self._name} cannot be read on from byte {offset}."
                )
            yield record
            offset = record.end

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            index = -1
            while (index := chunk.find(_GZIP_MAGIC, index + 1)) >= 0:
                yield chunk_start + index

    def _is_boundary(self, offset: int) -> bool:
        """Return whether ``offset`` is a top-level record boundary.

        Valid records must continue to EOF or beyond the maximum stored block size, which rules out an archive nested
        in a payload.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            if (record := self._record_at(offset)) is None:
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> WarcRecord | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            position += len(chunk)

        raw_header, _, body = bytes(content).partition(_BLANK_LINE)
        fields = (
            line.partition(":")
            for line in raw_header.decode(errors="replace").split("\r\n")[1:]
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if (
            not length.isdecimal()
            or int(length) > len(body)
            or body[int(length) :].strip(b"\r\n")
        ):
            return None
        return WarcRecord(
            offset,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )

    def _read(self, offset: int, length: int) -> bytes:
        start = offset - self._buffer_start
        length = min(length, self._size - offset)
        if start < 0 or start + length > len(self._buffer):
            self._buffer_start, self._buffer, start = (
                offset,
                self._file.read_at(_READ_BYTES, offset),
                0,
            )
        return self._buffer[start : start + length]
