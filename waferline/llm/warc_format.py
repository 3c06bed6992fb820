"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Iterator, Mapping
from gzip import GzipFile
from io import BufferedReader, RawIOBase
from typing import BinaryIO

MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
VERSION_LINE = b"WARC/1.1\r\n"
ANY_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
LINE_END = b"\r\n"
RECORD_END = LINE_END * 2
# Small reads limit how much data is decompressed before a false-positive match is rejected.
INFLATE_BYTES = 4096


class CorruptArchiveError(ValueError):
    pass


class _BoundedStream(RawIOBase):
    """A stream wrapper that limits reads to the next `size` bytes."""

    def __init__(self, stream: BinaryIO, size: int) -> None:
        self._stream, self._left = stream, size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray | memoryview) -> int:
        bytes_read = self._stream.readinto(memoryview(buffer)[: self._left])
        self._left -= bytes_read
        return bytes_read


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting null `fields`. Compress it unless `gzip_level` is None."""
    header_items = {**fields, "Content-Length": len(block)}.items()
    header = "".join(
        f"{name}: {value}\r\n" for name, value in header_items if value is not None
    )
    record = b"".join([VERSION_LINE, header.encode(), LINE_END, block, RECORD_END])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, GZIP_WBITS)
    )


def parse_records(
    archive: BinaryIO, size: int, compressed: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) for each record in the next `size` bytes, lowercasing field names.

    Records are streamed one at a time, even if the whole archive is a single gzip member.
    """
    bounded = _BoundedStream(archive, size)
    with GzipFile(fileobj=bounded) if compressed else BufferedReader(bounded) as stream:
        while stream.peek(1):
            fields = _read_header(stream)
            block = (
                _BoundedStream(stream, int(fields["content-length"])).readall()
                if fields
                else b""
            )
            if not fields or stream.read(len(RECORD_END)) != RECORD_END:
                raise CorruptArchiveError("a record does not end where its header says")
            yield fields, block


def candidates(
    stream: BinaryIO, start: int, end: int, compressed: bool
) -> dict[int, int]:
    """Map each candidate record offset in [`start`, `end`) to the offset where it would end."""
    magic = GZIP_MAGIC if compressed else MAGIC
    find_end = _member_end if compressed else _record_end
    stream.seek(start)
    successors = {}
    for match in re.finditer(
        re.escape(magic), stream.read(end - start + len(magic) - 1)
    ):
        stream.seek(start + match.start())
        if successor := find_end(stream):
            successors[start + match.start()] = successor
    return successors


def http_body(fields: Mapping[str, str], block: bytes) -> bytes:
    """Strip the HTTP header from the block, if present. Transfer encodings are not decoded."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(RECORD_END)[2] if is_http else block


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    if not ANY_VERSION_LINE.fullmatch(stream.readline(len(VERSION_LINE) + 1)):
        return None
    fields, name = {}, None
    while (line := stream.readline()) != LINE_END:
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip(" \t\r\n")
        elif ":" in text:
            raw_name, _, value = text.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t\r\n")
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _record_end(stream: BinaryIO) -> int | None:
    fields = _read_header(stream)
    return (
        stream.tell() + int(fields["content-length"]) + len(RECORD_END)
        if fields
        else None
    )


def _member_end(stream: BinaryIO) -> int | None:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        chunk = stream.read(INFLATE_BYTES)
        try:
            prefix = (prefix + decompressor.decompress(chunk)[: len(MAGIC)])[
                : len(MAGIC)
            ]
        except zlib.error:
            return None
        if not chunk or not MAGIC.startswith(prefix):
            return None
    return stream.tell() - len(decompressor.unused_data)
