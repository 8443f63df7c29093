"""Read and encode WARC records (ISO 28500), uncompressed or with one gzip member per record.

Headers are parsed first and blocks are decoded lazily. Unread blocks are skipped by seeking in
uncompressed files, and in gzip members that store their length in the ``sl`` extra field, as those
written here do. Other gzip data must be decompressed to find the next record, but is discarded.
"""

import gzip
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from io import BufferedReader
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose only extra field stores the member's length and its uncompressed length.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0" + b"sl\x08\0"
_MEMBER_HEADER = struct.Struct(f"<{len(_MEMBER_START)}sII")
_MEMBER_TRAILER = struct.Struct("<II")
_END_OF_HEADERS = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24


class Record(NamedTuple):
    """A WARC record with headers keyed by lowercase name.

    Call ``block`` at most once, before reading the next record.
    """

    headers: dict[str, str]
    block: Callable[[], bytes]


def encode_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting ``None`` headers, as a gzip member if ``gzip_level`` is set."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    raw_headers = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([raw_headers, _END_OF_HEADERS, block, _END_OF_HEADERS])
    if gzip_level is None:
        return record
    compressed = zlib.compress(record, gzip_level, wbits=-zlib.MAX_WBITS)
    size = _MEMBER_HEADER.size + len(compressed) + _MEMBER_TRAILER.size
    trailer = _MEMBER_TRAILER.pack(zlib.crc32(record), len(record))
    return _MEMBER_HEADER.pack(_MEMBER_START, size, len(record)) + compressed + trailer


def read_records(file: BufferedReader, size: int) -> Iterator[Record]:
    """Yield records from a file of ``size`` bytes, raising on a truncated or malformed record."""
    start = 0
    while (header := file.read(_MEMBER_HEADER.size)).startswith(_MEMBER_START):
        end = start + _MEMBER_HEADER.unpack(header)[1]
        if not start < end <= size:
            raise ValueError("The last record is cut off.")
        yield _read_gzip_member(file, header, end)
        start = file.seek(end)
    file.seek(start)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(_GZIP_MAGIC)
        else file
    )
    yield from _stream_records(stream)


def extract_http_payload(block: bytes) -> bytes:
    """Return the HTTP message body, decoding chunked transfer encoding but not content encoding."""
    raw_headers, _, body = block.partition(_END_OF_HEADERS)
    if "chunked" not in _parse_fields(raw_headers).get("transfer-encoding", "").lower():
        return body
    chunks, start = [], 0
    try:
        while size := int(
            body[start : (end := body.index(b"\r\n", start))].split(b";")[0], 16
        ):
            start = end + 2 + abs(size) + 2
            chunks.append(body[end + 2 : start - 2])
    except ValueError:
        # Crawlers truncate long responses, and some de-chunk the body but keep the header.
        return b"".join(chunks) or body
    return b"".join(chunks)


def _read_gzip_member(file: BufferedReader, gzip_header: bytes, end: int) -> Record:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = decompressor.decompress(gzip_header)
    while _END_OF_HEADERS not in content and file.tell() < end:
        content += decompressor.decompress(
            file.read(min(512 + len(content), end - file.tell()))
        )
    raw_headers, _, block_prefix = content.partition(_END_OF_HEADERS)
    headers = _parse_headers(raw_headers)

    def read_block() -> bytes:
        remainder = decompressor.decompress(file.read(end - file.tell()))
        return (block_prefix + remainder)[: int(headers["content-length"])]

    return Record(headers, read_block)


def _stream_records(stream: BufferedReader | gzip.GzipFile) -> Iterator[Record]:
    raw_headers = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        if len(raw_headers) > _MAX_HEADER_BYTES:
            raise ValueError("This is not a WARC record.")
        if line.strip():
            raw_headers += line
        elif raw_headers:
            headers = _parse_headers(bytes(raw_headers))
            length = int(headers["content-length"])
            end = stream.tell() + length
            yield Record(headers, lambda length=length: stream.read(length))
            stream.seek(end)
            if stream.read(1) not in (b"\r", b"\n"):
                raise ValueError("A record is cut off, or longer than it states.")
            raw_headers.clear()
    if raw_headers:
        raise ValueError("The last record is cut off.")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers = _parse_fields(raw_headers)
    if not (
        raw_headers.startswith(b"WARC/")
        and headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("This is not a WARC record.")
    return headers


def _parse_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding indented continuation lines."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }
