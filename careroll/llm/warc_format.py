"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

CRLF = b"\r\n"
VERSION_PREFIX = b"WARC/"
MAX_LINE_BYTES = 2**24
MAX_BLOCK_BYTES = 2**31 - 2**20

GZIP_MAGIC = b"\x1f\x8b"
GZIP_FRAMING = 16 + zlib.MAX_WBITS
READ_BYTES = 2**14

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")


def payload_digest(payload: bytes) -> str:
    """Return the payload's base32-encoded SHA-1, as used in WARC digest headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return b"".join([raw_headers, CRLF, CRLF, block, CRLF, CRLF])


def format_segments(
    headers: Mapping[str, object], block: bytes, limit: int
) -> Iterator[bytes]:
    """Serialize a record, splitting it into segments if its block exceeds ``limit`` bytes."""
    if len(block) <= limit:
        yield format_record(headers, block)
        return
    yield format_record({**headers, "WARC-Segment-Number": 1}, block[:limit])
    origin_id = headers["WARC-Record-ID"]
    for number, start in enumerate(range(limit, len(block), limit), start=2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{origin_id}{number}').urn}>",
            "WARC-Date": headers.get("WARC-Date"),
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + limit >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + limit])


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, keeping the last value of duplicates."""
    lines = _FOLD.sub(" ", raw_headers.decode("utf-8", "replace")).split("\n")
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the headers and block of each record. The block is ``None`` for corrupt data.

    If the stream is still readable after corrupt data, parsing resumes at the next version line.
    """
    headers, is_corrupt = {}, False
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            if not line.startswith(VERSION_PREFIX):
                if line.strip() and not is_corrupt:
                    is_corrupt = True
                    yield {}, None
                continue
            lines = []
            while (line := stream.readline(MAX_LINE_BYTES)).strip(CRLF):
                lines.append(line)
            headers = parse_headers(b"".join(lines))
            length = headers.get("content-length", "")
            is_valid = (
                length.isdecimal()
                and len(length) < 20
                and int(length) < MAX_BLOCK_BYTES
            )
            block = stream.read(int(length)) if is_valid else None
            is_corrupt = block is None or len(block) < int(length)
            yield headers, None if is_corrupt else block
            headers = {}
    except (EOFError, zlib.error):
        yield headers, None


class _GzipMembers(io.RawIOBase):
    """Raw stream that decompresses consecutive gzip members.

    ``start`` is the offset of the current member in the source stream, or ``None`` after the last.
    """

    def __init__(self, stream: BinaryIO, start: int):
        stream.seek(start)
        self.stream, self.start = stream, start
        self.inflater = zlib.decompressobj(GZIP_FRAMING)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed:
            pending = self.inflater.unused_data or self.inflater.unconsumed_tail
            compressed = pending or self.stream.read(READ_BYTES)
            if self.inflater.eof:
                if not compressed:
                    self.start = None
                    break
                self.start = self.stream.tell() - len(compressed)
                self.inflater = zlib.decompressobj(GZIP_FRAMING)
            decompressed = self.inflater.decompress(compressed, len(buffer))
            if not (decompressed or compressed or self.inflater.eof):
                raise EOFError("The stream ends inside a gzip member")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _find_next_member(stream: BinaryIO, offset: int) -> int | None:
    """Locate the first gzip member at or after ``offset`` that starts with a WARC record."""
    stream.seek(offset)
    while len(window := stream.read(READ_BYTES)) > len(GZIP_MAGIC):
        with suppress(zlib.error):
            prefix = zlib.decompressobj(GZIP_FRAMING).decompress(
                window, len(VERSION_PREFIX)
            )
            if prefix == VERSION_PREFIX:
                return offset
        magic_index = window.find(GZIP_MAGIC, 1)
        offset += magic_index if magic_index > 0 else len(window) - 1
        stream.seek(offset)
    return None


def parse_archive(
    stream: io.BufferedReader,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Run ``parse_records`` on a plain or gzipped file, resuming after any corrupt gzip member."""
    if not stream.peek().startswith(GZIP_MAGIC):
        yield from parse_records(stream)
        return
    start = 0
    while start is not None:
        members = _GzipMembers(stream, start)
        yield from parse_records(io.BufferedReader(members))
        start = (
            None
            if members.start is None
            else _find_next_member(stream, members.start + 1)
        )


def encode_chunks(body: bytes, chunk_bytes: int) -> bytes:
    """Encode a body with HTTP chunked transfer encoding."""
    chunks = [
        body[start : start + chunk_bytes] for start in range(0, len(body), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(encoded: bytes) -> bytes | None:
    """Decode a chunked body, ignoring extensions and trailers. Return ``None`` if malformed."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(encoded, offset):
        chunk_end = size_line.end() + int(size_line[1], 16)
        if chunk_end == size_line.end():
            return b"".join(chunks)
        if chunk_end > len(encoded) or not (
            line_end := _LINE_END.match(encoded, chunk_end)
        ):
            return None
        chunks.append(encoded[size_line.end() : chunk_end])
        offset = line_end.end()
    return None


def parse_http(message: bytes) -> tuple[int | None, bytes | None]:
    """Return an HTTP message's status code and dechunked body; each is ``None`` if unparsable."""
    head, *rest = _BLANK_LINE.split(message, maxsplit=1)
    status = _STATUS_LINE.match(head)
    body = b"".join(rest)
    is_chunked = "chunked" in parse_headers(head).get("transfer-encoding", "").lower()
    return status and int(status[1]), (
        decode_chunks(body) if body and is_chunked else body
    )
