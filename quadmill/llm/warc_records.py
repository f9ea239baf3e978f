"""Serialize and parse WARC 1.1 records (ISO 28500), and recover valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_CHUNK_BYTES = 1 << 14
_VERSION = rb"WARC/1\.[01]\r\n"
_HEADER = re.compile(
    _VERSION + rb"((?:[!-9;-~]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class Record(NamedTuple):
    """A parsed WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


class Span(NamedTuple):
    """A byte range in an archive: either a valid ``record`` or corrupt data, with the first error as ``problem``."""

    offset: int
    length: int
    record: Record | None
    problem: str | None


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The only argument is the error code."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def recover_records(data: bytes) -> Iterator[Span]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive in order, covering every byte.

    After a validation error, parsing is retried at each later gzip signature or version line until it succeeds. Spans
    inside a gzip member report the offset and length of that member.
    """
    return _scan(data, _read_member_or_record)


def _scan(
    data: bytes, read_fn: Callable[[bytes, int], tuple[list[Span], int]]
) -> Iterator[Span]:
    offset, corrupt_span = 0, None
    while offset < len(data):
        try:
            spans, end = read_fn(data, offset)
        except _CorruptRecordError as exc:
            corrupt_span = corrupt_span or Span(offset, 0, None, str(exc))
            next_match = _RECORD_START.search(data, offset + 1)
            offset = next_match.start() if next_match else len(data)
            continue
        if corrupt_span:
            yield corrupt_span._replace(length=offset - corrupt_span.offset)
        yield from spans
        offset, corrupt_span = end, None
    if corrupt_span:
        yield corrupt_span._replace(length=len(data) - corrupt_span.offset)


def _read_member_or_record(data: bytes, offset: int) -> tuple[list[Span], int]:
    if not data.startswith(GZIP_MAGIC, offset):
        return _read_record(data, offset)
    decompressor, parts, end = zlib.decompressobj(_GZIP_WBITS), [], offset
    while not decompressor.eof:
        chunk = data[end : end + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated_member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("corrupt_member") from None
        end += len(chunk) - len(decompressor.unused_data)
    return [
        span._replace(offset=offset, length=end - offset)
        for span in _scan(b"".join(parts), _read_record)
    ], end


def _read_record(data: bytes, offset: int) -> tuple[list[Span], int]:
    header = _HEADER.match(data, offset)
    fields = parse_header_fields(header[1]) if header else {}
    if not all(name in fields for name in _REQUIRED_FIELDS) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    end = header.end() + int(fields["content-length"]) + len(BLANK_LINE)
    if end > len(data):
        raise _CorruptRecordError("truncated_record")
    if not data.endswith(BLANK_LINE, header.end(), end):
        raise _CorruptRecordError("bad_length")
    block = data[header.end() : end - len(BLANK_LINE)]
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("bad_digest")
    return [Span(offset, end - offset, Record(fields, block), None)], end


def _digest_matches(digest_field: str, block: bytes) -> bool:
    """Verify a block against a base-32 or hex digest. Return True if the digest is missing or its algorithm is unknown."""
    algorithm, _, value = digest_field.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
