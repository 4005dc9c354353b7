"""Encode and parse WARC (ISO 28500) records, with recovery from corrupt byte ranges."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 31
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 13
_OVERLAP_BYTES = 16


class CorruptRecordError(Exception):
    """Raised when a record fails validation."""


@dataclass(frozen=True)
class Record:
    """A valid record, located at the `offset` of its version line or gzip member. Header names are lowercase."""

    offset: int
    headers: Mapping[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range with no valid record, and the first error encountered in it."""

    offset: int
    length: int
    reason: str


def encode_record(
    headers: Mapping[str, object], block: bytes, compression: int | None
) -> bytes:
    """Serialize a record as its own gzip member, or uncompressed if `compression` is None. Omit None-valued headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record
        if compression is None
        else zlib.compress(record, compression, _GZIP_WINDOW)
    )


def labelled(sha1: bytes) -> str:
    """Format a SHA-1 digest as a `sha1:<base32>` header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_sha1_digest(header: str | None) -> bytes | None:
    """Parse a base32 or hex SHA-1 digest from a header value, returning None for any other format."""
    if match := re.fullmatch(
        r"sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))",
        header or "",
        re.IGNORECASE | re.ASCII,
    ):
        return (
            base64.b32decode(match[1], casefold=True)
            if match[1]
            else bytes.fromhex(match[2])
        )
    return None


def recover_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record | Gap]:
    """Yield all valid records in an uncompressed or gzipped archive, and a `Gap` for each corrupt byte range.

    After a validation failure, reading resumes at the next gzip member or version line that passes all checks. The
    search starts one byte into the corrupt record, since its declared length cannot be trusted.
    """
    size, position = stream.seek(0, io.SEEK_END), 0
    pending_gap: tuple[int, str] | None = None
    while position < size:
        try:
            for record, end_offset in _read_records_at(
                stream, position, max_record_bytes
            ):
                if pending_gap:
                    yield Gap(pending_gap[0], position - pending_gap[0], pending_gap[1])
                    pending_gap = None
                yield record
            position = end_offset
        except (CorruptRecordError, zlib.error) as error:
            pending_gap = pending_gap or (position, str(error))
            position = _find_next_record_start(stream, position + 1, size)
    if pending_gap:
        yield Gap(pending_gap[0], size - pending_gap[0], pending_gap[1])


class _GzipMemberReader(io.RawIOBase):
    """Reader for the gzip member at the current stream position. Reading to EOF verifies its CRC and length."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _READ_BYTES
            )
            if not compressed:
                raise CorruptRecordError("the gzip member is cut short")
            content = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def end(self) -> int:
        return self._stream.tell() - len(self._inflater.unused_data)


def _read_records_at(
    stream: BinaryIO, offset: int, max_bytes: int
) -> Iterator[tuple[Record, int]]:
    """Yield (record, end offset) pairs from the uncompressed record or gzip member at `offset`.

    Only the last pair's end offset marks the start of the next record.
    """
    stream.seek(offset)
    is_gzip = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(offset)
    if not is_gzip:
        yield _read_record(stream, offset, max_bytes), stream.tell()
        return
    member = _GzipMemberReader(stream)
    reader, has_more = io.BufferedReader(member), True
    while has_more:
        record = _read_record(reader, offset, max_bytes)
        has_more = bool(reader.peek(1))
        yield record, member.end()


def _read_record(stream: BinaryIO, offset: int, max_bytes: int) -> Record:
    if not _VERSION_LINE.fullmatch(stream.readline(_OVERLAP_BYTES)):
        raise CorruptRecordError("no version line")
    headers = _read_headers(stream)
    if "warc-type" not in headers or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise CorruptRecordError("no type or no length")
    if int(headers["content-length"]) > max_bytes:
        raise CorruptRecordError(f"longer than {max_bytes} bytes")
    block = stream.read(int(headers["content-length"]))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("the record does not end where its length says")

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    digest_inputs = {"warc-block-digest": block}
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        digest_inputs["warc-payload-digest"] = payload
    for name, content in digest_inputs.items():
        if parse_sha1_digest(headers.get(name)) not in (
            None,
            hashlib.sha1(content).digest(),
        ):
            raise CorruptRecordError(f"{name} does not match")
    return Record(offset, headers, payload)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    name = None
    bytes_left = _MAX_HEADER_BYTES
    while (line := stream.readline(bytes_left)) != b"\r\n":
        bytes_left -= len(line)
        text = line.decode(errors="replace")
        # A trailing WARC version marker means the header was truncated and runs into the next record.
        if not text.endswith("\r\n") or _VERSION_LINE.search(line):
            raise CorruptRecordError("the header is cut short")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip(" \t\r\n")
            continue
        name, colon, value = text.partition(":")
        if not colon:
            raise CorruptRecordError("a header line has no name")
        name = name.lower()
        headers[name] = value.strip(" \t\r\n")
    return headers


def _find_next_record_start(stream: BinaryIO, position: int, size: int) -> int:
    for chunk_start in range(position, size, _READ_BYTES):
        stream.seek(chunk_start)
        if match := _RECORD_START.search(stream.read(_READ_BYTES + _OVERLAP_BYTES)):
            return chunk_start + match.start()
    return size
