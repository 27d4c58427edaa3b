"""Encode WARC records (ISO 28500) as individual gzip members, and read them from any byte offset in a file."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum number of bytes DEFLATE can store uncompressed before it must emit another block header.
MAX_STORED_BLOCK = 65_535
_READ_BYTES = 2**14
_GZIP_WBITS = 31
_VERSION = re.compile(rb"WARC/\d\.\d")
_DOUBLE_CRLF = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when no valid record is found at an expected record boundary."""


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, the content block, and its gzip member's byte range."""

    fields: Mapping[str, str]
    block: bytes
    start: int
    stop: int


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line."""
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _DOUBLE_CRLF
    )


def parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, *body = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return fields, b"".join(body)


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record and compress it as a single gzip member."""
    record = (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _DOUBLE_CRLF
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[Record]:
    """Yield each record whose gzip member starts in [start, stop), reading past ``stop`` to complete it if needed.

    Ranges that partition a file yield each record exactly once. If the file is corrupt, at least one range raises,
    because each also validates the members that the next range relies on to identify its first record.
    """
    offset = _find_first_member(file, file_size, start, stop) if start else 0
    if offset is None:
        return
    while offset < min(stop, file_size) and (record := _read_record_at(file, offset)):
        yield record
        offset = record.stop
    if (corrupt_offset := _find_chain_break(file, file_size, offset)) is not None:
        raise CorruptArchiveError(
            f"No gzip member with one WARC record begins at byte {corrupt_offset}"
        )


def _find_first_member(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> int | None:
    for chunk_start in range(start, min(stop, file_size), _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1)
        for match in re.finditer(GZIP_MAGIC, chunk):
            if _find_chain_break(file, file_size, chunk_start + match.start()) is None:
                return chunk_start + match.start()
    return None


def _find_chain_break(file: BinaryIO, file_size: int, start: int) -> int | None:
    """Validate consecutive records from ``start`` and return the offset of the first invalid one.

    Returns None if the records reach EOF or span more than ``MAX_STORED_BLOCK`` bytes. One valid record is not enough
    to confirm a boundary, since an archive nested in a payload may be stored uncompressed. A nested archive is
    interrupted by the next DEFLATE block header, so only top-level members can form a longer sequence.
    """
    offset = start
    while offset < file_size and offset - start <= MAX_STORED_BLOCK:
        if (record := _read_record_at(file, offset)) is None:
            return offset
        offset = record.stop
    return None


def _read_record_at(file: BinaryIO, start: int) -> Record | None:
    """Read the record at ``start``, or return None if its gzip header, checksum, WARC header or length is invalid."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    stop = start
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or (
            (decompressor.eof or len(content) >= 8) and not _VERSION.match(content)
        ):
            return None
        stop += len(chunk) - len(decompressor.unused_data)
    fields, body = parse_header(bytes(content))
    length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or len(body) < int(length)
        or body[int(length) :].strip(b"\r\n")
    ):
        return None
    return Record(fields, body[: int(length)], start, stop)
