"""Serialize individual WARC (ISO 28500) records and parse them from a stream."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())

RECORD_SCHEMA = pa.schema(
    {
        "archive": "string",
        "record_id": "string",
        "record_type": "string",
        "target_uri": "string",
        "date": "string",
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": "string",
        "start_line": "string",
        "fields": _FIELDS_TYPE,
        "payload": "binary",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "error": "string",
    }
)

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def build_compressed_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to it."""
    header_bytes = format_fields({**headers, "Content-Length": len(block)})
    return zlib.compress(
        b"".join([b"WARC/1.1\r\n", header_bytes, b"\r\n", block, b"\r\n\r\n"]),
        level=1,
        wbits=31,
    )


def read_records(source: BinaryIO, archive: str) -> Iterator[dict]:
    """Yield ``RECORD_SCHEMA`` rows from a plain or gzipped archive. On corruption, yield an ``error`` row and stop."""
    stream = io.BufferedReader(source, _READ_BYTES)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(_GzipMemberReader(stream), _READ_BYTES)
    try:
        while version_line := stream.readline(_READ_BYTES):
            if version_line.strip():
                yield _read_record(version_line, stream) | {"archive": archive}
    except (EOFError, ValueError, zlib.error) as error:
        yield {"archive": archive, "error": str(error)}


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. Avoids ``gzip.GzipFile``, which copies its whole input buffer per member."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._pending = b""
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content:
            compressed = self._pending or self._source.read(_INFLATE_BYTES)
            if not compressed and self._member is None:
                return 0
            member = self._member or zlib.decompressobj(wbits=31)
            content = member.decompress(compressed, len(buffer))
            if not (compressed or content or member.eof):
                raise EOFError("The archive ends inside a compressed record.")
            self._member, self._pending = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
        buffer[: len(content)] = content
        return len(content)


def _read_record(version_line: bytes, stream: BinaryIO) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("A record does not begin with a version line.")
    header_lines = []
    while (line := stream.readline(_READ_BYTES)).rstrip(b"\r\n"):
        header_lines.append(line)
    header_pairs = _parse_fields(b"".join(header_lines))
    headers = dict(header_pairs)
    start_line, fields, payload = _split_block(
        headers, _read_block(stream, int(headers.get("content-length", "")))
    )

    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    if headers.get("warc-type") == "revisit":
        content_length = fields.get("content-length", "")
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_pairs if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "start_line": start_line,
        "fields": list(fields.items()),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "error": (
            None
            if declared_digest in (None, digest)
            else "The payload does not have the stated digest."
        ),
    }


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the archive's size."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("A record is not as long as it says.")
    return b"".join(chunks)


def _split_block(
    headers: Mapping[str, str], block: bytes
) -> tuple[str | None, dict[str, str], bytes]:
    """Split a block into its HTTP start line (if any), its HTTP headers or metadata fields, and its payload."""
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        head, *body = _BLANK_LINE.split(block, maxsplit=1)
        start_line, _, header_bytes = head.partition(b"\n")
        return (
            start_line.decode(errors="replace").strip(),
            dict(_parse_fields(header_bytes)),
            b"".join(body),
        )
    return (
        None,
        (
            dict(_parse_fields(block))
            if content_type.startswith("application/warc-fields")
            else {}
        ),
        block,
    )


def _parse_fields(lines: bytes) -> list[tuple[str, str]]:
    """Parse fields into (lowercased name, value) pairs. A line starting with whitespace continues the previous one."""
    text = lines.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _LINE_CONTINUATION.sub(" ", text)
    parts = [line.partition(":") for line in text.split("\n")]
    return [
        (name.strip().lower(), value.strip(" \t\r"))
        for name, colon, value in parts
        if colon
    ]
