"""Serialisation and sequential parsing of WARC (ISO 28500) records, with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 20
_DIGEST_BYTES = {"md5": 16, "sha1": 20, "sha256": 32, "sha512": 64}


class Record(NamedTuple):
    """A WARC record and its gzip member's ``offset``. Header names are lowercase; ``error`` describes any failure."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


class _MalformedRecordError(Exception):
    """Raised when a gzip member does not contain a well-formed record."""


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def decode_digest(digest_header: str) -> bytes | None:
    """Decode a Base32 or hexadecimal digest header to bytes, or return None if it cannot be parsed."""
    algorithm, _, encoded = digest_header.partition(":")
    with suppress(KeyError, ValueError):
        if len(encoded.rstrip("=")) == 2 * _DIGEST_BYTES[algorithm.lower()]:
            return bytes.fromhex(encoded)
        return base64.b32decode(encoded + "=" * (-len(encoded) % 8), casefold=True)
    return None


def pack_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialise a record as one gzip member, adding the block digest and content length headers."""
    framing = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in {**headers, **framing}.items()),
        ]
    )
    return zlib.compress(
        b"".join((header_text.encode(), _BLANK_LINE, block, _BLANK_LINE)),
        level,
        _GZIP_WBITS,
    )


class _GzipMemberReader:
    """A cursor over a file's gzip members that buffers one chunk of compressed bytes at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._unread = stream, b""

    @property
    def offset(self) -> int:
        return self._stream.tell() - len(self._unread)

    def has_more(self) -> bool:
        self._unread = self._unread or self._stream.read(_READ_BYTES)
        return bool(self._unread)

    def inflate(self) -> Iterator[bytes]:
        """Decompress the next member, yielding chunks of bounded size."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_more():
                raise zlib.error("the file ends inside it")
            chunk = decompressor.decompress(self._unread, _READ_BYTES)
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def resume_after(self, offset: int) -> None:
        """Seek to the next gzip magic number after ``offset``, which may mark the start of a member."""
        self._stream.seek(offset + 1)
        buffer = b""
        while _GZIP_MAGIC not in buffer and (chunk := self._stream.read(_READ_BYTES)):
            buffer = buffer[-len(_GZIP_MAGIC) :] + chunk
        self._unread = b"".join(buffer.partition(_GZIP_MAGIC)[1:])


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise _MalformedRecordError("no WARC header")
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _read_block(
    chunks: Iterator[bytes], headers: dict[str, str], max_bytes: int
) -> bytes:
    """Parse a member's headers into ``headers`` in place and return the ``Content-Length`` bytes that follow."""
    content = bytearray()
    while (header_end := content.find(_BLANK_LINE)) < 0:
        if len(content) > _MAX_HEADER_BYTES or (chunk := next(chunks, None)) is None:
            raise _MalformedRecordError("no WARC header")
        content += chunk
    headers |= _parse_headers(content[:header_end])
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > 20:
        raise _MalformedRecordError("no content length")
    if int(content_length) > max_bytes:
        raise _MalformedRecordError("too large")

    start = header_end + len(_BLANK_LINE)
    end = start + int(content_length)
    while (
        len(content) <= end + len(_BLANK_LINE)
        and (chunk := next(chunks, None)) is not None
    ):
        content += chunk
    if content[end:] != _BLANK_LINE:
        raise _MalformedRecordError("wrong content length")
    return bytes(content[start:end])


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Skip the payload digest for revisit and truncated records, since it covers bytes they do not contain.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    for part, content in [("block", block), ("payload", payload)][
        : 1 + has_full_payload
    ]:
        if digest_header := headers.get(f"warc-{part}-digest"):
            expected = decode_digest(digest_header)
            if (
                not expected
                or expected
                != hashlib.new(digest_header.partition(":")[0], content).digest()
            ):
                return Record(offset, headers, payload, f"wrong {part} digest")
    return Record(offset, headers, payload, None)


def _read_next_record(reader: _GzipMemberReader, max_bytes: int) -> Record:
    offset = reader.offset
    headers = {}
    chunks = reader.inflate()
    try:
        return _verify_record(offset, headers, _read_block(chunks, headers, max_bytes))
    except _MalformedRecordError as exc:
        for _ in chunks:
            pass
        return Record(offset, headers, None, str(exc))


def read_records(stream: BinaryIO, max_bytes: int) -> Iterator[Record]:
    """Yield a file's records in order. If one is corrupt or exceeds ``max_bytes``, set its ``error`` and continue."""
    reader = _GzipMemberReader(stream)
    while reader.has_more():
        offset = reader.offset
        try:
            yield _read_next_record(reader, max_bytes)
        except zlib.error as exc:
            yield Record(offset, {}, None, f"broken gzip member: {exc}")
            reader.resume_after(offset)
