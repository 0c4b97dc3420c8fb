"""Encode and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_COMPRESSION_LEVEL = 4
_READ_BYTES = 2**16
_INFLATE_BYTES = 2**20
_MAX_HEADER_BYTES = 2**26
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record fails validation."""


@dataclass
class Record:
    """A WARC record at byte ``offset`` in its archive. Header names are lowercased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload_bytes: int | None = None
    payload: bytes | None = None
    problem: str | None = None


def compute_labelled_digest(content: bytes) -> str:
    """Return the digest in the conventional WARC format: ``sha1:`` plus the Base32 SHA-1 hash."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding its content length and block digest headers."""
    block_headers = {
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header = encode_headers("WARC/1.1", {**headers, **block_headers})
    if len(header) > _MAX_HEADER_BYTES:
        raise ValueError(
            f"A header of {len(header)} bytes would be read as a damaged record."
        )
    return zlib.compress(
        header + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WINDOW_BITS
    )


def read_records(archive: BinaryIO, max_payload_bytes: int) -> Iterator[Record]:
    """Read an archive sequentially, measuring and verifying each record during decompression.

    Payloads larger than ``max_payload_bytes`` are omitted. A corrupt record is yielded with
    ``problem`` set. If a gzip member fails to decompress, reading resumes at the next readable one.
    """
    offset, buffer, is_resyncing = 0, b"", False
    while buffer := buffer or archive.read(_READ_BYTES):
        member = _GzipMemberReader(archive, buffer)
        record = Record(offset)
        try:
            _populate_record(record, member, max_payload_bytes)
            buffer = member.finish()
        except zlib.error as error:
            if not is_resyncing:
                yield Record(
                    offset, record.headers, problem=f"unreadable gzip member: {error}"
                )
            offset, buffer, is_resyncing = (
                _seek_next_member(archive, offset + 1),
                b"",
                True,
            )
        else:
            yield record
            offset, is_resyncing = archive.tell() - len(buffer), False


def read_payload(archive: BinaryIO, offset: int) -> Iterator[bytes]:
    """Stream the payload of the record at ``offset`` in chunks.

    A corrupt record raises an error, but possibly only after the last chunk has been yielded.
    """
    archive.seek(offset)
    return _stream_payload(Record(offset), _GzipMemberReader(archive, b""))


class _GzipMemberReader:
    """Lazily decompresses one gzip member. ``buffer`` holds any leading bytes already read."""

    def __init__(self, archive: BinaryIO, buffer: bytes) -> None:
        self._archive = archive
        self._unread = buffer
        self._inflated = b""
        self._inflater = zlib.decompressobj(_GZIP_WINDOW_BITS)

    def pieces(self, num_bytes: int) -> Iterator[bytes]:
        """Yield the next ``num_bytes`` bytes in chunks, stopping early if the member ends."""
        while num_bytes > 0 and (chunk := self._inflated or self._inflate()):
            chunk, self._inflated = chunk[:num_bytes], chunk[num_bytes:]
            num_bytes -= len(chunk)
            yield chunk

    def header(self, max_bytes: int) -> bytes:
        """Read through the next blank line, or up to ``max_bytes`` bytes if there is none."""
        header = b""
        for chunk in self.pieces(max_bytes):
            header, blank_line, rest = (header + chunk).partition(_BLANK_LINE)
            if blank_line:
                self._inflated = rest + self._inflated
                return header + blank_line
            if len(header) >= _MAX_HEADER_BYTES:
                raise CorruptRecordError("a header does not end")
        return header

    def finish(self) -> bytes:
        """Drain the member and return any bytes read past its end."""
        while self._inflate():
            pass
        return self._inflater.unused_data

    def _inflate(self) -> bytes:
        chunk = b""
        while not (chunk or self._inflater.eof):
            compressed = self._unread or self._archive.read(_READ_BYTES)
            chunk = self._inflater.decompress(compressed, _INFLATE_BYTES)
            if not (compressed or chunk or self._inflater.eof):
                raise zlib.error("the archive ends inside it")
            self._unread = self._inflater.unconsumed_tail
        return chunk


def _seek_next_member(archive: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number, or to EOF if there is none, and return the offset."""
    while True:
        archive.seek(offset)
        window = archive.read(_READ_BYTES)
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return archive.seek(offset + magic_index)
        if len(window) < len(_GZIP_MAGIC):
            return offset + len(window)
        offset += len(window) - len(_GZIP_MAGIC) + 1


def _parse_headers(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _populate_record(
    record: Record, member: _GzipMemberReader, max_payload_bytes: int
) -> None:
    chunks, size = [], 0
    try:
        for chunk in _stream_payload(record, member):
            size += len(chunk)
            chunks.append(chunk)
            if size > max_payload_bytes:
                chunks.clear()
    except CorruptRecordError as error:
        record.problem = str(error)
    if record.problem or record.headers.get("warc-type") == "revisit":
        record.payload_bytes = parse_long(record.http_headers.get("content-length"))
    else:
        record.payload_bytes = size
        record.payload = b"".join(chunks) if size <= max_payload_bytes else None


def _stream_payload(record: Record, member: _GzipMemberReader) -> Iterator[bytes]:
    """Parse the headers into ``record``, yield the payload, then verify framing and digests."""
    header = member.header(_MAX_HEADER_BYTES)
    if not header.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC header")
    headers = record.headers = _parse_headers(header)
    if (remaining := parse_long(headers.get("content-length"))) is None:
        raise CorruptRecordError("no Content-Length")
    verifiers = [_DigestVerifier(headers, "warc-block-digest")]
    if headers.get("content-type", "").startswith("application/http"):
        http_header = member.header(remaining)
        verifiers[0].update(http_header)
        record.http_headers, remaining = _parse_headers(http_header), remaining - len(
            http_header
        )
    # A revisit's payload digest belongs to the referenced record, so it cannot be verified here.
    if headers.get("warc-type") != "revisit":
        verifiers.append(_DigestVerifier(headers, "warc-payload-digest"))

    for chunk in member.pieces(remaining):
        remaining -= len(chunk)
        for verifier in verifiers:
            verifier.update(chunk)
        yield chunk
    if remaining or b"".join(member.pieces(len(_BLANK_LINE) + 1)) != _BLANK_LINE:
        raise CorruptRecordError("Content-Length does not frame the block")
    for verifier in verifiers:
        verifier.verify()


def parse_long(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer. Return None if it is missing or invalid."""
    try:
        value = int(text or "")
    except ValueError:
        return None
    return value if -(2**63) <= value < 2**63 else None


class _DigestVerifier:
    """Incrementally verifies content against a digest header. A no-op if the header is absent."""

    def __init__(self, headers: Mapping[str, str], name: str) -> None:
        self._name, self._digest = name, None
        if name in headers:
            label, _, self._stated = headers[name].partition(":")
            if (algorithm := label.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
                raise CorruptRecordError(f"{name} uses an unknown algorithm")
            self._digest = hashlib.new(algorithm)

    def update(self, chunk: bytes) -> None:
        if self._digest is not None:
            self._digest.update(chunk)

    def verify(self) -> None:
        if self._digest is None:
            return
        digest = self._digest.digest()
        encoded_digests = (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        )
        if self._stated.upper().rstrip("=") not in encoded_digests:
            raise CorruptRecordError(f"{self._name} does not match")
