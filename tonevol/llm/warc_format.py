"""Stream the records of one WARC 1.1 file (ISO 28500) to and from chunks of bounded size."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

COMPRESSION_LEVEL = 3
MAX_HEADER_BYTES = 16 * 1024 * 1024
RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed, or has a payload digest mismatch."""


def write_record(archive: BinaryIO, chunks: Iterable[bytes]) -> None:
    """Append a record's headers and payload chunks as a separate gzip member."""
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_FRAMING)
    for chunk in chunks:
        archive.write(compressor.compress(chunk))
    archive.write(compressor.compress(RECORD_END) + compressor.flush())


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(min(max_bytes, MAX_HEADER_BYTES) - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            return bytes(header)
    if len(header) == MAX_HEADER_BYTES:
        raise CorruptArchiveError(
            f"a block of headers is longer than {MAX_HEADER_BYTES:,} bytes"
        )
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a record's header fields into a dict keyed by lowercase name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    field_parts = (line.partition(":") for line in unfolded.split("\n")[1:])
    fields = {
        name.lower(): value.strip(" \t\r")
        for name, colon, value in field_parts
        if colon
    }
    if (
        not header.startswith(b"WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"expected a record header, found {header[:40]!r}")
    return fields


def _read_payload_chunks(
    stream: BinaryIO, fields: dict[str, str], chunk_bytes: int
) -> Iterator[dict]:
    record_id = fields.get("warc-record-id")
    length = int(fields["content-length"])
    http_header = None
    if fields.get("content-type", "").startswith("application/http"):
        http_header = _read_header(stream, length)
        length -= len(http_header)
    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise CorruptArchiveError(f"record {record_id} is cut off")
        digest.update(data)
        is_last = end == length
        yield {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": digest.hexdigest(),
            "headers": fields if is_last else None,
            "http_head": http_header if is_last else None,
        }
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    can_verify = (
        fields.get("warc-type") != "revisit"
        and algorithm == "sha256"
        and len(expected_digest) == 64
    )
    if can_verify and expected_digest != digest.hexdigest():
        raise CorruptArchiveError(
            f"the payload of record {record_id} does not match its digest"
        )


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the payload chunks of a plain or gzipped archive; an empty payload yields one empty chunk."""
    stream = io.BufferedReader(archive)
    if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    while header := _read_header(stream, MAX_HEADER_BYTES):
        fields = _parse_header_fields(header)
        yield from _read_payload_chunks(stream, fields, chunk_bytes)
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} does not end at its stated length"
            )
