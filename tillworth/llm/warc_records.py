"""Read and write WARC 1.1 records, using one gzip member per record to allow random access by offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_END_OF_HEADER = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or does not contain exactly one record per gzip member."""


class WarcRecord(NamedTuple):
    """A WARC record with lowercase header names and the byte offset and length of its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a single gzip member, omitting headers whose value is None."""
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header_bytes = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, _END_OF_HEADER, block, _END_OF_HEADER]),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO, archive_name: str) -> Iterator[WarcRecord]:
    """Stream records from an archive, holding only one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        try:
            while buffer and not decompressor.eof:
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
            if not decompressor.eof:
                raise ValueError("it is cut short")
            record = WarcRecord(offset, length, *_parse_record(b"".join(chunks)))
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(
                f"The record at byte {offset} of {archive_name} is damaged: {error}"
            ) from error
        yield record
        offset += length


def _parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = data.partition(_END_OF_HEADER)
    version, *header_lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in header_lines)
    }
    if not version.startswith("WARC/") or "content-length" not in headers:
        raise ValueError("it has no WARC header")
    content_length = int(headers["content-length"])
    if body[content_length:] != _END_OF_HEADER:
        raise ValueError("its length is not the declared one")
    return headers, body[:content_length]
