"""Read and write WARC 1.1 (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_CHUNK_BYTES = 32 << 10
MAX_RECORD_BYTES = 1 << 30
HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record and its file offset. Header names are lower-cased. `problem` is set if the record is invalid."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header section, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest to the headers."""
    header_bytes = encode_headers(
        "WARC/1.1",
        {
            **headers,
            "WARC-Block-Digest": format_sha1_digest(block),
            "Content-Length": len(block),
        },
    )
    return gzip.compress(
        header_bytes + block + HEADER_TERMINATOR, compresslevel=6, mtime=0
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield records in file order, keeping only one in memory at a time.

    A byte range that can't be decompressed, or that would exceed `max_record_bytes`, yields a single record with
    `problem` set. Reading resumes at the next valid gzip member.
    """
    offset, is_resyncing = 0, False
    while True:
        stream.seek(offset)
        try:
            member = _decompress_member(stream, max_record_bytes)
        except zlib.error as error:
            if not is_resyncing:
                yield Record(offset, problem=f"unreadable gzip member: {error}")
            offset, is_resyncing = _find_next_member(stream, offset + 1), True
            continue
        if member is None:
            return
        content, compressed_bytes = member
        yield _parse_record(offset, content)
        offset = offset + compressed_bytes
        is_resyncing = False


def _decompress_member(stream: BinaryIO, max_bytes: int) -> tuple[bytes, int] | None:
    """Return the content and compressed size of the gzip member at the current position, or None at EOF."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    bytes_read = 0
    while not decompressor.eof:
        compressed = stream.read(READ_CHUNK_BYTES)
        if not compressed and not bytes_read:
            return None
        if not compressed:
            raise zlib.error("the file ends inside it")
        bytes_read += len(compressed)
        content += decompressor.decompress(compressed, max_bytes + 1 - len(content))
        if len(content) > max_bytes:
            raise zlib.error(f"it holds more than {max_bytes} bytes")
    return bytes(content), bytes_read - len(decompressor.unused_data)


def _find_next_member(stream: BinaryIO, offset: int) -> int:
    """Return the position of the first gzip magic number at or after `offset`, or of EOF if there is none."""
    while True:
        stream.seek(offset)
        data = stream.read(READ_CHUNK_BYTES + len(GZIP_MAGIC))
        if GZIP_MAGIC in data:
            return offset + data.index(GZIP_MAGIC)
        if len(data) <= READ_CHUNK_BYTES:
            return offset + len(data)
        offset += READ_CHUNK_BYTES


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = data.partition(HEADER_TERMINATOR)
    _, *lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_record(offset: int, content: bytes) -> Record:
    if not content.startswith(b"WARC/"):
        return Record(offset, problem="not a WARC record")
    headers, body = _split_headers(content)
    length = headers.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or body[int(length) :] != HEADER_TERMINATOR
    ):
        return Record(
            offset, headers, problem="the block does not have the declared length"
        )
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    # Skip the payload digest of a revisit record, because it describes the original record's payload.
    parts_to_verify = (
        {"block": block}
        if headers.get("warc-type") == "revisit"
        else {"block": block, "payload": payload}
    )
    mismatches = [
        part
        for part, data in parts_to_verify.items()
        if not _digest_matches(data, headers.get(f"warc-{part}-digest"))
    ]
    return Record(
        offset,
        headers,
        http_headers,
        payload,
        f"the {mismatches[0]} digest does not match" if mismatches else None,
    )


def _digest_matches(data: bytes, digest_header: str | None) -> bool:
    """Check `data` against a base32 or hex digest. Digests are optional, so a missing one passes."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
