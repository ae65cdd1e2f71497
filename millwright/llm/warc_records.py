"""Encode and parse WARC (ISO 28500) records. Files may be uncompressed, gzipped per record or gzipped as a whole."""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", which holds the member's compressed and uncompressed lengths.
SKIPPABLE_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
TWO_LENGTHS, TWO_LENGTHS_BYTES = "<II", 8
BLANK_LINE = b"\r\n\r\n"

READ_BYTES = 1 << 16
# Decompress headers in small increments to limit the work wasted on payloads that are then skipped.
HEADER_STEP = 1024
MAX_HEADER_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when a file is not a well-formed WARC archive."""


def gzip_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member. Line breaks in header values are percent-encoded."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    )
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    deflated = zlib.compress(record, level)[2:-4]
    member_length = len(SKIPPABLE_HEADER) + len(deflated) + 2 * TWO_LENGTHS_BYTES
    gzip_header = SKIPPABLE_HEADER + struct.pack(
        TWO_LENGTHS, member_length, len(record)
    )
    return (
        gzip_header
        + deflated
        + struct.pack(TWO_LENGTHS, zlib.crc32(record), len(record))
    )


def parse_fields(raw_header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its start line and fields, keyed by lowercase name. Folded lines are joined."""
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {
        name.strip().lower(): value.strip(" \t") for name, _, value in fields
    }


def split_http(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (None if not a response) and payload, decoding chunked transfer encoding."""
    raw_header, _, body = block.partition(BLANK_LINE)
    start_line, fields = parse_fields(raw_header)
    status = start_line.partition(" ")[2][:3] if start_line.startswith("HTTP/") else ""
    is_chunked = fields.get("transfer-encoding", "").lower() == "chunked"
    return int(status) if status.isdecimal() else None, (
        _decode_chunked(body) if is_chunked else body
    )


class RecordReader:
    """Iterate over the record headers in a WARC file. Content blocks are loaded only when `block` is called."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._raw = file.read(READ_BYTES)
        self._is_gzip = self._raw.startswith(GZIP_MAGIC)
        self._inflater = None
        self._decoded = bytearray()
        self._block_left = 0
        # End offset and remaining uncompressed bytes of the current gzip member, if its header stores the lengths.
        self._member_end, self._member_left = None, 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while (raw_header := self._next_head()) is not None:
            version, headers = parse_fields(raw_header)
            if (
                not version.startswith("WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise WarcError(f"not a WARC record: {raw_header[:60]!r}")
            self._block_left = int(headers["content-length"])
            yield headers
            self._skip_block()

    def block(self) -> bytes:
        """Read the content block of the current record."""
        while len(self._decoded) < self._block_left:
            self._decode_or_fail(self._block_left - len(self._decoded))
        block = bytes(self._decoded[: self._block_left])
        del self._decoded[: self._block_left]
        self._block_left = 0
        return block

    def _next_head(self) -> bytes | None:
        search_start = 0
        while True:
            while self._decoded[:1] in (b"\r", b"\n"):
                del self._decoded[0]
            end = self._decoded.find(BLANK_LINE, search_start)
            if end >= 0:
                raw_header = bytes(self._decoded[:end])
                del self._decoded[: end + len(BLANK_LINE)]
                return raw_header
            search_start = max(len(self._decoded) - len(BLANK_LINE), 0)
            if search_start > MAX_HEADER_BYTES:
                raise WarcError("a record's header does not end")
            if self._decoded:
                self._decode_or_fail(HEADER_STEP)
            elif not self._decode(HEADER_STEP):
                return None

    def _skip_block(self) -> None:
        """Seek past the block if its end offset is known. Otherwise, decompress and discard it incrementally."""
        unread_bytes = self._block_left - len(self._decoded)
        if unread_bytes > 0 and not self._is_gzip:
            self._jump(self._position() + unread_bytes)
        elif (
            unread_bytes > 0
            and self._member_end
            and self._member_left == unread_bytes + len(BLANK_LINE)
        ):
            self._jump(self._member_end)
        else:
            while len(self._decoded) < self._block_left:
                self._block_left -= len(self._decoded)
                self._decoded.clear()
                self._decode_or_fail(min(self._block_left, READ_BYTES))
            del self._decoded[: self._block_left]

    def _position(self) -> int:
        return self._file.tell() - len(self._raw)

    def _jump(self, position: int) -> None:
        if position <= self._file.tell():
            self._raw = self._raw[position - self._position() :]
        else:
            self._file.seek(position - 1)
            self._raw = b""
            if not self._file.read(1):
                raise WarcError("the file ends inside a record")
        self._inflater = None
        self._decoded.clear()

    def _decode_or_fail(self, max_bytes: int) -> None:
        if not self._decode(max_bytes):
            raise WarcError("the file ends inside a record")

    def _decode(self, max_bytes: int) -> bool:
        """Decode up to `max_bytes` more bytes into the buffer. Return False at end of file."""
        if len(self._raw) < len(SKIPPABLE_HEADER) + TWO_LENGTHS_BYTES:
            self._raw += self._file.read(READ_BYTES)
        if not self._raw:
            return False
        if not self._is_gzip:
            self._decoded += self._raw[:max_bytes]
            self._raw = self._raw[max_bytes:]
            return True

        if self._inflater is None or self._inflater.eof:
            self._open_member()
        try:
            inflated = self._inflater.decompress(self._raw, max_bytes)
        except zlib.error as error:
            raise WarcError(f"damaged gzip data: {error}") from error
        self._raw = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        self._member_left -= len(inflated)
        self._decoded += inflated
        return True

    def _open_member(self) -> None:
        self._inflater, self._member_end = zlib.decompressobj(16 + zlib.MAX_WBITS), None
        lengths = self._raw[len(SKIPPABLE_HEADER) :][:TWO_LENGTHS_BYTES]
        if (
            len(lengths) == TWO_LENGTHS_BYTES
            and self._raw[3] & 0x04
            and self._raw[12:16] == SKIPPABLE_HEADER[12:]
        ):
            compressed_length, self._member_left = struct.unpack(TWO_LENGTHS, lengths)
            self._member_end = self._position() + compressed_length


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not actually chunked.

    Some crawlers store the decoded body but keep the original Transfer-Encoding header.
    """
    chunks, start = [], 0
    while (line_end := body.find(b"\r\n", start)) >= 0:
        try:
            size = int(body[start:line_end].partition(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            return b"".join(chunks)
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        start = line_end + size + 4
    return body
