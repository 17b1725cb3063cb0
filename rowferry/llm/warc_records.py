"""Detect and parse WARC records, either uncompressed or stored as one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20

_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAX_MAGIC_BYTES = 10
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+")
_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*(.*?)\r$", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_READ_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class BufferedRange:
    """An in-memory byte range of an archive. Reads that extend past the buffer fall back to the file."""

    file: pa.NativeFile
    compressed: bool
    start: int
    content: bytes

    @classmethod
    def of(
        cls, file: pa.NativeFile, compressed: bool, start: int, end: int
    ) -> BufferedRange:
        """Read a byte range from an open archive."""
        return cls(file, compressed, start, file.read_at(end - start, start))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield `(offset, successor)` for each complete candidate record that starts in the range."""
        end = self.start + len(self.content)
        magic = _GZIP_MAGIC if self.compressed else _PLAIN_MAGIC
        for match in magic.finditer(self.content + self._read(end, _MAX_MAGIC_BYTES)):
            offset = self.start + match.start()
            if offset < end and (
                successor := (
                    self._member_end(offset)
                    if self.compressed
                    else self._plain_end(offset)
                )
            ):
                yield offset, successor

    def record(
        self, offset: int, successor: int
    ) -> tuple[dict[str, str], bytes, bytes]:
        """Parse a record into its fields (keyed by lowercase name), HTTP header (empty if absent) and payload."""
        content = self._read(offset, successor - offset)
        if self.compressed:
            content = zlib.decompress(content, wbits=31)
        header, _, block = content.partition(RECORD_END)
        unfolded_header = _LINE_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace") + "\r\n"
        )
        fields = {
            name.lower(): value.rstrip(" \t")
            for name, value in _FIELD_PATTERN.findall(unfolded_header)
        }
        if len(block) != int(fields.get("content-length", -1)) + len(RECORD_END):
            raise ValueError(
                f"The gzip member at offset {offset} does not hold exactly one record"
            )
        block = block.removesuffix(RECORD_END)
        if not fields.get("content-type", "").startswith("application/http"):
            return fields, b"", block
        http_header, _, payload = block.partition(RECORD_END)
        return fields, http_header, payload

    def _plain_end(self, offset: int) -> int | None:
        read_size = _READ_CHUNK_BYTES
        while True:
            prefix = self._read(offset, read_size)
            header_end = _HEADER_PATTERN.match(prefix).end()
            if (
                prefix.find(b"\n", header_end) >= 0
                or len(prefix) < read_size
                or read_size >= MAX_HEADER_BYTES
            ):
                break
            read_size *= 4
        if not prefix.startswith(b"\r\n", header_end) or not (
            length_match := _CONTENT_LENGTH_PATTERN.search(prefix, 0, header_end)
        ):
            return None
        block_end = offset + header_end + 2 + int(length_match[1])
        return (
            block_end + len(RECORD_END)
            if self._read(block_end, len(RECORD_END)) == RECORD_END
            else None
        )

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(wbits=31)
        prefix = b""
        while not decompressor.eof and (chunk := self._read(offset, _READ_CHUNK_BYTES)):
            offset += len(chunk)
            try:
                prefix = (prefix + decompressor.decompress(chunk))[:_MAX_MAGIC_BYTES]
            except zlib.error:
                return None
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and _PLAIN_MAGIC.match(prefix)
            else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length <= self.start + len(self.content):
            return self.content[offset - self.start : offset - self.start + length]
        return self.file.read_at(length, offset) if offset < self.file.size() else b""
