"""Locate and parse WARC records within a byte range of an archive."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(rb"WARC/1\.\d\r\n(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_FIRST_READ_BYTES = 4096


class ArchiveRange:
    """The byte range ``[start, stop)`` of an archive, either uncompressed or gzipped per record.

    A record that starts in the range is read in full, even if it extends past ``stop``.
    """

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._data = file.read_at(
            min(stop + _FIRST_READ_BYTES, self._size) - start, start
        )
        self._zipped = self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, end)`` for each complete record, including any embedded in a payload."""
        magic = _GZIP_MAGIC if self._zipped else _PLAIN_MAGIC
        for match in re.finditer(re.escape(magic), self._data):
            offset = self._start + match.start()
            if offset < self._stop:
                end = (
                    self._inflate(offset)[1]
                    if self._zipped
                    else self._plain_end(offset)
                )
                if end is not None:
                    yield offset, end

    def record_at(self, offset: int) -> tuple[bytes, int | None]:
        """Return the uncompressed record at ``offset`` and its end offset.

        The end offset is None if no complete record starts there.
        """
        if self._zipped:
            return self._inflate(offset)
        end = self._plain_end(offset)
        return (b"", None) if end is None else (self._read(offset, end - offset), end)

    def _plain_end(self, offset: int) -> int | None:
        read_size = _FIRST_READ_BYTES
        while header := _HEADER_PATTERN.match(data := self._read(offset, read_size)):
            if len(data) < read_size or data.find(b"\n", header.end()) >= 0:
                break
            read_size *= 8
        size = _record_size(data)
        if size is None or self._read(offset + size - 4, 4) != _BLANK_LINE:
            return None
        return offset + size

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        read_size = _FIRST_READ_BYTES
        try:
            while not decompressor.eof and (data := self._read(offset, read_size)):
                chunks.append(decompressor.decompress(data))
                offset, read_size = offset + len(data), 2 * read_size
        except zlib.error:
            return b"", None
        record = b"".join(chunks)
        if not decompressor.eof or _record_size(record) != len(record):
            return b"", None
        return record, offset - len(decompressor.unused_data)

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        if num_bytes <= 0:
            return b""
        if self._start <= offset <= self._start + len(self._data) - num_bytes:
            return self._data[offset - self._start : offset - self._start + num_bytes]
        return self._file.read_at(num_bytes, offset)


@contextmanager
def open_range(path: str, start: int, stop: int) -> Iterator[ArchiveRange]:
    """Open a byte range of the archive at ``path``, a URI as reported by Spark."""
    file_system, file_path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    with file_system.open_input_file(file_path) as file:
        yield ArchiveRange(file, start, stop)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Parse a record into its WARC header fields, HTTP header block (if any) and payload.

    Field names are lower-cased, and the values of a repeated field are joined with commas.
    """
    header, _, block = record[:-4].partition(_BLANK_LINE)
    fields: dict[str, str] = {}
    for line in re.sub("\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return fields, b"", block
    http_head, _, payload = block.partition(_BLANK_LINE)
    return fields, http_head, payload


def _record_size(data: bytes) -> int | None:
    """Return the total record size declared by the leading header, or None if it is invalid."""
    header = _HEADER_PATTERN.match(data)
    length_match = (
        header
        and data.startswith(b"\r\n", header.end())
        and _CONTENT_LENGTH_PATTERN.search(header[0])
    )
    return (
        header.end() + 2 + int(length_match[1]) + len(_BLANK_LINE)
        if length_match
        else None
    )
