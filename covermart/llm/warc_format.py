"""The WARC 1.1 file format (ISO 28500), plain or gzipped."""

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose only extra field is "sl", the member's compressed and uncompressed lengths.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_SIZED_MARKS = (_GZIP_MAGIC + b"\x08\x04", b"\x0c\x00sl\x08\x00")
_HEADER_CHUNK_BYTES = 512
_BLOCK_CHUNK_BYTES = 1 << 20
_MAX_HEADER_LINE_BYTES = 1 << 24


class MalformedArchive(ValueError):
    """Raised when a WARC file is invalid or truncated."""


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Compress a record as a separate gzip member that stores its length so readers can skip it."""
    headers = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items()]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("A WARC header cannot hold a line break.")
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _RECORD_END
    deflater = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    compressed = deflater.compress(record) + deflater.flush() + trailer
    lengths = _SIZED_HEADER_BYTES + len(compressed), len(record)
    return struct.pack(_SIZED_HEADER, *_SIZED_MARKS, *lengths) + compressed


class RecordCursor:
    """Iterates over an archive's record headers, skipping content blocks that are not read."""

    def __init__(self, file: io.BufferedReader):
        self._bytes = (
            _GzipStream(file) if file.peek(2)[:2] == _GZIP_MAGIC else _PlainStream(file)
        )
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        """Yield each record's headers by lower-case name, joining values of repeated headers."""
        while line := self._bytes.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise MalformedArchive(f"A record starts with {line[:20]!r}.")
            headers = self._read_headers()
            if not headers.get("content-length", "").isdecimal():
                raise MalformedArchive("A record has no valid Content-Length.")
            self._unread = int(headers["content-length"])
            yield headers
            if self._unread:
                self._bytes.skip(self._unread)

    def read_block(self) -> bytes:
        """Read the content block of the current record."""
        block = self._bytes.read(self._unread)
        if len(block) < self._unread:
            raise MalformedArchive("The file ends inside a record.")
        self._unread = 0
        return block

    def _read_headers(self) -> dict[str, str]:
        headers, name = {}, None
        while line := self._bytes.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip(" \t")
                continue
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        return headers


class _PlainStream:
    def __init__(self, file: BinaryIO):
        self._file = file

    def readline(self) -> bytes:
        return self._file.readline(_MAX_HEADER_LINE_BYTES)

    def read(self, size: int) -> bytes:
        return self._file.read(size)

    def skip(self, size: int) -> None:
        _seek_checked(self._file, self._file.tell() + size)


class _GzipStream:
    """A byte stream that lazily decompresses consecutive gzip members."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._ready = bytearray()
        self._inflater = None
        self._member_end = self._left_in_member = 0

    def readline(self) -> bytes:
        while (end := self._ready.find(b"\n")) < 0:
            chunk_size = max(_HEADER_CHUNK_BYTES, len(self._ready))
            if chunk_size > _MAX_HEADER_LINE_BYTES or not self._inflate(chunk_size):
                return self.read(len(self._ready))
        return self.read(end + 1)

    def read(self, size: int) -> bytes:
        while len(self._ready) < size and self._inflate(size - len(self._ready)):
            pass
        data = bytes(self._ready[:size])
        del self._ready[:size]
        return data

    def skip(self, size: int) -> None:
        if self._member_end and len(self._ready) + self._left_in_member == size + len(
            _RECORD_END
        ):
            _seek_checked(self._file, self._member_end)
            self._ready, self._inflater = bytearray(), None
            return
        while size:
            if not (bytes_read := len(self.read(min(size, _BLOCK_CHUNK_BYTES)))):
                raise MalformedArchive("The file ends inside a record.")
            size -= bytes_read

    def _inflate(self, size: int) -> bool:
        """Decompress up to ``size`` more bytes into the buffer; return False at end of file."""
        if self._inflater is None and not self._open_member():
            return False
        compressed = self._inflater.unconsumed_tail or self._file.read(
            io.DEFAULT_BUFFER_SIZE
        )
        try:
            decompressed = self._inflater.decompress(compressed, size)
        except zlib.error as error:
            raise MalformedArchive(f"A gzip member is damaged: {error}") from error
        self._ready += decompressed
        self._left_in_member -= len(decompressed)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            self._inflater = None
        elif not compressed and not decompressed:
            raise MalformedArchive("The file ends inside a gzip member.")
        return True

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_SIZED_HEADER_BYTES)
        self._file.seek(start)
        *magic, gzip_len, raw_len = struct.unpack(
            _SIZED_HEADER, header.ljust(_SIZED_HEADER_BYTES)
        )
        self._member_end = start + gzip_len if tuple(magic) == _SIZED_MARKS else 0
        self._left_in_member = raw_len
        self._inflater = zlib.decompressobj(wbits=31) if header else None
        return bool(header)


def _seek_checked(file: BinaryIO, position: int) -> None:
    file.seek(position - 1)
    if not file.read(1):
        raise MalformedArchive("The file ends inside a record.")
