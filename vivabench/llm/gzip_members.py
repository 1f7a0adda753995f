"""Decompress multi-member gzip files, recovering from corrupt members without losing the rest."""

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"

_READ_BYTES = 16 << 10
_MAX_HELD_BYTES = 16 << 20


class GzipMemberReader(io.RawIOBase):
    """Decompresses a seekable file. A read that reaches a corrupt member raises, and later reads resume after it.

    A member's data is returned only after its checksum is verified, unless the file is truncated before the checksum.
    Members too large to buffer are decompressed twice: once to verify and once to read.
    """

    def __init__(self, fileobj: BinaryIO):
        self._parts = _decompress_members(fileobj)
        self._part = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._part.readinto(buffer)):
            chunk = next(self._parts, None)
            if chunk is None:
                break
            if isinstance(chunk, gzip.BadGzipFile):
                raise chunk
            self._part = io.BytesIO(chunk)
        return bytes_read


def _decompress_members(fileobj: BinaryIO) -> Iterator[bytes | gzip.BadGzipFile]:
    compressed = b""
    while compressed := compressed or fileobj.read(_READ_BYTES):
        # Some writers pad their last block with zeros.
        if not (compressed := compressed.lstrip(b"\0")):
            continue
        start = fileobj.tell() - len(compressed)
        member = zlib.decompressobj(wbits=31)
        buffered = []
        size = 0
        try:
            for chunk in _decompress_member(member, compressed, fileobj):
                size += len(chunk)
                if size <= _MAX_HELD_BYTES:
                    buffered.append(chunk)
        except zlib.error:
            buffered, size = [], 0
        compressed = (
            member.unused_data if member.eof else _seek_next_member(fileobj, start + 1)
        )
        # Data from a truncated member is still valid, unless decompression ran into the next member.
        if member.eof or not compressed:
            yield from (
                buffered if size <= _MAX_HELD_BYTES else _reread_member(fileobj, start)
            )
        if not member.eof:
            yield gzip.BadGzipFile(f"The gzip member at byte {start} is broken.")


def _decompress_member(member, compressed: bytes, fileobj: BinaryIO) -> Iterator[bytes]:
    while compressed:
        yield member.decompress(compressed)
        compressed = b"" if member.eof else fileobj.read(_READ_BYTES)


def _reread_member(fileobj: BinaryIO, start: int) -> Iterator[bytes]:
    saved_offset = fileobj.tell()
    fileobj.seek(start)
    yield from _decompress_member(
        zlib.decompressobj(wbits=31), fileobj.read(_READ_BYTES), fileobj
    )
    fileobj.seek(saved_offset)


def _seek_next_member(fileobj: BinaryIO, offset: int) -> bytes:
    """Scan for the first member at or after ``offset`` and return the bytes read from it, or empty bytes if none."""
    fileobj.seek(offset)
    window = b""
    while chunk := fileobj.read(_READ_BYTES):
        window = window[1 - len(GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(GZIP_MAGIC)) >= 0:
            return window[magic_index:]
    return b""
