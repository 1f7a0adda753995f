"""Read a legacy ARC file as a stream of captures.

A record is a header line followed by the number of bytes it declares. The first record, ``filedesc://``, specifies the
format version, which determines the header fields:

    1: URL IP-address Archive-date Content-type Archive-length
    2: URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length
"""

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from vivabench.llm.gzip_members import GZIP_MAGIC, GzipMemberReader
from vivabench.sinks.files import open_file

# Old crawlers left spaces in URLs and content types, so match fields by pattern instead of splitting on spaces.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]++|-) (?P<date>\d{8,16}+) (?P<type>.*?) ?"
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + rb"(?<= )(?P<length>\d{1,18}+)\s*+"),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + rb"(?<= )\S++ \S++ \S++ \d++ \S++ (?P<length>\d{1,18}+)\s*+"
    ),
}
_CHUNK_BYTES = 16 << 20


class Capture(NamedTuple):
    """One archived fetch. ``offset`` counts uncompressed bytes, and a truncated ``block`` is shorter than declared."""

    offset: int
    url: str
    ip: str | None
    time: datetime
    content_type: str
    block: bytes
    is_truncated: bool


class CorruptRecord(NamedTuple):
    offset: int
    problem: str


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, decompressing it if it consists of gzip members."""
    with open_file(uri) as file, io.BufferedReader(file, 1 << 20) as reader:
        is_gzipped = reader.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
        yield io.BufferedReader(GzipMemberReader(reader)) if is_gzipped else reader


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes, or until EOF. Reading in chunks keeps a corrupt length from causing a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def parse_arc(stream: BinaryIO) -> Iterator[Capture | CorruptRecord]:
    """Yield the records in order, including ``filedesc`` records.

    A corrupt gzip member, or non-header data after a record's declared length, is reported once, and parsing resumes
    at the next header line. An invalid date is reported and replaced with the previous record's date.
    """
    version = None
    position = 0
    is_resyncing = False
    timestamp = datetime.fromtimestamp(0, timezone.utc)
    while True:
        try:
            line = stream.readline()
            is_filedesc = line.startswith(b"filedesc:")
            header = _match_header(line, None if is_filedesc else version)
            block = read_exactly(stream, int(header["length"])) if header else b""
        except gzip.BadGzipFile:
            if not is_resyncing:
                yield CorruptRecord(position, "broken compression")
            is_resyncing = True
            continue
        if not line:
            return
        offset = position
        position = position + len(line) + len(block)
        if line.isspace():
            continue
        if not header:
            if not is_resyncing:
                yield CorruptRecord(offset, f"no version {version} header line")
            is_resyncing = True
            continue
        if is_filedesc:
            version = 2 if block.startswith(b"2 ") else 1
        try:
            timestamp = _parse_archive_timestamp(header["date"].decode())
        except ValueError:
            yield CorruptRecord(offset, "impossible date")
        ip = None if header["ip"] in (b"-", b"0.0.0.0") else header["ip"].decode()
        is_truncated = len(block) < int(header["length"])
        is_resyncing = False
        yield Capture(
            offset,
            _percent_encode(header["url"]),
            ip,
            timestamp,
            _percent_encode(header["type"], " "),
            block,
            is_truncated,
        )
        if is_truncated:
            yield CorruptRecord(offset, "shorter than declared")


def _match_header(line: bytes, version: int | None) -> re.Match | None:
    """Match a header line, trying both formats until a ``filedesc`` record has specified the version."""
    if version:
        return _HEADER_PATTERNS[version].fullmatch(line)
    return _match_header(line, 2) or _match_header(line, 1)


def _parse_archive_timestamp(digits: str) -> datetime:
    """Parse YYYYMMDDhhmmss as UTC. Some writers omitted trailing digits, and others added fractional seconds."""
    return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14].ljust(6, '0')}Z")


def _percent_encode(field: bytes, extra_safe_chars: str = "") -> str:
    return quote(field, safe="!\"#$%&'()*+,/:;<=>?@[\\]^`{|}" + extra_safe_chars)
