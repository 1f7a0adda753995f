"""Convert legacy ARC captures to WARC 1.1 records and parse WARC streams."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from vivabench.llm.arc import Capture, read_exactly

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_BLANK_LINE = re.compile(rb"\n\r?\n")


class OriginalRecord(NamedTuple):
    """The record that a revisit refers to."""

    record_id: str
    url: str
    date: str


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the status line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def identify_capture(archive: str, capture: Capture) -> OriginalRecord:
    """Return a capture's record ID, URL and date. The ID derives from its archive location, so it is deterministic."""
    date = capture.time.isoformat().replace("+00:00", "Z")
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"arc:{archive}#{capture.offset} {date} {capture.url}"
    )
    return OriginalRecord(f"<urn:uuid:{record_uuid}>", capture.url, date)


def record_type(capture: Capture) -> str:
    """Return the WARC type: warcinfo for a file description, response for an HTTP response, otherwise resource."""
    if capture.url.startswith("filedesc:"):
        return "warcinfo"
    return "response" if capture.block.startswith(b"HTTP/") else "resource"


def to_record(
    archive: str, capture: Capture, original: OriginalRecord | None = None
) -> bytes:
    """Serialize a capture as a WARC record, or as a headers-only revisit if its payload's ``original`` is given."""
    warc_type, identity, block = (
        record_type(capture),
        identify_capture(archive, capture),
        capture.block,
    )
    fields = {
        "WARC-Type": "revisit" if original else warc_type,
        "WARC-Record-ID": identity.record_id,
        "WARC-Date": identity.date,
    }
    if warc_type == "warcinfo":
        description = b"".join(
            b"arc-description: %b\r\n" % line
            for line in block.splitlines()
            if line.strip()
        )
        block = b"format: WARC File Format 1.1\r\narc-file: %b\r\n%b" % (
            capture.url.encode(),
            description,
        )
        fields["Content-Type"] = "application/warc-fields"
    else:
        headers, payload = split_http_response(block)
        declared_type = (
            capture.content_type
            if "/" in capture.content_type
            else "application/octet-stream"
        )
        fields |= {
            "WARC-Target-URI": capture.url,
            "WARC-IP-Address": capture.ip,
            "WARC-Truncated": "unspecified" if capture.is_truncated else None,
            "WARC-Payload-Digest": labelled_digest(payload),
            "Content-Type": (
                _HTTP_RESPONSE if warc_type == "response" else declared_type
            ),
        }
        if original:
            block = headers
            fields |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD,
                "WARC-Refers-To": original.record_id,
                "WARC-Refers-To-Target-URI": original.url,
                "WARC-Refers-To-Date": original.date,
            }
    fields |= {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and its block. Raise on a malformed or truncated record."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot begin with {line[:40]!r}.")
        fields, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t":
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        block = read_exactly(stream, length)
        if len(block) != length:
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut short."
            )
        yield fields, block
