"""Test ARC-to-WARC conversion. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from vivabench.llm import gzip_members
from vivabench.llm.arc import Capture, CorruptRecord, open_archive, parse_arc
from vivabench.llm.archives import convert_arc_files, read_warc_files, resolve_revisits
from vivabench.llm.warc import parse_warc, split_http_response, to_record

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(
    version, url, block, date="19961104142103", content_type="text/html", length=None
):
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else ""
    )
    header = f"{url} 192.0.2.1 {date} {content_type} {v2_fields}{len(block) if length is None else length}\n"
    return header.encode() + block + b"\n"


def make_filedesc_record(version):
    block = b"%d 0 Test crawl\nURL IP-address\n" % version
    return record(version, "filedesc://old.arc", block, content_type="text/plain")


def parsed(*records):
    return list(parse_arc(io.BytesIO(b"".join(records))))


@pytest.mark.parametrize("version", [1, 2])
def test_parses_headers_and_honors_declared_lengths(version):
    block_with_record = (
        HTTP_HEADERS + b"\n" + record(version, "http://inner.example/", b"no record")
    )
    edge_case_record = record(
        version,
        "http://a.example/é b",
        block_with_record,
        "199611041421",
        "text/html; charset=x",
    )
    _, first, second = parsed(
        make_filedesc_record(version),
        edge_case_record,
        record(version, "dns:a.example", b""),
    )
    assert (
        first.offset == len(make_filedesc_record(version))
        and first.time.isoformat() == "1996-11-04T14:21:00+00:00"
    )
    assert (first.url, first.ip) == ("http://a.example/%C3%A9%20b", "192.0.2.1")
    assert first.content_type == "text/html; charset=x"
    assert (first.block, second.block) == (block_with_record, b"")


@pytest.mark.parametrize("length", [(1 << 20) - 40, 3 << 20])
def test_parses_very_long_header_lines(length):
    url = f"http://a.example/{'x' * length}"
    assert [
        capture.url
        for capture in parsed(make_filedesc_record(2), record(2, url, b"x"))[1:]
    ] == [url]


def test_filedesc_sets_version_for_subsequent_records():
    v1_record, v2_record = (
        record(version, "http://a.example/", b"x") for version in (1, 2)
    )
    results = parsed(
        make_filedesc_record(2),
        v2_record,
        v1_record,
        make_filedesc_record(1),
        v1_record,
    )
    assert [type(item) for item in results] == [
        Capture,
        Capture,
        CorruptRecord,
        Capture,
        Capture,
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_parses_archive_without_filedesc(version):
    [capture] = parsed(record(version, "dns:a.example", b"x", content_type="text/dns"))
    assert (capture.content_type, capture.block) == ("text/dns", b"x")


def test_reports_corrupt_records_and_continues_parsing():
    results = parsed(
        make_filedesc_record(1),
        record(1, "http://a.example/", b"longer than\ndeclared", length=4),
        record(1, "http://b.example/", b"x", date="19961304142103"),
        record(1, "http://c.example/", b"cut", length=10**15),
    )
    errors = [item.problem for item in results if isinstance(item, CorruptRecord)]
    assert errors == [
        "no version 1 header line",
        "impossible date",
        "shorter than declared",
    ]
    assert [item.block for item in results[1:] if isinstance(item, Capture)] == [
        b"long",
        b"x",
        b"cut\n",
    ]
    assert b"WARC-Truncated: unspecified\r\n" in to_record("old.arc", results[-2])


def write_and_parse_arc(output_dir, *members):
    (output_dir / "old.arc.gz").write_bytes(b"".join(members))
    with open_archive(str(output_dir / "old.arc.gz")) as stream:
        return [
            item.block if isinstance(item, Capture) else item.problem
            for item in parse_arc(stream)
        ][1:]


@pytest.mark.parametrize("size", [40, 100_000])
@pytest.mark.parametrize("level", [0, 9])
@pytest.mark.parametrize("held_bytes", [10, 1 << 20])
def test_corrupt_gzip_member_does_not_affect_other_records(
    tmp_path, monkeypatch, size, level, held_bytes
):
    monkeypatch.setattr(gzip_members, "_MAX_HELD_BYTES", held_bytes)
    blocks = [b"before", random.Random(0).randbytes(size), b"after", b"last"]
    records = [
        make_filedesc_record(2),
        *(record(2, "http://a.example/", block) for block in blocks),
    ]
    members = [gzip.compress(record_bytes, level) for record_bytes in records]
    target = members[2]
    offsets = [1, 12, len(members[2]) // 2, len(members[2]) - 12, len(members[2]) - 6]
    bit_flipped = [
        target[:offset] + bytes([target[offset] ^ 0x55]) + target[offset + 1 :]
        for offset in offsets
    ]
    for corrupt_member in [*bit_flipped, *(target[:offset] for offset in offsets)]:
        results = write_and_parse_arc(
            tmp_path, *members[:2], corrupt_member, *members[3:]
        )
        assert results == [b"before", "broken compression", b"after", b"last"]


def test_parses_whole_file_gzip_with_zero_padding_or_truncation(tmp_path):
    blocks = [
        random.Random(seed).randbytes(20_000) + bytes(6 << 20) for seed in range(4)
    ]
    compressed = gzip.compress(
        b"".join(
            [
                make_filedesc_record(1),
                *(record(1, "http://a.example/", block) for block in blocks),
            ]
        ),
        1,
    )
    assert (
        write_and_parse_arc(tmp_path, compressed, gzip.compress(b""), bytes(50_000))
        == blocks
    )
    assert write_and_parse_arc(tmp_path, compressed[:-1000]) == [
        *blocks[:3],
        "broken compression",
    ]


def test_warc_record_has_expected_fields():
    _, capture = parsed(
        make_filedesc_record(1), record(1, "http://a.example/", HTTP_HEADERS + b"hello")
    )
    warc_bytes = to_record("old.arc", capture)
    [(fields, block)] = parse_warc(io.BytesIO(warc_bytes))
    assert warc_bytes.startswith(b"WARC/1.1\r\n") and warc_bytes.endswith(
        b"\r\n\r\n" + HTTP_HEADERS + b"hello\r\n\r\n"
    )
    assert fields.pop("warc-record-id").startswith(
        "<urn:uuid:"
    ) and warc_bytes != to_record("other.arc", capture)
    assert fields == {
        "warc-type": "response",
        "warc-date": "1996-11-04T14:21:03Z",
        "warc-target-uri": "http://a.example/",
        "warc-ip-address": "192.0.2.1",
        "warc-payload-digest": "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
        "warc-block-digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "content-type": "application/http; msgtype=response",
        "content-length": str(len(HTTP_HEADERS) + 5),
    }
    with pytest.raises(ValueError, match="cut short"):
        list(parse_warc(io.BytesIO(warc_bytes[:-8])))


def test_split_http_response_accepts_lf_line_endings():
    assert split_http_response(b"HTTP/1.0 200 OK\n\nbody\r\n\r\nmore") == (
        b"HTTP/1.0 200 OK\n\n",
        b"body\r\n\r\nmore",
    )
    assert split_http_response(b"<html>\n\n") == (b"", b"<html>\n\n")


def test_conversion_round_trips_and_deduplicates_large_payloads(
    spark, tmp_path, as_if_large
):
    payloads = [
        b"",
        *[b"s" * 999] * 2,
        *[b"e" * 1000] * 2,
        bytes(range(256)) * 20_000,
        *[b"hot " * 300] * 60,
    ]
    source_dir = tmp_path / "old crawl"
    urls = [f"http://a.example/{i}" for i in range(len(payloads))]
    (source_dir / "1996").mkdir(parents=True)
    for version, name, compress in (
        (1, "one.arc", bytes),
        (2, "1996/two%20.arc.gz", gzip.compress),
    ):
        records = [
            record(version, url, HTTP_HEADERS + payloads[i], f"{2070 - i}0101000000")
            for i, url in enumerate(urls)
        ]
        records = [
            make_filedesc_record(version),
            *records[version - 1 :: 2],
            record(version, "dns:a.example", b"d" * 2000),
        ]
        (source_dir / name).write_bytes(b"".join(map(compress, records)))
    (source_dir / "empty.arc").touch()
    (source_dir / "cut.arc.gz").write_bytes(
        gzip.compress(make_filedesc_record(1))
        + gzip.compress(record(1, "dns:b", b"x"))[:12]
    )

    converted = convert_arc_files(spark, str(source_dir), str(tmp_path / "new"))
    assert sorted(converted.report.drop("archive").collect()) == [
        ("1996/two%20.warc.gz", 35, 30, 0, None),
        (
            "cut.warc.gz",
            1,
            0,
            1,
            f"broken compression at byte {len(make_filedesc_record(1))}",
        ),
        ("one.warc", 35, 30, 0, None),
    ]
    with pytest.raises(ValueError, match="cut.arc.gz has a fault: broken compression"):
        converted.raise_if_damaged()
    rows = resolve_revisits(
        read_warc_files(spark, str(tmp_path / "new")), ["url", "payload"]
    ).collect()
    assert all(row.is_intact for row in rows) and len(
        {row.record_id for row in rows}
    ) == len(rows)
    assert [row.record_type for row in rows if row.url == "dns:a.example"] == [
        "resource"
    ] * 2
    rows_by_url = {row.url: row for row in rows}
    original_urls = [*urls[:3], urls[4], *urls[4:6], *urls[-1:] * 60]
    assert [rows_by_url[url].original for url in urls] == list(
        zip(original_urls, payloads)
    )
    assert all(
        (rows_by_url[url].record_type == "revisit")
        == (rows_by_url[url].original.url != url)
        for url in urls
    )

    rerun = convert_arc_files(spark, str(source_dir), str(tmp_path / "new"))
    assert (
        Path(rerun.folder.path, "one.warc").read_bytes()
        == Path(converted.folder.path, "one.warc").read_bytes()
    )


def test_empty_directory_produces_no_records(spark, tmp_path):
    converted = convert_arc_files(spark, str(tmp_path), str(tmp_path / "new"))
    assert (
        converted.report.collect()
        == resolve_revisits(read_warc_files(spark, converted.folder)).collect()
        == []
    )
