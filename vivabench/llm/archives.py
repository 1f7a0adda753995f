"""Convert a folder of legacy ARC files to WARC with payload deduplication, and read WARC files.

Payloads are never shuffled. A first pass over the archives computes payload digests, Spark selects the capture that
stores each payload, and a second pass streams every archive into its WARC file. Each archive is read by a single task.
"""

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vivabench.llm.arc import Capture, CorruptRecord, open_archive, parse_arc
from vivabench.llm.documents import sparing_disk
from vivabench.llm.warc import (
    OriginalRecord,
    identify_capture,
    labelled_digest,
    parse_warc,
    record_type,
    split_http_response,
    to_record,
)
from vivabench.operators.batches import to_record_batches
from vivabench.operators.ordering import top_n_per_key
from vivabench.operators.skew import salted_join
from vivabench.sinks.files import create_file
from vivabench.storage import Folder, VersionedOutput, resolve_current_run, materialize

MIN_REVISIT_BYTES = 1000

_RESPONSES_SCHEMA = """archive STRING, offset BIGINT, record_id STRING, url STRING, date STRING, http_headers STRING,
    payload_sha256 BINARY"""
_REPORT_SCHEMA = "archive STRING, warc STRING, records BIGINT, revisits BIGINT, problems BIGINT, first_problem STRING"
_RECORDS_SCHEMA = """archive STRING, record_id STRING, record_type STRING, url STRING, captured_at TIMESTAMP, refers_to STRING,
    declared_digest STRING, is_intact BOOLEAN, http_headers STRING, payload_bytes BIGINT, payload_sha1 STRING,
    payload BINARY"""


@dataclass(frozen=True)
class ConversionResult:
    """The run folder containing the WARC files, and a report with record counts and errors for each archive."""

    folder: Folder
    report: DataFrame

    def raise_if_damaged(self) -> None:
        """Raise if any archive contained corrupt records. Readable records are converted regardless."""
        if corrupt := self.report.where("problems > 0").orderBy("archive").first():
            raise ValueError(
                f"{corrupt.archive} has a fault: {corrupt.first_problem}; see {self.folder}/report."
            )


def convert_arc_files(
    spark: SparkSession,
    source: str | Folder,
    output: str | Folder,
    keep_first: str = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> ConversionResult:
    """Convert each .arc or .arc.gz file under ``source`` to a .warc or .warc.gz file in a new run of ``output``.

    Complete responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated across all archives:
    one remains a response and the others become revisit records that refer to it. The retained response has the lowest
    ``keep_first``, a SQL expression over ``url``, ``date`` and ``http_headers``. Nulls sort last, and ties and duplicate
    records are ordered by archive and offset.

    Empty payloads are converted normally, zero-byte files are skipped, and an empty folder produces an empty run.
    Corrupt records never fail the job: they are counted in the report, and all readable records are converted.
    """
    root = Folder(spark, source).uri
    archives = _list_files(spark, root, "arc")
    with sparing_disk(archives), VersionedOutput(spark, output).publish() as run:
        responses = _map_rows(
            archives,
            partial(_list_responses, root, min_revisit_bytes),
            _RESPONSES_SCHEMA,
        )
        identity_expr = "struct(record_id, url, date) AS own"
        sort_key_expr = f"{keep_first} AS turn"
        responses = materialize(
            responses.selectExpr(
                "archive", "offset", "payload_sha256", identity_expr, sort_key_expr
            )
        )
        originals = top_n_per_key(
            responses,
            ["payload_sha256"],
            ["turn NULLS LAST", "archive", "offset"],
            1,
            "rank",
        )
        originals = originals.selectExpr("payload_sha256", "own AS original")
        revisits = salted_join(
            responses, originals, ["payload_sha256"], spread_by=["archive", "offset"]
        )
        revisits = revisits.where("own.record_id <> original.record_id").select(
            "archive", "offset", "original"
        )

        # These few rows drive expensive conversions, so derive the partition count from the size of the archives.
        steps = revisits.unionByName(
            archives.selectExpr("archive", "-1L AS offset"), allowMissingColumns=True
        )
        steps = steps.repartition(
            _choose_num_partitions(archives), "archive"
        ).sortWithinPartitions("archive", "offset")
        report = _map_rows(
            steps,
            partial(_convert_archives, root, run.uri, compression_level),
            _REPORT_SCHEMA,
        )
        return ConversionResult(run, (run / "report").write(report))


def read_warc_files(
    spark: SparkSession, folder: str | Folder, payloads: bool = True
) -> DataFrame:
    """Return one row per record of the WARC files under a folder, or in the current run of a versioned output.

    ``payload_bytes`` and ``payload_sha1`` are computed from the stored payload, and ``is_intact`` indicates whether the
    block matches its declared SHA-1 digest, if any. Revisit records store no payload; use ``resolve_revisits`` to look
    it up. If ``payloads`` is false, the ``payload`` column is null, which avoids transferring the bytes to Spark.
    """
    root = resolve_current_run(spark, folder).uri
    return _map_rows(
        _list_files(spark, root, "warc"),
        partial(_read_records, root, payloads),
        _RECORDS_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload_bytes", "payload_sha1")
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each record's payload.

    Non-revisit records resolve to themselves. The struct is null if a revisit refers to a missing record.
    """
    original_expr = f"struct({', '.join(columns)}) AS original"
    records = materialize(records.drop("original"))
    is_revisit = "record_type <=> 'revisit'"
    originals = records.where(f"NOT {is_revisit}").selectExpr("*", original_expr)
    lookup = top_n_per_key(
        originals, ["record_id"], ["archive"], 1, "_rank"
    ).selectExpr("record_id AS refers_to", "original")
    revisits = salted_join(
        records.where(is_revisit),
        lookup,
        ["refers_to"],
        "left",
        spread_by=["record_id"],
    )
    return originals.unionByName(revisits)


def _list_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """List paths relative to ``root`` as ``archive``, in partitions balanced by file size. No content is read."""
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"*.{{{suffix},{suffix}.gz}}",
    }
    files = spark.read.format("binaryFile").options(**options).load(root)
    return files.selectExpr(f"substring(path, {len(root) + 2}) AS archive")


def _choose_num_partitions(archives: DataFrame) -> int:
    return max(2 * archives.selectExpr("spark_partition_id()").distinct().count(), 1)


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply a generator function to each partition. It receives the rows as dictionaries and yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            func(row for batch in batches for row in batch.to_pylist()), arrow_schema
        )

    return df.mapInArrow(map_partition, schema)


def _list_responses(
    root: str, min_bytes: int, archives: Iterable[dict]
) -> Iterator[tuple]:
    for archive in map(itemgetter("archive"), archives):
        with open_archive(f"{root}/{archive}") as stream:
            for capture in parse_arc(stream):
                if (
                    isinstance(capture, Capture)
                    and record_type(capture) == "response"
                    and not capture.is_truncated
                ):
                    headers, payload = split_http_response(capture.block)
                    if len(payload) >= min_bytes:
                        # SHA-1 is vulnerable to collision attacks, so match payloads by SHA-256.
                        digest = hashlib.sha256(payload).digest()
                        yield archive, capture.offset, *identify_capture(
                            archive, capture
                        ), headers.decode("latin-1"), digest


def _convert_archives(
    root: str, target: str, level: int, steps: Iterable[dict]
) -> Iterator[tuple]:
    """Write each archive's WARC file. Per archive, ``steps`` has a sentinel row and then its revisits sorted by offset."""
    for archive, revisits in groupby(steps, itemgetter("archive")):
        name = re.sub(r"arc(?=(\.gz)?$)", "warc", archive)
        counts = Counter()
        first_problem = None
        next_revisit = next(revisits)
        with open_archive(f"{root}/{archive}") as stream, create_file(
            f"{target}/{name}"
        ) as warc:
            for capture in parse_arc(stream):
                if isinstance(capture, CorruptRecord):
                    counts["problems"] += 1
                    first_problem = (
                        first_problem or f"{capture.problem} at byte {capture.offset}"
                    )
                    continue
                while next_revisit and next_revisit["offset"] < capture.offset:
                    next_revisit = next(revisits, None)
                is_revisit = (
                    bool(next_revisit) and next_revisit["offset"] == capture.offset
                )
                record = to_record(
                    archive,
                    capture,
                    OriginalRecord(**next_revisit["original"]) if is_revisit else None,
                )
                warc.write(
                    zlib.compress(record, level, wbits=31)
                    if name.endswith(".gz")
                    else record
                )
                counts["records"] += 1
                counts["revisits"] += is_revisit
        yield archive, name, counts["records"], counts["revisits"], counts[
            "problems"
        ], first_problem


def _read_records(
    root: str, payloads: bool, archives: Iterable[dict]
) -> Iterator[tuple]:
    for archive in map(itemgetter("archive"), archives):
        with open_archive(f"{root}/{archive}") as stream:
            for fields, block in parse_warc(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                headers, payload = (
                    split_http_response(block) if is_http else (b"", block)
                )
                block_digest = fields.get("warc-block-digest", "")
                payload_values = (
                    len(payload),
                    hashlib.sha1(payload).hexdigest(),
                    payload if payloads else None,
                )
                yield (
                    archive,
                    *map(
                        fields.get, ("warc-record-id", "warc-type", "warc-target-uri")
                    ),
                    (
                        datetime.fromisoformat(fields["warc-date"])
                        if "warc-date" in fields
                        else None
                    ),
                    *map(fields.get, ("warc-refers-to", "warc-payload-digest")),
                    (
                        block_digest == labelled_digest(block)
                        if block_digest.startswith("sha1:")
                        else None
                    ),
                    headers.decode("latin-1"),
                    *(
                        (None, None, None)
                        if fields.get("warc-type") == "revisit"
                        else payload_values
                    ),
                )
