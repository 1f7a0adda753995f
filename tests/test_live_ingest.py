"""Batch and streaming ingestion from a live service never drops or duplicates records, regardless of page contents. All records are synthetic."""

import json
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests import fakes
from tests.helpers import assert_same_rows, to_tuples
from vivabench.functions.fields import INTEGER
from vivabench.jobs.ingest import load_records, scan_pages
from vivabench.operators.records import RecordSchema
from vivabench.plans.lookups import AS_OF
from vivabench.sources.pacing import CallPolicy
from vivabench.sources.record_service import RecordService
from vivabench.sources.transport import FetchError, Response
from vivabench.streaming.records import LoadProgress, ServiceStream

RECORD_SCHEMA = RecordSchema({"id": INTEGER, "no": INTEGER}, stamp_key=None)
KEYLESS_RECORDS = [{"no": i} for i in range(100)]
EXPECTED_NUMBER_ROWS = [(i,) for i in range(100)]

pytestmark = pytest.mark.usefixtures("few_tasks")


@pytest.fixture
def service(tmp_path, calls):
    def make_service(page_limit, records=KEYLESS_RECORDS, **service_options):
        policy = CallPolicy(retries=1, backoff=0, concurrency=2, wave_size=None)
        transport = fakes.make_list_service(calls, records, **service_options)
        return RecordService(
            transport,
            "https://example.invalid",
            tmp_path / "log",
            1,
            page_limit,
            policy,
            as_of=AS_OF,
        )

    return make_service


@pytest.fixture
def load(spark, tmp_path):
    return lambda service: load_records(
        spark, service, tmp_path / "out", schema=RECORD_SCHEMA
    )


@pytest.fixture
def stream(spark, tmp_path):
    return lambda: ServiceStream(spark, tmp_path / "out", schema=RECORD_SCHEMA)


@pytest.mark.parametrize(
    "sizes, meta", [([10], None), ([3, 31, 7, 20, 1], {}), ([20], {"totalCount": 40})]
)
def test_records_load_exactly_once_despite_irregular_page_sizes_or_wrong_total(
    load, service, sizes, meta
):
    result = load(service(20, sizes=sizes, meta=meta))
    result.raise_if_unfinished()
    assert_same_rows(result.records.select("no"), EXPECTED_NUMBER_ROWS)
    assert to_tuples(
        result.audit.select("stop_reason", "records_fetched", "next_offset")
    ) == [("complete", 100, 100)]


def test_rerun_with_different_page_size_fetches_only_reported_gaps(
    load, service, calls, tmp_path
):
    partial_load = load(service(20, down=[20, 60]))
    assert_same_rows(
        partial_load.unfinished, [(1, "failed", 20, 40), (1, "failed", 60, 80)]
    )
    assert to_tuples(
        partial_load.audit.select("stop_reason", "records_fetched", "next_offset")
    ) == [("failed", 60, 20)]

    prior_call_count = len(calls.made())
    resumed_load = load(replace(service(15), log_path=tmp_path / "another log"))
    assert sorted(calls.made()[prior_call_count:]) == [
        [20, 15],
        [35, 5],
        [60, 15],
        [75, 5],
        [100, 10],
    ]
    assert_same_rows(resumed_load.records.select("no"), EXPECTED_NUMBER_ROWS)
    assert resumed_load.unfinished.isEmpty() and to_tuples(resumed_load.report) == [
        ("total_records", None, 100)
    ]


def test_backfill_does_not_overwrite_records_from_higher_offsets(load, service):
    records = [{"id": i % 7, "no": i} for i in range(30)]
    load(service(10, records, down=[10]))
    assert_same_rows(
        load(service(4, records)).records.select("no"), EXPECTED_NUMBER_ROWS[23:30]
    )


def test_fetched_but_unloaded_pages_are_not_refetched(spark, load, service, calls):
    assert to_tuples(scan_pages(spark, service(20, sizes=[10])).unfinished) == [
        (1, "short", 10)
    ]
    service(30).fetch(spark)
    prior_call_count = len(calls.made())
    assert_same_rows(load(service(7)).records.select("no"), EXPECTED_NUMBER_ROWS)
    assert calls.made()[prior_call_count:] == [[100, 7]]


@pytest.mark.parametrize(
    "body", ['{"data":[{"no":1,"no":2}],"meta":{"totalCount":1}}', "<html>", None]
)
def test_unparseable_first_page_is_reported_as_gap(load, service, body):
    result = load(replace(service(5), transport=lambda request: Response(200, body)))
    assert to_tuples(result.unfinished) == [(1, "failed", 0, 1)]


def test_stream_limits_batch_size_and_persists_pages_before_failure(
    stream, service, calls, monkeypatch
):
    records = [
        {"id": i % 40 if i % 3 else None, "no": "bad" if i % 10 == 9 else i}
        for i in range(100)
    ]
    batch_positions = []
    load_batch = ServiceStream.load_batch
    monkeypatch.setattr(
        ServiceStream,
        "load_batch",
        lambda self, *args: batch_positions.append(self.position())
        or load_batch(self, *args),
    )
    failed_run = stream().run(
        service(20, records, sizes=[12], down=[60]), pages_per_batch=4
    )
    assert failed_run == LoadProgress(
        run_no=1, next_offset=60, calls=7, records_fetched=60, problem="ConnectionError"
    )
    with pytest.raises(FetchError, match="offset 60"):
        failed_run.raise_if_failed()
    assert stream().run(service(9, records), pages_per_batch=3) == LoadProgress(
        2, 100, 12, 100, None
    )
    assert [position.next_offset for position in batch_positions] == [0, 48, 60, 87]

    latest_by_key = {
        record["id"] if i % 3 else -1 - i: i
        for i, record in enumerate(records)
        if record["no"] != "bad"
    }
    assert_same_rows(stream().records().select("no"), zip(latest_by_key.values()))
    starts = [*range(0, 60, 12), *range(60, 100, 9)]
    expected = []
    for start, stop in zip(starts, [*starts[1:], 100]):
        invalid_count = sum(i % 10 == 9 for i in range(start, stop))
        retained_count = sum(start <= i < stop for i in latest_by_key.values())
        expected.append(
            (
                1,
                start,
                1 + (start >= 60),
                stop,
                1,
                stop - start - invalid_count,
                invalid_count,
                retained_count,
            )
        )
    assert_same_rows(stream().pages(), expected)
    assert to_tuples(stream().failed_pages()) == [
        (1, 1, 60, 2, None, "ConnectionError")
    ]


def test_stream_crash_before_offset_commit_creates_no_duplicates(
    stream, service, monkeypatch
):
    records = [*KEYLESS_RECORDS[:29], "no object"]
    failing_stream = stream()
    monkeypatch.setattr(
        failing_stream._ledger,
        "upsert",
        lambda entries: json.loads("lost after the write"),
    )
    with pytest.raises(StreamingQueryException):
        failing_stream.run(service(20, records))
    assert stream().records().count() == 29 and stream().position().next_offset == 0
    stream().run(service(7, records)).raise_if_failed()
    assert_same_rows(stream().records().select("no"), EXPECTED_NUMBER_ROWS[:29])
    assert to_tuples(
        stream().quarantine().selectExpr("page_offset + record_no", "reason")
    ) == [(29, "not_object")]


def test_stream_in_follow_mode_ingests_new_records(stream, service, tmp_path):
    def publish_records(count):
        (tmp_path / f"total-{count}").touch()

    def serve_published_records(request):
        total = max(
            int(path.name.removeprefix("total-")) for path in tmp_path.glob("total-*")
        )
        return fakes.make_list_service(
            fakes.CallLog(tmp_path / "calls"), KEYLESS_RECORDS[:total]
        )(request)

    publish_records(0)
    query = stream().follow(
        replace(service(10), transport=serve_published_records), "100 milliseconds"
    )
    try:
        for total in (15, 18):
            publish_records(total)
            while stream().position().next_offset < total and query.isActive:
                time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(stream().records().select("no"), EXPECTED_NUMBER_ROWS[:18])
