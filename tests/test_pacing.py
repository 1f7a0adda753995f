"""Test rate limiting and Retry-After handling with a fake clock. All services and headers are synthetic."""

from dataclasses import replace
from datetime import datetime, timezone
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from tests import fakes
from tests.helpers import assert_same_rows, frame, task_totals, to_tuples
from vivabench.jobs.lookups import run_lookups
from vivabench.models.hosted import hosted_embedder
from vivabench.sources.lookup_services import make_calls
from vivabench.sources.pacing import CallPolicy, RateLimiter
from vivabench.sources.transport import Request, Response, attempts
from vivabench.storage import Folder

NOW = datetime(2026, 1, 1, tzinfo=timezone.utc)
REQUESTS_SCHEMA = "call_id BIGINT, category STRING, http_method STRING, url STRING"


@pytest.fixture
def clock():
    return fakes.FakeClock()


def call(transport, limiter, service="a"):
    return list(
        attempts(
            transport,
            Request(service, "GET", "https://example.invalid", None, None, 1),
            limiter,
        )
    )


def make_stub_transport(*responses):
    pending = list(responses)
    return lambda request: pending.pop(0) if len(pending) > 1 else pending[0]


@pytest.mark.parametrize(
    "status, headers, seconds",
    [
        (429, {"retry-after": " 17 "}, 17),
        (429, {"retry-after": "0.5"}, 0.5),
        (503, {"retry-after": "Thu, 01 Jan 2026 00:01:30 GMT"}, 90),
        (
            503,
            {
                "retry-after": "Sun, 06 Nov 1994 08:49:37 GMT",
                "date": "Sunday, 06-Nov-94 08:49:30 GMT",
            },
            7,
        ),
        (503, {"retry-after": "Thu Jan  1 00:00:04 2026", "date": "never"}, 4),
        (503, {"retry-after": "Sun, 06 Nov 1994 08:49:37 GMT"}, 0),
        *(
            (429, {"retry-after": text}, None)
            for text in ("", "-3", "soon", "inf", "²", "Thu, 99 Jan 2026 00:00 GMT")
        ),
        (200, {"retry-after": "5"}, None),
    ],
)
def test_retry_after_parses_seconds_and_http_dates(status, headers, seconds):
    assert Response(status, None, headers).retry_after(NOW) == seconds


def test_retry_after_is_respected_with_jitter_and_applies_to_next_call(clock):
    limiter = RateLimiter(CallPolicy(clock=clock, patience=0, prompt_retry=True))
    attempt_rows = call(
        make_stub_transport(
            Response(500, None), Response(429, None, {"retry-after": "40"})
        ),
        limiter,
    )
    assert [(row.get("retry_after_s"), row["due_wait_s"]) for row in attempt_rows] == [
        (None, 0),
        (40, 40),
        (40, None),
    ]
    assert attempt_rows[1]["waited_s"] == 0 and 40 <= attempt_rows[2]["waited_s"] <= 50
    assert (
        call(make_stub_transport(Response(200, "")), limiter, "b")[0]["waited_s"] == 0
    )
    assert (
        40
        <= call(make_stub_transport(Response(200, "")), limiter)[0]["waited_s"]
        != attempt_rows[2]["waited_s"]
    )


@pytest.mark.parametrize("says_when", [True, False])
@pytest.mark.parametrize("per_second, burst", [(5, 5), (0.05, 1), (200, 1000)])
def test_all_calls_succeed_and_rate_converges_near_limit(
    clock, says_when, per_second, burst
):
    transport = fakes.TokenBucket(clock, per_second, burst, says_when)
    limiter = RateLimiter(CallPolicy(clock=clock))
    calls = [call(transport, limiter) for _ in range(3000)]
    assert all(attempt_rows[-1]["http_status"] == 200 for attempt_rows in calls)
    assert (
        sum(map(len, calls)) < 1.1 * len(calls)
        and clock.seconds < 2 * len(calls) / per_second
    )


@pytest.mark.parametrize("share", [0.02, 0.05, 0.2])
def test_rate_independent_throttling_does_not_cause_unbounded_slowdown(clock, share):
    rng = Random(0)
    limiter = RateLimiter(CallPolicy(clock=clock, backoff=0))

    def transport(request):
        clock.sleep(0.001)
        return Response(429 if rng.random() < share else 200, "")

    waits = [
        sum(row["waited_s"] for _ in range(2000) for row in call(transport, limiter))
        for _ in range(10)
    ]
    assert max(waits[1:]) < 1.5 * waits[0] and max(waits) < 100


def test_rate_adapts_when_service_lowers_its_limit(clock):
    transport = fakes.TokenBucket(clock, 200, 1, says_when=True)
    limiter = RateLimiter(CallPolicy(clock=clock))
    for _ in range(1000):
        call(transport, limiter)
    transport.per_second = 0.5
    calls = [call(transport, limiter) for _ in range(3000)]
    assert all(attempt_rows[-1]["http_status"] == 200 for attempt_rows in calls)
    assert (
        sum(map(len, calls)) < 1.1 * len(calls)
        and clock.seconds < 2 * len(calls) / transport.per_second
    )


def test_persistent_throttling_exhausts_wait_budget_until_next_success(clock):
    transport = make_stub_transport(Response(429, None, {"retry-after": "10"}))
    limiter = RateLimiter(CallPolicy(clock=clock, patience=100))
    first = call(transport, limiter)
    second = call(transport, limiter)
    assert 10 <= len(first) <= 13 and len(second) == 3
    assert (
        call(make_stub_transport(Response(200, "")), limiter)
        and len(call(transport, limiter)) >= 10
    )


def test_excessive_retry_after_aborts_call_without_delaying_others(clock):
    limiter = RateLimiter(CallPolicy(clock=clock))
    [attempt] = call(
        make_stub_transport(Response(503, None, {"retry-after": "9" * 400})), limiter
    )
    assert (
        attempt["due_wait_s"] is None
        and call(make_stub_transport(Response(200, "")), limiter)[0]["waited_s"] < 1
    )


def test_lookups_are_logged_with_wait_times_and_skipped_on_rerun(
    spark, tmp_path, clock, calls
):
    bucket = fakes.TokenBucket(clock, 0.1, 2, says_when=True)

    def transport(request):
        calls.note(request.url)
        if request.service == "down":
            raise TimeoutError(fakes.SECRET)
        return bucket(request)

    rows = [
        (i, "down" if i == 3 else "busy", "GET", f"https://example.invalid/{i}")
        for i in range(30)
    ]
    policy = CallPolicy(concurrency=2, wave_size=12)
    run_lookups(
        frame(spark, rows[:20] * 2, REQUESTS_SCHEMA),
        transport,
        tmp_path,
        4,
        clock,
        policy,
    )
    prior_call_count = len(calls.made())
    result = run_lookups(
        frame(spark, rows, REQUESTS_SCHEMA), transport, tmp_path, 4, clock, policy
    )
    assert set(calls.made()[prior_call_count:]) == {row[3] for row in rows[20:]}

    attempt_rows = result.tries.orderBy("call_id", "attempt").collect()
    assert len(attempt_rows) == len(calls.made()) and fakes.SECRET not in str(
        attempt_rows
    )
    for previous, current in pairwise(attempt_rows):
        assert (previous.due_wait_s is None) == (previous.call_id != current.call_id)
        assert (
            not previous.due_wait_s
            or (current.requested_at - previous.requested_at).total_seconds()
            >= previous.due_wait_s
        )
    assert to_tuples(result.failed) == [(3, "down", None, 3, None, "TimeoutError")]
    report_df = result.throttling.select(
        "category", "calls", "throttled", "lost_to_throttling"
    )
    assert_same_rows(
        report_df, [("busy", 29, len(attempt_rows) - 32, 0), ("down", 1, 0, 0)]
    )
    assert len(attempt_rows) > 32


def test_requests_partitioned_by_id_are_shuffled_only_for_dispatch(
    spark, tmp_path, clock
):
    rows = [
        (i, "a", "POST", "https://example.invalid", Random(i).randbytes(1000).hex())
        for i in range(200)
    ]
    requests_df = frame(
        spark, rows * 2, f"{REQUESTS_SCHEMA}, request_body STRING"
    ).repartition("call_id")
    log_dir = Folder(spark, tmp_path / "log")
    policy = CallPolicy(concurrency=3, wave_size=None, clock=clock)
    with task_totals(spark, tmp_path / "own") as baseline_metrics:
        requests_df.write.format("noop").mode("append").save()
    with task_totals(spark, tmp_path / "all") as total_metrics:
        attempts_df = make_calls(
            requests_df, lambda request: Response(200, request.body), log_dir, policy
        )
    assert_same_rows(
        attempts_df.select("call_id", "body"), [(row[0], row[4]) for row in rows]
    )
    assert total_metrics["shuffled_bytes"] - baseline_metrics[
        "shuffled_bytes"
    ] < 1.5 * sum(len(row[4]) for row in rows)


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_make_calls_deduplicates_rejects_null_ids_and_accepts_empty_input(
    spark, tmp_path, clock, calls, is_partitioned
):
    def transport(request):
        calls.note(request.url)
        return Response(200, request.url)

    def send_requests(rows):
        requests_df = frame(spark, rows, REQUESTS_SCHEMA)
        policy = CallPolicy(concurrency=2, wave_size=None, clock=clock)
        requests_df = (
            requests_df.repartition("call_id") if is_partitioned else requests_df
        )
        return make_calls(
            requests_df, transport, Folder(spark, tmp_path / "log"), policy
        ).select("call_id", "body")

    rows = [
        (1, "b", "GET", "x"),
        (1, "a", "GET", "z"),
        (1, "a", "GET", "y"),
        *[(2, "a", "GET", "x")] * 3,
    ]
    rows += [(3, "a", "GET", "x"), (3, None, None, None)]
    assert_same_rows(send_requests([]), [])
    with pytest.raises(SparkRuntimeException, match="needs a call_id"):
        send_requests([*rows, (None, "a", "GET", "x")])
    assert not calls.made()
    assert_same_rows(send_requests(rows), [(1, "y"), (2, "x"), (3, None)])
    assert_same_rows(
        send_requests([*rows, (4, "a", "GET", "w")]),
        [(1, "y"), (2, "x"), (3, None), (4, "w")],
    )
    assert len(calls.made()) == 4


def test_hosted_model_calls_respect_rate_limits(spark, tmp_path, clock, calls):
    bucket = fakes.TokenBucket(clock, 0.01, 1, says_when=True)
    host = fakes.make_model_host(calls)

    def transport(request):
        return (
            host(request)
            if (bucket_response := bucket(request)).status == 200
            else bucket_response
        )

    model = hosted_embedder(
        transport,
        "https://example.invalid",
        "model",
        1,
        replace(CallPolicy(), clock=clock),
    )
    texts_df = spark.range(20).selectExpr("STRING(id) AS text")
    assert to_tuples(
        model.run(texts_df, Folder(spark, tmp_path)).groupBy("error_text").count()
    ) == [(None, 20)]
