"""Tests for filter pushdown to the tracing service and resumable searches. The observations are synthetic."""

import json
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_same_rows, frame, to_tuples
from vivabench.jobs.traces import download_searches, summarize_problem_steps
from vivabench.sources.pacing import CallPolicy
from vivabench.sources.trace_service import TraceService
from vivabench.sources.trace_table import read_observations
from vivabench.sources.transport import Response

OBSERVATIONS = [
    {
        "id": f"o{i}",
        "type": ["SPAN", "EVENT", "GENERATION"][i % 3],
        "name": f"a b&{i % 2}",
        "level": i,
    }
    for i in range(60)
]

pytestmark = pytest.mark.usefixtures("few_tasks")


def service(calls, bad_page=None, understates=False, observations=OBSERVATIONS):
    """Create a fake trace service whose pages hold four observations plus the last one from the previous page.

    With ``understates``, ``totalPages`` reports at most one page beyond the current page.
    """

    def transport(request):
        params = dict(parse_qsl(urlsplit(request.url).query))
        calls.note(params)
        page = int(params.pop("page"))
        matches = [entry for entry in observations if params.items() <= entry.items()]
        total_pages = min(
            (len(matches) + 3) // 4, page + 1 if understates else len(matches)
        )
        body = {
            "data": [*matches[max(4 * page - 5, 0) : 4 * page], None],
            "meta": {"totalPages": total_pages},
        }
        return Response(500 if page == bad_page else 200, json.dumps(body))

    return TraceService(
        transport,
        "https://example.invalid",
        CallPolicy(retries=0, concurrency=2, wave_size=None),
    )


def test_equality_and_in_filters_are_pushed_down_and_others_run_in_spark(spark, calls):
    predicate = "name = 'a b&1' AND type IN ('SPAN', 'EVENT') AND id LIKE 'o_' AND level IS NULL"
    observations_df = read_observations(spark, service(calls), predicate)
    assert_same_rows(
        observations_df.select("id", "observation"),
        [(f"o{i}", json.dumps(OBSERVATIONS[i])) for i in (1, 3, 7, 9)],
    )
    assert {(call["name"], call["type"]) for call in calls.made()} == {
        ("a b&1", "SPAN"),
        ("a b&1", "EVENT"),
    }


def test_pagination_follows_growing_page_count_and_raises_on_failed_page(spark, calls):
    observations_df = read_observations(spark, service(calls, understates=True))
    assert_same_rows(
        observations_df.select("id"), [(entry["id"],) for entry in OBSERVATIONS]
    )
    with pytest.raises(PySparkException, match="Page 3 of '' is bad: 500"):
        read_observations(spark, service(calls, bad_page=3))


def test_rerun_resumes_each_search_from_failed_page(spark, tmp_path, calls):
    searches = [(1, "type=SPAN"), (2, "id=o1"), (3, "id=o2")]
    initial_searches_df, all_searches_df = (
        frame(spark, rows, "search_id BIGINT, query STRING")
        for rows in (searches[:2], searches)
    )
    assert to_tuples(
        download_searches(
            initial_searches_df, service(calls, bad_page=3), tmp_path
        ).broken
    ) == [(1, 3, 500, None)]
    initial_call_count = len(calls.made())
    download = download_searches(all_searches_df, service(calls), tmp_path)
    assert sorted(calls.made()[initial_call_count:], key=str) == [
        {"id": "o2", "page": "1"},
        {"type": "SPAN", "page": "3"},
    ]
    expected = [
        *((1, f"o{i}", True) for i in range(0, 60, 3)),
        (2, "o1", True),
        (3, "o2", True),
    ]
    assert_same_rows(
        download.observations.select("search_id", "observation_id", "complete"),
        expected,
    )

    single_download = download_searches(
        all_searches_df.filter("search_id = 2"), service(calls), tmp_path
    )
    assert len(calls.made()) == initial_call_count + 2 and to_tuples(
        single_download.observations.select("observation_id")
    ) == [("o1",)]


def test_problem_step_summary_fetches_only_errors_and_warnings(spark, calls):
    levels = ["ERROR", "DEFAULT", "DEFAULT", "WARNING", "ERROR"]
    steps = [
        {"id": f"o{i}", "traceId": f"t{i // 10}", "name": "a", "level": levels[i % 5]}
        for i in range(30)
    ]
    steps.append(
        {"id": "odd", "traceId": None, "name": 5, "level": "ERROR", "version": "2"}
    )
    summary_df = summarize_problem_steps(spark, service(calls, observations=steps))
    assert_same_rows(
        summary_df,
        [
            (None, "a", "ERROR", 12, 3),
            (None, "a", "WARNING", 6, 3),
            ("2", None, "ERROR", 1, 0),
        ],
    )
    assert {call.get("level") for call in calls.made()} == {"ERROR", "WARNING"}
