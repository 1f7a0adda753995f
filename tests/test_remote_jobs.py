"""Tests for jobs run against in-process fake services: retries, persisted logs, reruns and failures.

All students, questions and replies are synthetic.
"""

import json
import math
import time
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests import fakes
from tests.helpers import assert_same_rows, frame, to_tuples
from vivabench.jobs.campaign import run_campaign
from vivabench.jobs.converse import ask_questions, ask_workbooks, run_sessions
from vivabench.jobs.evaluate import EvaluationModels, embed_samples, evaluate
from vivabench.jobs.ingest import load_records, scan_pages
from vivabench.jobs.qualify import publish_backlog, qualify_students, run_calls
from vivabench.jobs.traces import download_searches, export_observations
from vivabench.models.hosted import hosted_embedder, hosted_scorer
from vivabench.operators.cohorts import cohort
from vivabench.operators.lookups import get_lookup_details
from vivabench.operators.service_health import get_call_outcomes
from vivabench.operators.services import ALL_SERVICES, LIBRARY_LOANS, Endpoint, Service
from vivabench.plans.lookups import AS_OF
from vivabench.sinks.workbooks import write_workbooks
from vivabench.sources.calls import IdRange
from vivabench.sources.chat import LiveAssistant
from vivabench.sources.lookup_services import LookupServices
from vivabench.sources.pacing import CallPolicy, RateLimiter
from vivabench.sources.record_service import RecordService
from vivabench.sources.trace_service import TraceService
from vivabench.sources.transport import (
    BasicAuth,
    FetchError,
    HttpTransport,
    Request,
    Token,
)
from vivabench.sources.workbooks import read_columns, read_workbook_files
from vivabench.storage import Folder, VersionedOutput
from vivabench.streaming.records import ServiceStream

NO_BACKOFF_POLICY = CallPolicy(backoff=0, concurrency=2)
QUESTIONS_SCHEMA = "script STRING, turn BIGINT, question STRING"


def make_paginated_service(tmp_path, transport):
    return RecordService(
        transport,
        "https://example.invalid",
        tmp_path / "pages",
        1,
        10,
        replace(NO_BACKOFF_POLICY, retries=3),
    )


def test_load_reports_failed_page_and_resumes(spark, tmp_path, calls):
    failed_load = load_records(
        spark,
        make_paginated_service(
            tmp_path, fakes.make_record_service(calls, 35, down_from=20)
        ),
        tmp_path / "out",
    )
    assert failed_load.records.count() == 20
    assert Counter(calls.made()) == {0: 1, 10: 2, 20: 4, 30: 4}
    with pytest.raises(FetchError, match="offset 20"):
        failed_load.raise_if_unfinished()

    resumed_load = load_records(
        spark,
        make_paginated_service(tmp_path, fakes.make_record_service(calls, 35)),
        tmp_path / "out",
    )
    resumed_load.raise_if_unfinished()
    assert calls.made()[11:] == [20, 30]
    assert_same_rows(resumed_load.records.select("id"), [(i,) for i in range(35)])
    assert to_tuples(
        resumed_load.audit.select("stop_reason", "records_inserted", "next_offset")
    ) == [("complete", 15, 35)]


def test_scan_distinguishes_failed_and_complete_loads(spark, tmp_path, calls):
    scan = scan_pages(
        spark,
        make_paginated_service(
            tmp_path, fakes.make_record_service(calls, 25, down_from=20)
        ),
    )
    assert_same_rows(
        scan.pages.select("page_offset", "record_count", "total_count"),
        [(0, 10, 25), (10, 10, 25)],
    )
    assert to_tuples(scan.unfinished) == [(1, "failed", 20)]
    assert scan_pages(
        spark, make_paginated_service(tmp_path, fakes.make_record_service(calls, 25))
    ).unfinished.isEmpty()


@pytest.mark.parametrize("reports_total", [True, False])
def test_record_cap_stops_fetching_at_page_boundary(
    spark, tmp_path, calls, reports_total
):
    log = make_paginated_service(
        tmp_path, fakes.make_record_service(calls, 100, reports_total=reports_total)
    ).fetch(spark, record_cap=15)
    assert_same_rows(
        log.select("page_offset", "http_status"), [(0, 200), (10, 429), (10, 200)]
    )
    assert log.select("fetch_id").distinct().count() == 3


def test_stream_ingests_new_records_without_skipping_failed_page(
    spark, tmp_path, calls
):
    def run_stream(total, **failure_options):
        stream = ServiceStream(spark, tmp_path / "out", record_cap=21)
        stream.run(
            make_paginated_service(
                tmp_path, fakes.make_record_service(calls, total, **failure_options)
            )
        ).raise_if_failed()
        return stream.records().select("id")

    assert_same_rows(run_stream(15), [(i,) for i in range(15)])
    with pytest.raises(FetchError, match="No page came for offset 25"):
        run_stream(30, down_from=25)
    assert_same_rows(run_stream(90), [(i,) for i in range(30)])
    assert set(calls.made()) == {0, 10, 15, 25} and calls.made().count(10) == 2


def test_load_reports_truncation_by_record_cap(spark, tmp_path, calls):
    capped_load = load_records(
        spark,
        make_paginated_service(tmp_path, fakes.make_record_service(calls, 35)),
        tmp_path / "out",
        record_cap=15,
    )
    with pytest.raises(FetchError, match="cut by the record cap at offset 20"):
        capped_load.raise_if_unfinished()


def test_unexpected_empty_page_is_retried_and_reported_if_still_empty(
    spark, tmp_path, calls
):
    service = make_paginated_service(
        tmp_path, fakes.make_record_service(calls, 35, empty_tries=6)
    )
    assert to_tuples(scan_pages(spark, service).unfinished) == [(1, "empty", 20)]
    assert (
        scan_pages(spark, service).pages.groupBy().sum("record_count").first()[0] == 35
    )


def test_stream_does_not_skip_empty_page_in_mid_range(spark, tmp_path, calls):
    stream = ServiceStream(spark, tmp_path / "out")
    service = make_paginated_service(
        tmp_path, fakes.make_record_service(calls, 100, empty_tries=10)
    )
    for _ in range(2):
        with pytest.raises(FetchError, match="offset 20 stays empty"):
            stream.run(service).raise_if_failed()
        assert stream.records().count() == 20
    stream.run(service).raise_if_failed()
    assert_same_rows(stream.records().select("id"), [(i,) for i in range(100)])


@pytest.fixture
def students(spark):
    open_record = {"estado_display_name": "ABIERTO", "id_ref_tipo_estudio": "10"}
    rows = [
        {"id": i, "id_ref_integracion_alumno": student, **open_record}
        for i, student in enumerate("11234")
    ]
    return frame(spark, rows, "student_records")


def test_live_qualification_resolves_plans_retries_and_skips_completed_calls(
    spark, tmp_path, calls, students
):
    endpoint = Endpoint(
        "POST",
        "https://example.invalid/{id}",
        '{"plan":{plan}}',
        "https://example.invalid/plan/{id}",
    )
    catalog = {service.category: endpoint for service in ALL_SERVICES}
    client = LookupServices(
        fakes.make_lookup_services(calls),
        catalog,
        tmp_path / "log",
        replace(NO_BACKOFF_POLICY, wave_size=30),
    )
    result = qualify_students(students, client, tmp_path / "out", AS_OF)

    assert_same_rows(
        result.qualified.select("category", "student_id"),
        [(c, s) for c in catalog for s in "12"],
    )
    assert (
        len(list(Path(result.run.path).glob("lookups/stage=qualified/category=*")))
        == 11
    )
    failures = set(
        to_tuples(result.failed.select("student_id", "http_status", "error_text"))
    )
    assert failures == {("3", 404, None), ("4", None, "TimeoutError")}
    grading_bodies = {
        url[-1]: body for service, _, url, body in calls.made() if service == "gradings"
    }
    assert (grading_bodies["1"], grading_bodies["2"]) == (
        '{"plan":77}',
        '{"plan":null}',
    )
    outcomes = (
        get_call_outcomes(client.log(spark))
        .filter("category = 'exams'")
        .select("student_id", "tries", "outcome")
    )
    assert_same_rows(
        outcomes,
        [("1", 1, "ok"), ("2", 2, "ok"), ("3", 1, "http_error"), ("4", 3, "gave_up")],
    )

    initial_call_count = len(calls.made())
    log = client.refresh(cohort(students), ALL_SERVICES, AS_OF).collect()
    assert {url[-1] for _, _, url, _ in calls.made()[initial_call_count:]} == {"4"}
    assert len({row.response_id for row in log}) == len(log) == len(calls.made())
    assert fakes.SECRET not in str(log)


def test_id_allocation_reads_log_once_across_batches(
    spark, tmp_path, calls, monkeypatch
):
    reads, original_after = [], IdRange.after
    monkeypatch.setattr(
        IdRange, "after", lambda *args: reads.append(1) or original_after(*args)
    )
    catalog = {"exams": Endpoint("GET", "https://example.invalid/{id}")}
    client = LookupServices(
        fakes.make_lookup_services(calls),
        catalog,
        tmp_path / "log",
        replace(NO_BACKOFF_POLICY, wave_size=4),
    )
    null_plan_columns = "STRING(NULL) AS plan_id", "STRING(NULL) AS plan_json"
    columns = "'exams' AS category", "concat(id, '1') AS student_id", *null_plan_columns
    client.call(spark.range(12).selectExpr(*columns), AS_OF)
    assert (
        len(reads) == 1
        and client.log(spark).select("response_id").distinct().count() == 12
    )


def test_same_origin_redirects_are_followed_and_cross_origin_redirects_fail(
    tmp_path, students
):
    catalog = {"exams": Endpoint("GET", "https://example.invalid:443/{id}")}
    client = LookupServices(
        fakes.redirecting_host, catalog, tmp_path / "log", NO_BACKOFF_POLICY
    )
    result = qualify_students(
        students, client, tmp_path / "out", AS_OF, [Service("exams")]
    )
    final_urls = {
        row.student_id: json.loads(row.payload)["url"]
        for row in result.qualified.collect()
    }
    assert final_urls == {
        "1": "https://example.invalid:443/moved",
        "4": "https://example.invalid:443/4",
    }
    failed = result.failed.select("student_id", "http_status", "error_text")
    assert_same_rows(failed, [(student, 302, "UnfollowedRedirect") for student in "23"])


def test_missing_credential_fails_job(tmp_path, students):
    catalog = {
        "exams": Endpoint(
            "GET", "https://example.invalid/{id}", auth_header="X-Api-Key"
        )
    }
    client = LookupServices(
        HttpTransport({"exams": Token("MADE_UP_AND_UNSET")}),
        catalog,
        tmp_path / "log",
        NO_BACKOFF_POLICY,
    )
    with pytest.raises(PythonException, match="MADE_UP_AND_UNSET is not set"):
        qualify_students(students, client, tmp_path / "out", AS_OF, [Service("exams")])


def test_each_service_is_called_only_for_its_own_cohort(tmp_path, calls, students):
    endpoint = Endpoint(
        "GET", "https://example.invalid/{id}", None, "https://example.invalid/plan/{id}"
    )
    services = [
        Service("exams", endpoint=endpoint),
        Service("gradings", needs_plan=True, endpoint=endpoint),
    ]
    build_query = 'SELECT "idRefIntegracionAlumno" FROM expedientes WHERE id {}'.format
    client = LookupServices(
        fakes.make_lookup_services(calls), {}, tmp_path / "log", NO_BACKOFF_POLICY
    )
    queries = {"exams": build_query("= 2"), "gradings": build_query("< 2")}
    qualified = qualify_students(
        students, client, tmp_path, AS_OF, services, queries
    ).qualified
    assert_same_rows(
        qualified.select("category", "student_id", "cohort_rows"),
        [("exams", "2", 1), ("gradings", "1", 2)],
    )
    requested = {(service, url[-1]) for service, _, url, _ in calls.made()}
    assert requested == {("exams", "2"), ("plan", "1"), ("gradings", "1")}
    with pytest.raises(ValueError, match="gradings"):
        qualify_students(
            students, client, tmp_path, AS_OF, services, {"exams": build_query("= 2")}
        )


def test_campaign_uses_qualified_students_and_rerun_repeats_no_calls(
    spark, tmp_path, calls, students
):
    rows = [
        (1, "exams", "uno", "a", ""),
        (2, "general", "dos", None, "c"),
        (3, "exams", "silence", "a", "c"),
        (4,),
    ]
    log = frame(
        spark,
        [(1, 1, 1, "exams", "2", None, 0, 1, 200, None, '{"a":1}')],
        "service_responses",
    )
    host_args = fakes.make_model_host(calls), "https://example.invalid", "model"
    models = EvaluationModels(
        hosted_embedder(*host_args, policy=NO_BACKOFF_POLICY),
        hosted_scorer(*host_args, policy=NO_BACKOFF_POLICY),
    )
    assistant = LiveAssistant(partial(fakes.EchoingChat, calls), "tester", release_no=1)
    for _ in range(2):
        inputs = frame(spark, rows, "test_questions"), students, log
        campaign = run_campaign(
            *inputs,
            assistant,
            models,
            tmp_path / "out",
            AS_OF,
            [Service("exams")],
            concurrency=2,
        )
        assert (
            sorted(calls.made()[:3]) == [["dos", None], ["silence", "2"], ["uno", "2"]]
            and len(calls.made()) == 7
        )
    expected = [
        (1, "2", "answered", "UNO", math.e),
        (2, None, "answered", "DOS", None),
        (3, "2", "silent", None, None),
    ]
    actual = campaign.results.select(
        "question_id", "student_id", "outcome", "actual_response", "perplexity"
    )
    assert_same_rows(actual, [*expected, (4, None, "no_question", None, None)])
    assert to_tuples(campaign.unscored.select("question_id")) == [(2,)]


def test_published_backlog_is_valid_input_for_next_run(
    spark, tmp_path, calls, students
):
    catalog = {"exams": Endpoint("GET", "https://example.invalid/{id}")}
    client = LookupServices(
        fakes.make_lookup_services(calls), catalog, tmp_path / "log", NO_BACKOFF_POLICY
    )
    reachable = students.filter("id_ref_integracion_alumno <> '4'")
    client.call(
        publish_backlog(reachable, client.log(spark), tmp_path / "due", AS_OF).filter(
            "category = 'exams'"
        ),
        AS_OF,
    )
    outcomes = run_calls(client, cohort(reachable), AS_OF, [Service("exams")]).select(
        "student_id", "outcome"
    )
    assert_same_rows(outcomes, [("1", "ok"), ("2", "ok"), ("3", "http_error")])
    assert len(calls.made()) == 4


def test_custom_lookup_is_fetched_like_builtin_lookups(tmp_path, calls, students):
    client = LookupServices(
        fakes.make_lookup_services(calls), {}, tmp_path / "log", NO_BACKOFF_POLICY
    )
    log = client.refresh(
        cohort(students).filter("student_id <> '2'"), [LIBRARY_LOANS], AS_OF
    )
    details = get_lookup_details(cohort(students), log, LIBRARY_LOANS, AS_OF).drop(
        "response_id"
    )
    expected_failures = [
        ("2", "missing", None, None),
        ("3", "http_error", None, None),
        ("4", "http_error", None, None),
    ]
    assert_same_rows(details, [("1", None, 2, 1), *expected_failures])


def test_qualification_supports_custom_service_alongside_builtin_services(
    spark, tmp_path, students
):
    grants = Service("grants", matches=lambda payload, as_of: payload["becas"].length)
    bodies = [
        ("grants", "1", '{"becas":[1,2]}'),
        ("grants", "2", '{"becas":7}'),
        ("exams", "2", '{"becas":7}'),
    ]
    rows = [
        (i, i, 1, category, student, None, 0, 1, 200, None, body)
        for i, (category, student, body) in enumerate(bodies)
    ]
    log = frame(spark, rows, "service_responses")
    qualified = qualify_students(
        students, log, tmp_path, AS_OF, [*ALL_SERVICES, grants]
    ).qualified
    assert_same_rows(
        qualified.select("category", "student_id", "match_count"),
        [("grants", "1", 2), ("exams", "2", 1)],
    )


def test_question_failures_are_isolated_and_only_undelivered_are_retried(
    spark, tmp_path, calls
):
    texts = ["hola", "hola", "silence", "crash", "refuse once", None]
    questions = frame(
        spark,
        [("s", *row, "5") for row in enumerate(texts)],
        f"{QUESTIONS_SCHEMA}, student_id STRING",
    )
    assistant = LiveAssistant(partial(fakes.EchoingChat, calls), "tester", release_no=1)

    first_run = ask_questions(questions, assistant, tmp_path / "out", concurrency=2)
    assert_same_rows(
        first_run.answers.select("turn", "answer"), [(0, "HOLA"), (1, "HOLA")]
    )
    failures = [
        (2, "silent", None),
        (3, "send_failed", "ConnectionResetError"),
        (4, "send_failed", None),
    ]
    assert_same_rows(
        first_run.unanswered.select("turn", "outcome", "error_text"), failures
    )

    second_run = ask_questions(questions, assistant, tmp_path / "out", concurrency=2)
    assert sorted(calls.made()[5:]) == [["crash", "5"], ["refuse once", "5"]]
    assert_same_rows(
        second_run.answers.select("turn", "answer"),
        [(0, "HOLA"), (1, "HOLA"), (4, "REFUSE ONCE")],
    )
    assert_same_rows(
        second_run.unanswered.select("turn", "outcome", "error_text"), failures[:2]
    )


def test_conversation_concurrency_exceeds_core_count_and_respects_limit(
    spark, tmp_path, calls
):
    concurrency_deltas = fakes.CallLog(tmp_path / "doors.jsonl")
    assistant = LiveAssistant(
        partial(fakes.BarrierChat, calls, concurrency_deltas, 20),
        "tester",
        release_no=1,
        deadline=30,
    )
    questions = frame(spark, [("s", i, f"q{i}") for i in range(200)], QUESTIONS_SCHEMA)
    result = ask_questions(questions, assistant, tmp_path / "out", concurrency=20)
    assert_same_rows(
        result.answers.select("turn", "answer"), [(i, f"Q{i}") for i in range(200)]
    )
    assert max(accumulate(concurrency_deltas.made())) == 20


def test_writes_no_workbooks_when_no_questions_are_answered(spark, tmp_path, calls):
    write_workbooks(
        frame(spark, [("silence",)], "PREGUNTA STRING"),
        Folder(spark, tmp_path / "in"),
        ["PREGUNTA"],
    )
    (tmp_path / "in" / "broken.xlsx").write_text("made-up plain text")
    assistant = LiveAssistant(partial(fakes.EchoingChat, calls), "tester", release_no=1)
    result = ask_workbooks(
        spark,
        str(tmp_path / "in"),
        assistant,
        tmp_path / "out",
        "PREGUNTA",
        concurrency=2,
    )
    assert to_tuples(result.unanswered.select("turn", "question")) == [(2, "silence")]
    assert not (result.run / "workbooks").exists()
    quarantine = VersionedOutput(spark, tmp_path / "out" / "sheets").read(
        "cells/kind=quarantine", "problem STRING"
    )
    assert to_tuples(quarantine) == [("unreadable",)]


def test_live_scripts_are_sent_once_in_turn_order(spark, tmp_path, calls):
    rows = [
        ("a", 2, "tres"),
        ("b", 0, "silence"),
        ("a", 0, "uno"),
        ("a", 1, "dos\ny medio"),
    ]
    assistant = LiveAssistant(partial(fakes.EchoingChat, calls), "tester", release_no=1)
    for _ in range(2):
        sessions = run_sessions(
            assistant,
            tmp_path / "out",
            frame(spark, rows, QUESTIONS_SCHEMA),
            pause=0.2,
            concurrency=2,
        )
    assert len(calls.made()) == 4
    expected_pairs = [
        (1, "uno", "UNO"),
        (2, "dos\ny medio", "DOS\nY MEDIO"),
        (3, "tres", "TRES"),
        (1, "silence", None),
    ]
    assert_same_rows(
        sessions.pairs.select("turn_no", "question", "answer"), expected_pairs
    )
    assert to_tuples(sessions.unequal.select("questions", "replies")) == [(1, 0)]
    assert to_tuples(sessions.quarantine.select("reason")) == [("bad_utf8",)] * 4
    text = "".join(
        path.read_text()
        for path in sorted(Path(sessions.run.path).glob("answers/part-*"))
    )
    assert text == "UNO\nDOS\\nY MEDIO\nTRES\n"


def test_long_scripts_are_streamed_between_concurrent_short_scripts(
    spark, tmp_path, calls, monkeypatch
):
    monkeypatch.setattr("vivabench.sources.chat._LONG_SCRIPT", 3)
    rows = [
        (f"s{script}", turn, f"q{script}-{turn}")
        for script in range(40)
        for turn in range(1 + script % 5)
    ]
    assistant = LiveAssistant(partial(fakes.EchoingChat, calls), "tester", release_no=1)
    pairs = run_sessions(
        assistant,
        tmp_path,
        frame(spark, rows, QUESTIONS_SCHEMA),
        pause=0.05,
        concurrency=64,
    ).pairs
    assert_same_rows(
        pairs.select("script", "turn_no", "answer"),
        [(s, turn + 1, q.upper()) for s, turn, q in rows],
    )


def test_partially_sent_script_is_reported_and_replayed(spark, tmp_path, calls):
    scripts = frame(
        spark,
        [("a", 0, "uno"), ("a", 1, "refuse once"), ("b", 0, "dos")],
        QUESTIONS_SCHEMA,
    )
    assistant = LiveAssistant(partial(fakes.EchoingChat, calls), "tester", release_no=1)
    assert to_tuples(run_sessions(assistant, tmp_path, scripts, 0, 2).undelivered) == [
        ("a", 1, "refuse once")
    ]

    sessions = run_sessions(assistant, tmp_path, scripts, 0, 2)
    assert [text for text, _ in calls.made()[3:]] == [
        "uno",
        "refuse once",
    ] and sessions.undelivered.isEmpty()
    expected_pairs = [
        ("a", 1, "uno", "UNO"),
        ("a", 2, "refuse once", "REFUSE ONCE"),
        ("b", 1, "dos", "DOS"),
    ]
    assert_same_rows(
        sessions.pairs.select("script", "turn_no", "question", "answer"), expected_pairs
    )
    cells = read_columns(read_workbook_files(spark, tmp_path), ["QUESTION", "ANSWER"])
    script_expr = "left(substring_index(file_path, '/', -1), 1)"
    assert_same_rows(
        cells.selectExpr(script_expr, "row_no - 1", "cells[0]", "cells[1]"),
        expected_pairs,
    )


def test_session_waits_for_slow_final_reply_and_returns_before_deadline(
    spark, tmp_path, calls
):
    assistant = LiveAssistant(
        partial(fakes.SlowChat, calls), "tester", release_no=1, deadline=300
    )
    start_time = time.monotonic()
    sessions = run_sessions(
        assistant,
        tmp_path,
        frame(spark, [("a", 0, "uno")], QUESTIONS_SCHEMA),
        pause=0.02,
        concurrency=1,
    )
    assert (
        to_tuples(sessions.pairs.select("answer")) == [("UNO",)]
        and time.monotonic() - start_time < 300
    )


def test_persistent_throttling_stops_at_retry_limit_and_publishes_failed_texts(
    spark, tmp_path, calls
):
    samples = [
        {"actual_response": f"a{i}", "expected_response": "b", "context": "c"}
        for i in range(16)
    ]
    lines = frame(
        spark,
        [(i, "f", i, json.dumps(sample)) for i, sample in enumerate(samples)],
        "sample_lines",
    )
    host_args = (fakes.make_throttling_host(calls), "https://example.invalid", "model")
    policy = replace(NO_BACKOFF_POLICY, concurrency=1)
    models = EvaluationModels(
        hosted_embedder(*host_args, policy=policy),
        hosted_scorer(*host_args, policy=policy),
    )
    failed = evaluate(spark, lines, models, tmp_path / "out").failed
    assert Counter(calls.made()) == {"embeddings": 3, "completions": 3}
    assert to_tuples(failed.groupBy("error_text").count()) == [("Throttled", 4 * 16)]


def test_hosted_models_deduplicate_texts_and_isolate_failures(spark, tmp_path, calls):
    samples = [
        {"actual_response": text, "expected_response": "a", "context": ""}
        for text in ("a", "poison", "a")
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "samples.jsonl").write_text(
        "\n".join([*map(json.dumps, samples), "{made-up cut line"])
    )
    host_args = (
        fakes.make_model_host(calls),
        "https://example.invalid",
        "vendor/model:1",
    )
    models = EvaluationModels(
        hosted_embedder(*host_args, policy=NO_BACKOFF_POLICY),
        hosted_scorer(*host_args, policy=NO_BACKOFF_POLICY),
    )

    evaluation = evaluate(spark, str(tmp_path / "in"), models, tmp_path / "out")
    expected_scores = (
        1.0,
        math.sqrt(0.5),
        1.0,
        math.e,
        (1 + math.sqrt(0.5) + math.e) / 3,
    )
    line_numbers = (evaluation.run / "lines/kind=valid").read(
        "sample_id BIGINT, line_no INT"
    )
    scores = line_numbers.join(evaluation.scores, "sample_id").drop("sample_id")
    assert_same_rows(
        scores, [(1, *expected_scores), (2, *[None] * 5), (3, *expected_scores)]
    )
    assert_same_rows(
        evaluation.summary, [(3, 2, 1.0, 1.0, expected_scores[4], expected_scores[4])]
    )
    quarantine = (evaluation.run / "lines/kind=quarantine").read(
        "line_no INT, raw_line STRING"
    )
    assert to_tuples(quarantine) == [(4, "{made-up cut line")]

    vectors = embed_samples(
        spark, str(tmp_path / "in"), models.embedder, tmp_path / "out"
    )
    failed = line_numbers.join(vectors.filter("failed"), "sample_id")
    assert to_tuples(failed.select("line_no", "field_name")) == [(2, "actual_response")]
    assert sorted(calls.made()) == [
        ["completions", "a"],
        ["embeddings", ""],
        ["embeddings", "a"],
    ]


def test_trace_export_reads_all_pages_and_publishes_nothing_on_failure(spark, tmp_path):
    filters = frame(
        spark, [(1, [("name", "a b&c")]), (2, []), (3, [None])], "trace_filters"
    )
    observations = export_observations(
        filters,
        TraceService(
            fakes.make_trace_service(), "https://x.invalid", NO_BACKOFF_POLICY
        ),
        tmp_path,
    )
    assert_same_rows(
        observations.select("filter_id", "observation_id"),
        [(filter_id, f"o{i}") for filter_id in (1, 2) for i in range(4)],
    )
    body = observations.filter("filter_id = 1 AND observation_id = 'o0'").first().body
    assert json.loads(body) == {"id": "o0", "traceId": "t", "name": "a b&c"}
    with pytest.raises(FetchError, match="500"):
        export_observations(
            filters,
            TraceService(
                fakes.make_trace_service(3), "https://x.invalid", NO_BACKOFF_POLICY
            ),
            tmp_path,
        )
    assert VersionedOutput(spark, tmp_path).latest().name == "run-000001"


def test_failed_search_keeps_earlier_pages_and_is_reported(spark, tmp_path):
    service = TraceService(
        fakes.make_trace_service(failing_page=2), "https://x.invalid", NO_BACKOFF_POLICY
    )
    download = download_searches(
        frame(spark, [(7, "name=a")], "search_id BIGINT, query STRING"),
        service,
        tmp_path,
    )
    assert_same_rows(
        download.observations.select("observation_id", "complete"),
        [("o0", False), ("o1", False)],
    )
    assert to_tuples(download.broken) == [(7, 2, 500, None)]


def test_rate_limiter_applies_per_task_rate_and_exponential_backoff(monkeypatch):
    clock, delays = [100.0], []
    monkeypatch.setattr(time, "monotonic", lambda: clock[0] + sum(delays))
    monkeypatch.setattr(time, "sleep", delays.append)
    limiter = RateLimiter(CallPolicy(retries=3, backoff=1, rate=8, concurrency=4))
    assert [*limiter.tries(), next(limiter.tries())] == [1, 2, 3, 4, 1]
    assert delays == [1, 2, 4, 0.5]


def test_http_transport_reads_credentials_at_request_time(monkeypatch):
    requests = pytest.importorskip("requests")
    sent = []

    def fake_send(adapter, prepared, **options):
        sent.append(
            (prepared.headers.get("Authorization"), prepared.body, options["timeout"])
        )
        response = requests.Response()
        response.status_code, response._content = 201, "sí".encode()
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    transport = HttpTransport(
        {"a": Token("MADE_UP", "Bearer"), "b": BasicAuth("MADE_UP", "MADE_UP")}
    )
    # Dummy credential for this test.
    monkeypatch.setenv("MADE_UP", "x")
    for service in "abc":
        response = transport(
            Request(service, "POST", "https://example.invalid", "ñ", "Authorization", 3)
        )
        assert (response.status, response.body) == (201, "sí")
    assert sent == [
        (header, "ñ".encode(), 3) for header in ("Bearer x", "Basic eDp4", None)
    ]
