import json
import re
from collections import Counter
from types import SimpleNamespace as Row

from tests.brute_force.common import (
    INVALID_JSON,
    MICROS_PER_SECOND,
    WHITESPACE,
    blank,
    group_by,
    iso_to_micros,
    mean,
    member,
    micros_to_datetime,
    newest,
    filter_json_objects,
    ok,
    deduplicate,
    parse,
    drop_nulls,
    is_retryable,
    typed_or_none,
)
from tests.brute_force.records import cohort, upsert_records, get_scanned_pages

AS_OF = iso_to_micros("2026-01-01")
INDEPENDENT_CATEGORIES = "virtual_sessions students_groups student_email events exams_registration exams mentors tfe".split()
PLAN_DEPENDENT_CATEGORIES = ["acknowledgement", "gradings"]
CATEGORIES = [*INDEPENDENT_CATEGORIES, *PLAN_DEPENDENT_CATEGORIES, "teaching_start"]
ACADEMIC_YEARS = [f"{year}-{year + 1}" for year in range(2024, 2030)]
NO_RESPONSE = Row(response_id=None, requested_at=None, http_status=None, body=None)


def order(response):
    return response.requested_at, response.response_id


def distinct(tables):
    return deduplicate(tables["service_responses"], "response_id")


def group_by_lookup_key(responses):
    return group_by(
        responses, lambda response: (response.category, response.student_id)
    )


def last(responses):
    return max(responses, key=order, default=NO_RESPONSE)


def is_accepted_status(category, status):
    return status == 200 if category in PLAN_DEPENDENT_CATEGORIES else ok(status)


def meaningful(value):
    if isinstance(value, dict):
        return any(
            not blank(item) if isinstance(item, str) else item not in (None, [], {})
            for item in value.values()
        )
    if isinstance(value, list):
        return any(map(meaningful, filter_json_objects(value)))
    if isinstance(value, str):
        return (
            meaningful(parse(value))
            if value.lstrip(WHITESPACE).startswith(("{", "["))
            else not blank(value)
        )
    return value is not INVALID_JSON and bool(value)


def flatten_courses(value):
    return filter_json_objects(
        [
            item
            for entry in typed_or_none(value, list) or []
            for item in (entry if type(entry) is list else [entry])
        ]
    )


def course_end(course):
    raw_end = member(course, "C_dtFinCurso", str)
    return None if raw_end == "0001-01-01T00:00:00" else iso_to_micros(raw_end)


def matches(category, value, as_of):
    subjects = filter_json_objects(member(value, "asignaturas"))
    if category == "acknowledgement":
        return sum("reconocimientos" in subject for subject in subjects)
    if category == "gradings":
        enrolled = [
            subject
            for subject in subjects
            if (member(subject, "numeroMatriculas", int, float) or 0) > 0
        ]
        return sum(
            any(
                s.get("anyoAcademico") in ACADEMIC_YEARS
                for s in filter_json_objects(e.get("convocatorias"))
            )
            for e in enrolled
        )
    if category == "teaching_start":
        return sum(
            end >= as_of for end in drop_nulls(map(course_end, flatten_courses(value)))
        )
    return int(meaningful(value))


def extract_plan_id(response):
    entries = (
        member(parse(response.body), "expedientes", list)
        if ok(response.http_status)
        else None
    )
    plan_ids = [member(entry, "idRefPlan", str, int) for entry in entries or []]
    return plan_ids[0] if any(plan_ids) else None


def text(value):
    return None if value is None else str(value)


def lookups(records, responses, as_of=AS_OF, members=cohort):
    responses_by_key = group_by_lookup_key(responses)
    for student, student_records in members(records).items():
        for category in CATEGORIES:
            plan = (
                text(extract_plan_id(last(responses_by_key["plan", student])))
                if category in PLAN_DEPENDENT_CATEGORIES
                else None
            )
            response = last(
                r
                for r in responses_by_key[category, student]
                if category not in PLAN_DEPENDENT_CATEGORIES or r.plan_id == plan
            )
            is_accepted = is_accepted_status(category, response.http_status)
            count = matches(category, parse(response.body), as_of) if is_accepted else 0
            yield Row(
                **{**vars(response), "category": category},
                student=student,
                held=student_records,
                plan=plan,
                count=count,
            )


def get_current_lookups(tables):
    return list(lookups(tables["student_records"], tables["service_responses"]))


def fit(tables, categories=CATEGORIES):
    return [
        row
        for row in get_current_lookups(tables)
        if row.count and row.category in categories
    ]


def qualify_all_services(tables):
    for r in fit(tables):
        yield r.category, r.student, r.response_id, r.count, r.body, len(r.held), min(
            record.id for record in r.held
        )


def qualify_configured_cohorts(tables):
    def group_by_student(records):
        return group_by(records, lambda record: record.id_ref_integracion_alumno)

    for r in lookups(
        tables["student_records"], tables["service_responses"], members=group_by_student
    ):
        open_types = [
            record.id_ref_tipo_estudio
            for record in r.held
            if record.estado_display_name == "ABIERTO"
        ]
        row_count = {
            "tfe": sum(study_type in ("11", "12") for study_type in open_types),
            "gradings": sum(
                record.estado_display_name in ("ABIERTO", "TITULADO")
                for record in r.held
            ),
            "acknowledgement": int(
                len({record.id_ref_plan for record in r.held} - {None}) >= 2
            ),
        }.get(
            r.category,
            sum(study_type in ("10", "11", "12") for study_type in open_types),
        )
        if row_count and r.count and r.student is not None:
            yield r.category, r.student, r.response_id, r.count, r.body, row_count


def qualify_default_services(tables):
    return [
        (r.category, r.student, r.response_id, r.body)
        for r in fit(tables, INDEPENDENT_CATEGORIES)
    ]


def qualify_acknowledgements(tables):
    return [
        (r.student, r.response_id, r.count, r.body, r.plan)
        for r in fit(tables, ["acknowledgement"])
    ]


def qualify_gradings(tables):
    return [
        (r.student, r.response_id, r.count, r.body, r.plan)
        for r in fit(tables, ["gradings"])
    ]


def qualify_teaching_start(tables):
    return [
        (r.student, r.response_id, r.count, r.body)
        for r in fit(tables, ["teaching_start"])
    ]


def group_by_category(tables):
    for category, rows in group_by(fit(tables), lambda row: row.category).items():
        cases = [
            (record.id, match_index + 1, row.student, row.response_id)
            for row in rows
            for record in row.held
            for match_index in range(
                row.count if category in PLAN_DEPENDENT_CATEGORIES else 1
            )
        ]
        for position, (record_id, match_no, student, response_id) in enumerate(
            sorted(cases), 1
        ):
            yield category, position, student, record_id, match_no, response_id


def ingest_then_qualify(tables):
    old_cohort = cohort(tables["student_records"])
    new_lookups = lookups(
        upsert_records(tables, get_scanned_pages(tables)), tables["service_responses"]
    )
    return [
        (r.category, r.student, r.response_id, r.count, r.student not in old_cohort)
        for r in new_lookups
        if r.count
    ]


def render_service_requests(tables):
    responses_by_key = group_by_lookup_key(tables["service_responses"])
    for student in cohort(tables["student_records"]):
        substitutions = {
            "id": json.dumps(student, ensure_ascii=False)[1:-1],
            "plan": json.dumps(
                extract_plan_id(last(responses_by_key["plan", student])),
                ensure_ascii=False,
            ),
            "from_date": "2022-01-21 00:00:00.000",
        }
        for service in tables["service_catalog"]:
            urls = [
                url
                and url.replace("{id}", student).replace(
                    "{end_date}", "2026-01-08T00:00:00Z"
                )
                for url in (service.url_template, service.plan_url_template)
            ]
            template = service.body_template
            body = template and re.sub(
                "{(id|plan|from_date)}", lambda match: substitutions[match[1]], template
            )
            yield service.category, student, service.http_method, *urls, body


def resolve_plan_ids(tables):
    responses_by_key = group_by_lookup_key(tables["service_responses"])
    for student in cohort(tables["student_records"]):
        response = last(responses_by_key["plan", student])
        yield student, response.response_id, text(extract_plan_id(response))


def enrich_cohort_with_responses(tables):
    for r in get_current_lookups(tables):
        yield r.category, r.student, r.plan, r.response_id, r.requested_at, r.http_status, r.body


def custom_service_lookup(tables):
    responses_by_key = group_by_lookup_key(tables["service_responses"])
    for student in cohort(tables["student_records"]):
        response = last(responses_by_key["library_loans", student])
        loans = member(parse(response.body), "prestamos", list)
        if response is NO_RESPONSE:
            yield student, None, "missing", None, None
        elif not ok(response.http_status) or loans is None:
            yield student, response.response_id, (
                "invalid" if ok(response.http_status) else "http_error"
            ), None, None
        else:
            outstanding_flags = [
                loan.get("devuelto") is False for loan in filter_json_objects(loans)
            ]
            yield student, response.response_id, None, len(outstanding_flags), sum(
                outstanding_flags
            )


def qualification_funnel(tables):
    def get_funnel_stage(row):
        failure_flags = [
            row.response_id is None,
            not is_accepted_status(row.category, row.http_status),
            parse(row.body) is INVALID_JSON,
        ]
        return [*failure_flags, not row.count, True].index(True)

    for category, rows in group_by(
        get_current_lookups(tables), lambda row: row.category
    ).items():
        stage_counts = Counter(map(get_funnel_stage, rows))
        yield category, len(rows), *[stage_counts[stage] for stage in range(5)]


def student_service_coverage(tables):
    for student, rows in group_by(
        get_current_lookups(tables), lambda row: row.student
    ).items():
        covered = sorted(row.category for row in rows if row.count)
        yield student, len(covered), ",".join(covered), ",".join(
            sorted(set(CATEGORIES) - set(covered))
        )


def qualification_changes(tables):
    cutoff = iso_to_micros("2025-12-01")
    prior_responses = [
        response
        for response in tables["service_responses"]
        if response.requested_at < cutoff
    ]
    old = {
        (r.category, r.student): r
        for r in lookups(tables["student_records"], prior_responses, cutoff)
        if r.count
    }
    new = {(r.category, r.student): r for r in fit(tables)}
    for key in old.keys() ^ new.keys():
        row = old.get(key) or new[key]
        yield *key, "lost" if key in old else "gained", row.response_id, row.count


def lookup_refresh_backlog(tables):
    for r in get_current_lookups(tables):
        if is_retryable(r.http_status):
            yield r.category, r.student, r.plan, r.requested_at, (
                "missing" if r.response_id is None else "retry"
            )
        elif r.requested_at < AS_OF - 30 * 86_400 * MICROS_PER_SECOND:
            yield r.category, r.student, r.plan, r.requested_at, "stale"


def covering_test_roster(tables):
    coverage_by_student = {
        student: {
            (r.category, record.id_ref_universidad, record.id_ref_tipo_estudio)
            for r in rows
            for record in r.held
        }
        for student, rows in group_by(fit(tables), lambda row: row.student).items()
    }
    covered = set()
    for pick_no in range(1, len(coverage_by_student) + 1):
        student = min(
            coverage_by_student,
            key=lambda student: (-len(coverage_by_student[student] - covered), student),
        )
        if not (newly_covered := coverage_by_student[student] - covered):
            return
        covered |= newly_covered
        yield pick_no, student, len(newly_covered), len(covered)


def qualification_state_stream(tables):
    students = cohort(tables["student_records"])
    for (category, student), rows in group_by_lookup_key(
        tables["service_responses"]
    ).items():
        if category in INDEPENDENT_CATEGORIES and student in students:
            passing = [
                row
                for row in rows
                if ok(row.http_status) and meaningful(parse(row.body))
            ]
            latest = last(rows)
            yield category, student, latest.response_id, latest.requested_at, latest in passing, last(
                passing
            ).requested_at


def lookup_with_retries(tables):
    for call_id, rows in group_by(distinct(tables), lambda row: row.call_id).items():
        for attempts, r in enumerate(
            sorted(rows, key=lambda row: (row.attempt, row.response_id))[:3], 1
        ):
            if not is_retryable(r.http_status):
                break
        outcome = (
            "ok"
            if ok(r.http_status)
            else "gave_up" if is_retryable(r.http_status) else "http_error"
        )
        payload = r.body if outcome == "ok" else None
        yield call_id, r.category, r.student_id, attempts, r.response_id, r.http_status, r.error_text, outcome, payload


def classify_responses(tables):
    for r in distinct(tables):
        payload = parse(r.body)
        conditions = {
            "no_reply": r.http_status is None,
            "http_error": not is_accepted_status(r.category, r.http_status),
            "bad_json": payload is INVALID_JSON,
            "empty": not payload,
            "meaningful": meaningful(payload),
            "hollow": True,
        }
        yield r.response_id, r.category, r.student_id, next(
            name for name, condition in conditions.items() if condition
        )


def normalize_course_ends(tables):
    for r in distinct(tables):
        if r.category == "teaching_start" and ok(r.http_status):
            for position, course in enumerate(flatten_courses(parse(r.body))):
                raw_end = member(course, "C_dtFinCurso", str)
                end = course_end(course)
                yield r.response_id, position, r.student_id, raw_end, end, end is not None and end >= AS_OF


def flatten_subject_sittings(tables):
    responses = [
        r for r in distinct(tables) if (r.category, r.http_status) == ("gradings", 200)
    ]
    for (student, plan), r in newest(
        responses, lambda row: (row.student_id, row.plan_id), order
    ).items():
        for subject_no, subject in enumerate(
            member(parse(r.body), "asignaturas", list) or []
        ):
            subject_fields = member(subject, "codigo", str), member(
                subject, "numeroMatriculas", int
            )
            for sitting_no, sitting in enumerate(
                member(subject, "convocatorias", list) or []
            ):
                if isinstance(sitting, dict) and student is not None:
                    grade = member(sitting, "nota", int, float)
                    sitting_fields = member(sitting, "anyoAcademico", str), (
                        None if grade is None else float(grade)
                    )
                    yield r.response_id, subject_no, sitting_no, student, plan, *subject_fields, *sitting_fields


def payload_field_profile(tables):
    json_types = {
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
        list: "array",
        dict: "object",
    }
    occurrences = [
        ((r.category, key, json_types.get(type(value), "null")), r)
        for r in distinct(tables)
        if ok(r.http_status)
        for item in filter_json_objects(parse(r.body))
        + filter_json_objects([parse(r.body)])
        for key, value in item.items()
    ]
    for field, rows in group_by(occurrences, lambda row: row[0]).items():
        timestamps = [r.requested_at for _, r in rows]
        yield *field, len(rows), len({r.response_id for _, r in rows}), min(
            timestamps
        ), max(timestamps)


def count_errors(rows):
    return sum(not ok(row.http_status) for row in rows), sum(
        row.http_status == 429 for row in rows
    )


def service_health_daily(tables):
    for key, rows in group_by(
        distinct(tables),
        lambda r: (r.category, micros_to_datetime(r.requested_at).date()),
    ).items():
        latencies = sorted(drop_nulls(row.latency_ms for row in rows))
        p95 = latencies[-(-95 * len(latencies) // 100) - 1] if latencies else None
        calls = {row.call_id for row in rows}
        students = {row.student_id for row in rows} - {None}
        retries = sum(row.attempt > 1 for row in rows)
        yield *key, len(rows), len(calls), len(students), retries, *count_errors(
            rows
        ), mean(latencies), p95


def service_error_windows_stream(tables):
    slide = 900 * MICROS_PER_SECOND
    windowed = [
        ((r.category, (r.requested_at // slide - n) * slide), r)
        for r in distinct(tables)
        for n in range(4)
    ]
    for window, rows in group_by(windowed, lambda row: row[0]).items():
        failures, throttled = count_errors([r for _, r in rows])
        yield *window, len(rows), failures, throttled, failures / len(rows)
