"""Tables derived from the response bodies in the response log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from vivabench.functions import payloads
from vivabench.functions.json_values import DOCUMENT, IS_JSON, Json, parse_json
from vivabench.functions.sql import literal
from vivabench.functions.statuses import succeeded
from vivabench.operators.grouping import summarize
from vivabench.operators.lookups import RESPONSE_ORDER
from vivabench.operators.ordering import latest
from vivabench.operators.services import ALL_SERVICES, GRADINGS, TEACHING_START, Service


def classify(
    responses: DataFrame, services: Sequence[Service] = ALL_SERVICES
) -> DataFrame:
    """Assign each response a ``verdict``: 'no_reply', 'http_error', 'bad_json', 'empty', 'hollow' or 'meaningful'.

    Bodies are classified map-side, so deduplication only shuffles the verdicts.
    """
    is_accepted = succeeded("http_status")
    for service in services:
        if service.accepts is not succeeded:
            is_accepted = f"IF(category = {literal(service.category)}, {service.accepts('http_status')}, {is_accepted})"
    verdict_expr = f"""CASE WHEN http_status IS NULL THEN 'no_reply' WHEN NOT {is_accepted} THEN 'http_error'
        WHEN NOT {IS_JSON} THEN 'bad_json' WHEN {payloads.has_data(DOCUMENT)} THEN 'meaningful'
        WHEN {payloads.is_empty(DOCUMENT)} THEN 'empty' ELSE 'hollow' END"""
    parsed = parse_json(responses, f"IF({is_accepted}, body, NULL)")
    return parsed.selectExpr(
        "response_id", "category", "student_id", f"{verdict_expr} AS verdict"
    ).distinct()


def extract_course_ends(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per course in each successful teaching response, with its UTC end time and ``running`` flag."""
    successful = responses.filter(
        f"category = '{TEACHING_START.category}' AND {TEACHING_START.accepts('http_status')}"
    )
    courses_expr = f"posexplode({payloads.extract_course_end_dates(DOCUMENT)}) AS (course_no, raw_end)"
    return (
        parse_json(
            successful.selectExpr("response_id", "student_id", "body").distinct(),
            "body",
        )
        .selectExpr("response_id", "student_id", courses_expr)
        .selectExpr(
            "response_id",
            "course_no",
            "student_id",
            "raw_end",
            f"{payloads.course_end('raw_end')} AS course_end",
        )
        .selectExpr("*", f"(course_end >= {literal(as_of)}) IS TRUE AS running")
    )


def extract_subject_sittings(responses: DataFrame) -> DataFrame:
    """Return one row per exam sitting in the latest successful grade payload for each student and plan."""
    successful = responses.filter(
        f"category = '{GRADINGS.category}' AND {GRADINGS.accepts('http_status')} AND student_id IS NOT NULL"
    )
    subjects_expr = DOCUMENT["asignaturas"].cast(
        "ARRAY<STRUCT<codigo: BINARY, numeroMatriculas: VARIANT, "
        "convocatorias: ARRAY<STRUCT<anyoAcademico: BINARY, nota: VARIANT>>>>"
    )
    return (
        parse_json(
            latest(successful, ["student_id", "plan_id"], RESPONSE_ORDER), "body"
        )
        .selectExpr(
            "response_id",
            "student_id",
            "plan_id",
            f"posexplode({subjects_expr}) AS (subject_no, subject)",
        )
        .selectExpr("* EXCEPT (subject)", "subject.*")
        .selectExpr(
            "* EXCEPT (convocatorias)",
            "posexplode(convocatorias) AS (sitting_no, sitting)",
        )
        .filter("sitting IS NOT NULL")
        .selectExpr(
            "response_id",
            "subject_no",
            "sitting_no",
            "student_id",
            "plan_id",
            "STRING(codigo) AS subject_code",
            f"{Json('numeroMatriculas').integer} AS enrolments",
            "STRING(sitting.anyoAcademico) AS academic_year",
            f"{Json('sitting.nota').number} AS grade",
        )
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return object and response counts, and first and last seen times, per service, top-level key and JSON type.

    A response's objects are its body, or the direct elements of an array body. The first occurrence in each response
    is flagged while exploding, so the aggregation needs no second shuffle to count distinct response ids.
    """
    successful = responses.filter(succeeded("http_status")).selectExpr(
        "response_id", "category", "requested_at", "body"
    )
    objects_expr = f"coalesce({DOCUMENT.cast('ARRAY<MAP<STRING, VARIANT>>')}, array({DOCUMENT.members}))"
    fields_expr = f"""sort_array(flatten(transform(filter({objects_expr}, item -> item IS NOT NULL),
        item -> transform(map_entries(item),
            member -> struct(member.key AS field_name, {Json("member.value").kind} AS json_type)))))"""
    flagged_fields_expr = """transform(found, (field, place) ->
        struct(field.field_name, field.json_type, NOT field <=> get(found, place - 1) AS is_first))"""
    occurrences = (
        parse_json(successful.distinct(), "body")
        .selectExpr("category", "requested_at", f"{fields_expr} AS found")
        .selectExpr(
            "category",
            "requested_at",
            f"inline({flagged_fields_expr}) AS (field_name, json_type, is_first)",
        )
    )
    return summarize(
        occurrences,
        ["category", "field_name", "json_type"],
        occurrences="count(1)",
        responses="count_if(is_first)",
        first_seen="min(requested_at)",
        last_seen="max(requested_at)",
    )
