"""SQL expressions that check whether a service's JSON payload contains the data a test needs."""

from collections.abc import Sequence
from datetime import datetime

from vivabench.functions.json_values import Json
from vivabench.functions.sql import literal, is_in
from vivabench.functions.text import WHITESPACE_PATTERN, has_content, escape_json_string
from vivabench.functions.times import parse_iso_timestamp

# Academic years whose exam sittings count as current.
CURRENT_YEARS = (
    "2024-2025",
    "2025-2026",
    "2026-2027",
    "2027-2028",
    "2028-2029",
    "2029-2030",
)

# Sentinel value the teaching service returns for a course without an end date.
NO_END_DATE = "0001-01-01T00:00:00"


def is_empty(payload: Json) -> str:
    """Check whether the payload is null, false, zero, "", [] or {}."""
    return f"""coalesce({payload.key_count} = 0, {payload.length} = 0, {payload.string} = '',
        {payload.cast("DOUBLE")} = 0, true)"""


def has_data(payload: Json) -> str:
    """Check whether the payload contains meaningful data; never null.

    Meaningful data is true, a non-zero number, an object with a populated member, an array containing such an object,
    or a non-blank string. A string that starts like a JSON object or array is treated as double-encoded JSON, and its
    decoded value is checked instead.
    """
    text = payload.string
    decoded_has_data = f"exists({Json.documents_in(text)}, inner_doc -> {_contains_populated_object(Json.document('inner_doc'))})"
    text_has_data = rf"IF({text} RLIKE r'\A{WHITESPACE_PATTERN}*[{{\[]', {decoded_has_data} IS TRUE, {has_content(text)})"
    return f"coalesce({_contains_populated_object(payload)}, {text_has_data}, {payload.cast('DOUBLE')} <> 0, false)"


def _contains_populated_object(payload: Json) -> str:
    """Check whether an object, or any object directly inside an array, has a populated member; null for other types."""
    member = Json("member")
    is_populated = f"""coalesce({member.length} > 0, {member.key_count} > 0, {has_content(member.string)},
        NOT {member.is_null})"""
    return f"""coalesce(
        exists(map_values({payload.members}), member -> {is_populated}),
        exists({payload.cast("ARRAY<MAP<STRING, VARIANT>>")},
            item -> exists(map_values(item), member -> {is_populated}) IS TRUE))"""


def count_where(array_expr: str, element_name: str, condition: str) -> str:
    """Count the array elements, each bound to ``element_name``, that match the condition; 0 for a null array."""
    return (
        f"coalesce(array_size(filter({array_expr}, {element_name} -> {condition})), 0)"
    )


def count_recognised_subjects(payload: Json) -> str:
    """Count the subjects that have a credit recognition entry, even a null or empty one."""
    subjects = payload["asignaturas"].cast("ARRAY<STRUCT<reconocimientos: VARIANT>>")
    return count_where(subjects, "subject", "subject.reconocimientos IS NOT NULL")


def count_subjects_with_sitting(
    payload: Json, years: Sequence[str] = CURRENT_YEARS
) -> str:
    """Count the subjects with an enrolment and an exam sitting in one of the given academic years."""
    subjects = payload["asignaturas"].cast(
        "ARRAY<STRUCT<numeroMatriculas: VARIANT, convocatorias: ARRAY<STRUCT<anyoAcademico: BINARY>>>>"
    )
    is_enrolled = f"{Json('subject.numeroMatriculas').number} > 0"
    has_sitting = f"exists(subject.convocatorias, sitting -> {is_in('STRING(sitting.anyoAcademico)', years)})"
    return count_where(subjects, "subject", f"{is_enrolled} AND {has_sitting}")


def extract_course_end_dates(payload: Json) -> str:
    """Extract each course's end date string, or null, in payload order.

    Courses are the objects in an array payload and the objects directly inside its nested arrays.
    """
    entry = Json("entry")
    course_schema = "STRUCT<C_dtFinCurso: BINARY>"
    courses = f"""flatten(transform({payload.elements},
        entry -> coalesce({entry.cast(f"ARRAY<{course_schema}>")}, array({entry.cast(course_schema)}))))"""
    return f"transform(filter({courses}, course -> course IS NOT NULL), course -> STRING(course.C_dtFinCurso))"


def course_end(end_date: str) -> str:
    """Parse a course end date as a timestamp; null if it is invalid or equals ``NO_END_DATE``."""
    return f"IF({end_date} = {literal(NO_END_DATE)}, NULL, {parse_iso_timestamp(end_date)})"


def running_courses(payload: Json, as_of: datetime) -> str:
    """Count the courses that end at or after ``as_of``."""
    return count_where(
        extract_course_end_dates(payload),
        "end_text",
        f"{course_end('end_text')} >= {literal(as_of)}",
    )


def extract_first_plan(payload: Json) -> str:
    """Extract the plan ID of the student's first academic record as a VARIANT; null if no record has a plan."""
    plan = Json("academic_record.idRefPlan")
    records = payload["expedientes"]
    has_any_plan = f"""exists({records.cast("ARRAY<STRUCT<idRefPlan: VARIANT>>")},
        academic_record -> {plan.string} <> '' OR {plan.integer} <> 0)"""
    return f"IF({has_any_plan}, {records[0]['idRefPlan'].cast('VARIANT')}, NULL)"


def id_to_text(value: Json) -> str:
    """Convert a string or integer ID to plain text; null for any other value."""
    return f"coalesce({value.string}, STRING({value.integer}))"


def id_to_json(value: Json) -> str:
    """Serialise a string or integer ID as JSON, preserving its type; JSON ``null`` for any other value."""
    return f"""coalesce(IF({value.string} IS NULL, STRING({value.integer}),
        concat('"', {escape_json_string(value.string)}, '"')), 'null')"""
