"""Declarative lookup service definitions. To add a lookup, define another ``Service`` instance."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from vivabench.functions import payloads
from vivabench.functions.json_values import Json
from vivabench.functions.statuses import exactly_ok, succeeded


@dataclass(frozen=True)
class Endpoint:
    """HTTP request configuration for a service.

    All templates support ``{id}``. URLs also support ``{end_date}``, and bodies ``{plan}`` and ``{from_date}``.
    ``auth_header`` is just the header name. Only the transport has access to its value.
    """

    http_method: str
    url_template: str
    body_template: str | None = None
    plan_url_template: str | None = None
    auth_header: str | None = None


def holds_data(payload: Json, as_of: datetime) -> str:
    """Return SQL for the default match rule: one match if the payload contains any meaningful data."""
    return f"INT({payloads.has_data(payload)})"


@dataclass(frozen=True)
class Service:
    """A lookup service and its response handling rules. Rules return SQL expression strings.

    ``accepts`` defines which HTTP statuses count as success. ``matches`` counts the payload items a test needs; a
    student qualifies with at least one match. ``needs_plan`` marks lookups that require the student's study plan, and
    ``case_per_match`` makes each match a separate test case. ``details`` derives additional columns from a qualifying
    payload, and ``problems`` maps lookup failure stages to custom labels. If ``endpoint`` is not set, it is read from
    the service catalog.
    """

    category: str
    matches: Callable[[Json, datetime], str] = holds_data
    accepts: Callable[[str], str] = succeeded
    needs_plan: bool = False
    case_per_match: bool = False
    endpoint: Endpoint | None = None
    details: Callable[[Json], Mapping[str, str]] | None = None
    problems: Mapping[str, str] | None = None


DEFAULT_SERVICES = (
    Service("virtual_sessions"),
    Service("students_groups"),
    Service("student_email"),
    Service("events"),
    Service("exams_registration"),
    Service("exams"),
    Service("mentors"),
    Service("tfe"),
)

ACKNOWLEDGEMENTS = Service(
    "acknowledgement",
    matches=lambda payload, as_of: payloads.count_recognised_subjects(payload),
    accepts=exactly_ok,
    needs_plan=True,
    case_per_match=True,
)
GRADINGS = Service(
    "gradings",
    matches=lambda payload, as_of: payloads.count_subjects_with_sitting(payload),
    accepts=exactly_ok,
    needs_plan=True,
    case_per_match=True,
)
TEACHING_START = Service("teaching_start", payloads.running_courses)

ALL_SERVICES = (*DEFAULT_SERVICES, ACKNOWLEDGEMENTS, GRADINGS, TEACHING_START)


def _loan_count_exprs(payload: Json) -> dict[str, str]:
    loans = payload["prestamos"].cast("ARRAY<STRUCT<devuelto: VARIANT>>")
    not_returned = f"NOT {Json('loan.devuelto').boolean}"
    return {
        "loans": f"BIGINT({payloads.count_where(loans, 'loan', 'loan IS NOT NULL')})",
        "open_loans": f"BIGINT({payloads.count_where(loans, 'loan', not_returned)})",
    }


# This service is not in the catalog and defines its own request, validation, transformation and error rules.
LIBRARY_LOANS = Service(
    "library_loans",
    matches=lambda payload, as_of: f"INT({payload['prestamos'].is_array})",
    endpoint=Endpoint(
        "GET", "https://library.invalid/loans/{id}", auth_header="X-Api-Key"
    ),
    details=_loan_count_exprs,
    problems={
        "not_asked": "missing",
        "failed": "http_error",
        "unreadable": "invalid",
        "without_data": "invalid",
    },
)


def get_services_by_category(*categories: str) -> tuple[Service, ...]:
    """Return the built-in services for the given categories, to run a subset of the lookups."""
    services_by_category = {service.category: service for service in ALL_SERVICES}
    if unknown := sorted(set(categories) - set(services_by_category)):
        raise ValueError(
            f"Unknown services {unknown}; choose from {sorted(services_by_category)}."
        )
    return tuple(
        services_by_category[category] for category in dict.fromkeys(categories)
    )
