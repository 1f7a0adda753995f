"""Render service request templates for each student."""

import re
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from vivabench.functions.sql import to_utc, listed, literal
from vivabench.functions.text import escape_json_string
from vivabench.operators.lookups import plan_lookups
from vivabench.operators.services import Endpoint, Service

# Start date for student session requests, and the lookahead window for event requests.
FROM_DATE = "2022-01-21 00:00:00.000"
HORIZON = timedelta(days=7)

MAX_CATALOG_ROWS = 1000


def read_catalog(catalog: DataFrame) -> dict[str, Endpoint]:
    """Collect endpoints by category. The catalog is configuration, so exceeding ``MAX_CATALOG_ROWS`` is an error."""
    rows = catalog.selectExpr(
        "category", *[field.name for field in fields(Endpoint)]
    ).take(MAX_CATALOG_ROWS + 1)
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"A service catalog has at most {MAX_CATALOG_ROWS} rows.")
    return {category: Endpoint(*endpoint_values) for category, *endpoint_values in rows}


def resolve_endpoints(
    services: Sequence[Service], catalog: dict[str, Endpoint]
) -> dict[str, Endpoint]:
    """Return each service's endpoint, falling back to the catalog if the service does not define one."""
    endpoints = {
        service.category: service.endpoint or catalog.get(service.category)
        for service in services
    }
    if missing := [
        category for category, endpoint in endpoints.items() if endpoint is None
    ]:
        raise ValueError(f"No endpoint is known for {missing}.")
    return endpoints


def render_requests(
    lookups: DataFrame,
    endpoints: dict[str, Endpoint],
    as_of: datetime,
    from_date: str = FROM_DATE,
) -> DataFrame:
    """Add ``http_method``, ``url``, ``plan_url``, ``request_body`` and ``auth_header`` to each lookup.

    ``lookups`` must have ``category``, ``student_id`` and ``plan_json``. Body templates are split on placeholders once,
    so each body is a plain concatenation and substituted values are never rescanned for placeholders.
    """
    end_date = f"{to_utc(as_of) + HORIZON:%Y-%m-%dT%H:%M:%SZ}"
    substitutions = {
        "{id}": "_json_id",
        "{plan}": "coalesce(plan_json, 'null')",
        "{from_date}": literal(from_date),
    }
    placeholder_pattern = re.compile(f"({'|'.join(map(re.escape, substitutions))})")

    def render_url(template: str) -> str:
        return f"replace(replace({literal(template)}, '{{id}}', student_id), '{{end_date}}', '{end_date}')"

    def render_body(template: str) -> str:
        return f"concat({listed(substitutions.get(token) or literal(token) for token in placeholder_pattern.split(template))})"

    def build_case_expr(field_name: str, render=literal) -> str:
        values = {
            category: getattr(endpoint, field_name)
            for category, endpoint in endpoints.items()
        }
        cases = [
            f"WHEN {literal(name)} THEN {render(value)}"
            for name, value in values.items()
            if value is not None
        ]
        return f"CASE category {' '.join(cases)} END" if cases else "STRING(NULL)"

    return lookups.selectExpr(
        "*", f"{escape_json_string('student_id')} AS _json_id"
    ).selectExpr(
        "* EXCEPT (_json_id)",
        f"{build_case_expr('http_method')} AS http_method",
        f"{build_case_expr('url_template', render_url)} AS url",
        f"{build_case_expr('plan_url_template', render_url)} AS plan_url",
        f"{build_case_expr('body_template', render_body)} AS request_body",
        f"{build_case_expr('auth_header')} AS auth_header",
    )


def build_catalog_requests(
    students: DataFrame,
    responses: DataFrame,
    catalog: dict[str, Endpoint],
    as_of: datetime,
) -> DataFrame:
    """Build a request for each catalog service and student, using study plans from the response log."""
    services = [
        Service(name, needs_plan="{plan}" in (entry.body_template or ""))
        for name, entry in catalog.items()
    ]
    return render_requests(plan_lookups(students, responses, services), catalog, as_of)
