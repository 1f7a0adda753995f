"""Join cohort students to their latest service responses and evaluate the results."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from vivabench.functions import payloads
from vivabench.functions.json_values import DOCUMENT, IS_JSON, Json, parse_json
from vivabench.functions.sql import (
    array_literal,
    to_comma_separated,
    with_pushdown_barrier,
    listed,
    literal,
    is_in,
)
from vivabench.functions.statuses import UNFOLLOWED_REDIRECT, is_retryable, succeeded
from vivabench.functions.times import add_seconds
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import latest, add_row_numbers
from vivabench.operators.semi_join import prefilter_by_keys
from vivabench.operators.services import ALL_SERVICES, Service
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize

PLAN_CATEGORY = "plan"
RESPONSE_ORDER = ("requested_at", "response_id")

# Lookup funnel stages, ordered from the earliest drop-off to success.
STAGES = ("not_asked", "failed", "unreadable", "without_data", "qualified")

_RESPONSE_COLUMNS = ("response_id", "requested_at", "http_status", "error_text", "body")


def with_plans(students: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each student's study plan, as ``plan_id`` and ``plan_json``, from their latest plan response."""
    return _with_plans(*prefilter_by_keys(students, responses, "student_id"))


def _with_plans(students: DataFrame, responses: DataFrame) -> DataFrame:
    plan_responses = responses.filter(f"category = '{PLAN_CATEGORY}'").selectExpr(
        "student_id", *_RESPONSE_COLUMNS
    )
    joined = students.join(
        latest(plan_responses, ["student_id"], RESPONSE_ORDER), "student_id", "left"
    )
    plan = Json("_plan")
    return (
        parse_json(joined, f"IF({succeeded('http_status')}, body, NULL)")
        .selectExpr(
            "*",
            f"{with_pushdown_barrier(payloads.extract_first_plan(DOCUMENT))} AS _plan",
        )
        .selectExpr(
            *students.columns,
            "response_id AS plan_response_id",
            f"{payloads.id_to_text(plan)} AS plan_id",
            f"{payloads.id_to_json(plan)} AS plan_json",
        )
    )


def plan_lookups(
    students: DataFrame, responses: DataFrame, services: Sequence[Service]
) -> DataFrame:
    """Return one row per student and service. Plan columns are populated only for services that need a plan.

    If ``students`` has a ``cohorts`` map, only the services in that map are included, each with its ``cohort_rows``.
    """
    return _plan_lookups(
        *prefilter_by_keys(students, responses, "student_id"), services
    )


def _plan_lookups(
    students: DataFrame, responses: DataFrame, services: Sequence[Service]
) -> DataFrame:
    base_columns = [column for column in students.columns if column != "cohorts"]
    categories = f"explode(CAST({array_literal(service.category for service in services)} AS ARRAY<STRING>)) AS category"
    if "cohorts" in students.columns:
        categories = "explode(cohorts) AS (category, cohort_rows)"
    if not any(service.needs_plan for service in services):
        return students.selectExpr(
            *base_columns,
            categories,
            "STRING(NULL) AS plan_id",
            "STRING(NULL) AS plan_json",
        )
    plan_exprs = [
        f"IF({_needs_plan(services)}, {column}, NULL) AS {column}"
        for column in ("plan_id", "plan_json")
    ]
    lookups = _with_plans(students, responses).selectExpr(
        *base_columns, categories, "plan_id", "plan_json"
    )
    return lookups.selectExpr("* EXCEPT (plan_id, plan_json)", *plan_exprs)


def filter_students_needing_plan(
    students: DataFrame, services: Sequence[Service]
) -> DataFrame:
    """Return the ids of students for whom ``plan_lookups`` needs a plan, assuming at least one service needs one."""
    if "cohorts" in students.columns:
        students = students.filter(
            f"exists(map_keys(cohorts), category -> {_needs_plan(services)})"
        )
    return students.select("student_id")


def _needs_plan(services: Sequence[Service]) -> str:
    return is_in(
        "category", [service.category for service in services if service.needs_plan]
    )


def _plan_key(services: Sequence[Service]) -> str:
    """Build SQL for a null-safe ``plan_id`` join key, which is empty if the plan is missing or not required."""
    return (
        f"IF({_needs_plan(services)} AND plan_id IS NOT NULL, concat('=', plan_id), '')"
    )


def get_latest_responses(
    students: DataFrame,
    responses: DataFrame,
    services: Sequence[Service] = ALL_SERVICES,
) -> DataFrame:
    """Return the latest response per student and service, including failures, or nulls if there is none.

    ``students`` must have one row per ``student_id``. Services that need a plan only consider responses for the
    student's current plan, using a null-safe comparison.

    Other students' responses are filtered out at the scan. The rest are deduplicated to one row per lookup before
    the join, which handles skew from heavily used accounts. The join uses the same keys as the deduplication, so
    only the cohort's response bodies are shuffled, in a single shuffle for all services.
    """
    students, responses = prefilter_by_keys(students, responses, "student_id")
    plan_key = f"{_plan_key(services)} AS _plan_key"
    use_single_key = len(services) == 1 and not services[0].needs_plan
    join_keys = (
        ["student_id"] if use_single_key else ["student_id", "category", "_plan_key"]
    )
    filtered = responses.filter(
        is_in("category", [service.category for service in services])
    )
    latest_responses = latest(
        filtered.selectExpr("*", plan_key).selectExpr(*join_keys, *_RESPONSE_COLUMNS),
        join_keys,
        RESPONSE_ORDER,
    )
    lookups = _plan_lookups(students, responses, services).selectExpr("*", plan_key)
    # Use a sort-merge join: the responses are already sorted by the join keys. Broadcasting them would concentrate
    # all parsing in the few tasks that hold the narrow lookup rows.
    return lookups.join(latest_responses.hint("merge"), join_keys, "left").drop(
        "_plan_key"
    )


def judge(
    latest_responses: DataFrame, services: Sequence[Service], as_of: datetime
) -> DataFrame:
    """Add each lookup's ``match_count`` and ``stage`` (one of ``STAGES``), parsing each response body once."""
    accepted = _is_accepted(services)
    match_count = _match_count(services, as_of)
    stage = f"""CASE WHEN match_count > 0 THEN 'qualified' WHEN {IS_JSON} THEN 'without_data'
        WHEN response_id IS NULL THEN 'not_asked' WHEN {accepted} THEN 'unreadable' ELSE 'failed' END"""
    return (
        parse_json(latest_responses, f"IF({accepted}, body, NULL)")
        .selectExpr("*", f"{with_pushdown_barrier(match_count)} AS match_count")
        .selectExpr("*", f"{stage} AS stage")
    )


def _is_accepted(services: Sequence[Service]) -> str:
    status_accepted = _case_by_service(
        services, lambda service: service.accepts("http_status"), "false"
    )
    return f"({status_accepted} AND NOT error_text <=> '{UNFOLLOWED_REDIRECT}')"


def _match_count(services: Sequence[Service], as_of: datetime) -> str:
    matches = _case_by_service(
        services, lambda service: service.matches(DOCUMENT, as_of), "0"
    )
    return f"IF({IS_JSON}, coalesce(BIGINT({matches}), 0), 0)"


def _case_by_service(
    services: Sequence[Service], rule: Callable[[Service], str], otherwise: str
) -> str:
    """Build a CASE expression that applies each row's service rule. Services with identical rules share a branch."""
    categories = defaultdict(list)
    for service in services:
        categories[rule(service)].append(service.category)
    branches = " ".join(
        f"WHEN {is_in('category', names)} THEN {sql}"
        for sql, names in categories.items()
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def evaluate_lookups(
    students: DataFrame,
    responses: DataFrame,
    services: Sequence[Service],
    as_of: datetime,
) -> DataFrame:
    """Evaluate the lookup for each student and service. Failed lookups retain their status and error."""
    evaluated = judge(
        get_latest_responses(students, responses, services), services, as_of
    )
    return evaluated.selectExpr(
        f"* EXCEPT ({DOCUMENT.variant}, plan_json, body)", "body AS payload"
    )


def qualified(lookups: DataFrame) -> DataFrame:
    """Return the lookups with at least one match, which qualify the student for testing the service."""
    return lookups.filter("match_count > 0")


def build_test_case_lists(
    qualified_lookups: DataFrame,
    eligible_records: DataFrame,
    services: Sequence[Service] = ALL_SERVICES,
) -> DataFrame:
    """Build each service's test cases, numbered by ``position`` in cohort record order.

    A qualified student appears once per eligible record or, for subject-based services, once per record and matching
    subject. Categories outside ``services`` are dropped. Cases are returned as rows, never collected into an array.
    Records with a null id sort first.
    """
    is_per_match = is_in(
        "category", [service.category for service in services if service.case_per_match]
    )
    service_lookups = qualified_lookups.filter(
        is_in("category", [service.category for service in services])
    )
    records = eligible_records.selectExpr("student_id", "id AS record_id")
    cases = salted_join(
        records, service_lookups, ["student_id"], spread_by=["record_id"]
    ).selectExpr(
        "category",
        "record_id",
        f"explode(sequence(1L, IF({is_per_match}, match_count, 1))) AS match_no",
        "student_id",
        "response_id",
    )
    numbered = add_row_numbers(
        materialize(cases),
        ["category"],
        ["record_id", "student_id", "match_no"],
        "position",
    )
    return numbered.selectExpr(
        "category", "position", "student_id", "record_id", "match_no", "response_id"
    )


def get_lookup_details(
    students: DataFrame, responses: DataFrame, service: Service, as_of: datetime
) -> DataFrame:
    """Return one row per student with the service's detail columns, or a service-specific ``problem`` label."""
    stage_labels = {stage: stage for stage in STAGES[:-1]} | dict(
        service.problems or {}
    )
    problems = listed(
        f"{literal(stage)}, {literal(label)}" for stage, label in stage_labels.items()
    )
    details = service.details(DOCUMENT) if service.details else {"payload": "body"}
    return judge(
        get_latest_responses(students, responses, [service]), [service], as_of
    ).selectExpr(
        "student_id",
        "response_id",
        f"try_element_at(map({problems}), stage) AS problem",
        *[
            f"IF(match_count > 0, {value}, NULL) AS {column}"
            for column, value in details.items()
        ],
    )


def compute_funnel(lookups: DataFrame) -> DataFrame:
    """Count the students per service, in total and by final stage."""
    stage_counts = {stage: f"count_if(stage = '{stage}')" for stage in STAGES}
    return summarize(lookups, ["category"], students="count(1)", **stage_counts)


def compute_service_coverage(lookups: DataFrame) -> DataFrame:
    """List the services each student account can and cannot test. Expects one row per student and service."""
    return summarize(
        lookups,
        ["student_id"],
        category_count="INT(count_if(match_count > 0))",
        covered=to_comma_separated("collect_list(IF(match_count > 0, category, NULL))"),
        uncovered=to_comma_separated(
            "collect_list(IF(match_count > 0, NULL, category))"
        ),
    )


def find_changes_since(
    students: DataFrame,
    responses: DataFrame,
    services: Sequence[Service],
    since: datetime,
    as_of: datetime,
) -> DataFrame:
    """Return the qualifications 'gained' or 'lost' between the state at ``since`` and the current state.

    The response log is scanned once and reduced to each lookup's latest response on either side of ``since``.
    """
    students, responses = prefilter_by_keys(students, responses, "student_id")
    required_services = [*services, Service(PLAN_CATEGORY)]
    filtered = responses.filter(
        is_in("category", [service.category for service in required_services])
    ).selectExpr(
        "*",
        f"{_plan_key(services)} AS asked_for",
        f"requested_at >= {literal(since)} AS is_recent",
    )
    lookup_keys = ["student_id", "category", "asked_for"]
    latest_responses = latest(filtered, [*lookup_keys, "is_recent"], RESPONSE_ORDER)
    plan = f"IF(category = '{PLAN_CATEGORY}', {payloads.extract_first_plan(DOCUMENT)}, NULL)"
    # An older response counts toward the previous state (change = -1), and toward the current one unless superseded.
    previous_match_count = f"IF(is_recent, NULL, {_match_count(services, since)})"
    evaluated = (
        parse_json(
            latest_responses, f"IF({_is_accepted(required_services)}, body, NULL)"
        )
        .selectExpr("*", f"{with_pushdown_barrier(plan)} AS _plan")
        .selectExpr(
            *lookup_keys,
            "is_recent",
            "response_id",
            f"{payloads.id_to_text(Json('_plan'))} AS plan_id",
            f"stack(2, -1, {previous_match_count}, 1, {_match_count(services, as_of)}) AS (change, match_count)",
        )
        .filter("match_count IS NOT NULL")
        .repartition("student_id")
        .join(students, "student_id", "left_semi")
    )
    snapshots = latest(evaluated, [*lookup_keys, "change"], ["is_recent"]).selectExpr(
        "* EXCEPT (plan_id)",
        "max(plan_id) OVER (PARTITION BY student_id, change) AS plan_id",
    )
    changes = summarize(
        qualified(snapshots).filter(f"asked_for = {_plan_key(services)}"),
        ["category", "student_id"],
        movement="CASE sum(change) WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' END",
        response_id="max(response_id)",
        match_count="max(match_count)",
    )
    return changes.filter("movement IS NOT NULL")


def backlog(
    latest_responses: DataFrame,
    as_of: datetime,
    max_age: timedelta | None = timedelta(days=30),
) -> DataFrame:
    """Return lookups that need a new request, with a ``reason``: 'missing', 'retry' or, given ``max_age``, 'stale'."""
    stale_cutoff = (
        "NULL"
        if max_age is None
        else add_seconds(literal(as_of), -max_age.total_seconds())
    )
    reason = f"""CASE WHEN response_id IS NULL THEN 'missing' WHEN {is_retryable("http_status")} THEN 'retry'
        WHEN requested_at < {stale_cutoff} THEN 'stale' END"""
    return latest_responses.selectExpr("*", f"{reason} AS reason").filter(
        "reason IS NOT NULL"
    )
