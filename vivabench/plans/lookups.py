"""Queries that qualify cohort students against the lookup services."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vivabench.jobs import qualify
from vivabench.operators import lookups, panels, services
from vivabench.operators.cohorts import (
    OPEN_STUDIES,
    OPEN_STUDIES_QUERY,
    cohort,
    filter_eligible_records,
)
from vivabench.operators.service_requests import build_catalog_requests, read_catalog
from vivabench.plans.records import RECORD_CAP
from vivabench.sources.tables import read_table, read_tables
from vivabench.storage import scratch

# Reference timestamp for course and freshness checks, and the earlier baseline used to detect changes.
AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
BASELINE_AS_OF = datetime(2025, 12, 1, tzinfo=timezone.utc)

# Per-service overrides: final projects exist in two study types, graduates also have grades, and credit recognition
# requires at least two plans.
COHORT_QUERIES = {
    service.category: OPEN_STUDIES_QUERY for service in services.ALL_SERVICES
} | {
    "tfe": """SELECT "idRefIntegracionAlumno" FROM expedientes
        WHERE "estadoDisplayName" = 'ABIERTO' AND "idRefTipoEstudio" IN ('11', '12')""",
    "gradings": """SELECT "idRefIntegracionAlumno" FROM expedientes
        WHERE "estadoDisplayName" IN ('ABIERTO', 'TITULADO')""",
    "acknowledgement": """SELECT "idRefIntegracionAlumno" FROM expedientes
        GROUP BY "idRefIntegracionAlumno" HAVING count(DISTINCT "idRefPlan") >= 2""",
}

_MATCH_COLUMNS = ("student_id", "response_id", "match_count", "payload")


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "student_records", "service_responses")


def _get_qualified_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.qualified(
        qualify.look_up_cohort(*_read_inputs(spark, data_dir), AS_OF)
    )


def _published(
    spark: SparkSession,
    data_dir: str,
    chosen: Sequence[services.Service],
    rule: qualify.CohortRule = OPEN_STUDIES,
) -> DataFrame:
    """Run the qualification job and return the qualified students. The job also persists failed lookups."""
    return qualify.qualify_students(
        *_read_inputs(spark, data_dir), scratch(spark), AS_OF, chosen, rule
    ).qualified


def qualify_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualified students and their payloads for all eleven services, as stored by category."""
    qualified_df = _published(spark, data_dir, services.ALL_SERVICES)
    return qualified_df.selectExpr(
        "category", *_MATCH_COLUMNS, "record_count", "first_record_id"
    )


def qualify_configured_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualified students for each service, using per-service cohort queries."""
    qualified_df = _published(spark, data_dir, services.ALL_SERVICES, COHORT_QUERIES)
    return qualified_df.selectExpr("category", *_MATCH_COLUMNS, "cohort_rows")


def qualify_default_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students for whom any of the eight default lookups returns usable data."""
    qualified_df = _published(spark, data_dir, services.DEFAULT_SERVICES)
    return qualified_df.selectExpr("category", "student_id", "response_id", "payload")


def qualify_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students with a credit recognition entry in their current plan."""
    return _published(spark, data_dir, [services.ACKNOWLEDGEMENTS]).selectExpr(
        *_MATCH_COLUMNS, "plan_id"
    )


def qualify_gradings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students enrolled in a subject of their plan with an exam sitting in a current academic year."""
    return _published(spark, data_dir, [services.GRADINGS]).selectExpr(
        *_MATCH_COLUMNS, "plan_id"
    )


def qualify_teaching_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students with a course that has not yet ended."""
    return _published(spark, data_dir, [services.TEACHING_START]).selectExpr(
        *_MATCH_COLUMNS
    )


def group_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each service's ordered test case list: one per eligible record and, where applicable, matching subject."""
    eligible_df = filter_eligible_records(
        read_table(spark, data_dir, "student_records")
    )
    return lookups.build_test_case_lists(
        _get_qualified_students(spark, data_dir), eligible_df
    )


def ingest_then_qualify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record pages and return the qualified students, flagging those new to the cohort."""
    records_df, responses_df = _read_inputs(spark, data_dir)
    page_log_df = read_table(spark, data_dir, "record_pages")
    result = qualify.refresh_test_students(
        spark, page_log_df, responses_df, scratch(spark), AS_OF, records_df, RECORD_CAP
    )
    previous_cohort_df = cohort(records_df).selectExpr(
        "student_id", "true AS was_member"
    )
    return result.qualified.join(previous_cohort_df, "student_id", "left").selectExpr(
        "category",
        "student_id",
        "response_id",
        "match_count",
        "was_member IS NULL AS new_in_cohort",
    )


def render_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the HTTP method, URLs and request body for each catalog service and cohort student."""
    records_df, responses_df = _read_inputs(spark, data_dir)
    catalog = read_catalog(read_table(spark, data_dir, "service_catalog"))
    return build_catalog_requests(
        cohort(records_df), responses_df, catalog, AS_OF
    ).selectExpr(
        "category", "student_id", "http_method", "url", "plan_url", "request_body"
    )


def resolve_plan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each cohort student's study plan id, which the two dependent lookups require."""
    records_df, responses_df = _read_inputs(spark, data_dir)
    student_plans_df = lookups.with_plans(cohort(records_df), responses_df)
    return student_plans_df.selectExpr(
        "student_id", "plan_response_id AS response_id", "plan_id"
    )


def enrich_cohort_with_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cohort student to their current response from each service."""
    enriched_df = qualify.publish_responses(
        *_read_inputs(spark, data_dir), scratch(spark)
    )
    return enriched_df.selectExpr(
        "category",
        "student_id",
        "plan_id",
        "response_id",
        "requested_at",
        "http_status",
        "body",
    )


def custom_service_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each cohort student's library loans using a service defined with custom rules."""
    return qualify.look_up_details(
        *_read_inputs(spark, data_dir), AS_OF, services.LIBRARY_LOANS
    )


def qualification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down cohort drop-off per service: never requested, failed, unparseable or no matching data."""
    return lookups.compute_funnel(
        qualify.look_up_cohort(*_read_inputs(spark, data_dir), AS_OF)
    )


def student_service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which services can and cannot be tested with each cohort student's account."""
    return lookups.compute_service_coverage(
        qualify.look_up_cohort(*_read_inputs(spark, data_dir), AS_OF)
    )


def qualification_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifications gained or lost between ``BASELINE_AS_OF`` and ``AS_OF``."""
    records_df, responses_df = _read_inputs(spark, data_dir)
    return lookups.find_changes_since(
        cohort(records_df), responses_df, services.ALL_SERVICES, BASELINE_AS_OF, AS_OF
    )


def lookup_refresh_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, retryable or stale lookups that the next run must request."""
    return qualify.publish_backlog(
        *_read_inputs(spark, data_dir), scratch(spark), AS_OF
    ).drop("plan_json")


def sample_test_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of five qualified students per service and study type."""
    eligible_df = filter_eligible_records(
        read_table(spark, data_dir, "student_records")
    )
    return panels.stratified_sample(
        _get_qualified_students(spark, data_dir), eligible_df
    )


def assign_students_to_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test question a student to impersonate who has data in the relevant service."""
    return panels.assign_students_round_robin(
        read_table(spark, data_dir, "test_questions"),
        _get_qualified_students(spark, data_dir),
    )


def covering_test_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a small roster covering every (service, university, study type) that has a qualified student."""
    eligible_df = filter_eligible_records(
        read_table(spark, data_dir, "student_records")
    )
    return panels.build_covering_roster(
        _get_qualified_students(spark, data_dir), eligible_df
    )
