"""Find the students who qualify as test cases for each service."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vivabench.jobs.ingest import load_records, read_records
from vivabench.operators import lookups
from vivabench.operators.cohorts import OPEN_STUDIES, cohort, build_configured_cohorts
from vivabench.operators.service_health import LOOKUP_RETRIES, get_call_outcomes
from vivabench.operators.services import ALL_SERVICES, Service
from vivabench.sources.lookup_services import LookupServices
from vivabench.sources.record_service import RecordService
from vivabench.storage import Folder, VersionedOutput, publish_table

# Selects the students to look up: one SQL predicate on the record table for all services, or a query per category.
CohortRule = str | Mapping[str, str]


@dataclass(frozen=True)
class QualificationResult:
    """The qualified students with their payloads, and the failed lookups with their status and error."""

    run: Folder
    qualified: DataFrame
    failed: DataFrame


def resolve_response_log(
    source: DataFrame | LookupServices,
    students: DataFrame,
    as_of: datetime,
    services: Sequence[Service],
) -> DataFrame:
    """Return a given log unchanged, or run the students' pending lookups on live services and return the updated log."""
    return (
        source.refresh(students, services, as_of)
        if isinstance(source, LookupServices)
        else source
    )


def look_up_cohort(
    records: DataFrame,
    source: DataFrame | LookupServices,
    as_of: datetime,
    services: Sequence[Service] = ALL_SERVICES,
    cohort_rule: CohortRule = OPEN_STUDIES,
) -> DataFrame:
    """Evaluate the lookup for each cohort student and service. Failed lookups keep their status and error."""
    students = _students(records, cohort_rule, services)
    return lookups.evaluate_lookups(
        students,
        resolve_response_log(source, students, as_of, services),
        services,
        as_of,
    )


def look_up_details(
    records: DataFrame,
    source: DataFrame | LookupServices,
    as_of: datetime,
    service: Service,
    cohort_rule: CohortRule = OPEN_STUDIES,
) -> DataFrame:
    """Return each cohort student's lookup details for one service, using the columns and problem names it declares."""
    students = _students(records, cohort_rule, [service])
    return lookups.get_lookup_details(
        students,
        resolve_response_log(source, students, as_of, [service]),
        service,
        as_of,
    )


def run_calls(
    source: DataFrame | LookupServices,
    students: DataFrame | None = None,
    as_of: datetime | None = None,
    services: Sequence[Service] = ALL_SERVICES,
) -> DataFrame:
    """Return call outcomes after retries, including failures. Only live services need ``students`` and ``as_of``."""
    retries = None if isinstance(source, LookupServices) else LOOKUP_RETRIES
    return get_call_outcomes(
        resolve_response_log(source, students, as_of, services), retries
    )


def publish_responses(
    records: DataFrame, responses: DataFrame, output: str | Folder
) -> DataFrame:
    """Publish every cohort student joined to the latest response from each service."""
    return publish_table(
        lookups.get_latest_responses(cohort(records), responses).drop("plan_json"),
        output,
        "responses",
    )


def publish_backlog(
    records: DataFrame, responses: DataFrame, output: str | Folder, as_of: datetime
) -> DataFrame:
    """Publish the lookups that are due, in the schema that ``LookupServices.call`` expects."""
    due_lookups = lookups.backlog(
        lookups.get_latest_responses(cohort(records), responses), as_of
    )
    columns = (
        "category",
        "student_id",
        "plan_id",
        "plan_json",
        "requested_at",
        "reason",
    )
    return publish_table(due_lookups.selectExpr(*columns), output, "backlog")


def qualify_students(
    records: DataFrame,
    source: DataFrame | LookupServices,
    output: str | Folder,
    as_of: datetime,
    services: Sequence[Service] = ALL_SERVICES,
    cohort_rule: CohortRule = OPEN_STUDIES,
) -> QualificationResult:
    """Publish ``lookups/stage=qualified`` and ``lookups/stage=failed``, each with one folder per category."""
    results_df = look_up_cohort(records, source, as_of, services, cohort_rule).filter(
        "stage IN ('qualified', 'failed')"
    )
    with VersionedOutput(records.sparkSession, output).publish() as run:
        published_df = (run / "lookups").write(results_df, ["stage", "category"])
    return QualificationResult(
        run,
        published_df.filter("stage = 'qualified'"),
        published_df.filter("stage = 'failed'"),
    )


def refresh_test_students(
    spark: SparkSession,
    pages: DataFrame | RecordService,
    responses: DataFrame | LookupServices,
    output: str | Folder,
    as_of: datetime,
    initial: DataFrame | None = None,
    record_cap: int | None = None,
    services: Sequence[Service] = ALL_SERVICES,
    cohort_rule: CohortRule = OPEN_STUDIES,
) -> QualificationResult:
    """Load the pages into ``output/records``, then qualify the new cohort into ``output/qualified``.

    A load run gets a ``_QUALIFIED`` marker file once qualification completes. If the latest run has no marker, the job
    was interrupted between the two stages and resumes at qualification.
    """
    root = Folder(spark, output)
    load_run = VersionedOutput(spark, root / "records").latest()
    if load_run is None or (load_run / "_QUALIFIED").exists():
        load_run = load_records(spark, pages, root / "records", record_cap, initial).run
    records = read_records(spark, root / "records")
    result = qualify_students(
        records, responses, root / "qualified", as_of, services, cohort_rule
    )
    (load_run / "_QUALIFIED").touch()
    return result


def _students(
    records: DataFrame, rule: CohortRule, services: Sequence[Service]
) -> DataFrame:
    if isinstance(rule, str):
        return cohort(records, rule)
    if missing_categories := [
        service.category for service in services if service.category not in rule
    ]:
        raise ValueError(f"No cohort query is configured for {missing_categories}.")
    return build_configured_cohorts(
        records, {service.category: rule[service.category] for service in services}
    )
