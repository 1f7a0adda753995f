"""Queries on the paginated record service and the record table."""

from pyspark.sql import DataFrame, SparkSession

from vivabench.jobs import ingest
from vivabench.operators import cohorts, coverage, pages, record_stats, records
from vivabench.operators.identities import link_identities
from vivabench.sources.tables import read_table, read_tables
from vivabench.storage import materialize, scratch

# Pages starting at or beyond this offset are not loaded.
RECORD_CAP = 2_000_000


def _scan_record_pages(spark: SparkSession, data_dir: str) -> ingest.Scan:
    return ingest.scan_pages(
        spark, read_table(spark, data_dir, "record_pages"), RECORD_CAP
    )


def ingest_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records from the page log and return the updated record table."""
    page_log_df, existing_df = read_tables(
        spark, data_dir, "record_pages", "student_records"
    )
    return ingest.load_records(
        spark, page_log_df, scratch(spark), RECORD_CAP, initial=existing_df
    ).records


def ingest_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page log into a student directory (one row per student) using a custom schema and key."""
    page_log_df = read_table(spark, data_dir, "record_pages")
    return ingest.load_records(
        spark, page_log_df, scratch(spark), RECORD_CAP, schema=records.STUDENT_DIRECTORY
    ).records


def scan_record_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each load reads before stopping at a failed, empty or partial page, or at the record cap."""
    return ingest.publish_scan(
        _scan_record_pages(spark, data_dir), scratch(spark)
    ).pages


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the scanned pages, typed, cleaned and timestamped."""
    return records.get_valid_records(
        _scan_record_pages(spark, data_dir).validated()
    ).drop("load_id", "page_offset")


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected records and their invalid fields, so they can be fixed at the source."""
    return ingest.publish_quarantine(
        _scan_record_pages(spark, data_dir), scratch(spark)
    ).drop("load_id", "page_offset")


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upsert action for each record id, with its old and new status."""
    incoming_df = records.arrivals(_scan_record_pages(spark, data_dir).validated())
    return records.build_change_log(
        read_table(spark, data_dir, "student_records"), incoming_df
    ).selectExpr(
        "* EXCEPT (old, new)",
        "old.estado_display_name AS old_status",
        "new.estado_display_name AS new_status",
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's requests, record counts, throughput, stop reason and resume offset."""
    return ingest.publish_audit(_scan_record_pages(spark, data_dir), scratch(spark))


def paging_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each load for pagination drift at the source, which duplicates some records and may skip others."""
    scan = _scan_record_pages(spark, data_dir).stored()
    return pages.audit_overlaps(
        scan.outcomes, records.get_valid_records(scan.validated())
    )


def paging_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each load's offset coverage to find clients whose page requests overlap or leave gaps."""
    return coverage.audit_requests(read_table(spark, data_dir, "record_pages"))


def page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges still to be fetched: those below each load's total that none of its pages cover."""
    return coverage.find_log_gaps(
        read_table(spark, data_dir, "record_pages"), RECORD_CAP
    )


def latest_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare table statistics before and after the latest load, which runs separately and reads only its own keys."""
    page_log_df, existing_df = read_tables(
        spark, data_dir, "record_pages", "student_records"
    )
    latest_load_id = page_log_df.selectExpr(
        "max(struct(fetched_at, fetch_id, load_id)).load_id"
    ).first()[0]
    target = scratch(spark)
    report_before = ingest.load_records(
        spark,
        page_log_df.filter(page_log_df.load_id != latest_load_id),
        target,
        RECORD_CAP,
        initial=existing_df,
    ).report
    report_after = ingest.load_records(
        spark,
        page_log_df.filter(page_log_df.load_id == latest_load_id),
        target,
        RECORD_CAP,
    ).report
    return record_stats.compare_reports(report_before, report_after)


def record_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records and distinct students."""
    return record_stats.totals(read_table(spark, data_dir, "student_records"))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records by status."""
    return record_stats.count_by_status(read_table(spark, data_dir, "student_records"))


def daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records by load day over the table's full history, to show data freshness."""
    return record_stats.count_by_load_day(
        read_table(spark, data_dir, "student_records")
    )


def recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records for each of the five most recent load days."""
    return record_stats.get_latest_load_days(
        read_table(spark, data_dir, "student_records")
    )


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured cohort query and return one student id per matching record."""
    return cohorts.run_cohort_query(read_table(spark, data_dir, "student_records"))


def cohort_changes_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students added to or removed from the cohort by the load."""
    columns = (
        "id_ref_integracion_alumno",
        "estado_display_name",
        "id_ref_tipo_estudio",
    )
    projection = (
        "key",
        f"struct({', '.join(f'record.{column}' for column in columns)}) AS record",
        *records.ARRIVAL_ORDER,
    )
    existing_df = read_table(spark, data_dir, "student_records")
    incoming_df = materialize(
        records.arrivals(_scan_record_pages(spark, data_dir).validated()).selectExpr(
            *projection
        )
    )
    upserted_df = records.upsert(
        records.as_arrivals(existing_df).selectExpr(*projection), incoming_df
    )
    return cohorts.find_cohort_changes(
        existing_df.select(*columns), upserted_df.select("record.*")
    )


def link_student_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each student id to a person by linking shared identity documents."""
    return link_identities(read_table(spark, data_dir, "student_records"))
