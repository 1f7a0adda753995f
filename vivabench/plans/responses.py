"""Queries on the full service response log, with no cohort filter."""

from pyspark.sql import DataFrame, SparkSession

from vivabench.jobs.qualify import run_calls
from vivabench.operators import responses, service_health
from vivabench.plans.lookups import AS_OF
from vivabench.sources.tables import read_table


def _read_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_responses")


def lookup_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each logged call after up to two retries, including failed calls."""
    return run_calls(_read_response_log(spark, data_dir))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as failed, unparseable, empty, hollow (no meaningful values) or populated."""
    return responses.classify(
        read_table(spark, data_dir, "service_responses", costly=True)
    )


def normalize_course_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested course lists of all responses into one table with UTC end times."""
    return responses.extract_course_ends(_read_response_log(spark, data_dir), AS_OF)


def flatten_subject_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each student's latest grades into rows, as ground truth for answers about grades."""
    return responses.extract_subject_sittings(_read_response_log(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types each schemaless service returns, with first-seen and last-seen times."""
    return responses.profile_fields(_read_response_log(spark, data_dir))


def service_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily traffic, retries, failures and latency per service, to tell outages from missing student data."""
    return service_health.summarize_daily_health(_read_response_log(spark, data_dir))


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students with a response from each service, per month and overall."""
    return service_health.estimate_distinct_students(
        _read_response_log(spark, data_dir)
    )


def approx_service_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's median and tail latency, for tuning timeouts and request rates."""
    return service_health.estimate_latency_quantiles(
        _read_response_log(spark, data_dir)
    )
