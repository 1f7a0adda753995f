"""Queries that audit the quality of test campaigns."""

from pyspark.sql import DataFrame, SparkSession

from vivabench.functions.sql import is_in
from vivabench.jobs.qualify import look_up_cohort
from vivabench.operators import campaigns
from vivabench.operators.services import ALL_SERVICES
from vivabench.plans.lookups import AS_OF
from vivabench.sources.tables import read_tables


def answer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how answers to a repeated question vary within a release, to distinguish flakiness from real changes."""
    return campaigns.compute_answer_consistency(
        *read_tables(spark, data_dir, "sent_messages", "chat_frames")
    )


def question_bank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how recently each question in the bank was asked and answered, to find coverage gaps."""
    return campaigns.compute_question_bank_coverage(
        *read_tables(spark, data_dir, "sent_messages", "chat_frames", "test_questions")
    )


def impersonation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions about each service that were asked while impersonating a student with data in it."""
    messages, questions = read_tables(
        spark, data_dir, "sent_messages", "test_questions"
    )
    lookups = look_up_cohort(
        *read_tables(spark, data_dir, "student_records", "service_responses"), AS_OF
    )
    service_questions = questions.filter(
        is_in("topic", [service.category for service in ALL_SERVICES])
    )
    return campaigns.summarize_impersonations(messages, service_questions, lookups)
