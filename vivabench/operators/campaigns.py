"""Test campaign quality checks that show whether a release's results are reliable."""

from pyspark.sql import DataFrame

from vivabench.operators.grouping import summarize
from vivabench.operators.messages import IS_DELIVERED
from vivabench.operators.replies import (
    FULL_ANSWER_EXPR,
    get_answered_messages,
    outcomes,
)
from vivabench.operators.skew import salted_join


def compute_answer_consistency(messages: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the most common answer and its share for each question answered more than once in a release.

    A change between releases means little if a question's answers already vary within a release. Ties are broken by
    choosing the answer that sorts first.
    """
    group_keys = ["question_id", "release_no"]
    answered = get_answered_messages(
        messages.filter("question_id IS NOT NULL"), frames, group_keys
    )
    answer_counts = summarize(
        answered, [*group_keys, f"{FULL_ANSWER_EXPR} AS answer"], times="count(1)"
    )
    return summarize(
        answer_counts,
        group_keys,
        answers="sum(times)",
        different_answers="count(1)",
        usual_answer="min(struct(-times AS rarity, answer)).answer",
        usual_share="max(times) / sum(times)",
    ).filter("answers > 1")


def compute_question_bank_coverage(
    messages: DataFrame, frames: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count how often each bank question was asked in isolation and answered, with the latest release for each."""
    question_stats = summarize(
        outcomes(
            messages.filter("question_id IS NOT NULL"),
            frames,
            ["question_id", "release_no"],
        ),
        ["question_id"],
        asked="count(1)",
        answered="count_if(outcome = 'answered')",
        last_asked_release="max(release_no)",
        last_answered_release="max(IF(outcome = 'answered', release_no, NULL))",
    )
    question_bank = questions.selectExpr("question_id", "topic")
    return question_bank.join(question_stats, "question_id", "left").fillna(
        0, ["asked", "answered"]
    )


def summarize_impersonations(
    messages: DataFrame, questions: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count delivered messages per release and topic, by whether the impersonated student suited the question.

    ``questions`` holds the questions about a service, and ``lookups`` the cohort's evaluated lookups. Students are
    'fit' if they have data in that service, 'unfit' if they have none, and outside the cohort if there is no lookup
    result. Unless the student is fit, a poor answer may be caused by the test setup rather than the assistant.
    """
    sent = messages.filter(IS_DELIVERED).selectExpr(
        "message_id", "release_no", "question_id", "student_id"
    )
    topics = questions.selectExpr("question_id", "topic")
    sent_with_topics = salted_join(
        sent.distinct(), topics, ["question_id"], spread_by=["message_id"], census=sent
    )
    # Pre-aggregate so that a shared account contributes only one row per release and topic to the join.
    message_counts = summarize(
        sent_with_topics, ["release_no", "topic", "student_id"], messages="count(1)"
    )
    student_fit = lookups.selectExpr(
        "category AS topic", "student_id", "match_count > 0 AS is_fit"
    )
    return summarize(
        message_counts.join(student_fit, ["topic", "student_id"], "left"),
        ["release_no", "topic"],
        messages="sum(messages)",
        as_fit_student="sum(IF(is_fit, messages, 0))",
        as_unfit_student="sum(IF(NOT is_fit, messages, 0))",
        outside_cohort="sum(IF(is_fit IS NULL, messages, 0))",
    )
