"""End-to-end assistant test: qualify students, ask each question as an eligible student, and score the answers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from vivabench.jobs.converse import QuestionOutcomes, ask_question_bank
from vivabench.jobs.evaluate import (
    EvaluationResult,
    EvaluationModels,
    score_with_models,
)
from vivabench.jobs.qualify import QualificationResult, qualify_students
from vivabench.operators.panels import assign_students_round_robin
from vivabench.operators.replies import FULL_ANSWER_EXPR
from vivabench.operators.samples import TEXT_FIELDS
from vivabench.operators.services import ALL_SERVICES, Service
from vivabench.sources.chat import CONCURRENCY, LiveAssistant
from vivabench.sources.lookup_services import LookupServices
from vivabench.storage import Folder, VersionedOutput


@dataclass(frozen=True)
class CampaignResult:
    """Campaign output: one ``results`` row per question, the ``unscored`` answers, and the result of each step."""

    run: Folder
    results: DataFrame
    unscored: DataFrame
    qualification: QualificationResult
    asked: QuestionOutcomes
    evaluation: EvaluationResult


def run_campaign(
    question_bank: DataFrame,
    student_records: DataFrame,
    responses: DataFrame | LookupServices,
    assistant: LiveAssistant,
    models: EvaluationModels,
    output: str | Folder,
    as_of: datetime,
    services: Sequence[Service] = ALL_SERVICES,
    concurrency: int = CONCURRENCY,
) -> CampaignResult:
    """Ask every question in the bank and publish its assigned student, outcome, answer and scores.

    Each question is asked as a student who has data in the service for its topic, or without a student if none
    qualifies. Each step checkpoints its calls under ``output``, so a rerun retries only the incomplete ones.
    """
    root = Folder(question_bank.sparkSession, output)
    qualification = qualify_students(
        student_records, responses, root / "students", as_of, services
    )
    with VersionedOutput(root.spark, root).publish() as run:
        assignments = assign_students_round_robin(
            question_bank, qualification.qualified
        ).join(question_bank.drop("topic"), "question_id")
        questions = (run / "questions").write(assignments)
        question_outcomes = ask_question_bank(
            questions, assistant, root / "answers", concurrency
        )

        answer_expr = (
            f"IF(outcome = 'answered', {FULL_ANSWER_EXPR}, NULL) AS actual_response"
        )
        outcomes = question_outcomes.outcomes.selectExpr(
            "turn AS question_id", "outcome", answer_expr
        )
        answers = questions.join(outcomes, "question_id", "left")
        samples = (run / "samples").write(
            answers.select("question_id", *TEXT_FIELDS).dropna()
        )
        evaluation = score_with_models(
            samples, models, root / "models", run, ["question_id"]
        )

        outcome_expr = "coalesce(outcome, 'no_question') AS outcome"
        answers = answers.selectExpr(
            "question_id",
            "topic",
            "candidates",
            "student_id",
            outcome_expr,
            "actual_response",
        )
        results = (run / "results").write(
            answers.join(evaluation.scores, "question_id", "left")
        )
        unscored = (run / "unscored").write(
            results.filter("outcome = 'answered' AND integration_index IS NULL")
        )
    return CampaignResult(
        run, results, unscored, qualification, question_outcomes, evaluation
    )
