"""Select the qualified students that the tests impersonate.

``qualified`` has one row per ``category`` and qualified ``student_id``; ``cohort`` holds the eligible records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key, add_row_numbers
from vivabench.operators.set_cover import greedy_cover
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize


def stratified_sample(
    qualified: DataFrame, cohort: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` students per service and study type.

    Students are ranked by a hash of the seed, stratum and student id, so the sample is uniform and does not depend
    on the order or partitioning of the input.
    """
    stratum_keys = ["category", "study_type"]
    studies = cohort.selectExpr(
        "student_id", "id_ref_tipo_estudio AS study_type"
    ).distinct()
    candidates = materialize(
        qualified.selectExpr("category", "student_id").join(studies, "student_id")
    )
    sort_keys = [f"xxhash64({seed}L, category, study_type, student_id)", "student_id"]
    return (
        top_n_per_key(candidates, stratum_keys, sort_keys, sample_size, "pick_no")
        .join(
            summarize(candidates, stratum_keys, stratum_size="count(1)"), stratum_keys
        )
        .selectExpr(*stratum_keys, "pick_no", "student_id", "stratum_size")
    )


def assign_students_round_robin(
    questions: DataFrame, qualified: DataFrame
) -> DataFrame:
    """Assign each topic's questions round-robin to the students qualified for that service, to balance the load."""
    candidates = materialize(
        qualified.selectExpr(
            "category AS topic", "student_id", "xxhash64(student_id) AS lot"
        )
    )
    student_slots = add_row_numbers(
        candidates, ["topic"], ["lot"], "seat", then_by=["student_id"]
    )
    counts_by_topic = F.broadcast(
        summarize(candidates, ["topic"], candidates="count(1)")
    )
    numbered = add_row_numbers(
        questions.selectExpr("question_id", "topic"), ["topic"], ["question_id"], "turn"
    )
    question_slots = numbered.join(counts_by_topic, "topic", "left").selectExpr(
        "*", "(turn - 1) % candidates + 1 AS seat"
    )
    assignments = salted_join(
        question_slots,
        student_slots,
        ["topic", "seat"],
        "left",
        spread_by=["question_id"],
    )
    return assignments.selectExpr(
        "question_id", "topic", "coalesce(candidates, 0) AS candidates", "student_id"
    )


def build_covering_roster(qualified: DataFrame, cohort: DataFrame) -> DataFrame:
    """Use greedy set cover to build a small roster covering every (service, university, study type) in the data.

    Each student's set is bounded by services * universities * study types, regardless of their record count.
    """
    studies = cohort.selectExpr(
        "student_id", "id_ref_universidad", "id_ref_tipo_estudio"
    ).distinct()
    coverage = qualified.selectExpr("category", "student_id").join(
        studies, "student_id"
    )
    requirement = "struct(category, id_ref_universidad, id_ref_tipo_estudio) AS need"
    return greedy_cover(
        coverage.selectExpr("student_id AS member", requirement)
    ).withColumnRenamed("member", "student_id")
