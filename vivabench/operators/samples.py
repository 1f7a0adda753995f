"""Build and validate evaluation samples: an actual response, an expected response and their grounding context."""

from pyspark.sql import DataFrame

from vivabench.functions.json_values import DOCUMENT, parse_json
from vivabench.functions.sql import with_pushdown_barrier, listed
from vivabench.functions.text import has_content
from vivabench.operators.replies import FULL_ANSWER_EXPR, get_answered_messages
from vivabench.operators.skew import salted_join

TEXT_FIELDS = ("actual_response", "expected_response", "context")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each JSON line's ``line_status`` ('blank', 'corrupt', 'incomplete' or 'valid') and, if valid, text fields."""
    fields_ddl = listed(f"{name}: BINARY" for name in TEXT_FIELDS)
    is_complete = " AND ".join(f"_texts.{name} IS NOT NULL" for name in TEXT_FIELDS)
    status_expr = f"""CASE WHEN {is_complete} THEN 'valid' WHEN _texts IS NOT NULL THEN 'incomplete'
        WHEN {has_content("raw_line")} THEN 'corrupt' ELSE 'blank' END"""
    return (
        parse_json(lines, "raw_line")
        .selectExpr(
            *lines.columns,
            f"{with_pushdown_barrier(DOCUMENT.cast(f'STRUCT<{fields_ddl}>'))} AS _texts",
        )
        .selectExpr(
            *lines.columns,
            f"{status_expr} AS line_status",
            *[
                f"IF({is_complete}, STRING(_texts.{name}), NULL) AS {name}"
                for name in TEXT_FIELDS
            ],
        )
    )


def get_valid_samples(validated: DataFrame) -> DataFrame:
    """Return the sample id and text fields of the valid lines."""
    return validated.filter("line_status = 'valid'").selectExpr(
        "sample_id", *TEXT_FIELDS
    )


def get_invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text."""
    return validated.filter("line_status <> 'valid'").drop(*TEXT_FIELDS)


def build_samples_from_logs(
    messages: DataFrame, frames: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return one row per answered isolated message, with its question's expected response and context.

    ``lacks`` names the missing part ('question', 'expected_response' or 'context'), or is null for a complete sample.
    """
    answers = get_answered_messages(
        messages, frames, ["question_id", "release_no"]
    ).selectExpr(
        "message_id",
        "question_id",
        "release_no",
        f"{FULL_ANSWER_EXPR} AS actual_response",
    )
    expected = questions.selectExpr(
        "question_id", "expected_response", "context", "true AS in_bank"
    )
    return salted_join(
        answers,
        expected,
        ["question_id"],
        "left",
        spread_by=["message_id"],
        census=messages,
    ).selectExpr(
        "message_id",
        "question_id",
        "release_no",
        *TEXT_FIELDS,
        """CASE WHEN in_bank IS NULL THEN 'question' WHEN expected_response IS NULL THEN 'expected_response'
            WHEN context IS NULL THEN 'context' END AS lacks""",
    )
