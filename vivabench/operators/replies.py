"""Match isolated questions to the first reply that follows them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vivabench.functions.times import seconds_to_micros, micros_between, millis_between
from vivabench.operators.frames import filter_reply_frames
from vivabench.operators.grouping import summarize
from vivabench.operators.messages import (
    IS_DELIVERED,
    FRAME_SORT_KEYS,
    MESSAGE_SORT_KEYS,
    OPEN_OK,
    SEND_OK,
    TIMELINE_ORDER,
    TOKEN_OK,
    compute_timeline_slices,
)
from vivabench.operators.ordering import RangeSlices, latest, running
from vivabench.operators.quantiles import exact_quantiles, interpolated
from vivabench.storage import materialize

# A reply is on time only if it arrives less than this many seconds after its question.
REPLY_DEADLINE_SECONDS = 120

IS_ISOLATED = "ask_mode = 'isolated'"
FULL_ANSWER_EXPR = r"array_join(replies.answer, '\n')"


def with_next_reply(
    messages: DataFrame, replies: DataFrame, slices: RangeSlices
) -> DataFrame:
    """Add a ``reply`` struct to each distinct message: its conversation's first reply frame at or after it, if any.

    This forward as-of join sorts both sides into one timeline, so the cost stays linear regardless of how many
    messages share a conversation.
    """
    message_events = messages.selectExpr("*", *MESSAGE_SORT_KEYS)
    reply_events = replies.selectExpr(
        "conversation_id",
        *FRAME_SORT_KEYS,
        "struct(received_at, frame_id, replies) AS reply",
    )
    timeline = message_events.unionByName(reply_events, allowMissingColumns=True)
    backfilled = running(
        timeline, slices, {"reply": "min"}, backwards=True, drop_copies=True
    )
    return backfilled.filter("is_frame = 0").drop(*TIMELINE_ORDER)


def is_within_deadline(deadline: float) -> str:
    """Return a SQL predicate for whether ``reply`` arrived before the deadline. It is null if there is no reply."""
    return f"({micros_between('sent_at', 'reply.received_at')} < {seconds_to_micros(deadline)})"


def get_answered_messages(
    messages: DataFrame,
    frames: DataFrame,
    extra_columns: Sequence[str] = ("question",),
    deadline: float = REPLY_DEADLINE_SECONDS,
) -> DataFrame:
    """Return one row per delivered isolated message answered on time, with the matched frame's ``replies``.

    ``extra_columns`` lists additional message columns to include.
    """
    delivered = messages.filter(f"{IS_ISOLATED} AND {IS_DELIVERED}")
    projected = delivered.selectExpr(
        "message_id", "conversation_id", "sent_at", *extra_columns
    )
    return (
        with_next_reply(
            projected,
            filter_reply_frames(frames),
            compute_timeline_slices(delivered, frames),
        )
        .filter(is_within_deadline(deadline))
        .selectExpr(
            "* EXCEPT (reply)",
            "reply.*",
            f"{millis_between('sent_at', 'reply.received_at')} AS latency_ms",
        )
    )


def explode_replies(answered: DataFrame) -> DataFrame:
    """Return one row per reply, with its ``activity_no`` and ``answer``."""
    return answered.selectExpr("* EXCEPT (replies)", "inline(replies)")


def outcomes(
    messages: DataFrame,
    frames: DataFrame,
    extra_columns: Sequence[str] = ("release_no",),
    deadline: float = REPLY_DEADLINE_SECONDS,
    with_text: bool = False,
) -> DataFrame:
    """Classify the outcome of each isolated message.

    ``outcome`` is 'no_question', the step that failed ('token_failed', 'open_failed', 'send_failed'), or otherwise
    'silent', 'late' or 'answered'. The last two include ``latency_ms`` and the frame's ``replies``.
    """
    failure_expr = f"""CASE WHEN question IS NULL THEN 'no_question' WHEN NOT token_status <=> {TOKEN_OK} THEN 'token_failed'
        WHEN NOT open_status <=> {OPEN_OK} OR conversation_id IS NULL THEN 'open_failed'
        WHEN NOT send_status <=> {SEND_OK} THEN 'send_failed' END"""
    isolated = messages.filter(IS_ISOLATED).selectExpr(
        "message_id",
        "conversation_id",
        "sent_at",
        *extra_columns,
        f"{failure_expr} AS failure",
    )
    delivered = isolated.filter("failure IS NULL")
    failed = isolated.filter("failure IS NOT NULL")
    with_reply = with_next_reply(
        delivered,
        filter_reply_frames(frames, with_text),
        compute_timeline_slices(delivered, frames),
    )
    return with_reply.unionByName(
        failed.distinct(), allowMissingColumns=True
    ).selectExpr(
        "* EXCEPT (reply, failure)",
        f"""CASE WHEN failure IS NOT NULL THEN failure WHEN reply IS NULL THEN 'silent'
            WHEN {is_within_deadline(deadline)} THEN 'answered' ELSE 'late' END AS outcome""",
        f"{millis_between('sent_at', 'reply.received_at')} AS latency_ms",
        "coalesce(array_size(reply.replies), 0) AS reply_count",
        "reply.replies",
    )


def build_release_report(message_outcomes: DataFrame) -> DataFrame:
    """Return the outcome counts, answer rate, and exact median and p95 latency for each release."""
    latencies = message_outcomes.selectExpr(
        "release_no", "outcome", "IF(outcome = 'answered', latency_ms, NULL) AS wait"
    )
    latencies = materialize(latencies)
    counts = summarize(
        latencies,
        ["release_no"],
        asked="count(1)",
        **{
            outcome: f"count_if(outcome = '{outcome}')"
            for outcome in ("answered", "late", "silent")
        },
    ).selectExpr(
        "*",
        "asked - answered - late - silent AS not_delivered",
        "try_divide(answered, answered + late + silent) AS answer_rate",
    )
    quantiles = {
        "median_latency_ms": interpolated(50),
        "p95_latency_ms": interpolated(95),
    }
    return counts.join(
        exact_quantiles(latencies, ["release_no"], "wait", quantiles),
        "release_no",
        "left",
    )


def find_answer_changes(messages: DataFrame, frames: DataFrame) -> DataFrame:
    """Find questions whose latest full answer in a release changed since the previous release that answered them."""
    answered = get_answered_messages(
        messages.filter("question_id IS NOT NULL"),
        frames,
        ["question_id", "release_no"],
    )
    answers = answered.selectExpr(
        "question_id",
        "release_no",
        "sent_at",
        "message_id",
        f"{FULL_ANSWER_EXPR} AS answer",
    )
    release_window = "OVER (PARTITION BY question_id ORDER BY release_no)"
    return (
        latest(answers, ["question_id", "release_no"], ["sent_at", "message_id"])
        .selectExpr(
            "question_id",
            "release_no",
            f"lag(release_no) {release_window} AS previous_release_no",
            f"lag(answer) {release_window} AS previous_answer",
            "answer",
        )
        .filter("previous_answer <> answer")
    )
