"""Operators for scripted sessions: multi-question conversations in which replies are identified by sender."""

from pyspark.sql import DataFrame

from vivabench.operators.frames import extract_text_messages
from vivabench.operators.grouping import summarize
from vivabench.operators.messages import (
    IS_DELIVERED,
    FRAME_SORT_KEYS,
    MESSAGE_SORT_KEYS,
    compute_timeline_slices,
)
from vivabench.operators.ordering import RangeSlices, top_n_per_key, running
from vivabench.operators.skew import salted_join


def get_session_questions(messages: DataFrame) -> DataFrame:
    """Return the delivered messages of scripted sessions, without deduplicating them."""
    delivered = messages.filter(f"ask_mode = 'session' AND {IS_DELIVERED}")
    return delivered.selectExpr(
        "conversation_id", "message_id", "sent_at", "sender_id", "question"
    )


def with_tester(frames: DataFrame, messages: DataFrame) -> DataFrame:
    """Add each conversation's first sender as ``tester_id`` to frames or rows derived from them.

    Rows from conversations with no messages are dropped.
    """
    first_messages = top_n_per_key(
        messages, ["conversation_id"], ["sent_at", "message_id"], 1, "_rank"
    )
    testers = first_messages.selectExpr("conversation_id", "sender_id AS tester_id")
    return salted_join(frames, testers, ["conversation_id"], spread_by=["frame_id"])


def _to_reply_events(text_messages: DataFrame) -> DataFrame:
    """Convert text messages not sent by the tester to timeline events."""
    replies = text_messages.filter("NOT sender_id <=> tester_id")
    return replies.selectExpr(
        "conversation_id", *FRAME_SORT_KEYS, "activity_no", "answer", "1L AS reply_no"
    )


def number_replies(messages: DataFrame, frames: DataFrame) -> DataFrame:
    """Number each conversation's non-empty, non-tester messages in arrival order, starting at 1."""
    events = _to_reply_events(extract_text_messages(with_tester(frames, messages)))
    slices = compute_timeline_slices(messages, frames)
    numbered = running(
        events, slices, {"reply_no": "sum"}, then_by=["activity_no"], drop_copies=True
    )
    return numbered.selectExpr(
        "conversation_id", "reply_no", "event_id AS frame_id", "activity_no", "answer"
    )


def merge_timeline(
    questions: DataFrame, text_messages: DataFrame, slices: RangeSlices
) -> DataFrame:
    """Merge questions and replies into one timeline, with running counts of both and the ``last_question``.

    ``text_messages`` is the output of ``extract_text_messages`` and must include the conversation's ``tester_id``.
    """
    question_events = questions.selectExpr(
        "conversation_id", *MESSAGE_SORT_KEYS, "question", "1L AS question_no"
    )
    events = question_events.selectExpr(
        "*", "struct(moment, event_id) AS last_question"
    ).unionByName(_to_reply_events(text_messages), allowMissingColumns=True)
    aggregations = {"question_no": "sum", "reply_no": "sum", "last_question": "max"}
    return running(
        events, slices, aggregations, then_by=["activity_no"], drop_copies=True
    )


def build_session_timeline(messages: DataFrame, frames: DataFrame) -> DataFrame:
    """Build the timeline of every scripted session in the logs. Frames from other conversations are never parsed."""
    questions = get_session_questions(messages)
    return merge_timeline(
        questions,
        extract_text_messages(with_tester(frames, questions)),
        compute_timeline_slices(questions, frames),
    )


def pair_by_position(timeline: DataFrame) -> DataFrame:
    """Pair each conversation's n-th question with its n-th reply, with nulls where either is missing."""
    return summarize(
        timeline,
        ["conversation_id", "IF(is_frame = 1, reply_no, question_no) AS turn_no"],
        message_id="max(IF(is_frame = 0, event_id, NULL))",
        question="max(question)",
        frame_id="max(IF(is_frame = 1, event_id, NULL))",
        answer="max(answer)",
    )


def pair_by_time(timeline: DataFrame) -> DataFrame:
    """Pair each reply with the latest preceding question. ``slip`` is 0 when this matches pairing by position."""
    return timeline.filter("is_frame = 1").selectExpr(
        "conversation_id",
        "reply_no",
        "event_id AS frame_id",
        "last_question.event_id AS message_id",
        "(moment - last_question.moment) DIV 1000 AS latency_ms",
        "reply_no - question_no AS slip",
    )


def find_unbalanced_sessions(pairs: DataFrame) -> DataFrame:
    """Find conversations whose question and reply counts differ, so their pairs cannot all be correct."""
    counts = summarize(
        pairs,
        ["conversation_id"],
        questions="count(message_id)",
        replies="count(frame_id)",
    )
    return counts.filter("questions <> replies")
