"""Decode the chat service's socket frames."""

from pyspark.sql import DataFrame

from vivabench.functions.json_values import DOCUMENT, IS_JSON, parse_json
from vivabench.functions.sql import with_pushdown_barrier
from vivabench.operators.grouping import summarize

_FRAME_COLUMNS = ("frame_id", "conversation_id", "received_at")
_ACTIVITIES = DOCUMENT["activities"]

# The reason a listener skips a frame, or null if the frame is valid.
SKIP_REASON = f"""CASE WHEN {_ACTIVITIES.is_array} THEN NULL WHEN {IS_JSON} THEN 'no_activities'
    WHEN length(payload) = 0 THEN 'empty' WHEN is_valid_utf8(STRING(payload)) THEN 'bad_json' ELSE 'bad_utf8' END"""

# Prefilter to skip parsing: a frame with a message contains either the literal type or a Unicode escape encoding it.
_MAY_HOLD_MESSAGE = (
    r"contains(STRING(payload), 'message') OR contains(STRING(payload), r'\u00')"
)


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each valid UTF-8 payload as JSON. Invalid byte sequences are never repaired."""
    return parse_json(frames, "try_validate_utf8(STRING(payload))")


def activities(frames: DataFrame) -> DataFrame:
    """Deduplicate frames and explode ``activities`` into one row per object. Non-string fields become null."""
    schema = "ARRAY<STRUCT<type: BINARY, text: BINARY, from: STRUCT<id: BINARY, role: BINARY>>>"
    return (
        parse_frames(frames.selectExpr(*_FRAME_COLUMNS, "payload").distinct())
        .selectExpr(
            *_FRAME_COLUMNS,
            f"posexplode({_ACTIVITIES.cast(schema)}) AS (activity_no, activity)",
        )
        .filter("activity IS NOT NULL")
        .selectExpr(
            "frame_id",
            "activity_no",
            "conversation_id",
            "received_at",
            "STRING(activity.type) AS activity_type",
            "STRING(activity.text) AS activity_text",
            "STRING(activity.from.id) AS sender_id",
            "STRING(activity.from.role) AS sender_role",
        )
    )


def skipped_frames(frames: DataFrame) -> DataFrame:
    """Return the distinct frames without an ``activities`` array, with the skip ``reason`` and raw payload."""
    return (
        parse_frames(frames)
        .selectExpr(
            *_FRAME_COLUMNS,
            f"{SKIP_REASON} AS reason",
            "BIGINT(length(payload)) AS payload_bytes",
            "payload",
        )
        .filter("reason IS NOT NULL")
        .distinct()
    )


def role_replies_sql(with_text: bool = True) -> str:
    """Build SQL that extracts the replies from a parsed frame: messages whose sender role is not 'user'."""
    text_field, answer_expr = (
        (", text: BINARY", "coalesce(STRING(activity.text), '')")
        if with_text
        else ("", "''")
    )
    activities_expr = _ACTIVITIES.cast(
        f"ARRAY<STRUCT<type: BINARY, from: STRUCT<role: BINARY>{text_field}>>"
    )
    return f"""filter(transform({activities_expr}, (activity, place) ->
        IF(STRING(activity.type) = 'message' AND NOT STRING(activity.from.role) <=> 'user',
            struct(place AS activity_no, coalesce(STRING(activity.from.role), 'unknown') AS sender_role,
                {answer_expr} AS answer),
            NULL)), reply -> reply IS NOT NULL)"""


def text_messages_sql() -> str:
    """Build SQL that extracts the messages with non-empty text from a parsed frame, regardless of sender."""
    activities_expr = _ACTIVITIES.cast(
        "ARRAY<STRUCT<type: BINARY, text: BINARY, from: STRUCT<id: BINARY>>>"
    )
    return f"""filter(transform({activities_expr}, (activity, place) ->
        IF(STRING(activity.type) = 'message' AND length(activity.text) > 0,
            struct(place AS activity_no, STRING(activity.from.id) AS sender_id, STRING(activity.text) AS answer),
            NULL)), message -> message IS NOT NULL)"""


def filter_reply_frames(frames: DataFrame, with_text: bool = True) -> DataFrame:
    """Return the frames containing non-user messages, collected in a ``replies`` array. Duplicates are kept.

    Echoes, typing indicators and keep-alives are dropped before any shuffle. Disable ``with_text`` for reports that
    do not need the reply text.
    """
    parsed = parse_frames(frames.filter(_MAY_HOLD_MESSAGE))
    extracted = parsed.selectExpr(
        *_FRAME_COLUMNS,
        f"{with_pushdown_barrier(role_replies_sql(with_text))} AS replies",
    )
    return extracted.filter("array_size(replies) > 0")


def extract_assistant_replies(frames: DataFrame) -> DataFrame:
    """Return one row per assistant message. A missing role defaults to 'unknown' and missing text to ''."""
    return (
        filter_reply_frames(frames)
        .selectExpr(*_FRAME_COLUMNS, "inline(replies)")
        .distinct()
    )


def extract_text_messages(frames: DataFrame) -> DataFrame:
    """Return one row per text message, with its ``sender_id`` and text as ``answer``. Duplicate frames are kept."""
    parsed = parse_frames(frames.filter(_MAY_HOLD_MESSAGE))
    return parsed.selectExpr(
        f"* EXCEPT (payload, {DOCUMENT.variant})", f"inline({text_messages_sql()})"
    )


def find_frequent_answers(replies: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return every answer with a relative frequency of at least ``min_support``, and none below half of that.

    Uses a fixed-size frequent-items sketch to avoid shuffling by text. Its error is under a fifth of
    ``min_support``, so a threshold of three quarters of ``min_support`` satisfies both guarantees.
    """
    sketch = (
        f"approx_top_k(answer, {round(2 / min_support)}, {round(10 / min_support)})"
    )
    return (
        summarize(replies, [], top=sketch, total_replies="count(1)")
        .selectExpr("inline(top) AS (answer, approx_replies)", "total_replies")
        .filter(f"approx_replies >= {0.75 * min_support}D * total_replies")
    )
