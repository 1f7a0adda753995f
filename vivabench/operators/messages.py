"""Operators for the question messages sent to the assistant."""

from pyspark.sql import DataFrame

from vivabench.functions.sql import literal
from vivabench.functions.times import format_iso_timestamp
from vivabench.operators.ordering import RangeSlices
from vivabench.operators.skew import salted_join

# Expected HTTP statuses for the three delivery steps: get a token, open a conversation, send the question.
TOKEN_OK, OPEN_OK, SEND_OK = 200, 201, 200

IS_DELIVERED = f"""(token_status = {TOKEN_OK} AND open_status = {OPEN_OK} AND send_status = {SEND_OK}
    AND question IS NOT NULL AND conversation_id IS NOT NULL)"""

# Required by the chat service on every message: channel, locale and timezone offset (minutes to add to get UTC).
CHANNEL = "directline"
LOCALE = "es-ES"
TIMEZONE_OFFSET = -120

# Event order within a conversation: by timestamp, then messages before frames, then by id.
TIMELINE_ORDER = ("moment", "is_frame", "event_id")
MESSAGE_SORT_KEYS = (
    "unix_micros(sent_at) AS moment",
    "0 AS is_frame",
    "message_id AS event_id",
)
FRAME_SORT_KEYS = (
    "unix_micros(received_at) AS moment",
    "1 AS is_frame",
    "frame_id AS event_id",
)


def compute_timeline_slices(messages: DataFrame, frames: DataFrame) -> RangeSlices:
    """Compute range boundaries for splitting very long conversation timelines. Reads only ids and timestamps."""
    events = messages.filter("conversation_id IS NOT NULL").selectExpr(
        "conversation_id", *MESSAGE_SORT_KEYS
    )
    events = events.union(frames.selectExpr("conversation_id", *FRAME_SORT_KEYS))
    return RangeSlices.measure(events, ["conversation_id"], TIMELINE_ORDER)


def filter_by_conversations(
    rows: DataFrame, reference: DataFrame, id_column: str
) -> DataFrame:
    """Return the rows whose ``conversation_id`` also appears in ``reference``."""
    conversations = reference.selectExpr("conversation_id").distinct()
    return salted_join(
        rows, conversations, ["conversation_id"], "left_semi", spread_by=[id_column]
    )


def envelope(conversation_id: str, timestamp: str) -> str:
    """Build SQL for the JSON envelope of a row's ``question``, sent by the tester impersonating the student."""
    return f"""to_json(named_struct(
        'type', 'message',
        'from', named_struct('id', sender_id, 'name', sender_id, 'role', 'user'),
        'channelId', {literal(CHANNEL)},
        'channelData', named_struct(
            'studentId', sender_id, 'impersonatedStudentId', student_id, 'timezoneOffset', {TIMEZONE_OFFSET}),
        'locale', {literal(LOCALE)},
        'text', question,
        'conversation', named_struct('id', {conversation_id}),
        'timestamp', {timestamp}), map('ignoreNullFields', 'false'))"""


def build_envelopes(messages: DataFrame) -> DataFrame:
    """Build an envelope per distinct message. Those without a question or conversation are dropped as unsendable."""
    return (
        messages.filter("question IS NOT NULL AND conversation_id IS NOT NULL")
        .selectExpr(
            "message_id",
            "conversation_id",
            "question",
            "sender_id",
            "student_id",
            "sent_at",
        )
        .distinct()
        .selectExpr("*", f"{format_iso_timestamp('sent_at')} AS timestamp_text")
        .selectExpr(
            "message_id",
            "conversation_id",
            "timestamp_text",
            f"{envelope('conversation_id', 'timestamp_text')} AS envelope",
        )
    )
