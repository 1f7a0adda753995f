"""Incremental maintenance of the question-answer table for active scripted sessions.

A late-arriving row shifts all later pairs in its conversation but leaves earlier ones unchanged. Event counts are
therefore stored per conversation and time bucket (the ``stretch`` column). Each micro-batch renumbers a conversation
only from the earliest affected bucket, using the stored counts as offsets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vivabench.functions.times import seconds_to_micros
from vivabench.operators.frames import extract_text_messages
from vivabench.operators.grouping import summarize
from vivabench.operators.messages import (
    FRAME_SORT_KEYS,
    MESSAGE_SORT_KEYS,
    TIMELINE_ORDER,
    filter_by_conversations,
)
from vivabench.operators.ordering import RangeSlices, latest, running
from vivabench.operators.sessions import get_session_questions
from vivabench.operators.skew import salted_join
from vivabench.storage import Folder, staged
from vivabench.streaming.periods import Periods
from vivabench.streaming.runner import read_once, start_stream
from vivabench.streaming.tables import MergeOnReadTable

_EVENT_SCHEMA = """conversation_id STRING, moment BIGINT, is_frame INT, event_id BIGINT, activity_no INT, sender_id STRING,
    text STRING, stretch BIGINT"""
_COUNTER_KEY = ["conversation_id", "stretch", "is_frame", "sender_id"]
_COUNTER_SCHEMA = """conversation_id STRING, stretch BIGINT, is_frame INT, sender_id STRING, events BIGINT,
    first_question STRUCT<moment: BIGINT, event_id: BIGINT, sender_id: STRING>"""

# Each side of a turn is upserted independently. Its revision is the conversation's event count at write time.
_TURN_KEY = ["conversation_id", "turn_no"]
_PAIR_SCHEMA = """conversation_id STRING, turn_no BIGINT, asked STRUCT<revision: BIGINT, id: BIGINT, text: STRING>,
    heard STRUCT<revision: BIGINT, id: BIGINT, text: STRING>"""


class SessionPairingStream:
    """Pairs each session's n-th question with its n-th reply.

    ``stretch`` is the size of the counters' time buckets in seconds. It must not change for an existing folder.
    """

    def __init__(self, spark: SparkSession, folder: str | Folder, stretch: float = 600):
        self._folder = Folder(spark, folder)
        self._stretch = seconds_to_micros(stretch)
        self._events = MergeOnReadTable(
            self._folder / "events", _EVENT_SCHEMA, time="timestamp_micros(stretch)"
        )
        self._counters = MergeOnReadTable(
            self._folder / "counters",
            _COUNTER_SCHEMA,
            lambda df: latest(df, _COUNTER_KEY, ["events"]),
        )
        self._pairs = MergeOnReadTable(
            self._folder / "pairs", _PAIR_SCHEMA, _merge_turn_updates
        )

    def start(
        self, messages: DataFrame, frames: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over messages and frames. Either stream may lag behind the other."""
        combined = get_session_questions(messages).unionByName(
            frames, allowMissingColumns=True
        )
        return start_stream(combined, self.load_batch, self._folder, interval)

    def pairs(self) -> DataFrame:
        """Return each session's question-answer pairs, based on the events received so far."""
        columns = (
            "asked.id AS message_id",
            "asked.text AS question",
            "heard.id AS frame_id",
            "heard.text AS answer",
        )
        return (
            self._pairs.read()
            .selectExpr(*_TURN_KEY, *columns)
            .filter("message_id IS NOT NULL OR frame_id IS NOT NULL")
        )

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's events, upsert the affected turns, and only then update the counters."""
        with read_once(batch), staged(self._events_of(batch)) as new_events:
            self._events.upsert(new_events, Periods.of(new_events, "stretch"))
            counters = self._counters.read(
                only=lambda df: filter_by_conversations(df, new_events, "stretch")
            )
            with staged(counters) as counters, staged(
                _find_restart_points(new_events, counters)
            ) as restart_points:
                buckets = counters.select(_COUNTER_KEY).union(
                    new_events.select(_COUNTER_KEY)
                )
                periods = Periods.of(
                    _filter_since_restart(buckets, restart_points), "stretch"
                )
                with staged(
                    _filter_since_restart(self._events.read(periods), restart_points)
                ) as affected_events:
                    self._pairs.upsert(
                        _merge_turn_updates(
                            _build_turn_updates(affected_events.filter("has_questions"))
                        )
                    )
                    self._counters.upsert(_count_events(affected_events))

    def _events_of(self, batch: DataFrame) -> DataFrame:
        frames = batch.filter("frame_id IS NOT NULL").select(
            "conversation_id", "frame_id", "received_at", "payload"
        )
        texts = extract_text_messages(frames)
        texts = texts.selectExpr(
            "conversation_id",
            *FRAME_SORT_KEYS,
            "activity_no",
            "sender_id",
            "answer AS text",
        )
        questions = batch.filter("message_id IS NOT NULL")
        events = texts.union(
            questions.selectExpr(
                "conversation_id", *MESSAGE_SORT_KEYS, "0", "sender_id", "question"
            )
        )
        return events.distinct().selectExpr(
            "*", f"moment - pmod(moment, {self._stretch}) AS stretch"
        )


def _count_events(events: DataFrame) -> DataFrame:
    first_question = "min(IF(is_frame = 0, struct(moment, event_id, sender_id), NULL))"
    return summarize(
        events, _COUNTER_KEY, events="count(1)", first_question=first_question
    )


def _find_restart_points(new_events: DataFrame, counters: DataFrame) -> DataFrame:
    """Return each affected conversation's tester, first bucket to renumber, and counts before that bucket.

    The tester ID determines which texts are replies, so a conversation is fully renumbered when its tester changes.
    """
    all_counters = (
        _count_events(new_events)
        .selectExpr("*", "true AS is_new")
        .union(counters.selectExpr("*", "false"))
    )
    testers = summarize(
        all_counters,
        ["conversation_id"],
        now="min(first_question)",
        before="min(IF(is_new, NULL, first_question))",
        touched="min(IF(is_new, stretch, NULL))",
        beginning="min(stretch)",
    ).selectExpr(
        "conversation_id",
        "now IS NOT NULL AS has_questions",
        "now.sender_id AS tester_id",
        "(now.sender_id <> before.sender_id) IS TRUE AS has_other_tester",
        "IF(now.sender_id <=> before.sender_id, touched, beginning) AS restart",
    )
    offsets = summarize(
        salted_join(
            counters, testers, ["conversation_id"], spread_by=["stretch"]
        ).filter("stretch < restart"),
        ["conversation_id"],
        events_before="sum(events)",
        questions_before="sum(IF(is_frame = 0, events, 0))",
        replies_before="sum(IF(is_frame = 1 AND NOT sender_id <=> tester_id, events, 0))",
    )
    return testers.join(offsets, "conversation_id", "left").fillna(
        0, offsets.columns[1:]
    )


def _filter_since_restart(df: DataFrame, restart_points: DataFrame) -> DataFrame:
    return salted_join(
        df, restart_points, ["conversation_id"], spread_by=df.columns[:4]
    ).filter("stretch >= restart")


def _build_turn_updates(events: DataFrame) -> DataFrame:
    """Convert events into updates to the question or reply side of their turns.

    When the tester changes, each of the new tester's texts, previously treated as a reply, produces a tombstone that
    clears a stale reply beyond the last valid one.
    """
    is_reply = "is_frame = 1 AND NOT sender_id <=> tester_id"
    is_echo = "is_frame = 1 AND sender_id <=> tester_id"
    count_specs = {
        "question_no": ("is_frame = 0", "sum"),
        "reply_no": (is_reply, "sum"),
        "echo_no": (is_echo, "sum"),
        "replies": (is_reply, "total"),
        "revision": ("true", "total"),
    }
    flagged = events.selectExpr(
        "*",
        *(
            f"BIGINT({condition}) AS {name}"
            for name, (condition, _) in count_specs.items()
        ),
    )
    slices = RangeSlices.measure(events, ["conversation_id"], TIMELINE_ORDER)
    numbered = running(
        flagged,
        slices,
        {name: agg for name, (_, agg) in count_specs.items()},
        then_by=["activity_no"],
    )
    side_expr = f"""struct(events_before + revision AS revision,
        IF({is_echo}, NULL, event_id) AS id, IF({is_echo}, NULL, text) AS text)"""
    return numbered.filter(f"has_other_tester OR NOT ({is_echo})").selectExpr(
        "conversation_id",
        f"""CASE WHEN is_frame = 0 THEN questions_before + question_no WHEN {is_reply} THEN replies_before + reply_no
            ELSE replies + echo_no END AS turn_no""",
        f"IF(is_frame = 0, {side_expr}, NULL) AS asked",
        f"IF(is_frame = 1, {side_expr}, NULL) AS heard",
    )


def _merge_turn_updates(sides: DataFrame) -> DataFrame:
    return summarize(sides, _TURN_KEY, asked="max(asked)", heard="max(heard)")
