"""Match streaming isolated questions to their first reply and raise alerts for unanswered ones.

A watermark would drop rows that arrive days late, and a stream-stream join would produce every message-frame pair in
a busy conversation. Instead, each micro-batch reprocesses only the messages its rows can affect (those within one
deadline of them) and matches them using the same timeline logic as the batch job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vivabench.functions.sql import with_pushdown_barrier
from vivabench.functions.times import seconds_to_micros, millis_between, add_seconds
from vivabench.operators.frames import SKIP_REASON, parse_frames, role_replies_sql
from vivabench.operators.messages import (
    IS_DELIVERED,
    filter_by_conversations,
    compute_timeline_slices,
)
from vivabench.operators.ordering import top_n_per_key, latest
from vivabench.operators.replies import (
    IS_ISOLATED,
    REPLY_DEADLINE_SECONDS,
    explode_replies,
    is_within_deadline,
    with_next_reply,
)
from vivabench.storage import Folder
from vivabench.streaming.periods import Periods
from vivabench.streaming.runner import read_once, start_stream
from vivabench.streaming.tables import MergeOnReadTable

_REPLIES_TYPE = "ARRAY<STRUCT<activity_no: INT, sender_role: STRING, answer: STRING>>"
_FRAME_SCHEMA = f"""frame_id BIGINT, conversation_id STRING, received_at TIMESTAMP, replies {_REPLIES_TYPE}, reason STRING,
    payload BINARY"""
_MESSAGE_COLUMNS = (
    "message_id",
    "conversation_id",
    "release_no",
    "question",
    "sent_at",
)
_WAIT_SCHEMA = f"""message_id BIGINT, conversation_id STRING, release_no INT, question STRING, sent_at TIMESTAMP,
    reply STRUCT<received_at: TIMESTAMP, frame_id: BIGINT, replies: {_REPLIES_TYPE}>"""
_ALERT_SCHEMA = "message_id BIGINT, conversation_id STRING, release_no INT, deadline TIMESTAMP, withdrawn BOOLEAN"
_FAR_FUTURE_MICROS = 1 << 62


class ReplyStream:
    """Maintains one state row per delivered isolated message, holding the earliest on-time reply frame seen so far."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        deadline: float = REPLY_DEADLINE_SECONDS,
        with_text: bool = True,
    ):
        self._folder = Folder(spark, folder)
        self._deadline = deadline
        self._with_text = with_text
        self._frames = MergeOnReadTable(
            self._folder / "frames", _FRAME_SCHEMA, time="received_at"
        )
        self._waits = MergeOnReadTable(
            self._folder / "waits", _WAIT_SCHEMA, _get_earliest_replies, time="sent_at"
        )

    def start(
        self, messages: DataFrame, frames: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over messages and frames. Either stream may run ahead of the other."""
        questions = messages.filter(f"{IS_ISOLATED} AND {IS_DELIVERED}").selectExpr(
            *_MESSAGE_COLUMNS
        )
        events = questions.unionByName(frames, allowMissingColumns=True)
        return start_stream(events, self.load_batch, self._folder, interval)

    def answers(self) -> DataFrame:
        """Return one row per reply in the first reply frame of each answered message."""
        latency = f"{millis_between('sent_at', 'reply.received_at')} AS latency_ms"
        return explode_replies(
            self._waits.read()
            .filter("reply IS NOT NULL")
            .selectExpr(*_MESSAGE_COLUMNS, "reply.*", latency)
        )

    def skipped_frames(self) -> DataFrame:
        """Return the undecodable frames with their skip reason and raw payload."""
        return (
            self._frames.read().filter("reason IS NOT NULL").drop("replies").distinct()
        )

    def load_batch(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of messages and frames."""
        self._pair(events)

    def _pair(self, events: DataFrame) -> Periods:
        """Update the reply state, reading only data near the batch's event times. Return the periods the batch covers."""
        with read_once(events):
            periods = Periods.of(events, "unix_micros(coalesce(sent_at, received_at))")
            if not periods:
                return periods
            frames = events.filter("frame_id IS NOT NULL")
            timeout_micros = seconds_to_micros(self._deadline)
            self._store_frames(frames, periods)
            questions = events.filter("message_id IS NOT NULL").selectExpr(
                *_MESSAGE_COLUMNS
            )
            reply_frames = self._frames.read(
                periods.moved(-timeout_micros, timeout_micros)
            ).filter("reason IS NULL")
            if self._waits.exists():
                recent_waits = self._waits.read(periods.moved(-timeout_micros, 0))
                questions = questions.unionByName(
                    filter_by_conversations(
                        recent_waits.drop("reply"), frames, "message_id"
                    )
                )
                reply_frames = filter_by_conversations(reply_frames, events, "frame_id")
            matched = with_next_reply(
                questions,
                reply_frames,
                compute_timeline_slices(questions, reply_frames),
            )
            waits = matched.selectExpr(
                *_MESSAGE_COLUMNS,
                f"IF({is_within_deadline(self._deadline)}, reply, NULL) AS reply",
            )
            self._waits.upsert(waits, periods.moved(-timeout_micros, 0))
            return periods

    def _store_frames(self, frames: DataFrame, periods: Periods) -> None:
        """Upsert the parsed replies of frames that contain any, and the raw payloads of undecodable frames."""
        content = f"struct({role_replies_sql(self._with_text)} AS replies, {SKIP_REASON} AS reason)"
        decoded = parse_frames(frames).selectExpr(
            "*", f"{with_pushdown_barrier(content)} AS content"
        )
        filtered = decoded.filter(
            "content.reason IS NOT NULL OR size(content.replies) > 0"
        )
        payload = "IF(content.reason IS NULL, NULL, payload) AS payload"
        updates = filtered.selectExpr(
            "frame_id", "conversation_id", "received_at", "content.*", payload
        )
        self._frames.upsert(updates, periods)


class TimeoutAlertStream(ReplyStream):
    """Raises one alert per message whose deadline passes without a reply.

    Deadlines use event time: a deadline expires once a row with a later timestamp has been seen. If an on-time reply
    then appears as late-arriving data, the alert is withdrawn.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        deadline: float = REPLY_DEADLINE_SECONDS,
    ):
        super().__init__(spark, folder, deadline, with_text=False)
        self._alerts = MergeOnReadTable(
            self._folder / "alerts",
            _ALERT_SCHEMA,
            lambda df: latest(df, ["message_id"], ["withdrawn"]),
            time="deadline",
        )
        self._clock: int | None = None

    def alerts(self) -> DataFrame:
        """Return the active (not withdrawn) alerts."""
        return self._alerts.read().filter("NOT withdrawn").drop("withdrawn")

    def close(self) -> None:
        """Treat all remaining deadlines as expired. Call this after the streams have ended."""
        self._update_alerts(
            (
                None
                if self._clock is None
                else Periods.covering([(self._clock, _FAR_FUTURE_MICROS)])
            ),
            _FAR_FUTURE_MICROS,
        )

    def load_batch(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, then raise or withdraw the affected alerts."""
        if periods := self._pair(events):
            # The alert high-water mark is unknown after a (re)start, so the first batch scans all reply state.
            deadline_periods = None
            event_time = periods.ranges[-1][1]
            if self._clock is not None:
                event_time = max(event_time, self._clock)
                deadline_periods = Periods.covering(
                    [
                        *periods.moved(0, seconds_to_micros(self._deadline)).ranges,
                        (self._clock, event_time),
                    ]
                )
            self._update_alerts(deadline_periods, event_time)
            self._clock = event_time

    def _update_alerts(self, deadline_periods: Periods | None, event_time: int) -> None:
        """Re-evaluate the deadlines in ``deadline_periods`` (all if None). Those at or before ``event_time`` have expired."""
        timeout_micros = seconds_to_micros(self._deadline)
        waits = self._waits.read(
            deadline_periods
            and deadline_periods.moved(-timeout_micros, -timeout_micros)
        ).selectExpr(
            "message_id",
            "conversation_id",
            "release_no",
            f"{add_seconds('sent_at', self._deadline)} AS deadline",
            "reply IS NOT NULL AS withdrawn",
        )
        existing_alerts = self._alerts.read(deadline_periods).selectExpr(
            "message_id", "NOT withdrawn AS is_raised"
        )
        is_overdue = f"NOT withdrawn AND unix_micros(deadline) <= {event_time}"
        changes = waits.join(existing_alerts, "message_id", "left").filter(
            f"IF(is_raised, withdrawn, {is_overdue})"
        )
        self._alerts.upsert(changes.drop("is_raised"), deadline_periods)


def _get_earliest_replies(waits: DataFrame) -> DataFrame:
    return top_n_per_key(
        waits,
        ["message_id"],
        ["reply.received_at NULLS LAST", "reply.frame_id"],
        1,
        "_rank",
    )
