"""Send questions to a live or recorded assistant and log the messages and raw frames.

A questions DataFrame has the columns ``script`` (the source, such as a workbook), ``turn`` (the position in that
source) and ``question`` (the text). It may also have ``question_id`` and the ``student_id`` to impersonate.
"""

import itertools
import json
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from operator import itemgetter
from typing import Protocol

from pyspark.sql import DataFrame

from vivabench.functions.sql import literal
from vivabench.operators.messages import (
    OPEN_OK,
    SEND_OK,
    TOKEN_OK,
    envelope,
    filter_by_conversations,
)
from vivabench.operators.ordering import latest
from vivabench.operators.replies import IS_ISOLATED, REPLY_DEADLINE_SECONDS
from vivabench.operators.skew import salted_join
from vivabench.sources.calls import (
    IdRange,
    generate_ids_for_task,
    map_rows,
    map_concurrently,
    get_task_share,
    waves,
)
from vivabench.sources.pacing import CallPolicy
from vivabench.sources.tables import SCHEMAS
from vivabench.storage import Folder, empty_table

QUESTION_KEY = ("script", "turn", "question")

# Defaults for the number of concurrent conversations and the delay between a script's questions.
CONCURRENCY = 20
SESSION_PAUSE_SECONDS = 5.0

# Scripts with at least this many questions are streamed rather than buffered, so a task runs them one at a time.
_LONG_SCRIPT = 1000

_MESSAGE_SCHEMA = (
    f"script STRING, turn BIGINT, {SCHEMAS['sent_messages']}, error_text STRING"
)
_LOG_SCHEMA = f"{_MESSAGE_SCHEMA}, frame_id BIGINT, received_at TIMESTAMP, payload BINARY, kind STRING"


class ChatLog:
    """Stores messages and frames in one table, so a question and its frames are persisted in the same write."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def messages(self) -> DataFrame:
        """Read the messages in the ``sent_messages`` schema, plus ``script``, ``turn`` and ``error_text``."""
        return (self.folder / "kind=message").read(_MESSAGE_SCHEMA)

    def frames(self) -> DataFrame:
        """Read the frames in the ``chat_frames`` schema."""
        return (self.folder / "kind=frame").read(SCHEMAS["chat_frames"])

    def append(self, df: DataFrame) -> None:
        """Append rows partitioned by ``kind``, which must be 'message' or 'frame'."""
        self.folder.append(df, ["kind"])


@dataclass(frozen=True)
class RecordedAssistant:
    """Replays recorded logs instead of calling the live assistant."""

    messages: DataFrame
    frames: DataFrame
    deadline: float = REPLY_DEADLINE_SECONDS

    def ask_isolated(
        self, questions_df: DataFrame, log: ChatLog, concurrency: int = CONCURRENCY
    ) -> None:
        """Replay the statuses and frames of the latest isolated message that exactly matches each question's text.

        Unmatched questions get null statuses and count as failures. ``concurrency`` is ignored; Spark controls it.
        """
        recordings_df = latest(
            self.messages.filter(IS_ISOLATED), ["question"], ["sent_at", "message_id"]
        ).drop("ask_mode")
        question_keys_df = questions_df.selectExpr(*QUESTION_KEY)
        matched_df = recordings_df.join(
            question_keys_df.selectExpr("question").distinct(), "question", "left_semi"
        )
        frames_df = filter_by_conversations(self.frames, matched_df, "frame_id")
        messages_df = salted_join(
            question_keys_df,
            recordings_df,
            ["question"],
            "left",
            spread_by=["script", "turn"],
        )
        log.append(
            messages_df.selectExpr(
                "*", "'isolated' AS ask_mode", "'message' AS kind"
            ).unionByName(
                frames_df.selectExpr("*", "'frame' AS kind"), allowMissingColumns=True
            )
        )


class ChatClient(Protocol):
    """Client for a single conversation with the chat service. Implementations manage authentication and the socket."""

    def token(self) -> int:
        """Obtain a token; return the HTTP status."""

    def open(self) -> tuple[int, str | None]:
        """Open the conversation; return the HTTP status and the conversation id."""

    def send(self, envelope: str) -> int:
        """Post a JSON message; return the HTTP status."""

    def receive(self, timeout: float) -> bytes | None:
        """Return the next raw frame, or None on timeout."""

    def close(self) -> None:
        """Release the connection."""


@dataclass(frozen=True)
class LiveAssistant:
    """Sends questions to a running assistant.

    ``connect`` is called on an executor once per conversation, from multiple threads. The ``connect_with`` columns of
    the conversation's first question are passed to it as keyword arguments, for example ``student_id`` for a service
    that issues per-student tokens.
    """

    connect: Callable[..., ChatClient]
    sender_id: str
    release_no: int
    deadline: float = REPLY_DEADLINE_SECONDS
    wave_size: int | None = 10_000
    connect_with: tuple[str, ...] = ()

    def ask_isolated(
        self, questions_df: DataFrame, log: ChatLog, concurrency: int = CONCURRENCY
    ) -> None:
        """Ask each question in a new conversation, and listen until the first reply or the deadline."""
        self._ask(
            questions_df,
            log,
            concurrency,
            _Mode("isolated", ("script", "turn"), self.deadline),
        )

    def ask_in_sessions(
        self,
        questions_df: DataFrame,
        log: ChatLog,
        concurrency: int = CONCURRENCY,
        pause: float = SESSION_PAUSE_SECONDS,
    ) -> None:
        """Send each script as one conversation in ``turn`` order, listening for ``pause`` seconds after each question.

        A script's questions must be sent sequentially, but long scripts are streamed rather than held in memory.
        """
        self._ask(
            questions_df,
            log,
            concurrency,
            _Mode("session", ("script",), self.deadline, pause),
        )

    def _ask(
        self, questions_df: DataFrame, log: ChatLog, concurrency: int, mode: "_Mode"
    ) -> None:
        """Send questions in waves. The work is I/O-bound, so each task runs its share of ``concurrency`` in threads."""
        num_tasks = concurrency and min(
            concurrency, questions_df.sparkSession.sparkContext.defaultParallelism
        )
        optional_cols_df = empty_table(
            questions_df.sparkSession, "question_id BIGINT, student_id STRING"
        )
        pending_df = questions_df.filter("question IS NOT NULL").unionByName(
            optional_cols_df, allowMissingColumns=True
        )
        pending_df = pending_df.selectExpr(*QUESTION_KEY, *optional_cols_df.columns)
        policy = CallPolicy(concurrency=num_tasks, wave_size=self.wave_size)
        ids = IdRange.after(log.folder, "message_id", "frame_id")
        for wave_df in waves(pending_df, mode.conversation_key, policy):
            drafts_df = (
                wave_df.sortWithinPartitions("script", "turn")
                .selectExpr(
                    "*",
                    f"{literal(self.sender_id)} AS sender_id",
                    f"{self.release_no} AS release_no",
                )
                .selectExpr(
                    "*",
                    f"'{mode.name}' AS ask_mode",
                    f"{envelope(literal(''), literal(''))} AS draft",
                )
            )
            process_partition = partial(
                self._converse, mode, concurrency or 1, num_tasks or 1, ids.first
            )
            ids = ids.append(
                map_rows(drafts_df, process_partition, _LOG_SCHEMA), ["kind"]
            )

    def _converse(
        self,
        mode: "_Mode",
        concurrency: int,
        num_tasks: int,
        first_id: int,
        drafts: Iterator[dict],
    ) -> Iterator[dict]:
        new_ids = generate_ids_for_task(first_id)
        max_workers = get_task_share(concurrency, num_tasks)
        scripts = (
            script
            for _, script in itertools.groupby(
                drafts, itemgetter(*mode.conversation_key)
            )
        )
        prefetched = (
            (list(itertools.islice(script, _LONG_SCRIPT)), script) for script in scripts
        )
        for is_long, group in itertools.groupby(
            prefetched, lambda parts: len(parts[0]) == _LONG_SCRIPT
        ):
            if is_long:
                conversations = (
                    _run_conversation(self, mode, itertools.chain(*parts))
                    for parts in group
                )
            else:
                conversations = map_concurrently(
                    lambda parts: list(_run_conversation(self, mode, parts[0])),
                    group,
                    max_workers,
                )
            for row in itertools.chain.from_iterable(conversations):
                yield {**row, f"{row['kind']}_id": next(new_ids)}


@dataclass(frozen=True)
class _Mode:
    """The conversation grouping key and reply timeouts for an ask mode. ``pause`` is only set in session mode."""

    name: str
    conversation_key: tuple[str, ...]
    deadline: float
    pause: float | None = None


def _run_conversation(
    assistant: LiveAssistant, mode: _Mode, script: Iterable[dict]
) -> Iterator[dict]:
    """Run one conversation and yield its log rows. Failures are recorded and do not affect other conversations."""
    client = None
    handshake = {}
    listener = _Listener(mode)
    first_question = next(script := iter(script))
    try:
        client = assistant.connect(
            **{column: first_question[column] for column in assistant.connect_with}
        )
        handshake["token_status"] = client.token()
        if handshake["token_status"] == TOKEN_OK:
            handshake["open_status"], handshake["conversation_id"] = client.open()
    except Exception as error:
        handshake["error_text"] = type(error).__name__
    for question, next_question in itertools.pairwise(
        itertools.chain([first_question], script, [None])
    ):
        message = {
            **question,
            **handshake,
            "kind": "message",
            "sent_at": datetime.now(timezone.utc),
        }
        if (
            message.get("open_status") == OPEN_OK
            and message["conversation_id"] is not None
        ):
            try:
                message["send_status"] = client.send(_finalize_envelope(message))
            except Exception as error:
                message["error_text"] = type(error).__name__
            try:
                for payload in listener.frames_after(
                    message, client, is_last=next_question is None
                ):
                    yield {
                        **handshake,
                        "kind": "frame",
                        "received_at": datetime.now(timezone.utc),
                        "payload": payload,
                    }
            except Exception as error:
                message.setdefault("error_text", type(error).__name__)
        yield message
    if client is not None:
        with suppress(Exception):
            client.close()


def _finalize_envelope(message: dict) -> str:
    """Fill in the draft envelope's conversation id and timestamp, which are only known at send time."""
    timestamp = f"{message['sent_at']:%Y-%m-%dT%H:%M:%S.%fZ}"
    overrides = {
        "conversation": {"id": message["conversation_id"]},
        "timestamp": timestamp,
    }
    return json.dumps(json.loads(message["draft"]) | overrides)


class _Listener:
    """Controls how long to wait for frames in one conversation. Answers are identified downstream, from the log."""

    def __init__(self, mode: _Mode):
        self._mode, self._outstanding = mode, 0

    def frames_after(
        self, message: dict, client: ChatClient, is_last: bool
    ) -> Iterator[bytes]:
        """Yield frames until the first reply or the deadline in isolated mode, or for the pause in session mode.

        After a session's last question, keep listening while replies are outstanding, and then until the conversation
        has been idle for one pause, up to the deadline.
        """
        start_time = time.monotonic()
        pause = self._mode.pause
        self._outstanding = max(self._outstanding, 0) + (
            message.get("send_status") == SEND_OK
        )
        end_time = start_time + (
            max(self._mode.deadline, pause or 0) if is_last or pause is None else pause
        )
        while (remaining := end_time - time.monotonic()) > 0 and (
            self._outstanding > 0 or pause is not None
        ):
            payload = client.receive(
                remaining if self._outstanding > 0 else min(remaining, pause)
            )
            if payload is None:
                break
            self._outstanding -= self._replies_in(payload, message["sender_id"])
            yield payload
        if pause is not None and not is_last:
            time.sleep(max(end_time - time.monotonic(), 0))

    def _replies_in(self, payload: bytes, tester_id: str) -> int:
        try:
            activities = [
                item
                for item in json.loads(payload.decode())["activities"]
                if isinstance(item, dict)
            ]
        except (ValueError, KeyError, TypeError):
            return 0
        messages = [
            activity for activity in activities if activity.get("type") == "message"
        ]
        senders = [
            message["from"] if isinstance(message.get("from"), dict) else {}
            for message in messages
        ]
        if self._mode.pause is None:
            return sum(sender.get("role") != "user" for sender in senders)
        return sum(
            sender.get("id") != tester_id
            for message, sender in zip(messages, senders)
            if message.get("text")
        )
