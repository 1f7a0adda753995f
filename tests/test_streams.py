"""Tests that streams match batch results despite out-of-order data, restarts, replays and checkpoint loss."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from tests.brute_force import conversations, lookups, records, scoring, traces
from tests.brute_force.common import MICROS_PER_SECOND, ok, deduplicate
from tests.helpers import (
    append_parquet_file,
    assert_same_rows,
    frame,
    load_tables,
    to_tuples,
)
from tests.odd_tables import MICROS_PER_DAY, START
from vivabench.operators.cohorts import cohort
from vivabench.operators.ordering import latest
from vivabench.plans.conversations import FIRST_REPLY_COLUMNS
from vivabench.plans.lookups import AS_OF
from vivabench.session import settings
from vivabench.sources.tables import read_table, stream_table
from vivabench.storage import Folder
from vivabench.streaming.lookups import ErrorWindowStream, QualificationStream
from vivabench.streaming.periods import Periods
from vivabench.streaming.records import RecordStream
from vivabench.streaming.replies import ReplyStream, TimeoutAlertStream
from vivabench.streaming.scores import RunningScoreStream
from vivabench.streaming.sessions import SessionPairingStream
from vivabench.streaming.tables import MergeOnReadTable
from vivabench.streaming.traces import TraceMirror

# A synthetic reply payload and default fields for a successfully sent message.
REPLY_PAYLOAD = b'{"activities":[{"type":"message","text":"hola","from":{"id":"8"}}]}'
SENT_MESSAGE_DEFAULTS = {
    "question": "?",
    "token_status": 200,
    "open_status": 201,
    "send_status": 200,
    "release_no": 1,
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the input tables and run a stream until it has processed them."""

    def run(stream, **rows_by_table):
        for table, rows in rows_by_table.items():
            append_parquet_file(tmp_path / "in", table, rows)
        stream.start(
            *[stream_table(spark, tmp_path / "in", table) for table in rows_by_table]
        ).awaitTermination()
        return stream

    return run


@pytest.fixture
def run_with_a_crash(deliver, odd_rows):
    """Split the shuffled edge-case rows across three runs, the second of which crashes after writing its batch."""

    def run(make_stream, *tables):
        splits = [{table: odd_rows[table][i::3] for table in tables} for i in range(3)]
        deliver(make_stream(), **splits[0])
        failing_stream = make_stream()
        load_batch = failing_stream.load_batch

        def load_batch_then_fail(batch_df, batch_id):
            load_batch(batch_df, batch_id)
            raise ConnectionAbortedError("lost after the write")

        failing_stream.load_batch = load_batch_then_fail
        with pytest.raises(StreamingQueryException, match="lost after the write"):
            deliver(failing_stream, **splits[1])
        return deliver(make_stream(), **splits[2])

    return run


def test_record_stream(spark, tmp_path, odd_dir, run_with_a_crash):
    tables = load_tables(odd_dir)
    initial_df = read_table(spark, odd_dir, "student_records")
    stream = run_with_a_crash(
        lambda: RecordStream(
            spark, tmp_path, initial_df, record_cap=records.RECORD_CAP
        ),
        "record_pages",
    )
    assert_same_rows(stream.records(), records.ingest_resume_stream(tables))
    pages = [
        p
        for p in deduplicate(tables["record_pages"], "fetch_id")
        if p.page_offset < records.RECORD_CAP and records.parse_page_data(p)
    ]
    expected_quarantine = [
        (record.page.fetch_id, record.place)
        for record in records.parse_page_records(pages)
        if record.bad != []
    ]
    assert_same_rows(
        stream.quarantine().select("fetch_id", "record_no"), expected_quarantine
    )
    fetched_pages = [
        p for p in deduplicate(tables["record_pages"], "fetch_id") if ok(p.http_status)
    ]
    expected_capped = [
        (p.fetch_id,) for p in fetched_pages if p.page_offset >= records.RECORD_CAP
    ]
    assert_same_rows(stream.capped_pages().select("fetch_id"), expected_capped)


def test_record_stream_returns_initial_table_before_first_page(
    spark, tmp_path, odd_dir
):
    (tmp_path / "record_pages.parquet").mkdir()
    stream = RecordStream(
        spark, tmp_path / "out", read_table(spark, odd_dir, "student_records")
    )
    stream.start(stream_table(spark, tmp_path, "record_pages")).awaitTermination()
    assert_same_rows(
        stream.records(), map(records.values, load_tables(odd_dir)["student_records"])
    )


def test_file_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, odd_dir):
    stream = ReplyStream(spark, tmp_path)
    input_dfs = [
        stream_table(spark, odd_dir, table, batch_bytes=1)
        for table in ("sent_messages", "chat_frames")
    ]
    query = stream.start(*input_dfs, interval="1 second")
    query.processAllAvailable()
    query.stop()
    assert query.lastProgress.batchId >= 1
    assert_same_rows(
        stream.answers().select(*FIRST_REPLY_COLUMNS),
        conversations.first_reply(load_tables(odd_dir)),
    )


def test_qualification_stream(spark, tmp_path, odd_dir, run_with_a_crash):
    students_df = cohort(read_table(spark, odd_dir, "student_records"))
    stream = run_with_a_crash(
        lambda: QualificationStream(students_df, tmp_path, AS_OF), "service_responses"
    )
    assert_same_rows(
        stream.state(), lookups.qualification_state_stream(load_tables(odd_dir))
    )


def test_error_window_stream(spark, tmp_path, odd_dir, run_with_a_crash):
    stream = run_with_a_crash(
        lambda: ErrorWindowStream(spark, tmp_path), "service_responses"
    )
    assert_same_rows(
        stream.windows(), lookups.service_error_windows_stream(load_tables(odd_dir))
    )


def test_reply_stream(spark, tmp_path, odd_dir, run_with_a_crash):
    tables = load_tables(odd_dir)
    stream = run_with_a_crash(
        lambda: ReplyStream(spark, tmp_path), "sent_messages", "chat_frames"
    )
    assert_same_rows(
        stream.answers().select(*FIRST_REPLY_COLUMNS), conversations.first_reply(tables)
    )
    skipped_df = stream.skipped_frames().selectExpr(
        "frame_id", "conversation_id", "reason", "length(payload)"
    )
    assert_same_rows(skipped_df, conversations.quarantine_frames(tables))


def test_timeout_alerts(spark, tmp_path, odd_dir, run_with_a_crash):
    stream = run_with_a_crash(
        lambda: TimeoutAlertStream(spark, tmp_path), "sent_messages", "chat_frames"
    )
    stream.close()
    assert_same_rows(
        stream.alerts(), conversations.reply_timeout_stream(load_tables(odd_dir))
    )


def test_session_pairing_stream(spark, tmp_path, odd_dir, run_with_a_crash):
    stream = run_with_a_crash(
        lambda: SessionPairingStream(spark, tmp_path, stretch=1),
        "sent_messages",
        "chat_frames",
    )
    assert_same_rows(
        stream.pairs(), conversations.ask_scripted_sessions(load_tables(odd_dir))
    )


def test_running_scores(spark, tmp_path, odd_dir, run_with_a_crash):
    tables = load_tables(odd_dir)
    stream = run_with_a_crash(
        lambda: RunningScoreStream(spark, tmp_path), "sample_lines", "model_outputs"
    )
    assert_same_rows(stream.summary(), scoring.running_scores_stream(tables))
    expected_quarantine = [
        (row[0], row[3])
        for row in scoring.read_eval_samples(tables)
        if row[3] != "valid"
    ]
    assert_same_rows(
        stream.quarantine().select("sample_id", "line_status"), expected_quarantine
    )


def test_trace_mirror(spark, tmp_path, odd_dir, run_with_a_crash):
    mirror = run_with_a_crash(
        lambda: TraceMirror(spark, tmp_path), "trace_observations"
    )
    observations_df = mirror.observations().selectExpr(
        "observation_id", "* EXCEPT (observation_id)"
    )
    assert_same_rows(observations_df, traces.trace_mirror_stream(load_tables(odd_dir)))


def test_stream_resumes_from_valid_checkpoint_and_reprocesses_if_corrupt(
    spark, tmp_path, deliver
):
    def append_and_get_processed_ids(export_id):
        mirror = TraceMirror(spark, tmp_path)
        processed_ids = []
        mirror.load_batch = lambda batch_df, _: processed_ids.extend(
            row.export_id for row in batch_df.collect()
        )
        deliver(mirror, trace_observations=[{"export_id": export_id}])
        return sorted(processed_ids)

    def corrupt_checkpoint(relative_path, content, keep_checksum=False):
        path = max(tmp_path.glob("position/run-*")) / "checkpoint" / relative_path
        path.write_bytes(content)
        if not keep_checksum:
            path.with_name(f".{path.name}.crc").unlink()

    assert append_and_get_processed_ids(1) == [1]
    assert append_and_get_processed_ids(2) == [2]
    # All of these corruption cases are synthetic.
    corrupt_checkpoint("offsets/1", b'v1\n{"batchWater')
    assert append_and_get_processed_ids(3) == [1, 2, 3]
    corrupt_checkpoint("metadata", b"")
    assert append_and_get_processed_ids(4) == [1, 2, 3, 4]
    assert append_and_get_processed_ids(5) == [5]
    corrupt_checkpoint("offsets/1", b"v1\n{}")
    assert append_and_get_processed_ids(6) == [1, 2, 3, 4, 5, 6]
    corrupt_checkpoint("sources/0/0", b"v1\n{}", keep_checksum=True)
    assert append_and_get_processed_ids(7) == [1, 2, 3, 4, 5, 6, 7]


def test_alert_fires_after_deadline_and_is_retracted_by_late_arriving_reply(
    spark, tmp_path, deliver
):
    def make_question(message_id, offset_seconds):
        overrides = {
            "sent_at": START + offset_seconds * MICROS_PER_SECOND,
            "ask_mode": "isolated",
        }
        return {
            **SENT_MESSAGE_DEFAULTS,
            **overrides,
            "message_id": message_id,
            "conversation_id": str(message_id),
        }

    stream = TimeoutAlertStream(spark, tmp_path)
    assert (
        deliver(
            stream,
            sent_messages=[make_question(1, 0), make_question(2, 119)],
            chat_frames=[],
        )
        .alerts()
        .isEmpty()
    )
    deliver(stream, sent_messages=[make_question(3, 130)], chat_frames=[])
    assert to_tuples(stream.alerts().select("message_id")) == [(1,)]
    assert (
        deliver(
            stream,
            sent_messages=[],
            chat_frames=[(1, "1", START + MICROS_PER_SECOND, REPLY_PAYLOAD)],
        )
        .alerts()
        .isEmpty()
    )
    stream.close()
    assert_same_rows(stream.alerts().select("message_id"), [(2,), (3,)])


def test_late_arriving_first_question_changes_tester_and_retracts_turns(
    spark, tmp_path, deliver
):
    def make_question(message_id, sender_id):
        overrides = {
            "sent_at": START + message_id,
            "ask_mode": "session",
            "sender_id": sender_id,
        }
        return {
            **SENT_MESSAGE_DEFAULTS,
            **overrides,
            "message_id": message_id,
            "conversation_id": "c",
        }

    stream = SessionPairingStream(spark, tmp_path)
    deliver(
        stream,
        sent_messages=[make_question(2, "7")],
        chat_frames=[(i, "c", START, REPLY_PAYLOAD) for i in range(4)],
    )
    assert stream.pairs().count() == 4
    deliver(stream, sent_messages=[make_question(1, "8")], chat_frames=[])
    assert_same_rows(
        stream.pairs(), [("c", 1, 1, "?", None, None), ("c", 2, 2, "?", None, None)]
    )


@pytest.mark.parametrize(
    "kind, ask_mode",
    [(TimeoutAlertStream, "isolated"), (SessionPairingStream, "session")],
)
def test_rows_read_per_batch_with_late_data_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, kind, ask_mode
):
    """Each daily batch adds 30 question-reply pairs to one ongoing conversation, plus a late reply for the earliest day."""
    stream = kind(spark, tmp_path)
    original_read = MergeOnReadTable.read
    rows_read = []

    def read_and_count_rows(table, periods=None, **options):
        df = original_read(table, periods, **options)
        for file in df.inputFiles():
            arrow_table = pq.read_table(file.removeprefix("file://"))
            timestamps = arrow_table["_micros"].to_pylist() if periods else None
            if not timestamps or any(
                start <= max(timestamps) and min(timestamps) <= end
                for start, end in periods.ranges
            ):
                rows_read[-1] += len(arrow_table)
        return df

    monkeypatch.setattr(MergeOnReadTable, "read", read_and_count_rows)
    for day in range(5):
        turns = [
            (
                100 * day + i,
                "endless",
                START + day * MICROS_PER_DAY + i * MICROS_PER_SECOND,
            )
            for i in range(30)
        ]
        defaults = {
            **SENT_MESSAGE_DEFAULTS,
            "conversation_id": "endless",
            "sender_id": "7",
        }
        questions = [
            {**defaults, "message_id": message_id, "sent_at": sent_at}
            for message_id, _, sent_at in turns
        ]
        replies = [
            (*turn, REPLY_PAYLOAD)
            for turn in [*turns, (100 * day + 99, "old", START - MICROS_PER_DAY)]
        ]
        rows_read.append(0)
        batch_df = frame(spark, questions, "sent_messages").unionByName(
            frame(spark, replies, "chat_frames"), True
        )
        stream.load_batch(batch_df, day)
    assert rows_read[4] - rows_read[2] < 15
    assert (stream.pairs() if ask_mode == "session" else stream.answers()).filter(
        "message_id = frame_id"
    ).count() == 150


def test_storage_error_is_not_treated_as_corrupt_checkpoint(
    spark, tmp_path, deliver, monkeypatch
):
    deliver(TraceMirror(spark, tmp_path), trace_observations=[{"export_id": 1}])
    monkeypatch.setattr(
        type(spark.read),
        "text",
        lambda *_: spark._jvm.java.io.FileInputStream(str(tmp_path)),
    )
    with pytest.raises(Py4JJavaError):
        deliver(TraceMirror(spark, tmp_path), trace_observations=[])
    assert len(list(tmp_path.glob("position/run-*"))) == 1


def test_error_windows_drop_and_count_rows_beyond_allowed_lateness(spark, tmp_path):
    stream = ErrorWindowStream(spark, tmp_path, slide="1 hour", lateness="1 day")
    dropped_counts = []
    for response_id, day in enumerate([9, 9, 0]):
        row = {
            "response_id": response_id,
            "category": "exams",
            "requested_at": START + day * MICROS_PER_DAY,
        }
        append_parquet_file(tmp_path, "service_responses", [row, row])
        query = stream.start(stream_table(spark, tmp_path, "service_responses"))
        query.awaitTermination()
        dropped_counts.append(stream.too_late(query))
    assert to_tuples(stream.windows().select("attempts", "failures")) == [
        (2, 2)
    ] and dropped_counts == [0, 0, 2]


def test_merge_on_read_table_compacts_and_deletes_only_its_own_old_runs(
    spark, tmp_path
):
    schema = "key INT, version INT"

    def open_table():
        get_latest_per_key = partial(latest, keys=["key"], order=["version"])
        return MergeOnReadTable(
            Folder(spark, tmp_path),
            schema,
            get_latest_per_key,
            time="timestamp_micros(key)",
            min_change_bytes=0,
        )

    open_table().upsert(frame(spark, [(0, 0)], schema).coalesce(1))
    table = open_table()
    for version in [3, 1, 7, 2, 7, 5, 4, 6, 0, 7]:
        table.upsert(frame(spark, [(1, version), (2, -version)], schema))
    assert_same_rows(table.read(), [(0, 0), (1, 7), (2, 0)])
    assert_same_rows(table.read(Periods.covering([(1, 1)])), [(1, 7)])
    runs = sorted(path.name for path in tmp_path.glob("run-*"))
    assert len(runs) == 4 and runs[0] == "run-000001" and runs[1] != "run-000002"
