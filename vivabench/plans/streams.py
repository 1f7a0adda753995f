"""Streaming queries that process all available log data and return the resulting table."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from vivabench.operators.cohorts import cohort
from vivabench.operators.skew import estimate_input_bytes, get_shuffle_partitions
from vivabench.plans.conversations import FIRST_REPLY_COLUMNS
from vivabench.plans.lookups import AS_OF
from vivabench.plans.records import RECORD_CAP
from vivabench.session import settings
from vivabench.sources.tables import read_table, stream_table
from vivabench.storage import scratch
from vivabench.streaming.lookups import ErrorWindowStream, QualificationStream
from vivabench.streaming.records import RecordStream
from vivabench.streaming.replies import ReplyStream, TimeoutAlertStream
from vivabench.streaming.scores import RunningScoreStream
from vivabench.streaming.sessions import SessionPairingStream
from vivabench.streaming.traces import TraceMirror

_LOG_BYTES_PER_STORE = 256 << 20


def _read_streams(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [stream_table(spark, data_dir, name) for name in names]


def _configure_state_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> AbstractContextManager:
    """Temporarily cap state store partitions at the core count or the number the log size needs, whichever is larger.

    Spark does not coalesce state store partitions as it does shuffle partitions.
    """
    log_df = read_table(spark, data_dir, name)
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(log_df) // _LOG_BYTES_PER_STORE,
    )
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                min(max_partitions, get_shuffle_partitions(log_df))
            )
        },
    )


def ingest_resume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the page log with a resumable stream and return the updated record table."""
    stream = RecordStream(
        spark,
        scratch(spark),
        read_table(spark, data_dir, "student_records"),
        record_cap=RECORD_CAP,
    )
    stream.start(*_read_streams(spark, data_dir, "record_pages")).awaitTermination()
    return stream.records()


def qualification_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which cohort students qualify for the eight default lookups, and when they last qualified.

    Qualification is based on the latest response.
    """
    stream = QualificationStream(
        cohort(read_table(spark, data_dir, "student_records")), scratch(spark), AS_OF
    )
    stream.start(
        stream_table(spark, data_dir, "service_responses", costly=True)
    ).awaitTermination()
    return stream.state()


def service_error_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and throttled requests per service over a one-hour window sliding every 15 minutes."""
    stream = ErrorWindowStream(spark, scratch(spark))
    with _configure_state_partitions(spark, data_dir, "service_responses"):
        stream.start(
            *_read_streams(spark, data_dir, "service_responses")
        ).awaitTermination()
    return stream.windows()


def first_reply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed isolated question to the replies in its first on-time reply frame."""
    stream = ReplyStream(spark, scratch(spark))
    stream.start(
        *_read_streams(spark, data_dir, "sent_messages", "chat_frames")
    ).awaitTermination()
    return stream.answers().selectExpr(*FIRST_REPLY_COLUMNS)


def reply_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each streamed isolated question that times out without a reply."""
    stream = TimeoutAlertStream(spark, scratch(spark))
    stream.start(
        *_read_streams(spark, data_dir, "sent_messages", "chat_frames")
    ).awaitTermination()
    stream.close()
    return stream.alerts()


def session_pairing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair questions with answers in running scripted sessions."""
    stream = SessionPairingStream(spark, scratch(spark))
    stream.start(
        *_read_streams(spark, data_dir, "sent_messages", "chat_frames")
    ).awaitTermination()
    return stream.pairs()


def running_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running mean scores per release as sample lines and model outputs arrive."""
    stream = RunningScoreStream(spark, scratch(spark))
    with _configure_state_partitions(spark, data_dir, "model_outputs"):
        stream.start(
            *_read_streams(spark, data_dir, "sample_lines", "model_outputs")
        ).awaitTermination()
    return stream.summary()


def trace_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each trace observation in a continuous export."""
    mirror = TraceMirror(spark, scratch(spark))
    mirror.start(
        *_read_streams(spark, data_dir, "trace_observations")
    ).awaitTermination()
    return mirror.observations().selectExpr(
        "observation_id", "* EXCEPT (observation_id)"
    )
