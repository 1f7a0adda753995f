"""Queries over the questions sent to the assistant and the frames received in response."""

from pyspark.sql import DataFrame, SparkSession

from vivabench.jobs import converse
from vivabench.operators import frames, replies, sessions
from vivabench.operators.messages import build_envelopes
from vivabench.sources.chat import RecordedAssistant
from vivabench.sources.tables import read_table, read_tables
from vivabench.storage import scratch

FIRST_REPLY_COLUMNS = (
    "message_id",
    "activity_no",
    "frame_id",
    "question",
    "answer",
    "latency_ms",
)


def _read_chat_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "sent_messages", "chat_frames")


def read_question_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the question column of all workbooks into one DataFrame, with each question's source file and row."""
    workbooks = read_table(spark, data_dir, "question_workbooks")
    return converse.read_question_sheets(spark, workbooks, scratch(spark)).questions


def ask_workbook_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers to all workbook questions, replaying recorded conversations in place of the assistant."""
    workbooks = read_table(spark, data_dir, "question_workbooks")
    result = converse.ask_workbooks(
        spark,
        workbooks,
        RecordedAssistant(*_read_chat_logs(spark, data_dir)),
        scratch(spark),
    )
    return result.answers.selectExpr(
        "script AS file_path",
        "INT(turn) AS row_no",
        "activity_no",
        "question",
        "answer",
    )


def ask_scripted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded session and pair its n-th question with its n-th reply."""
    return converse.run_sessions(
        RecordedAssistant(*_read_chat_logs(spark, data_dir)), scratch(spark)
    ).pairs


def build_message_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each question as the JSON message that the chat service expects."""
    return build_envelopes(read_table(spark, data_dir, "sent_messages"))


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw socket frames into a DataFrame of chat activities."""
    return frames.activities(read_table(spark, data_dir, "chat_frames"))


def quarantine_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames that listeners skip, with a reason that distinguishes keep-alives from corrupted replies."""
    skipped = converse.publish_skipped_frames(
        read_table(spark, data_dir, "chat_frames"), scratch(spark)
    )
    return skipped.drop("received_at", "payload")


def replies_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assistant messages, distinguished from user messages by sender role."""
    assistant_replies = frames.extract_assistant_replies(
        read_table(spark, data_dir, "chat_frames")
    )
    return assistant_replies.selectExpr(
        "frame_id", "activity_no", "conversation_id", "sender_role", "answer"
    )


def replies_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each conversation's non-empty replies in order, excluding the tester's messages by sender ID."""
    return sessions.number_replies(*_read_chat_logs(spark, data_dir))


def first_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each isolated question with all replies from the first reply frame received before the deadline."""
    return replies.explode_replies(
        replies.get_answered_messages(*_read_chat_logs(spark, data_dir))
    ).selectExpr(*FIRST_REPLY_COLUMNS)


def export_answer_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export questions and answers to per-release workbooks and read them back."""
    return converse.export_workbooks(*_read_chat_logs(spark, data_dir), scratch(spark))


def workbook_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the answers committed to each release's workbooks with those still in the stored files."""
    output_dir = scratch(spark)
    converse.export_workbooks(*_read_chat_logs(spark, data_dir), output_dir)
    return converse.audit_workbooks(spark, output_dir).selectExpr(
        "INT(group) AS release_no", "* EXCEPT (group)"
    )


def export_session_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scripted session's questions and answers to a workbook in turn order and read them back."""
    return converse.export_session_workbooks(
        *_read_chat_logs(spark, data_dir), scratch(spark)
    )


def export_answer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scripted session answers to text files, one answer per line, and read them back."""
    return converse.export_text(*_read_chat_logs(spark, data_dir), scratch(spark))


def question_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every isolated question, including those missing from the answer table."""
    outcomes = replies.outcomes(*_read_chat_logs(spark, data_dir))
    return outcomes.selectExpr(
        "message_id", "release_no", "outcome", "latency_ms", "reply_count"
    )


def pair_session_replies_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each session reply with the latest preceding question, showing where pairing by position is misaligned."""
    return sessions.pair_by_time(
        sessions.build_session_timeline(*_read_chat_logs(spark, data_dir))
    )


def release_reply_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare assistant releases by answer rate and latency."""
    return replies.build_release_report(
        replies.outcomes(*_read_chat_logs(spark, data_dir))
    )


def answer_changes_between_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions whose answer changed between consecutive tested releases."""
    return replies.find_answer_changes(*_read_chat_logs(spark, data_dir))


def approx_frequent_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent replies in the log, such as canned and fallback answers, with approximate counts."""
    return frames.find_frequent_answers(
        frames.extract_assistant_replies(read_table(spark, data_dir, "chat_frames"))
    )
