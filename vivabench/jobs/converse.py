"""Jobs that send questions to the assistant and save its answers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vivabench.operators.frames import skipped_frames, extract_text_messages
from vivabench.operators.grouping import summarize
from vivabench.operators.messages import IS_DELIVERED, compute_timeline_slices
from vivabench.operators.ordering import latest
from vivabench.operators.replies import (
    IS_ISOLATED,
    explode_replies,
    get_answered_messages,
    outcomes,
)
from vivabench.operators.sessions import (
    merge_timeline,
    pair_by_position,
    get_session_questions,
    build_session_timeline,
    find_unbalanced_sessions,
    with_tester,
)
from vivabench.operators.skew import salted_join
from vivabench.sinks.commits import verify_files
from vivabench.sinks.text_lines import write_answer_lines
from vivabench.sinks.workbooks import write_ordered_workbooks, write_workbooks
from vivabench.sources.chat import (
    CONCURRENCY,
    QUESTION_KEY,
    SESSION_PAUSE_SECONDS,
    ChatLog,
    LiveAssistant,
    RecordedAssistant,
)
from vivabench.sources.text_files import read_answer_lines
from vivabench.sources.workbooks import (
    extract_questions,
    read_columns,
    get_invalid_files,
    read_workbook_files,
)
from vivabench.storage import (
    Folder,
    VersionedOutput,
    resolve_current_run,
    materialize,
    publish_table,
    together,
    write_tables,
)

ANSWER_COLUMNS = ("question", "answer")
SESSION_HEADERS = ("QUESTION", "ANSWER")


@dataclass(frozen=True)
class QuestionSheets:
    """Questions read from a folder of workbooks, and the quarantined files with their rejection reasons."""

    questions: DataFrame
    quarantine: DataFrame

    @property
    def scripts(self) -> DataFrame:
        """The questions in script format: ``script`` is the file path and ``turn`` is the row number."""
        return self.questions.selectExpr(
            "file_path AS script", "BIGINT(row_no) AS turn", "question"
        )


@dataclass(frozen=True)
class QuestionOutcomes:
    """One row per question with its ``outcome``."""

    run: Folder
    outcomes: DataFrame

    @property
    def answers(self) -> DataFrame:
        """One row per question-answer pair."""
        return explode_replies(self.outcomes.filter("outcome = 'answered'"))

    @property
    def unanswered(self) -> DataFrame:
        """The questions without an answer."""
        return self.outcomes.filter("outcome <> 'answered'").drop("replies")


@dataclass(frozen=True)
class SessionsResult:
    """Question-reply pairs, conversations with mismatched question and reply counts, and undecodable frames.

    For live sessions, each pair also includes its ``script``, and ``undelivered`` lists the questions never delivered.
    """

    run: Folder
    pairs: DataFrame
    unequal: DataFrame
    quarantine: DataFrame
    undelivered: DataFrame | None = None


def read_question_sheets(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output: str | Folder,
    column: str = "QUESTION",
) -> QuestionSheets:
    """Read a column from a folder or DataFrame of workbooks into ``cells/kind=question`` and ``kind=quarantine``."""
    files = (
        read_workbook_files(spark, workbooks)
        if isinstance(workbooks, str)
        else workbooks
    )
    cells = read_columns(files, [column]).selectExpr(
        "*", "IF(problem IS NULL, 'question', 'quarantine') AS kind"
    )
    with VersionedOutput(spark, output).publish() as run:
        cells = (run / "cells").write(cells, ["kind"])
    return QuestionSheets(extract_questions(cells), get_invalid_files(cells))


def ask_questions(
    questions: DataFrame,
    assistant: LiveAssistant | RecordedAssistant,
    output: str | Folder,
    concurrency: int = CONCURRENCY,
) -> QuestionOutcomes:
    """Ask each question in a new conversation, and publish the outcomes and answer workbooks.

    Messages and raw frames are logged to ``output/log``. A rerun asks only the questions that were never delivered, so
    use one output folder per release. Null questions are skipped.
    """
    root = Folder(questions.sparkSession, output)
    chat_log = ChatLog(root / "log")
    key_cols = list(QUESTION_KEY)
    questions = questions.filter("question IS NOT NULL")
    is_rerun = chat_log.folder.exists()
    delivered = chat_log.messages().filter(f"{IS_ISOLATED} AND {IS_DELIVERED}")
    assistant.ask_isolated(
        questions.join(delivered, key_cols, "left_anti"), chat_log, concurrency
    )

    messages = chat_log.messages().filter(IS_ISOLATED)
    if is_rerun:
        messages = latest(
            messages, key_cols, [f"{IS_DELIVERED} IS TRUE", "sent_at"]
        ).join(questions, key_cols, "left_semi")
    # Duplicate questions share one recorded message, so deduplicate, match replies once, and join the outcome back.
    join_key_expr = "coalesce(STRING(message_id), '') AS message_key"
    unique_messages = latest(messages, ["message_id"], ["sent_at"])
    message_outcomes = outcomes(
        unique_messages, chat_log.frames(), [], assistant.deadline, with_text=True
    ).selectExpr("*", join_key_expr)
    question_messages = messages.selectExpr(*key_cols, "error_text", join_key_expr)
    results = salted_join(
        question_messages,
        message_outcomes,
        ["message_key"],
        spread_by=["script", "turn"],
    ).drop("message_key")
    with VersionedOutput(root.spark, root).publish() as run:
        question_outcomes = QuestionOutcomes(run, (run / "outcomes").write(results))
        write_workbooks(question_outcomes.answers, run / "workbooks", ANSWER_COLUMNS)
    return question_outcomes


def ask_workbooks(
    spark: SparkSession,
    workbooks: str | DataFrame,
    assistant: LiveAssistant | RecordedAssistant,
    output: str | Folder,
    column: str = "QUESTION",
    concurrency: int = CONCURRENCY,
) -> QuestionOutcomes:
    """Run ``ask_questions`` on a folder of workbooks: ``script`` is the file path and ``turn`` is the row number."""
    sheets = read_question_sheets(
        spark, workbooks, Folder(spark, output) / "sheets", column
    )
    return ask_questions(sheets.scripts, assistant, output, concurrency)


def ask_question_bank(
    question_bank: DataFrame,
    assistant: LiveAssistant | RecordedAssistant,
    output: str | Folder,
    concurrency: int = CONCURRENCY,
) -> QuestionOutcomes:
    """Run ``ask_questions`` on a DataFrame of ``question_id``, ``question`` and optional ``student_id`` to act as."""
    questions = question_bank.selectExpr("*", "'bank' AS script", "question_id AS turn")
    return ask_questions(questions, assistant, output, concurrency)


def run_sessions(
    assistant: LiveAssistant | RecordedAssistant,
    output: str | Folder,
    scripts: DataFrame | None = None,
    pause: float = SESSION_PAUSE_SECONDS,
    concurrency: int = CONCURRENCY,
) -> SessionsResult:
    """Pair each session's questions and replies by position, and publish them as a table and as text.

    A recorded assistant provides its own sessions. With a live assistant, each of the ``scripts`` runs in a separate
    conversation, is logged to ``output/log``, and is also exported as a workbook. Later answers depend on earlier
    questions, so a rerun restarts any script that was not fully delivered in a new conversation.
    """
    if isinstance(assistant, RecordedAssistant) != (scripts is None):
        raise ValueError("A live assistant needs scripts, and recordings take none.")
    if scripts is None:
        with VersionedOutput(assistant.messages.sparkSession, output).publish() as run:
            return SessionsResult(
                run,
                *_write_sessions(
                    *_build_pairs_and_skipped_frames(
                        assistant.messages, assistant.frames
                    ),
                    run,
                ),
            )

    chat_log = ChatLog(Folder(scripts.sparkSession, output) / "log")
    scripts = scripts.filter("question IS NOT NULL")
    completed_scripts = (
        _select_most_complete_sessions(chat_log.messages(), scripts)
        .filter("is_whole")
        .select("script")
    )
    pending_scripts = salted_join(
        scripts, completed_scripts, ["script"], "left_anti", spread_by=["turn"]
    )
    assistant.ask_in_sessions(pending_scripts, chat_log, concurrency, pause)

    sessions = materialize(
        _select_most_complete_sessions(chat_log.messages(), scripts).drop("is_whole")
    )
    messages = salted_join(
        chat_log.messages(), sessions, sessions.columns, "left_semi", spread_by=["turn"]
    )
    pairs, skipped = _build_pairs_and_skipped_frames(messages, chat_log.frames())
    pairs = salted_join(
        pairs,
        sessions,
        ["conversation_id"],
        spread_by=["turn_no"],
        census=chat_log.messages(),
    )
    undelivered = scripts.select(*QUESTION_KEY).join(
        messages.filter(IS_DELIVERED), list(QUESTION_KEY), "left_anti"
    )
    with VersionedOutput(scripts.sparkSession, output).publish() as run:
        pairs, unbalanced_sessions, quarantine = _write_sessions(pairs, skipped, run)
        write_ordered_workbooks(
            pairs, run / "workbooks", SESSION_HEADERS, "script", "turn_no"
        )
        return SessionsResult(
            run,
            pairs,
            unbalanced_sessions,
            quarantine,
            (run / "undelivered").write(undelivered),
        )


def _select_most_complete_sessions(
    messages: DataFrame, scripts: DataFrame
) -> DataFrame:
    """Select the conversation with the most delivered questions per ``script``, breaking ties by latest start time.

    ``is_whole`` indicates whether all of the script's questions were delivered.
    """
    key_cols = list(QUESTION_KEY)
    delivered = messages.filter(f"ask_mode = 'session' AND {IS_DELIVERED}").join(
        scripts, key_cols, "left_semi"
    )
    session_stats = summarize(
        delivered,
        ["script", "conversation_id"],
        delivered="count(1)",
        began="min(sent_at)",
    )
    expected_counts = summarize(scripts, ["script"], due="count(1)")
    best_sessions = latest(session_stats, ["script"], ["delivered", "began"]).join(
        expected_counts, "script"
    )
    return best_sessions.selectExpr(
        "script", "conversation_id", "delivered >= due AS is_whole"
    )


def _build_pairs_and_skipped_frames(
    messages: DataFrame, frames: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return question-reply pairs and undecodable frames. Both share one join, so its keys are counted only once."""
    questions = get_session_questions(messages)
    session_frames = with_tester(frames, questions)
    timeline = merge_timeline(
        questions,
        extract_text_messages(session_frames),
        compute_timeline_slices(questions, frames),
    )
    return pair_by_position(timeline), skipped_frames(session_frames)


def _write_sessions(
    pairs: DataFrame, skipped: DataFrame, run: Folder
) -> tuple[DataFrame, ...]:
    pairs, quarantine = write_tables(run, pairs=pairs, quarantine=skipped)
    unbalanced_sessions, _ = together(
        run.spark,
        lambda: (run / "unequal").write(find_unbalanced_sessions(pairs)),
        lambda: write_answer_lines(pairs, run / "answers"),
    )
    return pairs, unbalanced_sessions, quarantine


def publish_skipped_frames(frames: DataFrame, output: str | Folder) -> DataFrame:
    """Publish the frames that listeners skip, with the skip reason and their raw bytes."""
    return publish_table(skipped_frames(frames), output, "quarantine")


def export_text(
    messages: DataFrame, frames: DataFrame, output: str | Folder
) -> DataFrame:
    """Publish the answers from scripted sessions, one per line, then read back and return the lines."""
    replies = build_session_timeline(messages, frames).selectExpr(
        "conversation_id", "reply_no AS turn_no", "answer"
    )
    with VersionedOutput(messages.sparkSession, output).publish() as run:
        write_answer_lines(replies, run / "answers")
    return read_answer_lines(run.spark, output)


def export_workbooks(
    messages: DataFrame, frames: DataFrame, output: str | Folder
) -> DataFrame:
    """Publish answers to isolated questions as workbooks partitioned by release, then read back and return the rows."""
    answers = explode_replies(
        get_answered_messages(messages, frames, ["release_no", "question"])
    )
    with VersionedOutput(messages.sparkSession, output).publish() as run:
        write_workbooks(answers, run / "workbooks", ANSWER_COLUMNS, by="release_no")
    return read_columns(
        read_workbook_files(run.spark, output), ANSWER_COLUMNS
    ).selectExpr(
        "INT(regexp_extract(file_path, 'release_no=([^/]+)/[^/]+$')) AS release_no",
        "cells[0] AS question",
        "cells[1] AS answer",
    )


def export_session_workbooks(
    messages: DataFrame, frames: DataFrame, output: str | Folder
) -> DataFrame:
    """Publish a workbook per scripted session and a table of unbalanced sessions, then read back the workbook rows."""
    with VersionedOutput(messages.sparkSession, output).publish() as run:
        pairs = (run / "pairs").write(
            pair_by_position(build_session_timeline(messages, frames))
        )
        manifest, _ = together(
            run.spark,
            lambda: write_ordered_workbooks(
                pairs, run / "workbooks", SESSION_HEADERS, "conversation_id", "turn_no"
            ),
            lambda: (run / "unequal").write(find_unbalanced_sessions(pairs)),
        )
    cells = read_columns(read_workbook_files(run.spark, output), SESSION_HEADERS)
    cells = materialize(
        cells.selectExpr(
            "substring_index(file_path, '/', -1) AS file", "row_no", "cells"
        )
    )
    return salted_join(cells, manifest, ["file"], spread_by=["row_no"]).selectExpr(
        "group AS conversation_id",
        "rows_before + row_no - 1 AS turn_no",
        "cells[0] AS question",
        "cells[1] AS answer",
    )


def audit_workbooks(spark: SparkSession, output: str | Folder) -> DataFrame:
    """Verify the integrity of exported workbooks before or after review.

    For each ``group``, report the committed ``rows`` and ``cut_cells`` (truncated cells), the ``intact_rows`` in
    unmodified files, and the counts of changed, missing and unlisted files. Unlisted files fall under the null group.
    """
    files = verify_files(resolve_current_run(spark, output) / "workbooks", "xlsx")
    sum_exprs = {
        "rows": "rows",
        "cut_cells": "cut_cells",
        "intact_rows": "IF(state = 'intact', rows, 0)",
    }
    return summarize(
        files,
        ["group"],
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in sum_exprs.items()},
        **{
            f"{state}_files": f"count_if(state = '{state}')"
            for state in ("changed", "missing", "unlisted")
        },
    )
