"""A task that fails after processing its rows causes no missing or duplicate output. All inputs are synthetic."""

from functools import partial

import pytest

from tests import fakes
from tests.helpers import assert_same_rows
from vivabench.session import settings
from vivabench.sinks.files import create_file
from vivabench.sinks.workbooks import write_workbooks
from vivabench.sources.chat import ChatLog, LiveAssistant
from vivabench.sources.workbooks import read_columns, read_workbook_files
from vivabench.storage import Folder, materialize_with_metrics


@pytest.fixture
def losses(tmp_path):
    return fakes.CallLog(tmp_path / "losses.jsonl")


@pytest.fixture
def questions(spark, losses):
    df = spark.range(40, numPartitions=2).selectExpr(
        "'s' AS script", "id AS turn", "concat('q', id) AS question"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        yield df.mapInArrow(fakes.fail_first_attempt(losses), df.schema)


def test_write_metrics_exclude_failed_attempts(questions, losses):
    materialized_df, metrics = materialize_with_metrics(questions, rows="true")
    assert (materialized_df.count(), metrics["rows"], len(losses.made())) == (40, 40, 2)


def test_chat_log_contains_each_question_exactly_once(
    spark, tmp_path, questions, losses
):
    assistant = LiveAssistant(
        partial(fakes.EchoingChat, fakes.CallLog(tmp_path / "calls")),
        "tester",
        1,
        wave_size=None,
    )
    log = ChatLog(Folder(spark, tmp_path / "log"))
    assistant.ask_isolated(questions, log, concurrency=None)
    assert len(losses.made()) == 2
    assert_same_rows(log.messages().select("turn"), [(i,) for i in range(40)])
    assert (
        log.frames().select("frame_id").distinct().count()
        == log.frames().count()
        == 120
    )


def test_workbooks_contain_each_row_exactly_once(spark, tmp_path, questions, losses):
    assert (
        write_workbooks(
            questions, Folder(spark, tmp_path / "out"), ["question"], max_rows=2
        ).count()
        == 40
    )
    assert len(losses.made()) == 2
    actual_df = read_columns(read_workbook_files(spark, str(tmp_path)), ["question"])
    assert_same_rows(actual_df.selectExpr("cells[0]"), [(f"q{i}",) for i in range(40)])


def test_create_file_is_atomic(tmp_path):
    with pytest.raises(ConnectionAbortedError), create_file(
        f"file:{tmp_path}/a b/file"
    ) as file:
        file.write(b"half")
        assert not (tmp_path / "a b/file").exists()
        raise ConnectionAbortedError
    for content in (b"first attempt", b"again"):
        with create_file(f"file://{tmp_path}/a b/file") as file:
            file.write(content)
    assert [path.read_bytes() for path in (tmp_path / "a b").iterdir()] == [b"again"]
