"""Only files from committed task attempts are visible. All test rows and file corruption are synthetic."""

import hashlib
import re

import pytest
from pyspark import TaskContext
from pyspark.sql.datasource import DataSource

from tests.helpers import assert_same_rows, to_tuples
from vivabench.jobs.converse import audit_workbooks
from vivabench.sinks.commits import (
    CommittingWriter,
    _find_enclosing_journals,
    commit_files,
    verify_files,
    read_committed_files,
)
from vivabench.sinks.workbooks import write_workbooks
from vivabench.sources.workbooks import read_columns, read_workbook_files
from vivabench.storage import Folder, VersionedOutput, together


def write_number_files(spark, folder, source_name, should_fail):
    """Write one file per number from three tasks. Attempts matching ``should_fail`` fail midway through their second file."""

    class NumberWriter(CommittingWriter):
        def write_files(self, attempt, rows):
            for index, row in enumerate(rows):
                with attempt.create(f"side={row['id'] % 2}/{row['id']}", "txt") as file:
                    file.write(b"number ")
                    if index == 1 and should_fail(TaskContext.get()):
                        raise ConnectionAbortedError("the executor was lost")
                    file.write(str(row["id"]).encode())
                yield {**file.entry(), "number": row["id"]}

    class NumberDataSource(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def writer(self, schema, overwrite):
            return NumberWriter(self.options)

    return commit_files(
        spark.range(9, numPartitions=3),
        Folder(spark, folder),
        NumberDataSource,
        {},
        "number INT",
        sum="number",
    )


def export_question_workbooks(spark, folder, rows=6):
    questions_df = spark.range(rows, numPartitions=2).selectExpr(
        "id % 2 AS side", "concat('q', id) AS question"
    )
    return write_workbooks(questions_df, Folder(spark, folder), ["question"], by="side")


def read_exported_questions(spark, folder):
    return sorted(
        row.cells[0]
        for row in read_columns(
            read_workbook_files(spark, folder), ["question"]
        ).collect()
    )


def test_attempts_that_fail_mid_write_leave_no_files(spark, tmp_path):
    folder = tmp_path / "out"
    manifest_df, metrics = write_number_files(
        spark, folder, "first_tries_lost", lambda task: task.attemptNumber() == 0
    )
    assert metrics == {"files": 9, "sum": 36}
    file_contents = {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest(), int(data[7:]))
        for name, data in file_contents.items()
    ]
    assert_same_rows(manifest_df, expected)
    assert sorted(path.suffix for path in (tmp_path / "out-commits").iterdir()) == [
        ".begun",
        ".committed",
    ]


def test_failed_write_removes_only_its_own_files_and_can_be_retried(spark, tmp_path):
    folder = tmp_path / "out"
    unrelated_files = {folder / "notes.txt", folder / "1.0123456789abcdef-7.txt"}
    folder.mkdir()
    for path in unrelated_files:
        path.write_text("not of this write")
    with pytest.raises(Exception, match="the executor was lost"):
        write_number_files(
            spark, folder, "all_tries_lost", lambda task: task.partitionId() == 2
        )
    assert read_committed_files(Folder(spark, folder), "txt").count() == 2
    assert all(path.exists() for path in unrelated_files) and not list(
        folder.glob("*/[678].*")
    )

    write_number_files(spark, folder, "no_tries_lost", lambda task: False)
    assert read_committed_files(Folder(spark, folder), "txt").count() == 11


def test_late_file_from_failed_attempt_is_ignored_at_every_directory_level(
    spark, tmp_path
):
    folder = tmp_path / "deep/with space/out"
    name = export_question_workbooks(spark, folder).filter("group = '1'").first().file
    (folder / re.sub(r"-\d+\.xlsx", "-999999999.xlsx", name)).write_bytes(
        (folder / name).read_bytes()
    )
    assert (
        read_exported_questions(spark, tmp_path)
        == read_exported_questions(spark, folder)
        == [f"q{i}" for i in range(6)]
    )
    assert read_exported_questions(spark, folder / "side=1") == ["q1", "q3", "q5"]
    assert to_tuples(
        verify_files(Folder(spark, folder), "xlsx").select("state").distinct()
    ) == [("intact",)]


def test_incomplete_commit_hides_files_but_not_external_copies(spark, tmp_path):
    name = export_question_workbooks(spark, tmp_path / "out", rows=1).first().file
    marker = next((tmp_path / "out-commits").glob("*.committed"))
    marker.write_bytes(marker.read_bytes()[:-1])
    assert read_exported_questions(spark, tmp_path / "out") == []

    (tmp_path / "copy" / name).parent.mkdir(parents=True)
    (tmp_path / "copy" / name).write_bytes((tmp_path / "out" / name).read_bytes())
    assert read_exported_questions(spark, tmp_path / "copy") == ["q0"]


def test_verify_files_detects_changed_missing_and_unlisted_files(spark, tmp_path):
    folder = tmp_path / "año 100%/out"
    intact, modified, deleted, truncated = (
        row.file for row in export_question_workbooks(spark, folder).collect()
    )
    (folder / modified).write_bytes((folder / intact).read_bytes())
    (folder / deleted).unlink()
    (folder / truncated).write_bytes(b"")
    (folder / "added.xlsx").write_bytes(b"no workbook")
    expected = [
        (intact, "intact"),
        (modified, "changed"),
        (deleted, "missing"),
        (truncated, "missing"),
    ]
    actual_df = verify_files(Folder(spark, folder), "xlsx")
    assert_same_rows(
        actual_df.select("file", "state"), [*expected, ("added.xlsx", "unlisted")]
    )


def test_concurrent_and_empty_exports_succeed_and_overwrite_is_rejected(
    spark, tmp_path
):
    nonempty_df, empty_df = together(
        spark,
        lambda: export_question_workbooks(spark, tmp_path / "a"),
        lambda: export_question_workbooks(spark, tmp_path / "b", rows=0),
    )
    assert (nonempty_df.count(), empty_df.count(), (tmp_path / "b").exists()) == (
        4,
        0,
        False,
    )
    assert verify_files(Folder(spark, tmp_path / "b"), "xlsx").collect() == []
    with pytest.raises(FileExistsError):
        export_question_workbooks(spark, tmp_path / "a")
    assert len(read_exported_questions(spark, tmp_path)) == 6


@pytest.mark.parametrize("path", ["/", "file:/", "nosuch://bucket", "nosuch://bucket/"])
def test_journal_lookup_skips_filesystem_and_bucket_roots(spark, path):
    assert _find_enclosing_journals(Folder(spark, path)) == []


def test_audit_aggregates_file_states_by_group(spark, tmp_path):
    with VersionedOutput(spark, tmp_path).publish() as run:
        modified, deleted = (
            row.file
            for row in export_question_workbooks(spark, run / "workbooks")
            .filter("group = '0'")
            .collect()
        )
    folder = tmp_path / run.name / "workbooks"
    for name in (modified, "added.xlsx"):
        (folder / name).write_bytes(b"no workbook")
    (folder / deleted).unlink()
    expected = [
        ("0", 3, 0, 0, 1, 1, 0),
        ("1", 3, 0, 3, 0, 0, 0),
        (None, 0, 0, 0, 0, 0, 1),
    ]
    assert_same_rows(audit_workbooks(spark, tmp_path), expected)
