"""Tests for job outputs and for job behavior on reruns and after failures.

All pages, answers and lines written by these tests are synthetic.
"""

import json
import random
import zipfile
from collections import Counter
from contextlib import suppress
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.brute_force import conversations, records, scoring
from tests.helpers import (
    append_parquet_file,
    assert_same_rows,
    frame,
    get_test_data_dir,
    load_tables,
    to_tuples,
)
from tests.odd_tables import START, TEXTS
from vivabench import cli, storage
from vivabench.functions.fields import COUNTER, INTEGER, TEXT
from vivabench.jobs import converse, evaluate, ingest, qualify
from vivabench.operators.cohorts import run_cohort_query
from vivabench.operators.records import RecordSchema, validate_records
from vivabench.operators.services import get_services_by_category
from vivabench.plans import lookups as lookup_plans
from vivabench.plans import records as record_plans
from vivabench.plans.lookups import AS_OF
from vivabench.session import settings
from vivabench.sinks.text_lines import write_answer_lines
from vivabench.sinks.workbooks import write_ordered_workbooks, write_workbooks
from vivabench.sources.sample_files import read_lines
from vivabench.sources.tables import read_table, read_tables
from vivabench.sources.text_files import read_answer_lines
from vivabench.sources.workbooks import read_columns, read_workbook_files
from vivabench.storage import Folder, VersionedOutput, publish_table


def page(fetch_id, offset, data, limit=2):
    return fetch_id, 1, offset, limit, START + fetch_id, 200, json.dumps({"data": data})


def test_failed_run_preserves_previous_output(spark, tmp_path):
    publish_table(spark.range(3), tmp_path, "numbers")
    with pytest.raises(SparkRuntimeException):
        publish_table(
            spark.range(5).selectExpr("IF(id < 4, id, raise_error('no')) AS id"),
            tmp_path,
            "numbers",
        )
    assert VersionedOutput(spark, tmp_path).read("numbers", "id BIGINT").count() == 3
    publish_table(spark.range(7), tmp_path, "numbers")
    assert VersionedOutput(spark, tmp_path).read("numbers", "id BIGINT").count() == 7


def test_scratch_context_deletes_only_its_own_folders_even_on_failure(spark):
    existing_dir = storage.scratch(spark)
    with pytest.raises(InterruptedError), storage.freeing_scratch(spark):
        outer_dirs = [
            storage.scratch(spark),
            *storage.together(spark, lambda: storage.scratch(spark)),
        ]
        with storage.freeing_scratch(spark):
            inner_dir = storage.scratch(spark)
        assert not inner_dir.exists() and all(folder.exists() for folder in outer_dirs)
        raise InterruptedError
    assert existing_dir.exists() and not any(folder.exists() for folder in outer_dirs)


def test_scratch_uses_checkpoint_dir_and_requires_it_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default=None: str(tmp_path)
    )
    assert Path(storage.scratch(spark).path).parent == tmp_path
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch(spark)


def test_single_row_group_file_is_repartitioned_for_expensive_processing(
    spark, tmp_path
):
    append_parquet_file(
        tmp_path,
        "chat_frames",
        [(i, "c", START, random.Random(i).randbytes(8000)) for i in range(1000)],
    )
    frames_df = read_table(spark, tmp_path, "chat_frames")
    partition_sizes = Counter(
        to_tuples(frames_df.selectExpr("spark_partition_id()"))
    ).values()
    assert sum(partition_sizes) == 1000 and (
        len(partition_sizes) > 2 or spark.sparkContext.defaultParallelism <= 2
    )


def test_reloading_same_pages_is_idempotent(spark, odd_dir, tmp_path):
    pages_df, initial_df = read_tables(
        spark, odd_dir, "record_pages", "student_records"
    )
    tables = load_tables(odd_dir)
    first_run = ingest.load_records(
        spark, pages_df, tmp_path, records.RECORD_CAP, initial_df
    )
    assert_same_rows(first_run.audit, records.ingest_audit(tables))
    assert_same_rows(
        first_run.quarantine.drop("load_id", "page_offset"),
        records.quarantine_records(tables),
    )

    second_run = ingest.load_records(
        spark, pages_df, tmp_path, records.RECORD_CAP, initial_df
    )
    assert_same_rows(second_run.records, records.ingest_student_records(tables))
    loaded_tables = {
        "student_records": records.upsert_records(
            tables, records.get_scanned_pages(tables)
        )
    }
    record_count, student_count = records.record_table_totals(loaded_tables)[0]
    expected_report = [
        ("total_records", None, record_count),
        ("unique_students", None, student_count),
    ]
    expected_report += [
        ("status", *row) for row in records.status_distribution(loaded_tables)
    ]
    expected_report += [
        ("load_day", day and str(day), count)
        for day, count in records.recent_loads(loaded_tables)
    ]
    assert_same_rows(second_run.report, expected_report)


def test_load_resumes_after_short_page_and_ignores_pages_fetched_beyond_it(
    spark, tmp_path
):
    pages = [page(1, 0, [{"id": 1}]), page(2, 2, [{"id": 8}, {"id": 9}])]
    first_run = ingest.load_records(
        spark, frame(spark, pages, "record_pages"), tmp_path
    )
    assert to_tuples(first_run.records.select("id")) == [(1,)]
    resumed_run = ingest.load_records(
        spark,
        frame(spark, [*pages, page(3, 1, [{"id": 2}, {}])], "record_pages"),
        tmp_path,
    )
    assert_same_rows(resumed_run.records.select("id"), [(1,), (2,), (None,)])


def test_late_arriving_page_matches_single_run_result(spark, tmp_path):
    def make_record(record_id, name):
        return {"id": record_id, "alumnoNombre": name}

    early_pages = [
        page(1, 0, [make_record(1, "first"), make_record(2, "first")]),
        page(3, 6, [make_record(3, "last")]),
    ]
    late_page = page(
        2,
        2,
        [
            make_record(1, "late"),
            make_record(3, "late"),
            make_record(4, "late"),
            make_record(None, "late"),
        ],
    )
    ingest.load_records(spark, frame(spark, early_pages, "record_pages"), tmp_path)
    second_run = ingest.load_records(
        spark, frame(spark, [*early_pages, late_page], "record_pages"), tmp_path
    )
    expected = [(1, "late"), (2, "first"), (3, "last"), (4, "late"), (None, "late")]
    assert_same_rows(second_run.records.select("id", "alumno_nombre"), expected)
    assert to_tuples(second_run.audit.select("records_inserted")) == [(4,)]


def test_small_load_writes_only_changes_and_empty_load_writes_no_records(
    spark, tmp_path
):
    schema = RecordSchema({"id": INTEGER, "title": TEXT}, stamp_key=None)
    initial_df = spark.range(2000).selectExpr(
        "id", "sha2(STRING(id), 256) AS title", "TIMESTAMP(NULL) AS created_at"
    )
    pages_df = frame(
        spark,
        [page(1, 0, [{"id": 5, "title": "new"}, {"title": "new"}])],
        "record_pages",
    )
    results = [
        ingest.load_records(spark, df, tmp_path, None, initial_df, schema)
        for df in (pages_df.limit(0), pages_df, pages_df)
    ]
    written_tables = [
        {"records", "changes"} & {*result.run.children()} for result in results
    ]
    assert written_tables == [{"records"}, {"changes"}, set()]
    assert_same_rows(
        ingest.read_records(spark, tmp_path, schema)
        .filter("title = 'new'")
        .select("id"),
        [(5,), (None,)],
    )
    assert to_tuples(results[2].report) == [("total_records", None, 2001)]


def test_record_cap_is_disabled_by_default(spark):
    pages_df = frame(spark, [page(1, 10**12, [{"id": 1}])], "record_pages")
    assert ingest.scan_pages(spark, pages_df).pages.count() == 1
    assert to_tuples(ingest.scan_pages(spark, pages_df, record_cap=10).unfinished) == [
        (1, "cap", 10**12)
    ]


@pytest.mark.parametrize(
    "plans, query, table",
    [
        (record_plans, "scan_record_pages", "unfinished"),
        (lookup_plans, "qualify_gradings", "lookups/stage=failed"),
    ],
)
def test_queries_store_their_failures(
    spark, odd_dir, tmp_path, monkeypatch, plans, query, table
):
    monkeypatch.setattr(plans, "scratch", lambda session: tmp_path)
    getattr(plans, query)(spark, odd_dir)
    assert not spark.read.parquet(
        (VersionedOutput(spark, tmp_path).latest() / table).path
    ).isEmpty()


def test_integers_are_validated_without_precision_loss(spark):
    numbers = f"""4503599627370497.5 9.223372036854775808e18 9007199254740993e0 9.223372036854775807E+18 -0.0 0e999
        -9223372036854775808.0 -9223372036854775808.5 -9223372036854775809 1200e-2 1201e-2 0.00012e5 1e19 -2.9
        1e-400 1e99999999999 1.{"0" * 42}1 {10**42}e-42""".split()
    body = '{"data":[%s]}' % ",".join(
        f'{{"note":"\\"1.5","id":{number},"times":{number}}}' for number in numbers
    )
    pages_df = frame(
        spark, [{"fetch_id": 1, "fetched_at": START, "body": body}], "record_pages"
    )
    rows = validate_records(
        pages_df, RecordSchema({"id": INTEGER, "times": COUNTER, "note": TEXT})
    ).collect()

    def parse_exact_integer(number, truncate):
        with suppress(ValueError):
            return records.whole(Decimal(number), truncate)

    assert [row.id for row in rows] == [
        parse_exact_integer(number, False) for number in numbers
    ]
    assert [row.id for row in rows[:3]] == [None, None, 9007199254740993]
    assert [row.times for row in rows] == [
        max(parse_exact_integer(number, True) or 0, 0) for number in numbers
    ]
    assert {row.note for row in rows} == {'"1.5'} and numbers[1] in rows[1].raw_record


def test_refresh_retry_skips_completed_load(spark, tmp_path):
    pages_df, responses_df, initial_df = read_tables(
        spark,
        get_test_data_dir("sf0.001"),
        "record_pages",
        "service_responses",
        "student_records",
    )
    options = {"initial": initial_df, "services": get_services_by_category("exams")}
    with pytest.raises(AnalysisException):
        qualify.refresh_test_students(
            spark, pages_df, responses_df.drop("body"), tmp_path, AS_OF, **options
        )
    result = qualify.refresh_test_students(
        spark, pages_df, responses_df, tmp_path, AS_OF, **options
    )
    assert Folder(spark, tmp_path / "records").children() == ["run-000001"]
    assert to_tuples(result.qualified.select("category").distinct()) == [("exams",)]


def test_validate_records_accepts_custom_schema(spark):
    schema = RecordSchema(
        {"book_id": INTEGER, "title": TEXT, "times_lent": COUNTER}, key="book_id"
    )
    data = [
        {"bookId": "07", "title": "Uno", "timesLent": 2.9},
        {"bookId": 1.5, "title": 5},
        {},
    ]
    validated_df = validate_records(
        frame(spark, [page(1, 0, data)], "record_pages"), schema
    )
    expected = [
        (7, "Uno", 2, None),
        (None, None, 0, "bookId,title"),
        (None, None, 0, None),
    ]
    assert to_tuples(validated_df.select(*schema.fields, "bad_fields")) == expected


def test_text_field_rejects_non_strings_and_preserves_raw_record(spark):
    values = [
        "1e400",
        "-1E-7",
        "1" * 45,
        "12.0",
        "false",
        '"1e400"',
        '"Infinity"',
        '"false"',
        '"{}"',
    ]
    body = '{"data":[%s]}' % ",".join('{"title":%s}' % value for value in values)
    pages_df = frame(
        spark, [{"fetch_id": 1, "fetched_at": START, "body": body}], "record_pages"
    )
    rows = validate_records(pages_df, RecordSchema({"title": TEXT})).collect()
    assert [row.title for row in rows] == [None] * 5 + [
        "1e400",
        "Infinity",
        "false",
        "{}",
    ]
    assert [row.bad_fields for row in rows] == ["title"] * 5 + [None] * 4
    assert rows[3].raw_record == '{"title":12.0}'


def test_cohort_query_returns_first_column_and_raises_if_invalid(spark):
    records_df = frame(
        spark, [{"id": 1, "nombre_plan": '{a} "b"'}, {"id": 2}], "student_records"
    )
    query = """SELECT id, "id" FROM expedientes WHERE "nombrePlan" = '{a} "b"' -- the plan\n;"""
    assert to_tuples(run_cohort_query(records_df, query)) == [("1",)]
    with pytest.raises(AnalysisException):
        run_cohort_query(
            records_df, 'SELECT id FROM expedientes WHERE "noSuchColumn" = 1'
        )
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers") == "false"


def test_workbooks_roll_over_at_row_limit_and_round_trip_text(spark, tmp_path):
    df = frame(
        spark,
        [(i % 2, text, str(i)) for i, text in enumerate(TEXTS)],
        "side INT, text STRING, no STRING",
    )
    folder = tmp_path / "with space"
    assert (
        write_workbooks(
            df.coalesce(1), Folder(spark, folder), ["text", "no"], by="side", max_rows=5
        ).count()
        == 6
    )
    rows = read_columns(
        read_workbook_files(spark, str(folder)), ["no", "text"]
    ).collect()
    assert sorted(row.cells for row in rows) == sorted(
        [str(i), text] for i, text in enumerate(TEXTS)
    )
    assert all(
        row.row_no <= 5 and f"side={int(row.cells[0]) % 2}" in row.file_path
        for row in rows
    )
    assert {path.suffix for path in folder.glob("*/*")} == {".xlsx"}
    for path in folder.glob("*/*.xlsx"):
        assert b"<f>" not in zipfile.ZipFile(path).read("xl/worksheets/sheet1.xml")
        assert zipfile.ZipFile(path).testzip() is None


def test_ordered_workbooks_roll_over_and_count_truncated_cells(spark, tmp_path):
    rows = [
        ("../a b", i, None if i == 2 else "x" * (32_764 + i)) for i in range(1, 6)
    ] + [("", 1, "")]
    input_df = frame(spark, rows[::-1], "name STRING, no BIGINT, text STRING")
    files_df = write_ordered_workbooks(
        input_df, Folder(spark, tmp_path / "out"), ["text"], "name", "no", max_rows=3
    )
    counts_df = files_df.drop("file", "bytes", "sha256")
    assert_same_rows(
        counts_df,
        [("../a b", 0, 2, 0), ("../a b", 2, 2, 1), ("../a b", 4, 1, 1), ("", 0, 1, 0)],
    )
    cells_df = read_columns(read_workbook_files(spark, tmp_path), ["text"])
    actual_df = cells_df.join(files_df, cells_df.file_path.endswith(files_df.file))
    actual_df = actual_df.selectExpr("group", "rows_before + row_no - 1", "cells[0]")
    assert_same_rows(
        actual_df, [(name, i, text and text[:32_767]) for name, i, text in rows]
    )


@pytest.mark.parametrize("first", ["hola", "\ufeffhola"])
def test_answer_lines_round_trip(spark, tmp_path, first):
    rows = [("c", 1, first), ("c", 2, " a\\n\r\n\t"), ("c", 3, None)]
    pairs_df = frame(spark, rows, "conversation_id STRING, turn_no INT, answer STRING")
    write_answer_lines(pairs_df, Folder(spark, tmp_path / "out"))
    for split_bytes in (1, 5, 1000):
        assert_same_rows(
            read_answer_lines(spark, tmp_path, split_bytes),
            [(first,), (" a\\\\n\\r\\n\t",)],
        )


def test_workbook_export_replaces_previous_export(spark, tmp_path):
    messages_df, frames_df = read_tables(
        spark, get_test_data_dir(), "sent_messages", "chat_frames"
    )
    converse.export_workbooks(messages_df, frames_df, tmp_path)
    second_export_df = converse.export_workbooks(
        messages_df.filter("release_no = 2"), frames_df, tmp_path
    )
    assert to_tuples(second_export_df.select("release_no").distinct()) == [(2,)]
    assert (VersionedOutput(spark, tmp_path).latest() / "workbooks").children() == [
        "release_no=2"
    ]
    assert (
        read_columns(read_workbook_files(spark, tmp_path), ["answer"]).count()
        == second_export_df.count()
    )


def test_text_export_replaces_previous_export(spark, odd_dir, tmp_path):
    for _ in range(2):
        converse.export_text(
            *read_tables(spark, odd_dir, "sent_messages", "chat_frames"), tmp_path
        )
    assert_same_rows(
        read_answer_lines(spark, tmp_path),
        conversations.export_answer_text(load_tables(odd_dir)),
    )


def test_sample_ids_are_independent_of_other_files_and_root_folder(spark, tmp_path):
    for path in (
        "one/b c.jsonl",
        "with space/two/b c.jsonl",
        "with space/two/a/b c.jsonl",
    ):
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text("x\ny")
    folders = tmp_path / "one", tmp_path / "with space/two"
    one_file_ids, two_file_ids = (
        {row.sample_id for row in read_lines(spark, folder).collect()}
        for folder in folders
    )
    assert one_file_ids < two_file_ids and (len(one_file_ids), len(two_file_ids)) == (
        2,
        4,
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "a.jsonl": [f"line {i}" * (i % 7) for i in range(1, 400)] + ["end"],
        "b.jsonl": ["x\ry\r", "", "ñ"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    expected = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path)).selectExpr(
            "sample_id", "right(file_path, 7)", "line_no", "raw_line"
        )
        assert_same_rows(lines_df.drop("sample_id"), expected)
        assert lines_df.select("sample_id").distinct().count() == len(expected)


def test_built_samples_read_back_as_valid_lines(spark, odd_dir, tmp_path):
    input_dfs = read_tables(
        spark, odd_dir, "sent_messages", "chat_frames", "test_questions"
    )
    result = evaluate.build_samples(*input_dfs, tmp_path / "built")
    lines_df = evaluate.validate_sample_lines(
        spark, (result.run / "samples").path, tmp_path / "read"
    )
    tables = load_tables(odd_dir)
    expected = [("valid", *row[3:]) for row in scoring.build_eval_samples(tables)]
    assert_same_rows(lines_df.select("line_status", *scoring.FIELDS), expected)

    missing_by_question = {
        q.question_id: (
            "expected_response"
            if q.expected_response is None
            else "context" if q.context is None else None
        )
        for q in tables["test_questions"]
    }
    missing_fields = [
        (m.message_id, missing_by_question.get(m.question_id, "question"))
        for m, _, _ in conversations.answered(tables)
    ]
    assert_same_rows(
        result.incomplete.select("message_id", "lacks"),
        [row for row in missing_fields if row[1]],
    )


def test_score_fluency_accepts_custom_logprob_scorer(spark, tmp_path):
    def assign_zero_logprobs(samples_df):
        return samples_df.selectExpr("sample_id", "array(0D, 0D) AS token_logprobs")

    scores_df = evaluate.score_fluency(
        spark,
        read_table(spark, get_test_data_dir("sf0.001"), "sample_lines"),
        tmp_path,
        assign_zero_logprobs,
    )
    assert set(to_tuples(scores_df.select("token_count", "perplexity"))) == {(2, 1.0)}


@pytest.mark.parametrize(
    "command, table",
    [
        (["query", "status_distribution"], "status_distribution"),
        (["qualify", "--services", "exams", "tfe", "--as-of", "2026-01-01"], "lookups"),
        (["ask"], "outcomes"),
        (["sessions"], "pairs"),
        (["evaluate"], "summary"),
        (["traces"], "observations"),
    ],
)
def test_cli_publishes_run(spark, tmp_path, command, table):
    cli.main(
        [*command, "--data", get_test_data_dir("sf0.001"), "--output", str(tmp_path)]
    )
    assert not spark.read.parquet(
        (VersionedOutput(spark, tmp_path).latest() / table).path
    ).isEmpty()


def test_cli_creates_missing_record_table_and_reports_failed_load(
    spark, tmp_path, capsys
):
    append_parquet_file(
        tmp_path,
        "record_pages",
        [page(1, 0, [{"id": 1}], limit=1), (2, 1, 1, 1, START, 503, None)],
    )
    with pytest.raises(SystemExit, match="Load 1 failed at offset 1"):
        cli.main(["ingest", "--data", str(tmp_path), "--output", str(tmp_path / "out")])
    assert "total_records" in capsys.readouterr().out
    assert to_tuples(ingest.read_records(spark, tmp_path / "out").select("id")) == [
        (1,)
    ]
