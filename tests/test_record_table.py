"""Tests for load read volume and reports as the record table grows, and for edge-case field names. All data is synthetic."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests import fakes
from tests.helpers import (
    append_parquet_file,
    assert_same_rows,
    frame,
    task_totals,
    to_tuples,
)
from tests.odd_tables import MICROS_PER_DAY
from vivabench.functions.fields import INTEGER, TEXT
from vivabench.jobs.ingest import load_records, read_records
from vivabench.operators.records import (
    RecordSchema,
    get_valid_records,
    arrivals,
    build_change_log,
    get_rejected_records,
    validate_records,
)
from vivabench.session import settings
from vivabench.sinks import keyed_files, record_table
from vivabench.sinks.keyed_files import PARTITION_ROWS_CONF, KeySearch, write_by_key
from vivabench.sources.pacing import CallPolicy
from vivabench.sources.record_service import RecordService
from vivabench.sources.tables import stream_table
from vivabench.storage import Folder
from vivabench.streaming.records import RecordStream, ServiceStream

FIELDS = {"id": INTEGER, "id_ref_integracion_alumno": TEXT, "estado_display_name": TEXT}
RECORD_SCHEMA = RecordSchema(
    FIELDS, sources=dict(zip(FIELDS, ["id", "student", "status"]))
)

EDGE_CASE_FIELD_NAMES = """reason record_no load_id fetched_at page_offset fetch_id bad_fields raw_record Created_At api_fetched_at
    key record place _reason _bad _field_0 value order null a.b it's `x` key_hash bucket spans año""".split()
EDGE_CASE_FIELD_NAMES.append("a name")

pytestmark = pytest.mark.usefixtures("few_tasks")


def page(load_id, day, data):
    return (
        load_id,
        load_id,
        0,
        1000,
        day * MICROS_PER_DAY,
        200,
        json.dumps({"data": data}),
    )


def test_report_stays_accurate_across_upserts_late_pages_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(record_table, "_MAX_CHANGE_RUNS", 2)
    monkeypatch.setattr(keyed_files, "_MAX_LISTED_KEYS", 8)
    rng, log = random.Random(0), []
    initial_rows = [
        (i, f"s{i // 2}", "old" if i < 3 else "open", None, None) for i in range(3000)
    ]
    initial_rows += [(1, "twice", "old", None, None), (None, "s1", None, None, None)]
    expected_rows = [(row[0], -1, *row[1:3], None) for row in initial_rows]
    for load_id, (day, size) in enumerate([(5, 60), (3, 6), (9, 20), (7, 5)]):
        ids, students = [None, *range(12), 5000, 5001], [
            None,
            "s0",
            "s9",
            *(f"new{i}" for i in range(9)),
        ]
        rows = [
            (rng.choice(ids), rng.choice(students), rng.choice([None, "open", "shut"]))
            for _ in range(size)
        ]
        for key, student, status in rows:
            if key is None or all(
                row[1] <= day for row in expected_rows if row[0] == key
            ):
                load_day = str(datetime(1970, 1, 1).date() + timedelta(days=day))
                expected_rows = [
                    *(row for row in expected_rows if key is None or row[0] != key),
                    (key, day, student, status, load_day),
                ]
        log.append(
            page(
                load_id,
                day,
                [dict(zip(RECORD_SCHEMA.sources.values(), row)) for row in rows],
            )
        )
        with settings(spark, {PARTITION_ROWS_CONF: "500"}):
            initial_df = frame(spark, initial_rows, RECORD_SCHEMA.table_schema)
            result = load_records(
                spark,
                frame(spark, log, "record_pages"),
                tmp_path,
                None,
                initial_df,
                RECORD_SCHEMA,
            )

        expected_report = [
            ("total_records", None, len(expected_rows)),
            ("unique_students", None, len({r[2] for r in expected_rows} - {None})),
        ]
        expected_report += [
            ("status", *count)
            for count in Counter(row[3] for row in expected_rows).items()
        ]
        expected_report += [
            ("load_day", *count)
            for count in Counter(row[4] for row in expected_rows).items()
        ]
        assert_same_rows(result.report, expected_report)
        assert_same_rows(
            result.records.select(*FIELDS),
            [(row[0], *row[2:4]) for row in expected_rows],
        )
        assert (result.run / "records").exists() == (load_id in (0, 3))
    rerun = load_records(
        spark, frame(spark, log, "record_pages"), tmp_path, schema=RECORD_SCHEMA
    )
    assert rerun.audit.isEmpty()
    assert_same_rows(rerun.report, expected_report)


def test_rows_read_by_small_load_do_not_scale_with_table_size(spark, tmp_path):
    log = frame(
        spark,
        [page(1, 1, [{"id": i * 999, "student": "7"} for i in range(4)])],
        "record_pages",
    )
    rows_read = []
    for size in (50_000, 500_000):
        initial_df = spark.range(size).selectExpr(
            "id", "STRING(id DIV 2) AS id_ref_integracion_alumno"
        )
        load_records(
            spark, log.limit(0), tmp_path / str(size), None, initial_df, RECORD_SCHEMA
        )
        with task_totals(spark, tmp_path / f"events-{size}") as metrics:
            result = load_records(
                spark, log, tmp_path / str(size), schema=RECORD_SCHEMA
            )
        rows_read.append(metrics["rows_read"])
        assert ("unique_students", None, size // 2) in to_tuples(result.report)
    assert rows_read[1] < 1.3 * rows_read[0] < 25_000


@pytest.mark.parametrize("listed_keys", [0, 300])
def test_key_search_prunes_partitions(spark, tmp_path, monkeypatch, listed_keys):
    monkeypatch.setattr(keyed_files, "_MAX_LISTED_KEYS", listed_keys)
    monkeypatch.setattr(keyed_files, "_KEYS_PER_SCAN", 1)
    folder = Folder(spark, tmp_path)
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, 'k' || id) AS key", "id")
    with settings(spark, {PARTITION_ROWS_CONF: "200"}):
        write_by_key(folder, df, "key", 3000)
    bucket_sizes = to_tuples(
        spark.read.parquet(folder.path).groupBy("bucket").count().drop("bucket")
    )
    assert len(bucket_sizes) == 16 and max(bucket_sizes) < (300,)
    result_df = KeySearch.of(df.filter("id < 3"), "key").read(
        [folder], "key STRING, id BIGINT"
    )
    assert {("k1", 1), ("k2", 2)} <= set(to_tuples(result_df)) and result_df.count() < (
        3 if listed_keys else 600
    )


def make_edge_case_fixture(key):
    schema = RecordSchema(
        dict.fromkeys(EDGE_CASE_FIELD_NAMES, INTEGER),
        key,
        {name: name for name in EDGE_CASE_FIELD_NAMES},
    )
    original, updated = (
        {**{name: base + i for i, name in enumerate(EDGE_CASE_FIELD_NAMES)}, key: 1}
        for base in (100, 200)
    )
    null_key_record = {**original, key: None}
    return (
        schema,
        [original, {"reason": "x"}, updated, null_key_record],
        [tuple(updated.values()), tuple(null_key_record.values())],
    )


def select_schema_fields(records):
    assert records.columns == [*EDGE_CASE_FIELD_NAMES, "_created_at", "_api_fetched_at"]
    return records.toArrow().select(range(len(EDGE_CASE_FIELD_NAMES)))


@pytest.mark.parametrize(
    "key", ["reason", "record_no", "load_id", "fetched_at", "a name"]
)
def test_edge_case_names_work_as_fields_and_keys(spark, key):
    schema, data, _ = make_edge_case_fixture(key)
    validated = validate_records(
        frame(spark, [page(7, 1, data)], "record_pages"), schema
    )
    assert to_tuples(get_rejected_records(validated)) == [
        (7, 0, 7, 1, "bad_field", "reason", {"reason": "x"})
    ]
    assert to_tuples(get_valid_records(validated).select("_record_no", key)) == [
        (0, 1),
        (2, 1),
        (3, None),
    ]
    changes = build_change_log(
        frame(spark, [data[0]], schema.table_schema),
        arrivals(validated, schema),
        schema,
    )
    assert to_tuples(changes.select(key, "arrivals", "changed_columns")) == [
        (1, 2, ",".join(sorted({*EDGE_CASE_FIELD_NAMES} - {key})))
    ]


def test_edge_case_schema_loads_in_batches(spark, tmp_path):
    schema, data, expected = make_edge_case_fixture("a name")
    for load_id, batch in enumerate([data[:2], data[2:]]):
        load_records(
            spark,
            frame(spark, [page(load_id, 1, batch)], "record_pages"),
            tmp_path,
            schema=schema,
        )
    assert_same_rows(
        select_schema_fields(read_records(spark, tmp_path, schema)), expected
    )


def test_edge_case_schema_streams_from_log_and_service(spark, tmp_path, calls):
    schema, data, expected = make_edge_case_fixture("fetched_at")
    append_parquet_file(tmp_path, "record_pages", [page(1, 1, data)])
    log_stream = RecordStream(
        spark, tmp_path / "logged", frame(spark, [data[0]], schema.table_schema), schema
    )
    log_stream.start(stream_table(spark, tmp_path, "record_pages")).awaitTermination()
    assert_same_rows(select_schema_fields(log_stream.records()), expected)

    service_stream = ServiceStream(spark, tmp_path / "live", schema=schema)
    service_stream.run(
        RecordService(
            fakes.make_list_service(calls, data),
            "https://example.invalid",
            policy=CallPolicy(),
        )
    )
    assert_same_rows(select_schema_fields(service_stream.records()), expected)
