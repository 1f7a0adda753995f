"""Helpers for converting rows between Python, Parquet and Spark, and for comparing results."""

import json
import math
import os
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vivabench.operators.skew import MIN_PIECE_ROWS_CONF, SMALL_INPUT_BYTES_CONF
from vivabench.sources.tables import SCHEMAS

# Trigger the skew-handling code paths with only a few hundred rows, in a time zone with daylight saving time.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES_CONF: "0",
    MIN_PIECE_ROWS_CONF: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Europe/Madrid",
}

# JSON columns are parsed before comparison because their formatting may vary.
_JSON_COLUMNS = ("raw_record", "envelope")


def get_test_data_dir(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def frame(spark, rows, schema):
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a benchmark table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def append_parquet_file(data_dir, table_name, rows):
    """Append rows to a benchmark table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def arrow_to_dicts(table):
    """Convert an Arrow table to a list of dicts, with timestamps as epoch microseconds."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names).to_pylist()


@cache
def load_tables(data_dir):
    paths = {name: Path(data_dir) / f"{name}.parquet" for name in SCHEMAS}
    tables = {
        name: pq.read_table(path) for name, path in paths.items() if path.exists()
    }
    return {
        name: [SimpleNamespace(**row) for row in arrow_to_dicts(table)]
        for name, table in tables.items()
    }


@contextmanager
def task_totals(spark, folder):
    """Sum ``rows_read`` and ``shuffled_bytes`` over the block's tasks, using an event log written to a new ``folder``."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    totals = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    folder.mkdir()
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf, sc.hadoopConfiguration()
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals["rows_read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def to_tuples(result):
    rows = arrow_to_dicts(result if isinstance(result, pa.Table) else result.toArrow())
    return [tuple(_normalize_value(*column) for column in row.items()) for row in rows]


def _normalize_value(name, value):
    return (
        json.loads(value) if name in _JSON_COLUMNS and isinstance(value, str) else value
    )


def assert_same_rows(result, expected):
    """Assert that the rows match, ignoring order and comparing doubles to nine significant digits."""

    def sort_key(row):
        return [
            repr(value) for value in row if not isinstance(value, (float, dict, list))
        ]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(to_tuples(result), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row!r:.900}, expected {expected_row!r:.900}"
    assert len(actual) == len(expected)
