"""Summary statistics reported for the record table after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.functions.sql import array_literal, listed, quote_identifier
from vivabench.functions.times import to_utc_date
from vivabench.operators.grouping import summarize
from vivabench.operators.records import RecordSchema

COUNTS_SCHEMA = "figure STRING, label STRING, value BIGINT"

# Each row holds a student's record count or a delta to it. Summing a student's rows gives the current count.
STUDENT_COUNTS_SCHEMA = "student STRING, records BIGINT"


def totals(records: DataFrame) -> DataFrame:
    """Return the total record count and the exact number of distinct students."""
    return summarize(
        records,
        [],
        total_records="count(1)",
        unique_students="count(DISTINCT id_ref_integracion_alumno)",
    )


def count_by_status(records: DataFrame) -> DataFrame:
    """Count records per status. Null statuses form their own group."""
    return summarize(records, ["estado_display_name AS status"], records="count(1)")


def count_by_load_day(records: DataFrame) -> DataFrame:
    """Count records by the UTC date of their load timestamp."""
    return summarize(
        records, [f"{to_utc_date('api_fetched_at')} AS fetch_date"], records="count(1)"
    )


def get_latest_load_days(records: DataFrame, days: int = 5) -> DataFrame:
    """Return record counts for the latest load days. Records without a timestamp sort last."""
    return (
        count_by_load_day(records).orderBy(F.desc_nulls_last("fetch_date")).limit(days)
    )


def labels(arrivals: DataFrame, schema: RecordSchema, *extra_columns: str) -> DataFrame:
    """Select each record's grouping labels: ``student``, ``status`` and ``load_day``, where the schema has them."""
    sources = {"student": "id_ref_integracion_alumno", "status": "estado_display_name"}
    columns = [
        f"STRING(record.{field}) AS {name}"
        for name, field in sources.items()
        if field in schema.fields
    ]
    if schema.stamp_key:
        columns.append(
            f"STRING({to_utc_date(f'record.{quote_identifier(schema.stamps[1])}')}) AS load_day"
        )
    return arrivals.selectExpr(
        "STRING(NULL) AS total_records", *columns, *extra_columns
    )


def student_changes(changes: DataFrame) -> DataFrame:
    """Return each student's net change in record count, given ``labels`` rows with a ``change`` of 1 or -1."""
    student_expr = "student" if "student" in changes.columns else "STRING(NULL)"
    with_student = changes.selectExpr(f"{student_expr} AS student", "change").filter(
        "student IS NOT NULL"
    )
    return summarize(with_student, ["student"], records="sum(change)").filter(
        "records <> 0"
    )


def apply_count_changes(
    changes: DataFrame,
    student_deltas: DataFrame,
    counts: DataFrame,
    student_counts: DataFrame,
) -> DataFrame:
    """Incrementally update a table's ``counts`` from the label ``changes``. All counts remain exact.

    ``student_deltas`` is ``student_changes(changes)``. A student is counted while they have at least one record, so
    ``student_counts``, the per-student counts before the update, only needs to cover the changed students.
    """
    metrics = [
        column for column in changes.columns if column not in ("student", "change")
    ]
    stack_args = listed(f"'{metric}', {metric}" for metric in metrics)
    metric_deltas = changes.selectExpr(f"stack({len(metrics)}, {stack_args})", "change")

    previous = summarize(
        student_counts.join(student_deltas, "student", "left_semi"),
        ["student"],
        had="sum(records)",
    )
    delta_expr = "INT(coalesce(had, 0) + records > 0) - INT(coalesce(had, 0) > 0)"
    distinct_deltas = student_deltas.join(previous, "student", "left").selectExpr(
        "'unique_students'", "STRING(NULL)", delta_expr
    )
    total_metrics = array_literal(
        ["total_records", *["unique_students"] * ("student" in changes.columns)]
    )
    zeros = counts.sparkSession.sql(
        f"SELECT explode({total_metrics}), STRING(NULL), 0L"
    )
    updated = summarize(
        counts.union(metric_deltas).union(distinct_deltas).union(zeros),
        ["figure", "label"],
        value="sum(value)",
    )
    return updated.filter(f"value <> 0 OR array_contains({total_metrics}, figure)")


def report(counts: DataFrame, days: int = 5) -> DataFrame:
    """Return the totals, the status counts and the counts for the latest load days."""
    rank_expr = (
        "row_number() OVER (PARTITION BY figure ORDER BY label DESC NULLS LAST) AS age"
    )
    return (
        counts.selectExpr("*", rank_expr)
        .filter(f"figure <> 'load_day' OR age <= {days}")
        .drop("age")
    )


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each metric's ``before`` and ``after`` values, with null where it is missing from a report."""
    combined = before.selectExpr("*", "BIGINT(NULL) AS later").union(
        after.selectExpr("figure", "label", "NULL", "value")
    )
    return summarize(
        combined, ["figure", "label"], before="max(value)", after="max(later)"
    )
