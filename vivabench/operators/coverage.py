"""Offset coverage for loads from a live service: which records are loaded, missing or fetched in a given pass.

A load is tracked as the set of offsets it has read, stored as intervals. Coverage is therefore unaffected by page size,
pages truncated by the service, or different pagination on a rerun.
"""

from functools import reduce

from pyspark.sql import DataFrame

from vivabench.functions.json_values import DOCUMENT, parse_json
from vivabench.functions.sql import literal
from vivabench.functions.statuses import succeeded
from vivabench.functions.times import micros_between
from vivabench.operators.grouping import summarize
from vivabench.operators.intervals import find_gaps, merge_intervals, subtract_intervals
from vivabench.operators.ordering import latest
from vivabench.storage import materialize

INTERVAL_SCHEMA = "load_id BIGINT, start BIGINT, stop BIGINT"


def with_record_counts(attempts: DataFrame) -> DataFrame:
    """Add each page's ``total_count`` and ``record_count``, the latter null if the page failed or has no data array."""
    counts = (
        f"{DOCUMENT['data'].length} AS record_count",
        f"{DOCUMENT['meta']['totalCount'].integer} AS total_count",
    )
    return parse_json(
        attempts, f"IF({succeeded('http_status')}, body, NULL)"
    ).selectExpr(*attempts.columns, *counts)


def received(log: DataFrame) -> DataFrame:
    """Return the offset interval and ``fetch_id`` of each non-empty logged page, without reading response bodies."""
    bounds = "page_offset AS start", "try_add(page_offset, record_count) AS stop"
    return log.filter("record_count > 0").selectExpr("load_id", *bounds, "fetch_id")


def find_source_pages(log: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the source log rows for subintervals of ``received``, with those intervals as page-relative ``spans``."""
    spans = summarize(
        intervals, ["fetch_id"], spans="collect_list(struct(start, stop))"
    )
    page_spans = "transform(spans, span -> struct(span.start - page_offset AS start, span.stop - page_offset AS stop))"
    return log.join(spans, "fetch_id").selectExpr(
        *log.columns, f"{page_spans} AS spans"
    )


def gaps(
    expected: DataFrame,
    loaded: DataFrame,
    log: DataFrame,
    record_cap: int | None = None,
) -> DataFrame:
    """Return each range of expected offsets that has not been loaded, from ``next_offset`` to ``end_offset``.

    ``stop_reason`` is 'cap' if the gap starts at or beyond ``record_cap``. Otherwise it is the outcome of the latest
    attempt at the gap's start offset: 'failed', 'empty' or 'not_fetched'.
    """
    attempts = log.selectExpr(
        "load_id", "page_offset AS start", "fetched_at", "fetch_id", "record_count"
    )
    latest_attempts = latest(attempts, ["load_id", "start"], ["fetched_at", "fetch_id"])
    reason_expr = f"""CASE WHEN start >= {literal(record_cap)} THEN 'cap' WHEN fetch_id IS NULL THEN 'not_fetched'
        WHEN record_count = 0 THEN 'empty' ELSE 'failed' END AS stop_reason"""
    gaps_with_attempts = find_gaps(expected, loaded, ["load_id"]).join(
        latest_attempts, ["load_id", "start"], "left"
    )
    return gaps_with_attempts.selectExpr(
        "load_id", reason_expr, "start AS next_offset", "stop AS end_offset"
    )


def find_log_gaps(log: DataFrame, record_cap: int | None = None) -> DataFrame:
    """Return the ``gaps`` in a page log between each load's minimum offset and its latest reported total."""
    pages = materialize(with_record_counts(log).drop("body"))
    latest_total = "max(IF(total_count IS NULL, NULL, struct(fetched_at, fetch_id, total_count))).total_count"
    expected = summarize(
        pages, ["load_id"], start="min(page_offset)", stop=latest_total
    ).filter("stop IS NOT NULL")
    return gaps(expected, received(pages), pages, record_cap)


def audit_requests(log: DataFrame) -> DataFrame:
    """Count each load's requested, overlapping, skipped and unanswered offsets, using only request metadata."""
    pages = summarize(
        log,
        ["load_id", "page_offset AS start", "try_add(page_offset, page_limit) AS stop"],
        is_answered=f"bool_or({succeeded('http_status')})",
    ).filter("start < stop")
    metric_inputs = [
        pages.selectExpr("load_id", "start", "stop"),
        merge_intervals(pages, ["load_id"]).selectExpr(
            "load_id", "stop - start AS asked"
        ),
        subtract_intervals(pages, pages.filter("is_answered"), ["load_id"]).selectExpr(
            "load_id", "stop - start AS lost"
        ),
    ]
    return summarize(
        _union_by_name(metric_inputs),
        ["load_id"],
        first_offset="min(start)",
        end_offset="max(stop)",
        offsets_asked="sum(asked)",
        asked_again="sum(stop - start) - sum(asked)",
        skipped="max(stop) - min(start) - sum(asked)",
        unanswered="coalesce(sum(lost), 0)",
    )


def audit_pass(
    attempts: DataFrame,
    fetched: DataFrame,
    rejects: DataFrame,
    gaps: DataFrame,
    loaded: DataFrame,
) -> DataFrame:
    """Compute the ``pages.audit_loads`` columns for one pass. A load resumes at its first gap, or is 'complete'."""
    metric_inputs = [
        attempts.selectExpr(
            "load_id", "requested_at", f"{succeeded('http_status')} AS is_call"
        ),
        fetched.selectExpr("load_id", "stop - start AS fetched"),
        rejects.selectExpr("load_id", "true AS is_rejected"),
        gaps.selectExpr("load_id", "struct(next_offset, stop_reason) AS gap"),
        loaded.selectExpr("load_id", "stop AS reached"),
    ]
    inserted = "coalesce(sum(fetched), 0) - count_if(is_rejected)"
    return summarize(
        _union_by_name(metric_inputs),
        ["load_id"],
        stop_reason="coalesce(min(gap).stop_reason, 'complete')",
        api_calls="count_if(is_call)",
        records_fetched="coalesce(sum(fetched), 0)",
        records_inserted=inserted,
        records_rejected="count_if(is_rejected)",
        next_offset="coalesce(min(gap).next_offset, max(reached), 0)",
        records_per_second=f"try_divide({inserted}, {micros_between('min(requested_at)', 'max(requested_at)')} / 1E6)",
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
