"""Health metrics for the lookup services: retries, failures, latency and distinct students served."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.functions.statuses import (
    TOO_MANY_REQUESTS,
    UNFOLLOWED_REDIRECT,
    is_retryable,
    succeeded,
)
from vivabench.functions.times import to_utc_date
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key
from vivabench.operators.quantiles import exact_quantiles, nearest_rank
from vivabench.operators.skew import HotKeys

LOOKUP_RETRIES = 2

ERROR_COUNTS = {
    "failures": f"count_if(NOT {succeeded('http_status')})",
    "throttled": f"count_if(http_status = {TOO_MANY_REQUESTS})",
}


def get_call_outcomes(
    responses: DataFrame, max_retries: int | None = LOOKUP_RETRIES
) -> DataFrame:
    """Return the final response and ``outcome`` of each call for a client limited to ``max_retries`` retries.

    The outcome is 'ok', 'http_error' for a non-retryable error, or 'gave_up' if the last attempt was still retryable.
    If ``max_retries`` is None, all logged attempts are considered.
    """
    if HotKeys.find(responses, ["response_id"]):
        responses = responses.distinct()
    # dense_rank ranks duplicates equally, and Spark limits each call to its first attempts before the shuffle.
    attempts = responses.selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY call_id ORDER BY attempt, response_id) AS tries",
    ).filter("true" if max_retries is None else f"tries <= {max_retries + 1}")
    should_retry = is_retryable("http_status")
    is_success = succeeded("http_status")
    return top_n_per_key(
        attempts,
        ["call_id"],
        [should_retry, f"IF({should_retry}, -tries, tries)"],
        1,
        "_rank",
    ).selectExpr(
        "call_id",
        "category",
        "student_id",
        "tries",
        "response_id",
        "http_status",
        "error_text",
        f"CASE WHEN {is_success} THEN 'ok' WHEN {should_retry} THEN 'gave_up' ELSE 'http_error' END AS outcome",
        f"IF({is_success}, body, NULL) AS payload",
    )


def get_failed_calls(attempts: DataFrame) -> DataFrame:
    """Return the last attempt of each failed call, with its status and error, from a log with retry delays."""
    last_attempts = attempts.filter("due_wait_s IS NULL")
    failed = last_attempts.filter(
        f"NOT {succeeded('http_status')} OR error_text = '{UNFOLLOWED_REDIRECT}'"
    )
    return failed.selectExpr(
        "call_id",
        "category",
        "student_id",
        "attempt AS tries",
        "http_status",
        "error_text",
    )


def build_throttling_report(attempts: DataFrame) -> DataFrame:
    """Report each service's throttled attempts, wait time and calls lost to throttling from a log with retry delays."""
    is_throttled = f"(http_status = {TOO_MANY_REQUESTS} OR retry_after_s IS NOT NULL)"
    return summarize(
        attempts,
        ["category"],
        calls="count_if(attempt = 1)",
        tries="count(1)",
        throttled=f"count_if({is_throttled})",
        lost_to_throttling=f"count_if({is_throttled} AND due_wait_s IS NULL)",
        longest_asked_s="max(retry_after_s)",
        waited_s="sum(waited_s)",
    )


def summarize_daily_health(responses: DataFrame) -> DataFrame:
    """Compute request volume, retries, failures and exact latency statistics per service and UTC day."""
    group_keys = ["category", "request_date"]
    raw_attempts = responses.selectExpr(
        "category",
        f"{to_utc_date('requested_at')} AS request_date",
        "response_id",
        "call_id",
        "attempt",
        "student_id",
        "http_status",
        "latency_ms",
    )
    attempts = raw_attempts.distinct()
    daily_stats = summarize(
        attempts,
        group_keys,
        attempts="count(1)",
        calls="count(DISTINCT call_id)",
        students="count(DISTINCT student_id)",
        retries="count_if(attempt > 1)",
        **ERROR_COUNTS,
        mean_latency_ms="avg(latency_ms)",
    )
    tail_latency = exact_quantiles(
        attempts,
        group_keys,
        "latency_ms",
        {"p95_latency_ms": nearest_rank(95)},
        census=raw_attempts,
    )
    return daily_stats.join(tail_latency, group_keys, "left")


def estimate_latency_quantiles(
    responses: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate median and tail latency per service using a mergeable sketch with rank error ``1 / accuracy``."""
    latencies = (
        responses.filter("latency_ms IS NOT NULL")
        .selectExpr("response_id", "category", "latency_ms")
        .distinct()
    )
    percentiles_expr = (
        f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {accuracy})"
    )
    return summarize(
        latencies, ["category"], attempts="count(1)", ms=percentiles_expr
    ).selectExpr(
        "category", "attempts", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
    )


def estimate_distinct_students(responses: DataFrame) -> DataFrame:
    """Estimate the distinct students with a successful response per service, by month and overall (period 'all').

    HyperLogLog sketches with 2^14 registers have a standard error under 1% and are unaffected by duplicates.
    """
    successful = responses.filter(
        f"{succeeded('http_status')} AND student_id IS NOT NULL"
    ).selectExpr(
        "category",
        f"trunc({to_utc_date('requested_at')}, 'month') AS month",
        "student_id",
        "requested_at",
    )
    monthly_sketches = summarize(
        successful,
        ["category", "month"],
        sketch="hll_sketch_agg(xxhash64(student_id), 14)",
        last="max(requested_at)",
    )
    period_sketches = monthly_sketches.withColumn(
        "period", F.expr("explode(array(left(STRING(month), 7), 'all'))")
    )
    return summarize(
        period_sketches,
        ["category", "period"],
        approx_students="hll_sketch_estimate(hll_union_agg(sketch))",
        last_requested_at="max(last)",
    )
