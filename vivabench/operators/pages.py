"""Process a paginated fetch log with the semantics of a sequential API client."""

from pyspark.sql import DataFrame

from vivabench.functions.json_values import DOCUMENT, parse_json
from vivabench.functions.sql import literal
from vivabench.functions.statuses import succeeded
from vivabench.functions.times import micros_between
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import RangeSlices, latest, running
from vivabench.operators.skew import is_small, salted_join

# One row per page already read or skipped by an earlier scan. next_offset is null for skipped pages.
SETTLED_PAGES_SCHEMA = """load_id BIGINT, page_offset BIGINT, response STRUCT<fetched_at: TIMESTAMP, fetch_id: BIGINT>,
    next_offset BIGINT, is_short BOOLEAN"""

# Aggregates over a load's page outcomes: its stop reason and its resume offset (just past the last record received).
STOP_REASON_EXPR = "coalesce(max(IF(is_reached, stop_reason, NULL)), 'open')"
NEXT_OFFSET_EXPR = "coalesce(max_by(try_add(page_offset, record_count), IF(is_read, page_offset, NULL)), min(page_offset))"


def get_page_outcomes(fetch_log: DataFrame, record_cap: int | None = None) -> DataFrame:
    """Return one row per load and offset, summarizing the latest response for that page.

    ``stop_reason`` is why pagination stops at the page: 'cap', 'failed', 'empty' or 'short'. ``is_reached`` is true
    if no earlier page stopped the load. ``is_read`` is true if the page's records are loaded, including those of a
    short page. Pages starting at or beyond ``record_cap`` are not read. Response bodies are reduced to page metadata
    before any shuffle.
    """
    page_metadata = parse_json(
        fetch_log, f"IF({succeeded('http_status')}, body, NULL)"
    ).selectExpr(
        "load_id",
        "page_offset",
        "fetched_at",
        f"""struct(fetched_at, fetch_id, page_limit, http_status, {DOCUMENT.is_object} AS is_object,
            BIGINT({DOCUMENT["data"].length}) AS record_count,
            {DOCUMENT["meta"]["totalCount"].integer} AS total_count) AS response""",
    )
    stop_reason = f"""CASE WHEN page_offset >= {literal(record_cap)} THEN 'cap'
        WHEN NOT response.is_object THEN 'failed' WHEN coalesce(response.record_count, 0) = 0 THEN 'empty'
        WHEN response.record_count < response.page_limit THEN 'short' END"""
    pages = summarize(
        page_metadata,
        ["load_id", "page_offset"],
        response="max(response)",
        first_fetched_at="min(fetched_at)",
    ).selectExpr(
        "* EXCEPT (response)",
        "response.*",
        f"{stop_reason} AS stop_reason",
        f"IF({stop_reason} IS NULL, NULL, page_offset) AS first_stop",
    )
    with_stop = running(
        pages,
        RangeSlices.measure(fetch_log, ["load_id"], ["page_offset"]),
        {"first_stop": "min"},
    )
    return with_stop.selectExpr(
        "* EXCEPT (first_stop, is_object)",
        "coalesce(first_stop, page_offset) = page_offset AS is_reached",
        "first_stop IS NULL OR (first_stop = page_offset AND stop_reason = 'short') AS is_read",
    )


def get_loaded_pages(outcomes: DataFrame) -> DataFrame:
    """Return the pages whose records are loaded, with their record counts."""
    return outcomes.filter("is_read").selectExpr(
        "load_id", "page_offset", "fetch_id", "record_count", "total_count"
    )


def find_incomplete_loads(
    outcomes: DataFrame, record_cap: int | None = None
) -> DataFrame:
    """Return the incomplete loads with their ``stop_reason`` and ``next_offset``.

    The reason is 'failed' if a page failed, 'cap' if the record cap truncated the load, and 'empty' or 'short' if
    such a page ends before the total count it reports.
    """
    last_total = "max_by(total_count, IF(is_reached, page_offset, NULL))"
    loads = summarize(
        outcomes,
        ["load_id"],
        reason=STOP_REASON_EXPR,
        next_offset=NEXT_OFFSET_EXPR,
        total=last_total,
    )
    reason = f"""CASE WHEN reason IN ('failed', 'cap') OR reason <> 'open' AND next_offset < total THEN reason
        WHEN reason = 'open' AND next_offset >= {literal(record_cap)} AND (next_offset < total) IS NOT FALSE
        THEN 'cap' END"""
    return loads.selectExpr(
        "load_id", f"{reason} AS stop_reason", "next_offset"
    ).filter("stop_reason IS NOT NULL")


def get_loaded_page_bodies(fetch_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the deduplicated log rows of the loaded pages. Other rows are filtered out before deduplication."""
    loaded_fetch_ids = outcomes.filter("is_read").select("fetch_id")
    loaded_pages = fetch_log.filter(succeeded("http_status")).join(
        loaded_fetch_ids, "fetch_id", "left_semi"
    )
    return latest(
        repartition_small_log(loaded_pages, fetch_log), ["fetch_id"], ["fetched_at"]
    )


def repartition_small_log(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Repartition the pages of a small log. Bodies compress so well that Spark would otherwise use a single task."""
    return (
        pages.repartition(log.sparkSession.sparkContext.defaultParallelism, "fetch_id")
        if is_small(log)
        else pages
    )


def get_newly_settled_pages(outcomes: DataFrame) -> DataFrame:
    """Return the pages that a scan read, or skipped after a short page, in ``SETTLED_PAGES_SCHEMA``."""
    closed_loads = outcomes.filter("is_read AND stop_reason = 'short'").selectExpr(
        "load_id", "true AS is_closed"
    )
    settled = salted_join(
        outcomes, closed_loads, ["load_id"], "left", spread_by=["page_offset"]
    ).filter("is_read OR is_closed")
    return settled.selectExpr(
        "load_id",
        "page_offset",
        "struct(fetched_at, fetch_id) AS response",
        "IF(is_read, try_add(page_offset, record_count), NULL) AS next_offset",
        "is_read AND stop_reason <=> 'short' AS is_short",
    )


def filter_unsettled_pages(log: DataFrame, settled: DataFrame) -> DataFrame:
    """Return the log rows that the next scan must process, regardless of offset.

    These are the rows of unsettled pages, plus newer successful responses for settled pages. Rows at offsets past a
    short page are kept only if they were fetched after it.
    """
    settled = latest(settled, ["load_id", "page_offset"], ["response"])
    short_pages = summarize(
        settled.filter("is_short"),
        ["load_id"],
        closing="max(struct(response, page_offset))",
    )
    joined = salted_join(
        log,
        settled,
        ["load_id", "page_offset"],
        "left",
        spread_by=["fetch_id"],
        wide=True,
    )
    pending = joined.filter(
        f"response IS NULL OR struct(fetched_at, fetch_id) > response AND {succeeded('http_status')}"
    )
    pending = salted_join(
        pending,
        short_pages,
        ["load_id"],
        "left",
        spread_by=["fetch_id"],
        census=log,
        wide=True,
    )
    is_stale = "page_offset > closing.page_offset AND struct(fetched_at, fetch_id) < closing.response"
    return pending.filter(f"({is_stale}) IS NOT TRUE").select(log.columns)


def with_source_metadata(arrivals: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return the records with ``source_offset`` and ``tries`` (page fetch attempts), set for live API records only."""
    fetches = fetch_log.select("fetch_id", "load_id", "page_offset").distinct()
    page_key = ["load_id", "page_offset"]
    attempts = fetches.join(
        summarize(fetches, page_key, tries="INT(count(1))"), page_key
    ).select("fetch_id", "tries")
    api_records, other_records = (
        arrivals.filter(f"place.load_id IS {check}") for check in ("NOT NULL", "NULL")
    )
    enriched = api_records.join(attempts, "fetch_id", "left").unionByName(
        other_records, allowMissingColumns=True
    )
    return enriched.select("record.*", "place.source_offset", "tries")


def audit_loads(outcomes: DataFrame, rejected_records: DataFrame) -> DataFrame:
    """Return one row per load with its stop reason, API call and record counts, throughput and resume offset.

    ``rejected_records`` has one row, including ``load_id``, per record that failed validation.
    """
    loads = summarize(
        outcomes,
        ["load_id"],
        stop_reason=STOP_REASON_EXPR,
        api_calls=f"count_if(is_reached AND NOT stop_reason <=> 'cap' AND {succeeded('http_status')})",
        records_fetched="sum(IF(is_read, record_count, 0))",
        next_offset=NEXT_OFFSET_EXPR,
        seconds=f"{micros_between('min(first_fetched_at)', 'max(fetched_at)')} / 1E6",
    )
    rejected_counts = summarize(rejected_records, ["load_id"], rejected="count(1)")
    inserted_expr = "records_fetched - coalesce(rejected, 0)"
    return loads.join(rejected_counts, "load_id", "left").selectExpr(
        "load_id",
        "stop_reason",
        "api_calls",
        "records_fetched",
        f"{inserted_expr} AS records_inserted",
        "coalesce(rejected, 0) AS records_rejected",
        "next_offset",
        f"try_divide({inserted_expr}, seconds) AS records_per_second",
    )


def audit_overlaps(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per load that read a page, flagging whether the source data shifted during pagination.

    An id on multiple pages or a changing total means that rows moved between offsets, so others may have been skipped.
    """
    id_counts = summarize(
        records.filter("id IS NOT NULL"),
        ["load_id", "id"],
        copies="count(1)",
        on_several_pages="min(page_offset) < max(page_offset)",
    )
    overlaps = summarize(
        id_counts,
        ["load_id"],
        keyed="sum(copies)",
        ids="count(1)",
        moved="count_if(on_several_pages)",
    )
    totals = summarize(
        outcomes.filter("is_read"),
        ["load_id"],
        lowest_total="min(total_count)",
        highest_total="max(total_count)",
    )
    return totals.join(overlaps, "load_id", "left").selectExpr(
        "load_id",
        "coalesce(keyed, 0) AS keyed_records",
        "coalesce(ids, 0) AS distinct_ids",
        "coalesce(moved, 0) AS ids_on_several_pages",
        "lowest_total",
        "highest_total",
        "(moved > 0 OR lowest_total <> highest_total) IS TRUE AS shifted",
    )
