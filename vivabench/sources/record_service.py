"""Fetch pages from the paginated record service into a page log."""

import json
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache, partial
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession

from vivabench.functions.sql import to_utc
from vivabench.operators.coverage import received, with_record_counts
from vivabench.operators.intervals import find_gaps
from vivabench.operators.pages import get_page_outcomes
from vivabench.sources.calls import IdRange, generate_ids_for_task, map_rows
from vivabench.sources.pacing import CallPolicy, RateLimiter
from vivabench.sources.tables import SCHEMAS
from vivabench.sources.transport import Request, Response, Transport, attempts
from vivabench.storage import Folder, materialize

_ATTEMPTS_SCHEMA = f"{SCHEMAS['record_pages']}, requested_at TIMESTAMP, error_text STRING, due_wait_s DOUBLE"
_LOG_SCHEMA = f"{_ATTEMPTS_SCHEMA}, record_count INT, total_count BIGINT"

_UNBOUNDED_OFFSET = 1 << 62


@dataclass(frozen=True)
class FetchResult:
    """A load's full ``log``, the latest run's attempts (``tries``), and the expected offset interval (``wanted``).

    The interval extends to the end of the data or, if the run did not find the end, just past the records read so far.
    """

    log: DataFrame
    tries: DataFrame
    wanted: DataFrame


@dataclass(frozen=True)
class RecordService:
    """Client for one load (``load_id``) from a service that returns a page for each POST of ``{"offset", "limit"}``.

    If ``as_of`` is set, every page gets that timestamp, so records are ordered by offset regardless of the order in
    which the pages were fetched.
    """

    transport: Transport
    url: str
    log_path: str | None = None
    load_id: int = 1
    page_limit: int = 10_000
    policy: CallPolicy = CallPolicy(retries=3, rate=2.0, concurrency=4, wave_size=100)
    auth_header: str = "Authorization"
    as_of: datetime | None = None

    def log(self, spark: SparkSession) -> DataFrame:
        """Return the logged attempts of all loads, in the ``record_pages`` schema plus each page's counts."""
        return self._log_folder(spark).read(_LOG_SCHEMA)

    def fetch(
        self, spark: SparkSession, offset: int = 0, record_cap: int | None = None
    ) -> DataFrame:
        """Fetch from ``offset`` up to the first failed, empty or partial page or the cap, and return the load's log.

        The first page is fetched on its own. Its reported total determines how many more pages to fetch in parallel,
        which avoids requests past the end of the data. Every attempt is logged.
        """
        id_range = IdRange.after(self._log_folder(spark), "fetch_id")
        num_tasks = self.policy.concurrency or 1
        num_pages = 1
        while record_cap is None or offset < record_cap:
            end_offset = offset + num_pages * self.page_limit
            first_id = id_range.first
            offsets_df = spark.range(
                offset,
                min(end_offset, record_cap or end_offset),
                self.page_limit,
                min(num_pages, num_tasks),
            )
            id_range = id_range.append(
                with_record_counts(
                    map_rows(
                        offsets_df,
                        partial(self._fetch_pages, offset, first_id),
                        _ATTEMPTS_SCHEMA,
                        1,
                    )
                )
            )
            outcomes_df = get_page_outcomes(
                self.log(spark).filter(f"fetch_id >= {first_id}"), record_cap
            )
            stop_count, total = outcomes_df.selectExpr(
                "count(stop_reason)", "max(total_count)"
            ).first()
            if stop_count:
                break
            offset = end_offset
            num_pages = self._wave_pages(end_offset, total)
        return self._own_log(spark)

    def fetch_missing(
        self, loaded_df: DataFrame, record_cap: int | None = None
    ) -> FetchResult:
        """Fetch all offsets not covered by the ``loaded_df`` intervals or this load's log, whatever the page sizes.

        Missing offsets are split into page-sized ranges. The first range provides the total, and the rest are fetched
        in parallel. A partial page triggers another request for the remainder of its range. If the total is missing or
        pages run past it, an empty page marks the end of the data. The run stops early after a batch with a failed
        page, and no page starts at or beyond ``record_cap``.
        """
        spark = loaded_df.sparkSession
        offset_cap = _UNBOUNDED_OFFSET if record_cap is None else record_cap
        id_range = initial_id_range = IdRange.after(self._log_folder(spark), "fetch_id")
        covered_df = loaded_df.filter(f"load_id = {self.load_id}").union(
            received(self._own_log(spark)).drop("fetch_id")
        )
        covered_end = high_water_mark = covered_df.selectExpr(
            "coalesce(max(stop), 0)"
        ).first()[0]
        full_range_df = self._interval(spark, 0, _UNBOUNDED_OFFSET)
        missing_df = (
            materialize(find_gaps(full_range_df, covered_df, ["load_id"]))
            if covered_end
            else full_range_df
        )

        offset, end_offset = 0, None
        while True:
            if offset < covered_end:
                offset = max(
                    offset,
                    missing_df.filter(f"stop > {offset}")
                    .selectExpr("min(start)")
                    .first()[0],
                )
            # A range may start exactly at the total, because a full last page does not prove that the data has ended.
            probe_limit = None if end_offset is None else end_offset + 1
            if offset >= (start_limit := min(offset_cap, probe_limit or offset_cap)):
                break
            stop = offset + self.page_limit * (
                1
                if id_range is initial_id_range
                else self._wave_pages(offset, probe_limit)
            )
            ranges_df = self._ranges(missing_df, offset, stop, start_limit)
            first_id = id_range.first
            id_range = id_range.append(
                with_record_counts(
                    map_rows(
                        ranges_df,
                        partial(self._fetch_ranges, offset_cap, first_id),
                        _ATTEMPTS_SCHEMA,
                        1,
                    )
                )
            )

            stalled_page, high_water_mark, total = _summarize_fetch_round(
                self.log(spark).filter(f"fetch_id >= {first_id}"), high_water_mark
            )
            offset = stop
            end_offset = end_offset if total is None else total
            if end_offset is not None and end_offset < high_water_mark:
                end_offset = None
            if stalled_page:
                reported_total = (
                    (end_offset or 0)
                    if stalled_page.total_count is None
                    else stalled_page.total_count
                )
                if stalled_page.record_count == 0 and stalled_page.page_offset >= max(
                    high_water_mark, reported_total
                ):
                    end_offset = min(
                        stalled_page.page_offset,
                        high_water_mark if end_offset is None else end_offset,
                    )
                break
        log_df = self._own_log(spark)
        expected_range_df = self._interval(
            spark, 0, high_water_mark + 1 if end_offset is None else end_offset
        )
        return FetchResult(
            log_df,
            log_df.filter(f"fetch_id >= {initial_id_range.first}"),
            expected_range_df,
        )

    def pages_between(
        self,
        start: int,
        stop: int,
        rate_limiter: RateLimiter,
        record_cap: int = _UNBOUNDED_OFFSET,
    ) -> Iterator[dict]:
        """Yield the attempts for contiguous pages in an offset range, stopping at the first page with no records."""
        while start < min(stop, record_cap):
            for page in self.tries(
                start, min(self.page_limit, stop - start), rate_limiter
            ):
                yield page
            start += page["received"] or 0
            if not page["received"] or start == page["total"]:
                return

    def tries(
        self, offset: int, limit: int, rate_limiter: RateLimiter
    ) -> Iterator[dict]:
        """Fetch one page and yield a log row, without a fetch ID, per attempt. Empty pages below the total are retried.

        If the response is a valid page, its row includes the number of records ``received`` and the reported ``total``.
        """
        body = json.dumps({"offset": offset, "limit": limit})
        parse_counts = lru_cache(1)(_parse_page_counts)
        request = Request(
            "records", "POST", self.url, body, self.auth_header, self.policy.timeout
        )

        def is_unexpectedly_empty(response: Response) -> bool:
            record_count, total = parse_counts(response.status, response.body)
            return not record_count and offset < (total or 0)

        page = {"load_id": self.load_id, "page_offset": offset, "page_limit": limit}
        for attempt in attempts(
            self.transport, request, rate_limiter, is_unexpectedly_empty
        ):
            page["received"], page["total"] = parse_counts(
                attempt["http_status"], attempt["body"]
            )
            yield {
                **attempt,
                **page,
                "fetched_at": to_utc(self.as_of or attempt["requested_at"]),
            }

    def _log_folder(self, spark: SparkSession) -> Folder:
        if self.log_path is None:
            raise ValueError("Only a stream can read the service without a log_path.")
        return Folder(spark, self.log_path)

    def _own_log(self, spark: SparkSession) -> DataFrame:
        return self.log(spark).filter(f"load_id = {self.load_id}")

    def _interval(self, spark: SparkSession, start: int, stop: int) -> DataFrame:
        return spark.sql(
            f"SELECT {self.load_id}L AS load_id, {start}L AS start, {stop}L AS stop"
        )

    def _wave_pages(self, offset: int, total: int | None) -> int:
        num_tasks = self.policy.concurrency or 1
        remaining_pages = (
            num_tasks
            if total is None
            else max(1, ceil((total - offset) / self.page_limit))
        )
        return min(remaining_pages, self.policy.wave_size or remaining_pages)

    def _ranges(
        self, missing_df: DataFrame, start: int, stop: int, start_limit: int
    ) -> DataFrame:
        """Split the missing offsets in ``[start, stop)`` into page-sized ranges that begin before ``start_limit``."""
        clipped_df = missing_df.selectExpr(
            f"greatest(start, {start}) AS first", f"least(stop, {stop}) AS last"
        )
        starts_expr = f"explode(sequence(first, least(last, {start_limit}) - 1, {self.page_limit})) AS start"
        ranges_df = clipped_df.filter(f"first < least(last, {start_limit})").selectExpr(
            starts_expr, "last"
        )
        ranges_df = ranges_df.selectExpr(
            "start", f"least(start + {self.page_limit}, last) AS stop"
        )
        num_tasks = min(
            self.policy.concurrency or 1, ceil((stop - start) / self.page_limit)
        )
        return ranges_df.repartition(num_tasks).sortWithinPartitions("start")

    def _fetch_ranges(
        self, record_cap: int, first_id: int, ranges: Iterator[dict]
    ) -> Iterator[dict]:
        rate_limiter = RateLimiter(self.policy)
        fetch_ids = generate_ids_for_task(first_id)
        for offset_range in ranges:
            for attempt in self.pages_between(
                offset_range["start"], offset_range["stop"], rate_limiter, record_cap
            ):
                yield {**attempt, "fetch_id": next(fetch_ids)}

    def _fetch_pages(
        self, first_offset: int, first_id: int, offsets: Iterator[dict]
    ) -> Iterator[dict]:
        """Fetch pages, assigning fetch IDs by offset and then attempt. Assumes under a million attempts per page."""
        rate_limiter = RateLimiter(self.policy)
        for row in offsets:
            id_offset = (row["id"] - first_offset) // self.page_limit << 20
            for attempt in self.tries(row["id"], self.page_limit, rate_limiter):
                yield {
                    **attempt,
                    "fetch_id": first_id + id_offset + attempt["attempt"] - 1,
                }


def _summarize_fetch_round(attempts_df: DataFrame, high_water_mark: int) -> Row:
    """Return the first page with no records after retries, the new high-water mark and the highest reported total."""
    stalled_page_expr = "min(IF(record_count > 0, NULL, struct(page_offset, record_count, total_count)))"
    high_water_mark_expr = f"greatest(max(IF(record_count > 0, page_offset + record_count, NULL)), {high_water_mark})"
    return (
        attempts_df.filter("due_wait_s IS NULL")
        .selectExpr(stalled_page_expr, high_water_mark_expr, "max(total_count)")
        .first()
    )


def _parse_page_counts(
    status: int | None, body: str | None
) -> tuple[int | None, int | None]:
    """Return a page's record count and reported total, with None for a value that is missing or invalid."""
    with suppress(TypeError, ValueError, RecursionError):
        if 200 <= status <= 399 and isinstance(page := json.loads(body), dict):
            data, meta = page.get("data"), page.get("meta")
            total = meta.get("totalCount") if isinstance(meta, dict) else None
            return len(data) if isinstance(data, list) else None, (
                total if type(total) is int else None
            )
    return None, None
