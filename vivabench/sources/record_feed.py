"""Streaming data source for the paginated record service, with a limit on the number of pages per micro-batch."""

import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from vivabench.sources.pacing import RateLimiter
from vivabench.sources.record_service import RecordService
from vivabench.sources.transport import FetchError

PAGES_PER_BATCH = 100

_COLUMN_TYPES = {
    "load_id": "BIGINT",
    "page_offset": "BIGINT",
    "page_limit": "INT",
    "fetched_at": "TIMESTAMP",
    "attempt": "INT",
    "http_status": "INT",
    "error_text": "STRING",
    "received": "INT",
    "body": "STRING",
}


@dataclass(frozen=True)
class PageFeed:
    """A stream of contiguous pages from the record service, beginning at offset ``start``.

    The driver fetches the first page of each micro-batch to get the total record count and the service's effective
    page size. Tasks then fetch the rest in parallel, up to ``pages_per_batch`` pages in total. If ``follows`` is set,
    the feed keeps polling after it reaches the total. If ``record_cap`` is set, the feed stops after the page that
    contains the cap.
    """

    service: RecordService
    start: int = 0
    pages_per_batch: int = PAGES_PER_BATCH
    record_cap: int | None = None
    follows: bool = False

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream with one row per page, holding its final ``attempt`` and the number of records ``received``.

        Pages that fail or remain empty after retries are also emitted, so the consumer can keep the preceding pages.
        The consumer must then stop and pass that offset as ``start`` to a new feed with a new checkpoint. Do not use
        the available-now trigger: with it, Spark runs only one micro-batch of a Python source.
        """
        feed = self
        source_name = f"record_pages_{uuid.uuid4().hex}"

        class PageDataSource(DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def schema(self) -> str:
                return ", ".join(
                    f"{column} {data_type}"
                    for column, data_type in _COLUMN_TYPES.items()
                )

            def streamReader(self, schema) -> DataSourceStreamReader:
                return _PageReader(feed)

        spark.dataSource.register(PageDataSource)
        return spark.readStream.format(source_name).load()


@dataclass
class _OffsetRangePartition(InputPartition):
    """A contiguous offset range for one task. The first partition also carries the page fetched by the driver."""

    start: int
    stop: int
    first_page: tuple | None = None


class _PageReader(DataSourceStreamReader):
    def __init__(self, feed: PageFeed):
        self._feed = feed
        self._service = feed.service
        page_limit = feed.service.page_limit
        self._last = (
            inf
            if feed.record_cap is None
            else ceil(feed.record_cap / page_limit) * page_limit
        )
        self._planned = self._admitted = feed.start
        self._pacer = RateLimiter(feed.service.policy)
        self._shares = []
        self._total = None

    def initialOffset(self) -> dict:
        return {"offset": self._feed.start}

    def latestOffset(self) -> dict:
        """Advance the offset only once the previous batch is planned, as Spark gives Python sources no read limit."""
        if self._planned == self._admitted < self._last:
            self._shares = self._admit(self._admitted)
            if self._shares:
                self._admitted = self._shares[-1].stop
            elif not self._feed.follows:
                self._last = self._admitted
        return {"offset": self._admitted}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._planned = end["offset"]
        return (
            self._shares
            if start["offset"] < end["offset"]
            else [_OffsetRangePartition(0, 0)]
        )

    def read(self, share: _OffsetRangePartition) -> Iterator[tuple]:
        if share.first_page:
            yield share.first_page
        for page in self._service.pages_between(
            share.start, share.stop, RateLimiter(self._service.policy)
        ):
            if page["due_wait_s"] is None:
                yield tuple(map(page.get, _COLUMN_TYPES))

    def _admit(self, start: int) -> list[_OffsetRangePartition]:
        *_, page = self._service.tries(
            start, min(self._service.page_limit, self._last - start), self._pacer
        )
        page_size = min(page["received"] or 0, page["page_limit"])
        total = page["total"]
        row = tuple(map(page.get, _COLUMN_TYPES))
        if not page_size and start == self._total and start >= (total or 0):
            # This request only polled for records beyond the known total, so a failure is safe to ignore.
            return []
        if page["received"] is None or not page_size and start < (total or 0):
            # Spark runs a micro-batch only if the offset advances.
            return [_OffsetRangePartition(start + 1, start + 1, row)]
        if total is None:
            raise FetchError(
                "A stream needs the service to report its meta.totalCount."
            )

        next_offset, self._total = start + page_size, total
        stop = max(
            next_offset,
            min(start + page_size * self._feed.pages_per_batch, total, self._last),
        )
        if self._last == stop < total:
            logging.getLogger(__name__).warning(
                "The record cap leaves %d records unread.", total - stop
            )
        if stop == next_offset:
            return [_OffsetRangePartition(stop, stop, row)] if page_size else []
        num_pages = ceil((stop - next_offset) / page_size)
        step = page_size * ceil(
            num_pages / (self._service.policy.concurrency or num_pages)
        )
        return [
            _OffsetRangePartition(
                offset, min(offset + step, stop), row if offset == next_offset else None
            )
            for offset in range(next_offset, stop, step)
        ]
