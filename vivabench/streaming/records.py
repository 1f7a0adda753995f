"""Incrementally update the record table from a stream of logged pages or from the live service."""

import logging
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vivabench.functions.sql import literal
from vivabench.functions.statuses import succeeded
from vivabench.operators.coverage import with_record_counts
from vivabench.operators.grouping import summarize
from vivabench.operators.intervals import with_containing_interval
from vivabench.operators.ordering import latest
from vivabench.operators.records import (
    STUDENT_RECORD,
    RecordSchema,
    arrivals,
    as_arrivals,
    last_arrivals,
    get_rejected_records,
    upsert,
    validate_records,
)
from vivabench.sources.record_feed import PAGES_PER_BATCH, PageFeed
from vivabench.sources.record_service import RecordService
from vivabench.sources.transport import FetchError
from vivabench.storage import Folder, scratch, staged, together
from vivabench.streaming.runner import start_stream
from vivabench.streaming.tables import MergeOnReadTable

logger = logging.getLogger(__name__)

_PAGE_KEY = ("load_id", "page_offset", "fetch_id")
_QUARANTINE_SCHEMA = """load_id BIGINT, page_offset BIGINT, fetch_id BIGINT, record_no INT, reason STRING, bad_fields STRING,
    raw_record STRING"""
_LEDGER_SCHEMA = """load_id BIGINT, run_no INT, page_offset BIGINT, next_offset BIGINT, tries INT, http_status INT,
    problem STRING, records_rejected BIGINT"""


class _RecordSink:
    """Manage a stream's record and quarantine tables. Each row carries its arrival time and source position."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        initial: DataFrame | None = None,
        schema: RecordSchema = STUDENT_RECORD,
        record_cap: int | None = None,
    ):
        self._folder = Folder(spark, folder)
        self._initial = initial
        self._schema = schema
        self._record_cap = record_cap
        self._records = MergeOnReadTable(
            self._folder / "records", schema.arrival_schema, last_arrivals
        )
        self._quarantine = MergeOnReadTable(
            self._folder / "quarantine", _QUARANTINE_SCHEMA
        )

    def records(self) -> DataFrame:
        """Return the current record table."""
        if self._initial is not None and not self._records.exists():
            return self._initial
        return self._records.read().select("record.*")

    def _store(self, valid_df: DataFrame, rejected_df: DataFrame) -> None:
        """Upsert valid records and quarantine rejected ones. The first batch also merges in ``initial``."""
        if self._initial is None or self._records.exists():
            changes = last_arrivals(valid_df)
        else:
            changes = upsert(
                as_arrivals(self._initial, self._schema, numbered=True), valid_df
            )
        together(
            valid_df.sparkSession,
            lambda: self._records.upsert(changes),
            lambda: self._quarantine.upsert(rejected_df),
        )


class RecordStream(_RecordSink):
    """Upsert the valid records of each successful page into a table optionally seeded from ``initial``.

    A late page never overwrites newer data. Pages at or beyond ``record_cap`` are recorded as capped and not loaded.
    """

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of pages. Partial or failed pages do not stop it."""
        return start_stream(
            pages.filter(succeeded("http_status")),
            self.load_batch,
            self._folder,
            interval,
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid records from all processed pages."""
        return self._quarantine.read().filter("reason <> 'cap'")

    def capped_pages(self) -> DataFrame:
        """Return the pages skipped because of the record cap."""
        return self._quarantine.read().filter("reason = 'cap'").select(*_PAGE_KEY)

    def load_batch(self, pages: DataFrame, batch_id: int) -> None:
        """Deduplicate, validate and load a batch of pages."""
        is_capped = f"(page_offset >= {literal(self._record_cap)}) IS TRUE"
        capped_df = (
            pages.filter(is_capped).selectExpr(*_PAGE_KEY, "'cap' AS reason").distinct()
        )
        pages_to_load = latest(
            pages.filter(f"NOT {is_capped}"), ["fetch_id"], ["fetched_at"]
        )
        with staged(validate_records(pages_to_load, self._schema)) as validated_df:
            rejected_df = get_rejected_records(validated_df).unionByName(
                capped_df, allowMissingColumns=True
            )
            self._store(arrivals(validated_df, self._schema), rejected_df)


@dataclass(frozen=True)
class LoadProgress:
    """Cumulative progress of a load across runs. ``problem`` is the page error that ended the last run, if any."""

    run_no: int
    next_offset: int
    calls: int
    records_fetched: int
    problem: str | None

    def raise_if_failed(self) -> None:
        if self.problem:
            raise _build_page_error(self.next_offset, self.problem)


class ServiceStream(_RecordSink):
    """Ingest from the live service in bounded batches into a record table optionally seeded from ``initial``.

    After a batch's records are written, its pages are committed to a ledger that serves as the checkpoint. A failed or
    persistently empty page ends the run. Earlier pages are kept, and the next run resumes at that offset with any page
    size. Records are identified by load and offset, so refetching is idempotent.
    """

    def run(
        self, service: RecordService, pages_per_batch: int = PAGES_PER_BATCH
    ) -> LoadProgress:
        """Load from the saved offset until the service's total is reached or a page fails, and return the outcome."""
        before = self.position(service.load_id)
        query = self._start(service, before, pages_per_batch, None)
        try:
            query.processAllAvailable()
        except StreamingQueryException:
            after = self.position(service.load_id)
            if after.run_no == before.run_no or not after.problem:
                raise
            logger.warning(
                "Run %d failed at offset %d: %s.",
                after.run_no,
                after.next_offset,
                after.problem,
            )
            return after
        finally:
            query.stop()
        return replace(self.position(service.load_id), problem=None)

    def follow(
        self,
        service: RecordService,
        interval: str,
        pages_per_batch: int = PAGES_PER_BATCH,
    ) -> StreamingQuery:
        """Poll for new records, loading one batch every ``interval``. A failed page fails the query."""
        return self._start(
            service, self.position(service.load_id), pages_per_batch, interval
        )

    def position(self, load_id: int = 1) -> LoadProgress:
        """Return a load's saved progress from the ledger."""
        aggregates = (
            "max(run_no)",
            "max(next_offset)",
            "sum(tries)",
            "sum(next_offset - page_offset)",
        )
        ledger = self._ledger.read().filter(f"load_id = {load_id}")
        problem_expr = "max_by(problem, struct(run_no, page_offset))"
        return LoadProgress(
            *ledger.selectExpr(
                *(f"coalesce({expr}, 0)" for expr in aggregates), problem_expr
            ).first()
        )

    def pages(self) -> DataFrame:
        """Return each loaded page with its run, attempts, and counts of valid, rejected and still-current records."""
        pages = self._ledger.read().filter("problem IS NULL")
        offset_ranges = pages.selectExpr(
            "load_id", "page_offset AS start", "next_offset AS stop"
        )
        current_df = (
            self._records.read()
            .select("place.load_id", "place.source_offset")
            .filter("load_id IS NOT NULL")
        )
        current_df = with_containing_interval(
            current_df, offset_ranges, ["load_id"], "source_offset"
        )
        current_counts = summarize(
            current_df, ["load_id", "start AS page_offset"], kept="count(1)"
        )
        return pages.join(
            current_counts, ["load_id", "page_offset"], "left"
        ).selectExpr(
            "load_id",
            "page_offset",
            "run_no",
            "next_offset",
            "tries",
            "next_offset - page_offset - records_rejected AS records_inserted",
            "records_rejected",
            "coalesce(kept, 0) AS records_kept",
        )

    def failed_pages(self) -> DataFrame:
        """Return the page that ended each failed run. ``problem`` is 'empty', 'unreadable', a status or an error."""
        return (
            self._ledger.read()
            .filter("problem IS NOT NULL")
            .drop("next_offset", "records_rejected")
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid records, deduplicated by load and offset."""
        return latest(
            self._quarantine.read(),
            ["load_id", "page_offset + record_no"],
            ["page_offset"],
        ).drop("fetch_id")

    def load_batch(self, run_no: int, pages: DataFrame, batch_id: int) -> None:
        """Load a batch up to its first failed or empty page, update the ledger, and raise if there is such a page."""
        # A page is usable only if the fetch task and Spark parsed the same number of records.
        size_expr = "IF(received = record_count, least(received, page_limit), 0)"
        problem_expr = f"""CASE WHEN {size_expr} > 0 THEN NULL WHEN record_count = 0 THEN 'empty'
            WHEN {succeeded("http_status")} THEN 'unreadable' ELSE coalesce(error_text, STRING(http_status)) END"""
        counted_df = with_record_counts(pages).selectExpr(
            "*", f"{size_expr} AS size", f"{problem_expr} AS problem"
        )
        with staged(counted_df) as fetched_df:
            failure = fetched_df.selectExpr(
                "min(IF(size = 0, struct(page_offset, problem), NULL))"
            ).first()[0]
            pages_to_load = (
                fetched_df.filter(f"page_offset <= {failure.page_offset}")
                if failure
                else fetched_df
            )
            extra_columns = (
                "array(struct(0 AS start, size AS stop)) AS spans",
                "page_offset AS fetch_id",
            )
            with staged(
                validate_records(
                    pages_to_load.selectExpr("*", *extra_columns), self._schema
                )
            ) as validated_df:
                self._store(
                    arrivals(validated_df, self._schema, by_offset=True),
                    get_rejected_records(validated_df),
                )
                rejected_counts = summarize(
                    get_rejected_records(validated_df),
                    ["page_offset"],
                    rejects="count(1)",
                )
                ledger_entries = pages_to_load.join(
                    rejected_counts, "page_offset", "left"
                ).selectExpr(
                    "load_id",
                    f"{run_no} AS run_no",
                    "page_offset",
                    "page_offset + size AS next_offset",
                    "attempt AS tries",
                    "http_status",
                    "problem",
                    "coalesce(rejects, 0) AS records_rejected",
                )
                # A batch has few entries, so write them as a single file to commit them atomically.
                self._ledger.upsert(ledger_entries.repartition(1))
        if failure:
            raise _build_page_error(*failure)

    @cached_property
    def _ledger(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self._folder / "pages", _LEDGER_SCHEMA, max_change_files=200
        )

    def _start(
        self,
        service: RecordService,
        progress: LoadProgress,
        pages_per_batch: int,
        interval: str | None,
    ) -> StreamingQuery:
        spark = self._folder.spark
        feed = PageFeed(
            service,
            progress.next_offset,
            pages_per_batch,
            self._record_cap,
            follows=interval is not None,
        )
        writer = feed.stream(spark).writeStream.foreachBatch(
            partial(self.load_batch, progress.run_no + 1)
        )
        return writer.trigger(processingTime=interval or "0 seconds").start(
            checkpointLocation=scratch(spark).path
        )


def _build_page_error(offset: int, problem: str) -> FetchError:
    if problem == "empty":
        return FetchError(
            f"The page at offset {offset} stays empty, although there were records beyond it."
        )
    return FetchError(f"No page came for offset {offset}: {problem}")
