"""Ingest paginated records from a page log or the live service into the record table."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from vivabench.operators import coverage, pages, record_stats
from vivabench.operators.intervals import merge_intervals, subtract_intervals
from vivabench.operators.records import (
    STUDENT_RECORD,
    RecordSchema,
    arrivals,
    get_rejected_records,
    validate_records,
)
from vivabench.sinks.record_table import RecordTable
from vivabench.sources.record_service import FetchResult, RecordService
from vivabench.sources.transport import FetchError
from vivabench.storage import (
    Folder,
    VersionedOutput,
    materialize,
    publish_table,
    staged,
    together,
    write_with_metrics,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scan:
    """A page log and the outcome of each page when the log is read sequentially."""

    log: DataFrame
    outcomes: DataFrame
    record_cap: int | None = None

    @property
    def pages(self) -> DataFrame:
        """The pages loaded by this scan."""
        return pages.get_loaded_pages(self.outcomes)

    @property
    def unfinished(self) -> DataFrame:
        """The loads stopped early by a failed page, an unexpectedly empty or short page, or the record cap."""
        return pages.find_incomplete_loads(self.outcomes, self.record_cap)

    def validated(self, schema: RecordSchema = STUDENT_RECORD) -> DataFrame:
        """Validate the records in the loaded pages, returning both valid and invalid rows."""
        return validate_records(
            pages.get_loaded_page_bodies(self.log, self.outcomes), schema
        )

    def stored(self) -> "Scan":
        """Return a copy of this scan with its outcomes materialized for reuse."""
        return replace(self, outcomes=materialize(self.outcomes))

    def audit(self, rejected_df: DataFrame) -> DataFrame:
        """Return each load's call and record counts, stop reason and resume offset."""
        return pages.audit_loads(self.outcomes, rejected_df)

    def save_progress(self, run: Folder) -> None:
        """Checkpoint the settled pages so that later scans skip them."""
        (run / "pages").append(pages.get_newly_settled_pages(self.outcomes))


@dataclass(frozen=True)
class ServiceScan:
    """A scan of the live service, with the ``new`` offset intervals it fetched and all intervals ``loaded`` so far."""

    fetched: FetchResult
    new: DataFrame
    loaded: DataFrame
    record_cap: int | None = None

    @classmethod
    def after(
        cls,
        loaded_intervals: DataFrame,
        service: RecordService,
        record_cap: int | None = None,
    ) -> "ServiceScan":
        """Fetch the offsets missing from ``loaded_intervals``, deduplicating offsets across overlapping pages."""
        fetched = service.fetch_missing(loaded_intervals, record_cap)
        new_intervals = materialize(
            subtract_intervals(
                coverage.received(fetched.log), loaded_intervals, ["load_id"]
            )
        )
        return cls(
            fetched,
            new_intervals,
            materialize(
                merge_intervals(
                    loaded_intervals.union(new_intervals.drop("fetch_id")), ["load_id"]
                )
            ),
            record_cap,
        )

    @property
    def unfinished(self) -> DataFrame:
        """The remaining offset gaps below the total reported by the service."""
        return coverage.gaps(
            self.fetched.wanted, self.loaded, self.fetched.log, self.record_cap
        )

    def validated(self, schema: RecordSchema = STUDENT_RECORD) -> DataFrame:
        """Return all new records, valid or not. Fetch IDs increase over time, so files from earlier scans are pruned."""
        min_fetch_id = self.new.selectExpr("min(fetch_id)").first()[0]
        source_pages = coverage.find_source_pages(
            self.fetched.log.filter(f"fetch_id >= {min_fetch_id or 'NULL'}"), self.new
        )
        return validate_records(
            pages.repartition_small_log(source_pages, self.fetched.log), schema
        )

    def audit(self, rejected_df: DataFrame) -> DataFrame:
        """Return this scan's call and record counts, whether the load is complete, and its resume offset if not."""
        current_load_intervals = self.loaded.join(
            self.fetched.wanted, "load_id", "left_semi"
        )
        return coverage.audit_pass(
            self.fetched.tries,
            self.new,
            rejected_df,
            self.unfinished,
            current_load_intervals,
        )

    def save_progress(self, run: Folder) -> None:
        """Checkpoint the loaded offset intervals so that later scans skip them."""
        (run / "intervals").append(self.loaded)


@dataclass(frozen=True)
class LoadResult:
    """The outputs of a run: all records, the run's rejected records, audit and incomplete loads, and table statistics.

    ``traced`` holds each row of the record table with its ingestion metadata.
    """

    run: Folder
    traced: DataFrame
    quarantine: DataFrame
    audit: DataFrame
    unfinished: DataFrame
    report: DataFrame

    @property
    def records(self) -> DataFrame:
        """The record table."""
        return self.traced.select("record.*")

    def raise_if_unfinished(self) -> None:
        """Raise if a load failed or was truncated by the record cap. Records read up to that point remain loaded."""
        if load := self.unfinished.orderBy("load_id", "next_offset").first():
            reason = (
                "was cut by the record cap" if load.stop_reason == "cap" else "failed"
            )
            raise FetchError(
                f"Load {load.load_id} {reason} at offset {load.next_offset}; see {self.run}/unfinished."
            )


def scan_pages(
    spark: SparkSession,
    source: DataFrame | RecordService,
    record_cap: int | None = None,
) -> Scan:
    """Read a page log, or fetch one from the service, up to each load's first failed, empty or short page."""
    page_log = (
        source.fetch(spark, 0, record_cap)
        if isinstance(source, RecordService)
        else source
    )
    return Scan(page_log, pages.get_page_outcomes(page_log, record_cap), record_cap)


def publish_scan(scan: Scan, output: str | Folder) -> Scan:
    """Publish the page outcomes and incomplete loads without loading any records."""
    with VersionedOutput(scan.log.sparkSession, output).publish() as run:
        scan = replace(scan, outcomes=(run / "pages").write(scan.outcomes))
        _report_unfinished(scan, run)
    return scan


def publish_quarantine(scan: Scan, output: str | Folder) -> DataFrame:
    """Publish a scan's rejected records without loading any records."""
    return publish_table(get_rejected_records(scan.validated()), output, "quarantine")


def publish_audit(scan: Scan, output: str | Folder) -> DataFrame:
    """Publish the audit of a scan's loads without loading any records."""
    scan = scan.stored()
    return publish_table(
        scan.audit(get_rejected_records(scan.validated())), output, "audit"
    )


def load_records(
    spark: SparkSession,
    source: DataFrame | RecordService,
    target: str | Folder,
    record_cap: int | None = None,
    initial: DataFrame | None = None,
    schema: RecordSchema = STUDENT_RECORD,
) -> LoadResult:
    """Read pages from a log or a service, validate their records and upsert the valid ones into ``target``.

    A target with no previous run is seeded from ``initial``, or starts empty. The records and the progress checkpoint
    are published atomically, so a failed run changes nothing and the next run processes exactly what is still unread.

    For a log, the checkpoint lists pages. A late-arriving page is read once it appears, and its records replace only
    those fetched before it. For the service, the checkpoint holds each load's offsets, so short pages do not stop a
    load, a rerun may use any page size, and every gap below the total is either fetched or listed in ``unfinished``.
    """
    output = VersionedOutput(spark, target)
    table = RecordTable.of(output, schema)
    settled_pages = table.gathered("pages", pages.SETTLED_PAGES_SCHEMA)
    loaded_intervals = table.newest("intervals", coverage.INTERVAL_SCHEMA)
    if isinstance(source, RecordService):
        scan = ServiceScan.after(loaded_intervals, source, record_cap)
    else:
        pending_pages = (
            pages.filter_unsettled_pages(source, settled_pages)
            if table.runs
            else source
        )
        scan = Scan(
            source, pages.get_page_outcomes(pending_pages, record_cap), record_cap
        ).stored()

    def write_quarantine_and_audit(
        rejected_df: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        quarantine = (run / "quarantine").write(rejected_df)
        return quarantine, (run / "audit").write(scan.audit(quarantine))

    def validate_and_upsert() -> list:
        with staged(scan.validated(schema)) as staged_df:
            valid_df = arrivals(
                staged_df, schema, by_offset=isinstance(scan, ServiceScan)
            )
            rejected_df = get_rejected_records(staged_df)
            return together(
                spark,
                lambda: table.upsert(valid_df, run, initial),
                lambda: write_quarantine_and_audit(rejected_df),
            )

    with output.publish() as run:
        steps = (
            validate_and_upsert,
            lambda: _report_unfinished(scan, run),
            lambda: scan.save_progress(run),
        )
        (updated_table, (quarantine, audit)), incomplete_loads, _ = together(
            spark, *steps
        )
        if table.runs and len(updated_table.runs) == 1:
            # This run supersedes the earlier ones, so carry their checkpoints forward.
            (run / "pages").append(settled_pages)
            if not (run / "intervals").exists():
                (run / "intervals").append(loaded_intervals)
    return LoadResult(
        run,
        updated_table.arrivals(),
        quarantine,
        audit,
        incomplete_loads,
        record_stats.report(updated_table.counts()),
    )


def read_records(
    spark: SparkSession, target: str | Folder, schema: RecordSchema = STUDENT_RECORD
) -> DataFrame:
    """Read the record table that ``load_records`` maintains in ``target``. It is empty before the first load."""
    return (
        RecordTable.of(VersionedOutput(spark, target), schema)
        .arrivals()
        .select("record.*")
    )


def _report_unfinished(scan: Scan | ServiceScan, run: Folder) -> DataFrame:
    incomplete_loads, metrics = write_with_metrics(
        run / "unfinished", scan.unfinished, all="1", capped="stop_reason = 'cap'"
    )
    if metrics["all"]:
        failed_count = metrics["all"] - metrics["capped"]
        logger.warning(
            "%d loads failed and %d were cut by the cap; see %s/unfinished.",
            failed_count,
            metrics["capped"],
            run,
        )
    return incomplete_loads
