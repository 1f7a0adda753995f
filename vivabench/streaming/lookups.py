"""Streaming monitoring of lookup service responses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vivabench.functions.sql import is_in
from vivabench.operators.grouping import summarize
from vivabench.operators.lookups import judge
from vivabench.operators.ordering import latest
from vivabench.operators.service_health import ERROR_COUNTS
from vivabench.operators.services import DEFAULT_SERVICES, Service
from vivabench.operators.skew import salted_join
from vivabench.storage import Folder
from vivabench.streaming.runner import start_stream
from vivabench.streaming.tables import MergeOnReadTable

_STATE_SCHEMA = """category STRING, student_id STRING, response_id BIGINT, requested_at TIMESTAMP, qualified BOOLEAN,
    last_qualified_at TIMESTAMP"""
_WINDOW_SCHEMA = """category STRING, window_start TIMESTAMP, attempts BIGINT, failures BIGINT, throttled BIGINT,
    failure_rate DOUBLE"""


class QualificationStream:
    """Track the latest qualification status and last qualifying time for each student and service.

    ``students`` is read in every batch, so pass a materialized table for long-running streams.
    """

    def __init__(
        self,
        students: DataFrame,
        folder: str | Folder,
        as_of: datetime,
        services: Sequence[Service] = DEFAULT_SERVICES,
    ):
        self._folder = Folder(students.sparkSession, folder)
        self._students = students.selectExpr("student_id")
        self._as_of = as_of
        self._services = services
        self._state = MergeOnReadTable(
            self._folder / "state", _STATE_SCHEMA, _merge_qualification_states
        )

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of responses."""
        filtered_df = responses.filter(
            is_in("category", [service.category for service in self._services])
        )
        projected_df = filtered_df.drop("call_id", "attempt", "plan_id", "latency_ms")
        return start_stream(projected_df, self.load_batch, self._folder, interval)

    def state(self) -> DataFrame:
        """Return one row per cohort student and service with at least one response."""
        return self._state.read()

    def load_batch(self, responses: DataFrame, batch_id: int) -> None:
        """Evaluate a batch of responses and upsert the qualification results into the state table."""
        cohort_df = salted_join(
            responses,
            self._students,
            ["student_id"],
            "left_semi",
            spread_by=["response_id"],
        )
        evaluated_df = judge(cohort_df, self._services, self._as_of).selectExpr(
            "*",
            "match_count > 0 AS qualified",
            "IF(match_count > 0, requested_at, NULL) AS last_qualified_at",
        )
        self._state.upsert(_merge_qualification_states(evaluated_df))


def _merge_qualification_states(states: DataFrame) -> DataFrame:
    return summarize(
        states,
        ["category", "student_id"],
        newest="max(struct(requested_at, response_id, qualified))",
        last_qualified_at="max(last_qualified_at)",
    ).selectExpr("* EXCEPT (newest)", "newest.*")


class ErrorWindowStream:
    """Count attempts, failures and throttled requests per service over a sliding window.

    By default every response ID is kept in state, so duplicates are dropped however late they arrive. Setting
    ``lateness`` (e.g. '7 days') adds a watermark that bounds the state and drops later rows; ``too_late`` counts them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        length: str = "1 hour",
        slide: str = "15 minutes",
        lateness: str | None = None,
    ):
        self._folder = Folder(spark, folder)
        self._window = f"window(requested_at, '{length}', '{slide}')"
        self._lateness = lateness
        # Counts increase monotonically, so a window's latest row is the one with the most attempts.
        self._windows = MergeOnReadTable(
            self._folder / "windows",
            _WINDOW_SCHEMA,
            lambda df: latest(df, ["category", "window_start"], ["attempts"]),
        )

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of responses."""
        attempts = responses.selectExpr(
            "response_id", "category", "requested_at", "http_status"
        )
        if self._lateness:
            attempts = attempts.withWatermark("requested_at", self._lateness)
        deduped_df = attempts.dropDuplicates(["response_id", "requested_at"])
        counts = summarize(
            deduped_df, ["category", self._window], attempts="count(1)", **ERROR_COUNTS
        ).selectExpr(
            "* EXCEPT (window)",
            "window.start AS window_start",
            "failures / attempts AS failure_rate",
        )
        return start_stream(counts, self.load_batch, self._folder, interval, "update")

    def windows(self) -> DataFrame:
        """Return the counts for all windows, including those still open."""
        return self._windows.read()

    @staticmethod
    def too_late(query: StreamingQuery) -> int:
        """Count the rows dropped by the watermark. Only batches still in ``recentProgress`` are included."""
        return sum(
            state.numRowsDroppedByWatermark
            for batch in query.recentProgress
            for state in batch.stateOperators
        )

    def load_batch(self, changed_windows: DataFrame, batch_id: int) -> None:
        """Upsert the counts of the windows updated in this batch."""
        self._windows.upsert(changed_windows)
