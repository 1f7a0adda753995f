"""Streaming aggregation of mean scores per release as model outputs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vivabench.functions.vectors import scale_down, scale_up
from vivabench.operators.grouping import summarize
from vivabench.operators.samples import (
    get_invalid_lines,
    validate_lines,
    get_valid_samples,
)
from vivabench.operators.scores import score
from vivabench.sources.tables import SCHEMAS
from vivabench.storage import Folder, VersionedOutput, staged, together
from vivabench.streaming.runner import start_stream
from vivabench.streaming.tables import MergeOnReadTable

_SUMMARY_SCHEMA = """release_no INT, samples BIGINT, indexed_samples BIGINT, mean_data_integration DOUBLE,
    mean_integration_index DOUBLE, last_scored_at TIMESTAMP"""
_TOTALS_SCHEMA = """release_no INT, samples BIGINT, compared_samples BIGINT, indexed_samples BIGINT, similarity_sum DOUBLE,
    scaled_index_sum DOUBLE, last_scored_at TIMESTAMP, batch_id BIGINT"""
_QUARANTINE_SCHEMA = f"{SCHEMAS['sample_lines']}, line_status STRING"
_ADDITIVE_COLUMNS = (
    "samples",
    "compared_samples",
    "indexed_samples",
    "similarity_sum",
    "scaled_index_sum",
)


class RunningScoreStream:
    """Maintains running mean scores per release.

    A valid sample is included once its line and model outputs have both arrived, in any order. Outputs are scored
    before the stream-stream join, so the join state holds only a few numbers per sample.
    """

    def __init__(self, spark: SparkSession, folder: str | Folder):
        self._folder = Folder(spark, folder)
        self._summary = VersionedOutput(spark, self._folder / "summary", keep=3)
        self._quarantine = MergeOnReadTable(
            self._folder / "quarantine", _QUARANTINE_SCHEMA
        )

    def start(
        self, lines: DataFrame, outputs: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over sample lines and model outputs."""
        validated_lines = validate_lines(lines)
        scores = (
            score(outputs, ["sample_id", "release_no", "scored_at"])
            .selectExpr(
                "sample_id",
                "release_no",
                "scored_at",
                "data_integration",
                "integration_index",
            )
            .dropDuplicates(["sample_id"])
            .join(
                get_valid_samples(validated_lines).selectExpr("sample_id"), "sample_id"
            )
        )
        combined = scores.unionByName(
            get_invalid_lines(validated_lines), allowMissingColumns=True
        )
        return start_stream(combined, self.load_batch, self._folder, interval)

    def summary(self) -> DataFrame:
        """Return the current sample counts and mean scores per release."""
        return self._summary.read("releases", _SUMMARY_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined as blank, corrupt or incomplete."""
        return self._quarantine.read()

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's scored samples to the totals and quarantine its invalid lines."""
        with staged(batch) as df:
            invalid = df.filter("line_status IS NOT NULL").selectExpr(
                *StructType.fromDDL(_QUARANTINE_SCHEMA).names
            )
            together(
                df.sparkSession,
                lambda: self._add_scores(df.filter("line_status IS NULL"), batch_id),
                lambda: self._quarantine.upsert(invalid),
            )

    def _add_scores(self, scores: DataFrame, batch_id: int) -> None:
        """Update the running totals idempotently, skipping a batch that was already applied. Batch 0 resets them."""
        totals = scores.selectExpr(
            "release_no",
            "1L AS samples",
            "BIGINT(data_integration IS NOT NULL) AS compared_samples",
            "BIGINT(integration_index IS NOT NULL) AS indexed_samples",
            "data_integration AS similarity_sum",
            f"{scale_down('integration_index')} AS scaled_index_sum",
            "scored_at AS last_scored_at",
        )
        if batch_id > 0:
            previous_totals = self._summary.read("releases", _TOTALS_SCHEMA)
            if not previous_totals.filter(f"batch_id = {batch_id}").isEmpty():
                return
            totals = totals.unionByName(previous_totals.drop("batch_id"))
        sum_exprs = {column: f"sum({column})" for column in _ADDITIVE_COLUMNS}
        summary = summarize(
            totals, ["release_no"], **sum_exprs, last_scored_at="max(last_scored_at)"
        ).selectExpr(
            "*",
            "try_divide(similarity_sum, compared_samples) AS mean_data_integration",
            f"{scale_up('try_divide(scaled_index_sum, indexed_samples)')} AS mean_integration_index",
            f"{batch_id}L AS batch_id",
        )
        with self._summary.publish() as version_dir:
            (version_dir / "releases").write(summary)
