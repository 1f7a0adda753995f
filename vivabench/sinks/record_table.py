"""Versioned storage for the record table and the aggregate counts used in its report.

Each run stores either a full snapshot (``records``) or a delta (``changes``), so loads are incremental. The current
table is the latest snapshot merged with all later deltas, which are compacted into a new snapshot once they grow too
large or numerous. Both are clustered by key, so a load only reads the rows it replaces and uses them to update the
counts incrementally.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivabench.functions.sql import listed
from vivabench.operators import record_stats
from vivabench.operators.record_stats import COUNTS_SCHEMA, STUDENT_COUNTS_SCHEMA
from vivabench.operators.records import (
    ARRIVAL_ORDER,
    RecordSchema,
    as_arrivals,
    last_arrivals,
    upsert,
)
from vivabench.sinks.keyed_files import KeySearch, read_all, write_by_key
from vivabench.storage import Folder, VersionedOutput, empty_table, staged, together

_MAX_CHANGE_RUNS = 50


@dataclass(frozen=True)
class RecordTable:
    """A merge-on-read table. ``runs`` holds the latest snapshot run and all later runs, and is empty for a new table."""

    spark: SparkSession
    schema: RecordSchema
    runs: tuple[Folder, ...] = ()

    @classmethod
    def of(cls, output: VersionedOutput, schema: RecordSchema) -> RecordTable:
        runs = []
        for run in output.complete_runs():
            runs.append(run)
            if (run / "records").exists():
                break
        if runs and not (runs[-1] / "records").exists():
            raise FileNotFoundError(
                f"The run of {output.root} that holds the whole record table is missing."
            )
        return cls(output.root.spark, schema, tuple(reversed(runs)))

    def arrivals(self) -> DataFrame:
        """Return the current rows in the arrival schema."""
        if not self.runs:
            return empty_table(self.spark, self.schema.arrival_schema)
        return self._current(read_all)

    def counts(self) -> DataFrame:
        """Return the totals and the record counts by status and load day."""
        return self.newest("counts", COUNTS_SCHEMA)

    def newest(self, name: str, schema: str) -> DataFrame:
        """Read the named table from the latest run that wrote it."""
        folders = self._folders(name)
        return folders[-1].read(schema) if folders else empty_table(self.spark, schema)

    def gathered(self, name: str, schema: str) -> DataFrame:
        """Return the union of the named table across all active runs."""
        folders = self._folders(name)
        return read_all(folders, schema) if folders else empty_table(self.spark, schema)

    def upsert(
        self, arrivals: DataFrame, run: Folder, initial: DataFrame | None = None
    ) -> RecordTable:
        """Upsert ``arrivals``, writing to ``run``, and return the table as of that run's completion.

        An incoming row only replaces a row that arrived earlier. The first load is seeded from ``initial``.
        """
        arrival_count = arrivals.count()
        updated_table = replace(self, runs=(*self.runs, run))
        if not self.runs:
            existing_df = (
                self.arrivals()
                if initial is None
                else as_arrivals(initial, self.schema)
            )
            return self._write_whole(
                upsert(existing_df, arrivals), existing_df.count() + arrival_count, run
            )
        if not arrival_count:
            return updated_table
        self._write_changes(last_arrivals(arrivals), arrival_count, run)
        snapshot_bytes, *delta_bytes = (
            folder.usage()[1] for folder in updated_table._folders("records", "changes")
        )
        if (
            2 * sum(delta_bytes) <= snapshot_bytes
            and len(delta_bytes) <= _MAX_CHANGE_RUNS
        ):
            return updated_table
        total_records = (
            updated_table.counts().filter("figure = 'total_records'").first().value
        )
        return self._write_whole(updated_table.arrivals(), total_records, run)

    def _folders(self, name: str, delta_name: str | None = None) -> list[Folder]:
        folders = [
            run / (delta_name if delta_name and index else name)
            for index, run in enumerate(self.runs)
        ]
        return [folder for folder in folders if folder.exists()]

    def _current(self, read) -> DataFrame:
        (snapshot, *deltas), schema = (
            self._folders("records", "changes"),
            self.schema.arrival_schema,
        )
        return (
            upsert(read([snapshot], schema), read(deltas, schema))
            if deltas
            else read([snapshot], schema)
        )

    def _write_whole(self, rows: DataFrame, row_count: int, run: Folder) -> RecordTable:
        write_by_key(run / "records", rows, "key", row_count)
        table = replace(self, runs=(run,))
        labels_df = record_stats.labels(table.arrivals(), self.schema).selectExpr(
            "*", "1L AS change"
        )
        students_df = record_stats.student_changes(labels_df)
        writes = [
            lambda: write_by_key(run / "students", students_df, "student", row_count)
        ]
        if not (run / "counts").exists():
            empty_counts = empty_table(self.spark, COUNTS_SCHEMA), empty_table(
                self.spark, STUDENT_COUNTS_SCHEMA
            )
            writes.append(
                lambda: (run / "counts").write(
                    record_stats.apply_count_changes(
                        labels_df, students_df, *empty_counts
                    )
                )
            )
        together(self.spark, *writes)
        return table

    def _write_changes(self, latest_df: DataFrame, row_count: int, run: Folder) -> None:
        """Write the non-stale incoming rows as a delta and update the counts, subtracting the rows they replace."""
        arrival_expr = f"struct({listed(ARRIVAL_ORDER)})"
        keyed_df = latest_df.filter("key IS NOT NULL")
        null_key_df = latest_df.filter("key IS NULL")
        candidates_df = self._current(KeySearch.of(keyed_df, "key").read).filter(
            "key IS NOT NULL"
        )
        candidates_df = record_stats.labels(
            candidates_df,
            self.schema,
            "key AS old_key",
            f"{arrival_expr} AS old_arrival",
        )
        with staged(
            candidates_df.join(keyed_df, F.expr("old_key = key"), "left_semi")
        ) as existing_df:
            newer_df = keyed_df.join(
                existing_df,
                F.expr(f"old_key = key AND old_arrival >= {arrival_expr}"),
                "left_anti",
            )
            write_by_key(run / "changes", newer_df.union(null_key_df), "key", row_count)

            changes_df = read_all([run / "changes"], self.schema.arrival_schema)
            replaced_df = existing_df.join(
                changes_df, F.expr("old_key = key"), "left_semi"
            ).drop("old_key", "old_arrival")
            labels_df = record_stats.labels(changes_df, self.schema).selectExpr(
                "*", "1L AS change"
            )
            labels_df = labels_df.union(replaced_df.selectExpr("*", "-1L"))
            write_by_key(
                run / "student_changes",
                record_stats.student_changes(labels_df),
                "student",
                row_count,
            )
            students_df = read_all([run / "student_changes"], STUDENT_COUNTS_SCHEMA)
            previous_df = KeySearch.of(students_df, "student").read(
                self._folders("students", "student_changes"), STUDENT_COUNTS_SCHEMA
            )
            (run / "counts").write(
                record_stats.apply_count_changes(
                    labels_df, students_df, self.counts(), previous_df
                )
            )
