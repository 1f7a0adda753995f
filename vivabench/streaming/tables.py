"""A merge-on-read Parquet table with upsert cost proportional to the batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vivabench.storage import Folder, VersionedOutput, empty_table
from vivabench.streaming.periods import Periods


class MergeOnReadTable:
    """Appends upserts as change files and applies ``merge`` at read time to produce one row per key.

    ``merge`` must be order-independent and idempotent (e.g. keep the latest version), so that late and replayed
    batches are safe. The table is compacted only when the change files exceed both the base and the configured
    threshold, either in total size or in file count.

    ``time`` is a timestamp expression that must be immutable per key. It enables file skipping when reading by period.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
        time: str | None = None,
        min_change_bytes: int = 256 << 20,
        max_change_files: int = 20_000,
    ):
        self._output = VersionedOutput(folder.spark, folder, keep=3)
        self._schema = schema
        self._merge = merge
        self._time = time
        self._min_change_bytes = min_change_bytes
        self._max_change_files = max_change_files

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self._output.latest() is not None

    def read(
        self,
        periods: Periods | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows, optionally restricted to those whose timestamp falls within ``periods``.

        ``only`` is an additional filter applied before the merge. It must keep either all or none of a key's rows.
        """
        version_dir = self._output.latest()
        if version_dir is None:
            return empty_table(self._output.root.spark, self._schema)
        paths = [
            subdir.path
            for subdir in (version_dir / "base", version_dir / "changes")
            if subdir.exists()
        ]
        reader = version_dir.spark.read.schema(
            self._schema if periods is None else f"{self._schema}, _micros BIGINT"
        )
        df = reader.parquet(*paths, recursiveFileLookup=True)
        df = only(
            df
            if periods is None
            else df.filter(periods.contain("_micros")).drop("_micros")
        )
        return df if len(paths) == 1 else self._merge(df).selectExpr(*df.columns)

    def upsert(self, df: DataFrame, periods: Periods | None = None) -> None:
        """Upsert rows and compact the table if needed. ``df`` must already be merged to one row per key.

        If the rows' ``periods`` are given, changes are partitioned by period, so a late row does not widen a file's
        time range by days.
        """
        version_dir = self._output.latest()
        if version_dir is None:
            self._publish(self._stamped(df))
            return
        if periods:
            with_period = self._stamped(df).selectExpr(
                "*", f"{periods.number('_micros')} AS period"
            )
            (version_dir / "changes").append(with_period, ["period"])
        else:
            (version_dir / "changes").append(self._stamped(df))
        (files, size), (base_files, base_size) = (version_dir / "changes").usage(), (
            version_dir / "base"
        ).usage()
        if size > max(base_size, self._min_change_bytes) or files > max(
            base_files, self._max_change_files
        ):
            compacted = self._stamped(self.read())
            self._publish(compacted.orderBy("_micros") if self._time else compacted)

    def _stamped(self, df: DataFrame) -> DataFrame:
        # Spark's default timestamp encoding has no Parquet statistics, so also store the time as epoch microseconds.
        return (
            df.selectExpr("*", f"unix_micros({self._time}) AS _micros")
            if self._time
            else df
        )

    def _publish(self, df: DataFrame) -> None:
        with self._output.publish() as version_dir:
            (version_dir / "base").append(df)
