"""Storage for job outputs and intermediate tables.

Jobs never overwrite data. Each run writes to the next numbered folder of its output and is committed with a
``_SUCCESS`` marker, so readers still see the previous results if a run fails.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Thread-local Spark property holding the folder of the innermost ``freeing_scratch`` block.
_SCRATCH_FOLDER_PROPERTY = "vivabench.scratch.block"

# Thread-local Spark property holding the codec of the innermost ``use_compression`` block.
_SCRATCH_CODEC_PROPERTY = "vivabench.scratch.codec"


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str | Folder):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, posixpath.dirname(self.path) or ".")

    @property
    def uri(self) -> str:
        """The fully qualified URI of this path."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def children(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def matching(self, pattern: str) -> list[Folder]:
        """Return the paths under this folder that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._location) or []
        return [Folder(self.spark, status.getPath().toString()) for status in statuses]

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under this folder."""
        if not self.exists():
            return 0, 0
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def touch(self) -> None:
        """Create an empty file at this path if none exists."""
        self._files.createNewFile(self._location)

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a new Parquet table to this path and return a DataFrame that reads it."""
        codec = self.spark.sparkContext.getLocalProperty(_SCRATCH_CODEC_PROPERTY)
        rows.write.parquet(
            self.path, partitionBy=list(partition_by) or None, compression=codec
        )
        written_df = self.spark.read.schema(rows.schema).parquet(self.path)
        return written_df.selectExpr(*rows.columns) if partition_by else written_df

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows to the Parquet table at this path, creating it if needed."""
        rows.write.parquet(
            self.path, mode="append", partitionBy=list(partition_by) or None
        )

    def read(self, schema: str) -> DataFrame:
        """Read the Parquet table's current files, or return an empty DataFrame if the folder does not exist."""
        if not self.exists():
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class VersionedOutput:
    """An output folder of numbered runs. Concurrent writers are not supported.

    Old runs are retained by default. Streams publish repeatedly, so they set ``keep``: the instance then retains only
    that many of the runs it published itself and deletes the older ones.
    """

    def __init__(
        self, spark: SparkSession, path: str | Folder, keep: int | None = None
    ):
        self.root = Folder(spark, path)
        self._keep = keep
        self._published: list[Folder] = []

    def complete_runs(self) -> Iterator[Folder]:
        """Iterate over the committed runs, newest first."""
        runs = map(self._run, sorted(self._numbers(), reverse=True))
        return (run for run in runs if (run / "_SUCCESS").exists())

    def latest(self) -> Folder | None:
        """Return the latest committed run, if any."""
        return next(self.complete_runs(), None)

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table from the latest committed run, or return an empty DataFrame if there is none."""
        run = self.latest()
        return (
            (run / table).read(schema) if run else empty_table(self.root.spark, schema)
        )

    @contextmanager
    def publish(self) -> Iterator[Folder]:
        """Yield a new run folder and commit it as the latest run if the block succeeds."""
        run = self._run(max(self._numbers(), default=0) + 1)
        yield run
        (run / "_SUCCESS").touch()
        self._published.append(run)
        if self._keep and len(self._published) > self._keep:
            _remove_owned_folder(self._published.pop(0))

    def _numbers(self) -> list[int]:
        return [
            int(run.name[4:])
            for run in self.root.matching("run-*")
            if re.fullmatch(r"run-\d{6,}", run.name)
        ]

    def _run(self, run_no: int) -> Folder:
        return self.root / f"run-{run_no:06d}"


def resolve_current_run(spark: SparkSession, path: str | Folder) -> Folder:
    """Return the latest committed run of an output folder, or the folder itself if it has no runs."""
    output = VersionedOutput(spark, path)
    run = output.latest()
    if run is None and output._numbers():
        raise FileNotFoundError(f"No run under {path} is complete.")
    return run or output.root


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS nothing) WHERE false"
    )


def scratch(spark: SparkSession) -> Folder:
    """A new folder under ``spark.checkpoint.dir``, which outlives executors and goes when the application ends."""
    folder = _get_shared_folder(spark) / f"vivabench-{uuid.uuid4().hex}"
    folder._files.mkdirs(folder._location)
    folder._files.deleteOnExit(folder._location)
    return folder


@contextmanager
def freeing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Results must be written elsewhere."""
    with temporary(_get_shared_folder(spark)) as folder, _thread_property(
        spark, _SCRATCH_FOLDER_PROPERTY, folder.path
    ):
        yield


def use_compression(spark: SparkSession, codec: str) -> AbstractContextManager:
    """Override the Parquet codec for new tables written in this block. Other threads keep the session's codec."""
    return _thread_property(spark, _SCRATCH_CODEC_PROPERTY, codec)


@contextmanager
def _thread_property(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.sparkContext.getLocalProperty(name)
    spark.sparkContext.setLocalProperty(name, value)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(name, previous_value)


def _get_shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    if scratch_dir := sc.getLocalProperty(_SCRATCH_FOLDER_PROPERTY):
        return Folder(spark, scratch_dir)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vivabench-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table, truncating their lineage and giving the planner accurate size statistics."""
    return (scratch(rows.sparkSession) / "rows").write(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize rows and sum each metric expression in the same pass. A predicate counts the matching rows."""
    return write_with_metrics(scratch(rows.sparkSession) / "rows", rows, **metrics)


def write_with_metrics(
    folder: Folder, rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write a table and sum each metric expression in the same pass."""
    aggregates = [
        F.expr(f"coalesce(sum(BIGINT({expr})), 0) AS {name}")
        for name, expr in metrics.items()
    ]
    observation = Observation()
    written_df = folder.write(rows.observe(observation, *aggregates))
    return written_df, observation.get


class IterationCheckpoints:
    """Checkpoints for a loop in which each iteration depends only on the previous one. Older ones are deleted."""

    def __init__(self):
        self._previous: Folder | None = None

    def store(
        self, rows: DataFrame, count_condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Checkpoint the rows and return them with the number that match ``count_condition``."""
        folder = scratch(rows.sparkSession)
        written_df, counts = write_with_metrics(
            folder / "rows", rows, rows=count_condition
        )
        if self._previous:
            _remove_owned_folder(self._previous)
        self._previous = folder
        return written_df, counts["rows"]


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a block so that several writes can reuse them."""
    with temporary(_get_shared_folder(rows.sparkSession)) as folder:
        yield folder.write(rows)


@contextmanager
def temporary(parent: Folder) -> Iterator[Folder]:
    """Yield a uniquely named folder under ``parent`` and delete it on exit."""
    folder = parent / f"unfinished-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        _remove_owned_folder(folder)


def _remove_owned_folder(folder: Folder) -> None:
    """Recursively delete a folder that this process named and created."""
    folder._files.delete(folder._location, True)


def together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def publish_table(
    rows: DataFrame, output: str | Folder, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish one table as the next run of an output folder and return a DataFrame that reads it."""
    with VersionedOutput(rows.sparkSession, output).publish() as run:
        return (run / name).write(rows, partition_by)


def write_tables(run: Folder, **tables: DataFrame) -> list[DataFrame]:
    """Write independent tables to a run concurrently and return DataFrames that read them."""
    return together(
        run.spark, *[partial((run / name).write, df) for name, df in tables.items()]
    )
