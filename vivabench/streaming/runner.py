"""Start streaming queries and resume them from their checkpoints."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vivabench.operators.grouping import summarize
from vivabench.session import settings
from vivabench.storage import Folder, VersionedOutput

logger = logging.getLogger(__name__)

# Use RocksDB to keep unbounded state off the JVM heap. Explicit session settings take precedence.
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers every ``interval`` (e.g. '1 minute'), or ``availableNow`` if unset.

    Spark commits a batch to the checkpoint in ``folder/position`` only after ``process_batch`` returns. Interrupted
    batches are replayed, so ``process_batch`` must be idempotent.
    """
    spark = df.sparkSession
    writer = df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    missing_conf = {
        name: value
        for name, value in _ROCKSDB_STATE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    with settings(spark, missing_conf if _STATE_PROVIDER_KEY in missing_conf else {}):
        return writer.start(
            checkpointLocation=_resolve_checkpoint(
                VersionedOutput(spark, folder / "position")
            ).path
        )


@contextmanager
def read_once(batch: DataFrame) -> Iterator[None]:
    """Persist a batch for the duration of the block so that its sources are read only once."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def _resolve_checkpoint(checkpoints: VersionedOutput) -> Folder:
    """Return the latest checkpoint, or a new location if it is missing or corrupt. Corrupt ones are left in place."""
    latest_run = checkpoints.latest()
    if latest_run is not None:
        if _is_valid_checkpoint(latest_run / "checkpoint"):
            return latest_run / "checkpoint"
        logger.warning(
            "The position in %s is damaged; reading from the beginning.", latest_run
        )
    with checkpoints.publish() as new_run:
        return new_run / "checkpoint"


def _is_valid_checkpoint(checkpoint: Folder) -> bool:
    """Check that the offset and commit logs agree and every entry has Spark's format: a version, then JSON lines.

    Storage errors that do not indicate corruption are re-raised, since a new checkpoint would not fix them.
    """
    offsets = checkpoint.matching("offsets/[0-9]*")
    commits = checkpoint.matching("commits/[0-9]*")
    last_planned, last_committed = (
        max((int(entry.name) for entry in log), default=-1)
        for log in (offsets, commits)
    )
    if (
        last_planned - last_committed not in (0, 1)
        or not (checkpoint / "metadata").exists()
    ):
        return False
    entries = [
        checkpoint / "metadata",
        *offsets,
        *commits,
        *checkpoint.matching("sources/*/[0-9]*"),
    ]
    try:
        file_stats = summarize(
            checkpoint.spark.read.text([entry.path for entry in entries]).filter(
                "value NOT RLIKE '^v[0-9]+$'"
            ),
            ["_metadata.file_path AS path"],
            lines="count(1)",
            is_json="bool_and(value = '-' OR try_parse_json(value) IS NOT NULL)",
        )
        # An offset log entry has a metadata line followed by one line per source.
        return file_stats.filter(
            "is_json AND (lines > 1 OR path NOT RLIKE '/offsets/[0-9]+$')"
        ).count() == len(entries)
    except Py4JJavaError as error:
        if "ChecksumException" not in str(error):
            raise
        return False
