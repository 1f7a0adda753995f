"""Helpers for making remote calls from executors.

Every remote step takes a DataFrame of pending calls and persists a response log. Downstream steps read that log, so
Spark actions never re-trigger a call. A task that fails before its wave (batch of calls) is persisted does repeat its
calls, giving at-least-once semantics. Disable speculative execution for services that cannot tolerate duplicates.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from dataclasses import dataclass, replace
from math import ceil

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vivabench.functions.sql import listed
from vivabench.sources.pacing import CallPolicy
from vivabench.storage import Folder, materialize_with_metrics, scratch

PartitionFunction = Callable[[Iterator[dict]], Iterator[dict]]

_MAX_TASKS = 1 << 20


def waves(
    pending_df: DataFrame, keys: Sequence[str], policy: CallPolicy
) -> Iterator[DataFrame]:
    """Split pending calls into waves, each repartitioned to the policy's concurrency. Equal keys stay together."""

    def repartition_by_keys(df: DataFrame) -> DataFrame:
        return df.repartition(policy.concurrency, *keys) if policy.concurrency else df

    if policy.wave_size is None:
        yield repartition_by_keys(pending_df)
        return
    materialized_df, counts = materialize_with_metrics(pending_df, calls="true")
    wave_count = ceil(counts["calls"] / policy.wave_size)
    if wave_count == 1:
        yield repartition_by_keys(materialized_df)
    elif wave_count > 1:
        bucketed_df = materialized_df.selectExpr(
            "*", f"INT(pmod(xxhash64({listed(keys)}), {wave_count})) AS wave_no"
        )
        staged_df = (scratch(pending_df.sparkSession) / "waves").write(
            bucketed_df.repartition("wave_no"), ["wave_no"]
        )
        for wave_no in range(wave_count):
            yield repartition_by_keys(
                staged_df.where(f"wave_no = {wave_no}").drop("wave_no")
            )


def map_rows(
    df: DataFrame, partition_func: PartitionFunction, schema: str, batch_rows: int = 256
) -> DataFrame:
    """Stream each partition's rows through ``partition_func`` as dicts. Columns missing from its output are null."""
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = partition_func(row for batch in batches for row in batch.to_pylist())
        while chunk := list(itertools.islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_batches, result_schema)


def map_concurrently(func: Callable, items: Iterable, max_workers: int) -> Iterator:
    """Apply a blocking ``func`` to each item, at most ``max_workers`` at a time, yielding results as they complete."""
    with ThreadPoolExecutor(max_workers) as pool:
        in_flight = set()
        for item in items:
            in_flight.add(pool.submit(func, item))
            if len(in_flight) == max_workers:
                done, in_flight = wait(in_flight, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
        yield from (future.result() for future in as_completed(in_flight))


def get_task_share(total: int, num_tasks: int) -> int:
    """Return the current task's share of ``total`` when split evenly across ``num_tasks`` tasks."""
    return total // num_tasks + (TaskContext.get().partitionId() < total % num_tasks)


@dataclass(frozen=True)
class IdRange:
    """An open-ended range of ids, starting at ``first``, that are not yet used in a log."""

    log: Folder
    columns: Sequence[str]
    first: int

    @classmethod
    def after(cls, log: Folder, *columns: str) -> "IdRange":
        """Return the range above the log's maximum id in ``columns``. Later appends do not rescan the log."""
        ids_df = log.read(listed(f"{column} BIGINT" for column in columns))
        return cls(
            log,
            columns,
            (
                ids_df.selectExpr(_max_value_expr(columns)).first().highest + 1
                if log.exists()
                else 1
            ),
        )

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> "IdRange":
        """Append a wave's rows to the log and return the id range for the next wave."""
        observation = Observation()
        self.log.append(
            df.observe(observation, F.expr(_max_value_expr(self.columns))), partition_by
        )
        return replace(self, first=max(self.first, observation.get["highest"] + 1))


def generate_ids_for_task(first_id: int) -> Iterator[int]:
    """Generate increasing ids that are unique across tasks. A retried task gets the same sequence."""
    return itertools.count(first_id + TaskContext.get().partitionId(), _MAX_TASKS)


def _max_value_expr(columns: Sequence[str]) -> str:
    return f"greatest({listed(f'max({column})' for column in columns)}, 0) AS highest"
