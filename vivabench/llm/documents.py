"""Shared operator helpers for vectorized text UDFs, materializing intermediate results and filtering documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivabench.llm.sieve import bloom_filtered_join
from vivabench.llm.words import release_memory, iter_blocks
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key
from vivabench.operators.skew import estimate_input_bytes
from vivabench.session import settings
from vivabench.storage import use_compression, materialize, materialize_with_metrics

TEXT = "coalesce(text, '')"

BlockFunction = Callable[[pa.Array], pa.Array]


def block_udf(return_type: str, func: BlockFunction) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a non-null column in blocks. An oversized value gets its own block."""

    def map_blocks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in iter_blocks(batch)])

    # Marking the UDF nondeterministic stops Catalyst from inlining it into every filter and column that uses its result.
    return F.arrow_udf(map_blocks, return_type).asNondeterministic()


def stateful_block_udf(
    return_type: str, factory: Callable[[], BlockFunction]
) -> Callable[[Column], Column]:
    """Like ``block_udf``, but ``factory`` builds the function once per task, so it can keep caches until the task ends."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or factory()
            yield from map(func, iter_blocks(batch))
        func = batch = None
        release_memory()

    return F.arrow_udf(map_blocks, return_type).asNondeterministic()


def coalesce_small_partitions(
    docs: DataFrame, partition_bytes: int = 128 << 20
) -> DataFrame:
    """Coalesce a stored table's small partitions to improve per-task cache reuse, without leaving cores idle."""
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(docs) // partition_bytes,
    )
    return docs.coalesce(min(num_partitions, 1 << 30))


def pack_rows(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return docs.select(
        F.expr("struct(*) AS row"),
        *(F.expr(c) if isinstance(c, str) else c for c in columns),
    )


def unpack_rows(rows: DataFrame, **results: str) -> DataFrame:
    """Restore the columns packed by ``pack_rows`` and append ``results``, replacing columns of the same name."""
    input_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    input_cols = [F.col("row")[name].alias(name) for name in input_names]
    return rows.select(
        *input_cols, *(F.expr(expr).alias(name) for name, expr in results.items())
    )


@contextmanager
def sparing_disk(rows: DataFrame) -> Iterator[None]:
    """Within this context, compress materialized results with zstd and delete their shuffle files after each write.

    Spark only supports shuffle cleanup as a session-wide setting. It does not affect the results of concurrent jobs.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with use_compression(rows.sparkSession, "zstd"), settings(
        rows.sparkSession, cleanup_conf
    ):
        yield


def clean_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping other values, null ids and ids with conflicting labels."""
    valid = labels.select("doc_id", F.col(column).try_cast("int").alias("label"))
    valid = valid.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return summarize(
        valid, ["doc_id"], label="nullif(min(label), 1 - max(label))"
    ).filter("label IS NOT NULL")


def filter_marked_documents(
    docs: DataFrame, marks: DataFrame, text_expr: str = TEXT
) -> DataFrame:
    """Return the documents flagged as ``kept`` in ``marks``, with all their columns.

    The join key is ``doc_id`` and ``text_sha256``. Marks cannot distinguish rows that share it, so only one is kept.
    """
    row_key = "concat(coalesce(STRING(doc_id), ''), ':', {}) AS row_key".format
    with sparing_disk(docs):
        marks = materialize(marks.selectExpr(row_key("text_sha256"), "kept"))
        flagged_keys = summarize(
            marks, ["row_key"], kept="bool_or(kept)", tied="count(*) > 1"
        ).filter("tied OR NOT kept")
        flagged_keys, metrics = materialize_with_metrics(
            flagged_keys.drop("tied"), ties="kept"
        )
    rows = pack_rows(
        docs, row_key(f"sha2({text_expr}, 256)"), "spark_partition_id() AS task"
    )
    rows = bloom_filtered_join(
        rows, flagged_keys, "row_key", "left", spread_by=["task"], census=marks
    )
    retained = rows.filter("kept IS NULL").select("row")
    if metrics["ties"]:
        retained = retained.union(
            top_n_per_key(
                rows.filter("kept"), ["row_key"], ["md5(to_json(row))"], 1, "rank"
            ).select("row")
        )
    return unpack_rows(retained)
