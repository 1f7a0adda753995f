"""Read exported text files without altering their content."""

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from vivabench.operators.skew import estimate_input_bytes
from vivabench.sinks.files import open_file
from vivabench.sources.calls import map_rows
from vivabench.storage import Folder, resolve_current_run


def read_answer_lines(
    spark: SparkSession, folder: str | Folder, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read the .txt files under a folder, or in an output's current run, split by split into ``answer_line`` rows.

    Spark's built-in text reader would treat a U+FEFF at the start of a file as a byte order mark and drop it.
    """
    files_df = spark.read.load(
        resolve_current_run(spark, folder).path,
        "binaryFile",
        pathGlobFilter="*.txt",
        recursiveFileLookup=True,
    )
    splits_df = files_df.selectExpr(
        "path",
        f"explode(sequence(0, greatest(length - 1, 0), {split_bytes}L)) AS start",
    )

    def read_splits(splits: Iterator[dict]) -> Iterator[dict]:
        """Yield the lines that start within each split."""
        for split in splits:
            with open_file(split["path"]) as file, io.BufferedReader(
                file, 1 << 20
            ) as stream:
                position = stream.seek(max(split["start"] - 1, 0)) + (
                    len(stream.readline()) if split["start"] else 0
                )
                while position < split["start"] + split_bytes and (
                    line := stream.readline()
                ):
                    position += len(line)
                    yield {"answer_line": line.removesuffix(b"\n")}

    repartitioned_df = splits_df.repartition(
        1 + estimate_input_bytes(files_df) // split_bytes
    )
    return map_rows(
        repartitioned_df, read_splits, "answer_line STRING", batch_rows=2048
    )
