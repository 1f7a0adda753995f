"""Read folders of JSON Lines files with line numbers."""

import re

from pyspark.sql import DataFrame, SparkSession

from vivabench.operators.grouping import summarize
from vivabench.storage import resolve_current_run, materialize


def read_lines(spark: SparkSession, folder: str, pattern: str = "*.json*") -> DataFrame:
    """Read the files under a folder, or in an output's current run, as one ``sample_lines`` row per line.

    ``sample_id`` is the line number plus a 62-bit hash of the file's relative path, so other files never affect it.
    Large files are read in splits. Lines are numbered within each split, then offset by the line count of the file's
    preceding splits, using a lookup table with only one row per split.
    """
    root_uri = resolve_current_run(spark, folder).uri
    split_keys = ["file_path", "split_start"]
    lines_df = spark.read.text(
        root_uri, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS raw_line",
    )
    lines_before_expr = "sum(lines) OVER (PARTITION BY file_path ORDER BY split_start) - lines AS lines_before"
    # Spark returns percent-encoded paths, so strip the root by its number of path segments rather than its length.
    relative_path_expr = f"regexp_replace(file_path, '^([^/]+/+){{{len(re.findall('[^/]+', root_uri))}}}', '')"
    line_offsets_df = summarize(lines_df, split_keys, lines="count(1)")
    line_offsets_df = line_offsets_df.selectExpr(
        *split_keys,
        lines_before_expr,
        f"shiftrightunsigned(xxhash64({relative_path_expr}), 2) AS file_id",
    )
    return (
        lines_df.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY file_path, split_start ORDER BY read_order) AS place",
        )
        .join(materialize(line_offsets_df), split_keys)
        .selectExpr(
            "file_id + lines_before + place AS sample_id",
            "file_path",
            "INT(lines_before + place) AS line_no",
            "raw_line",
        )
    )
