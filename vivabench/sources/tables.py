"""Schemas and readers for the benchmark's stored tables."""

from pyspark.sql import DataFrame, SparkSession

from vivabench.operators.records import STUDENT_RECORD
from vivabench.operators.skew import estimate_input_bytes, is_small

SCHEMAS = {
    "student_records": STUDENT_RECORD.table_schema,
    "record_pages": """fetch_id BIGINT, load_id BIGINT, page_offset BIGINT, page_limit INT, fetched_at TIMESTAMP,
        http_status INT, body STRING""",
    "service_catalog": """category STRING, http_method STRING, url_template STRING, body_template STRING,
        plan_url_template STRING, auth_header STRING""",
    "service_responses": """response_id BIGINT, call_id BIGINT, attempt INT, category STRING, student_id STRING,
        plan_id STRING, requested_at TIMESTAMP, latency_ms INT, http_status INT, error_text STRING, body STRING""",
    "test_questions": "question_id BIGINT, topic STRING, question STRING, expected_response STRING, context STRING",
    "question_workbooks": "file_path STRING, modified_at TIMESTAMP, file_bytes BINARY",
    "sent_messages": """message_id BIGINT, release_no INT, ask_mode STRING, conversation_id STRING,
        question_id BIGINT, question STRING, sender_id STRING, student_id STRING, sent_at TIMESTAMP,
        token_status INT, open_status INT, send_status INT""",
    "chat_frames": "frame_id BIGINT, conversation_id STRING, received_at TIMESTAMP, payload BINARY",
    "sample_lines": "sample_id BIGINT, file_path STRING, line_no INT, raw_line STRING",
    "model_outputs": """sample_id BIGINT, question_id BIGINT, release_no INT, scored_at TIMESTAMP,
        actual_embedding ARRAY<FLOAT>, expected_embedding ARRAY<FLOAT>, context_embedding ARRAY<FLOAT>,
        token_logprobs ARRAY<DOUBLE>, reviewer_pass BOOLEAN""",
    "trace_observations": """export_id BIGINT, observation_id STRING, trace_id STRING, parent_id STRING,
        conversation_id STRING, updated_at TIMESTAMP, started_at TIMESTAMP, ended_at TIMESTAMP, body STRING""",
    "trace_filters": "filter_id BIGINT, conditions ARRAY<STRUCT<field_name: STRING, wanted: STRING>>",
}

# Tables whose rows always take far longer to process than to read, and the minimum input size that justifies a task.
_CPU_INTENSIVE_TABLES = (
    "record_pages",
    "question_workbooks",
    "chat_frames",
    "sample_lines",
    "model_outputs",
)
_MIN_TASK_BYTES = 768 << 10
_MAX_ROW_GROUP_BYTES = 256 << 20


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, costly: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a folder of files.

    Set ``costly`` if expensive per-row processing runs before the first shuffle.
    """
    df = _read_parquet(spark, data_dir, table_name)
    return (
        repartition_if_underutilized(df, df)
        if costly or table_name in _CPU_INTENSIVE_TABLES
        else df
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    costly: bool = False,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream a table, including files added later, with a soft limit of ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source requires a folder unless the path is a glob, so use a glob to support single files too.
    df = reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
    return (
        repartition_if_underutilized(df, _read_parquet(spark, data_dir, table_name))
        if costly or table_name in _CPU_INTENSIVE_TABLES
        else df
    )


def _read_parquet(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def repartition_if_underutilized(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition ``df`` evenly if its source files have too few row groups to use at least half of the cores."""
    input_bytes = estimate_input_bytes(source_df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    if target_partitions <= 2 or input_bytes > num_cores * _MAX_ROW_GROUP_BYTES:
        return df
    nonempty_partitions = (
        1
        if is_small(source_df)
        else source_df.selectExpr("spark_partition_id()").distinct().count()
    )
    return (
        df.repartition(target_partitions)
        if 2 * nonempty_partitions < target_partitions
        else df
    )
