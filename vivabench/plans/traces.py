"""Queries on the assistant's exported traces."""

from pyspark.sql import DataFrame, SparkSession

from vivabench.jobs.traces import export_observations
from vivabench.operators import traces
from vivabench.operators.replies import IS_ISOLATED, outcomes
from vivabench.sources.tables import read_table, read_tables
from vivabench.storage import scratch


def _read_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.current_versions(read_table(spark, data_dir, "trace_observations"))


def export_trace_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the observations that match each saved filter."""
    return export_observations(
        *read_tables(spark, data_dir, "trace_filters", "trace_observations"),
        scratch(spark)
    )


def trace_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate steps, model calls, errors, tokens and duration per trace."""
    return traces.summarize_usage_by_trace(_read_current_observations(spark, data_dir))


def question_trace_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each traced question's outcome to its errors and slowest step, to diagnose slow or missing answers."""
    messages_df, frames_df = read_tables(
        spark, data_dir, "sent_messages", "chat_frames"
    )
    return traces.explain_outcomes(
        outcomes(messages_df, frames_df),
        _read_current_observations(spark, data_dir),
        messages_df.filter(IS_ISOLATED),
    )


def trace_tree_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each observation's root and depth in its call tree, flagging broken parent chains and cycles."""
    observations_df = read_table(spark, data_dir, "trace_observations")
    return traces.resolve_call_trees(
        traces.current_versions(observations_df), census=observations_df
    )
