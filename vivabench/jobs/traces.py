"""Export the trace observations that match saved filters and searches."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from vivabench.functions.sql import is_in
from vivabench.operators.grouping import summarize
from vivabench.operators.traces import (
    current_versions,
    match_filters,
    get_valid_filters,
)
from vivabench.sources.trace_service import TraceService
from vivabench.sources.trace_table import read_observations
from vivabench.sources.transport import FetchError
from vivabench.storage import Folder, VersionedOutput, publish_table, write_tables

PROBLEM_LEVELS = ("WARNING", "ERROR")


@dataclass(frozen=True)
class DownloadResult:
    """The observations from all searches, and the failed searches (``broken``) with the page and status of each failure."""

    run: Folder
    observations: DataFrame
    broken: DataFrame


def download_searches(
    searches: DataFrame, service: TraceService, output: str | Folder
) -> DownloadResult:
    """Publish each search's observations that have an ID. A failed search keeps the pages fetched before the failure.

    Pages are persisted in ``output/pages`` unless the service sets ``log_path``, so a rerun skips completed pages. Use
    a new output path to search from scratch.
    """
    log_dir = Folder(searches.sparkSession, output) / "pages"
    search_result = replace(service, log_path=service.log_path or log_dir.path).search(
        searches
    )
    observations = search_result.observations.filter("observation_id IS NOT NULL")
    with VersionedOutput(searches.sparkSession, output).publish() as run:
        return DownloadResult(
            run,
            *write_tables(run, observations=observations, broken=search_result.broken),
        )


def export_observations(
    filters: DataFrame, source: DataFrame | TraceService, output: str | Folder
) -> DataFrame:
    """Publish the matching observations partitioned by filter, preserving their raw JSON.

    ``source`` is an exported dump or the live service. If a fetch fails, the job raises and publishes nothing.
    """
    if isinstance(source, TraceService):
        query_params_expr = "transform(conditions, term -> concat(url_encode(term.field_name), '=', url_encode(term.wanted)))"
        searches = get_valid_filters(filters).selectExpr(
            "filter_id AS search_id", f"array_join({query_params_expr}, '&') AS query"
        )
        search_result = source.search(searches)
        if failure := search_result.broken.first():
            raise FetchError(f"A trace search failed: {failure.asDict()}")
        matched_df = search_result.observations.selectExpr(
            "search_id AS filter_id",
            "observation_id",
            "BIGINT(NULL) AS export_id",
            "trace_id",
            "observation AS body",
        )
    else:
        latest_df = current_versions(source).selectExpr(
            "observation_id", "export_id", "trace_id", "body"
        )
        matched_df = match_filters(latest_df, filters)
    return publish_table(matched_df, output, "observations", ["filter_id"])


def summarize_problem_steps(
    spark: SparkSession, service: TraceService, levels: Sequence[str] = PROBLEM_LEVELS
) -> DataFrame:
    """Count the assistant's problem ``observations`` and ``traces`` by ``version``, step ``name`` and ``level``.

    The level filter is pushed down to the service, so healthy steps, which are the majority, are never downloaded.
    """
    observations = read_observations(spark, service, is_in("level", levels))
    return summarize(
        observations,
        ["version", "name", "level"],
        observations="count(*)",
        traces="count(DISTINCT traceId)",
    )
