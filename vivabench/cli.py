"""The command line: the batch jobs on stored tables and files, and every ready-made query.

Live services need a transport or a chat client, which are Python objects; call the jobs from Python for those.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vivabench.jobs import converse, evaluate, ingest, qualify
from vivabench.jobs.traces import export_observations
from vivabench.operators.cohorts import OPEN_STUDIES
from vivabench.operators.services import ALL_SERVICES, get_services_by_category
from vivabench.plans import (
    campaigns,
    conversations,
    lookups,
    records,
    responses,
    scoring,
    streams,
    traces,
)
from vivabench.sources.chat import RecordedAssistant
from vivabench.sources.tables import read_table, read_tables
from vivabench.sources.transport import FetchError
from vivabench.storage import Folder, publish_table


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``vivabench.plans``."""
    return {
        name: function
        for module in (
            records,
            lookups,
            responses,
            conversations,
            campaigns,
            traces,
            scoring,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and publish its result."""
    publish_table(
        get_named_queries()[args.name](spark, args.data), args.output, args.name
    ).show()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the page log into the record table; fail afterwards if a load failed or was cut by the cap."""
    has_records = (Folder(spark, args.data) / "student_records.parquet").exists()
    initial = read_table(spark, args.data, "student_records") if has_records else None
    pages = read_table(spark, args.data, "record_pages")
    result = ingest.load_records(spark, pages, args.output, args.record_cap, initial)
    result.report.orderBy("figure", "label").show(100, truncate=False)
    result.raise_if_unfinished()


def _qualify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the students fit for testing each service."""
    inputs = read_tables(spark, args.data, "student_records", "service_responses")
    rule = (
        json.loads(args.cohort_queries.read_text())
        if args.cohort_queries
        else args.cohort
    )
    result = qualify.qualify_students(
        *inputs, args.output, args.as_of, get_services_by_category(*args.services), rule
    )
    result.qualified.union(result.failed).groupBy("category").pivot(
        "stage", ["qualified", "failed"]
    ).count().show()


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a folder of question workbooks from the recorded conversations."""
    assistant = RecordedAssistant(
        *read_tables(spark, args.data, "sent_messages", "chat_frames")
    )
    workbooks = args.workbooks or read_table(spark, args.data, "question_workbooks")
    asked = converse.ask_workbooks(
        spark, workbooks, assistant, args.output, args.column
    )
    asked.unanswered.groupBy("outcome").count().show()


def _sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pair the questions and replies of the recorded scripted sessions."""
    assistant = RecordedAssistant(
        *read_tables(spark, args.data, "sent_messages", "chat_frames")
    )
    converse.run_sessions(assistant, args.output).unequal.show()


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the sample lines from the logged model outputs."""
    inputs = read_tables(spark, args.data, "sample_lines", "model_outputs")
    evaluate.evaluate(spark, *inputs, args.output).summary.show(vertical=True)


def _traces(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the observations that match each saved filter."""
    inputs = read_tables(spark, args.data, "trace_filters", "trace_observations")
    export_observations(*inputs, args.output).groupBy("filter_id").count().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vivabench", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def command(run: Callable) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.add_argument("--data", required=True, help="the folder of bench tables")
        options.add_argument(
            "--output", required=True, help="the folder in which the run is published"
        )
        options.set_defaults(run=run)
        return options

    command(_query).add_argument("name", choices=get_named_queries(), metavar="NAME")
    command(_ingest).add_argument(
        "--record-cap", type=int, help="load no page from this offset on"
    )
    qualifying = command(_qualify)
    categories = [service.category for service in ALL_SERVICES]
    qualifying.add_argument(
        "--services",
        nargs="+",
        choices=categories,
        default=categories,
        metavar="CATEGORY",
    )
    qualifying.add_argument(
        "--cohort", default=OPEN_STUDIES, help="a SQL condition on the record table"
    )
    qualifying.add_argument(
        "--cohort-queries",
        type=Path,
        help="a JSON file with a cohort query for each service",
    )
    qualifying.add_argument(
        "--as-of", type=datetime.fromisoformat, default=datetime.now(timezone.utc)
    )
    asking = command(_ask)
    asking.add_argument(
        "--workbooks",
        help="a folder of .xlsx files, in place of the table question_workbooks",
    )
    asking.add_argument("--column", default="QUESTION")
    for run in (_sessions, _evaluate, _traces):
        command(run)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failed fetch ends the process with its message."""
    args = _build_parser().parse_args(arguments)
    if args.run is None:
        for name, query in get_named_queries().items():
            print(f"{name:34}{query.__doc__}")
        return
    try:
        args.run(SparkSession.builder.appName("vivabench").getOrCreate(), args)
    except FetchError as error:
        raise SystemExit(str(error)) from error
