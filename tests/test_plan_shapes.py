"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from tests.helpers import get_test_data_dir
from vivabench.cli import get_named_queries
from vivabench.jobs.ingest import scan_pages
from vivabench.jobs.qualify import look_up_cohort
from vivabench.operators.services import GRADINGS, TEACHING_START
from vivabench.plans.lookups import AS_OF
from vivabench.sources.tables import read_table, read_tables


def build_qualification_query(*services):
    """Return a query function that builds the DataFrame written by a qualification run."""
    return lambda spark, data_dir: look_up_cohort(
        *read_tables(spark, data_dir, "student_records", "service_responses"),
        AS_OF,
        services
    )


QUERIES = get_named_queries() | {
    "scan_record_pages": lambda spark, data_dir: scan_pages(
        spark, read_table(spark, data_dir, "record_pages")
    ).outcomes,
    "qualify_teaching_start": build_qualification_query(TEACHING_START),
    "qualify_gradings": build_qualification_query(GRADINGS),
}

# Queries that form a single lazy plan, mapped to the number of plan nodes expected to parse stored JSON.
EXPECTED_PARSE_COUNTS = {
    "scan_record_pages": 1,
    "conform_records": 2,
    "upsert_change_log": 2,
    "qualify_teaching_start": 1,
    "qualify_gradings": 2,
    "qualification_funnel": 2,
    "qualification_changes": 1,
    "classify_responses": 1,
    "payload_field_profile": 1,
    "lookup_with_retries": 0,
    "service_health_daily": 0,
    "decode_frames": 1,
    "first_reply": 1,
    "question_outcomes": 1,
    "pair_session_replies_by_time": 1,
    "trace_usage_rollup": 1,
    "score_samples": 0,
}


@pytest.fixture
def plan(spark, capsys):
    def explain(name):
        QUERIES[name](spark, get_test_data_dir()).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_PARSE_COUNTS)
def test_plans_avoid_python_udfs_cross_joins_and_redundant_json_parsing(plan, name):
    plan_text = plan(name)
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan_text
    )
    assert (
        len(
            re.findall(
                r"^Arguments: explode\(array\(static_invoke\(\S+parseJson",
                plan_text,
                re.M,
            )
        )
        == EXPECTED_PARSE_COUNTS[name]
    )
    assert not re.search(
        "^Condition : .*parseJson|from_json|JsonToStructs", plan_text, re.M
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("qualify_teaching_start")
    assert (
        "EqualTo(category,teaching_start)" in plan_text
        and "EqualTo(estado_display_name,ABIERTO)" in plan_text
    )
    assert "latency_ms" not in plan_text and "nombre_plan" not in plan_text


@pytest.mark.parametrize(
    "name", ["qualify_teaching_start", "lookup_with_retries", "trace_usage_rollup"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan(name))
