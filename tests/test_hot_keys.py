"""Skew-resistant operators return exact results and spread a hot key (a third of the rows) across partitions."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force.common import group_by
from tests.helpers import assert_same_rows, frame
from tests.test_streams import REPLY_PAYLOAD, SENT_MESSAGE_DEFAULTS
from vivabench.jobs.converse import ask_questions
from vivabench.operators.graphs import connected_components, resolve_roots
from vivabench.operators.lookups import build_test_case_lists
from vivabench.operators.ordering import RangeSlices, add_row_numbers, running
from vivabench.operators.quantiles import exact_quantiles, interpolated, nearest_rank
from vivabench.operators.set_cover import greedy_cover
from vivabench.operators.skew import HotKeys, estimate_input_bytes, salted_join
from vivabench.session import settings
from vivabench.sources.chat import RecordedAssistant
from vivabench.storage import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 6000


@pytest.fixture
def skewed():
    """Return skewed rows, a third of which share a null key and the same time value."""
    rng = random.Random(0)
    return [
        (
            (None, 0, row_id)
            if row_id % 3 == 0
            else (f"k{rng.randrange(900)}", rng.randrange(50), row_id)
        )
        for row_id in rng.sample(range(ROWS), ROWS)
    ]


@pytest.fixture
def events(spark, skewed):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        yield frame(spark, skewed, "key STRING, time INT, id BIGINT")


def max_partition_fraction(df):
    return (
        max(
            size
            for _, size in df.selectExpr("spark_partition_id() AS p")
            .groupBy("p")
            .count()
            .collect()
        )
        / ROWS
    )


def test_uniformly_distributed_keys_are_not_hot(events):
    assert not HotKeys.find(events, ["id"])
    assert len(HotKeys.find(events, ["key"]).rows) == 1


def test_row_numbering_splits_hot_key_with_identical_timestamps(events, skewed):
    numbered_df = add_row_numbers(events, ["key"], ["time", "id"], "number")
    groups = group_by(
        sorted(skewed, key=lambda row: row[1:]), lambda row: row[0]
    ).values()
    assert_same_rows(
        numbered_df,
        [
            (*row, row_number)
            for rows in groups
            for row_number, row in enumerate(rows, 1)
        ],
    )
    assert max_partition_fraction(numbered_df) < 0.2


def test_range_boundaries_support_nulls_and_strings_and_are_not_inlined_in_plan(
    events, capsys
):
    df = events.selectExpr(
        "0 AS key", "IF(id % 2 = 0, NULL, time) AS time", "concat('name', id) AS name"
    )
    numbered_df = add_row_numbers(df, ["key"], ["time", "name"], "number")
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.time is not None, row.time, row.name)
    )
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )
    assert max_partition_fraction(numbered_df) < 0.25
    numbered_df.explain()
    assert not re.search(r"name\d", capsys.readouterr().out)


def test_null_record_ids_sort_first_in_large_test_case_list(spark):
    eligible_df = spark.range(300).selectExpr(
        "STRING(id) AS student_id", "IF(id % 3 = 0, NULL, id) AS id"
    )
    qualified_df = eligible_df.selectExpr(
        "'exams' AS category", "student_id", "1L AS match_count", "0L AS response_id"
    )
    actual_df = build_test_case_lists(qualified_df, eligible_df).select(
        "position", "record_id"
    )
    assert_same_rows(
        actual_df, enumerate([None] * 100 + [i for i in range(300) if i % 3], 1)
    )


def test_hot_question_is_distributed_across_tasks(spark, events, tmp_path):
    sent_message = {
        **SENT_MESSAGE_DEFAULTS,
        "message_id": 1,
        "conversation_id": "c",
        "ask_mode": "isolated",
        "sent_at": 0,
    }
    chat_frames_df = frame(spark, [(1, "c", 1, REPLY_PAYLOAD)], "chat_frames")
    assistant = RecordedAssistant(
        frame(spark, [sent_message], "sent_messages"), chat_frames_df
    )
    questions_df = events.selectExpr(
        "'sheet' AS script", "id AS turn", "coalesce(key, '?') AS question"
    )
    rows_per_file = (
        ask_questions(questions_df, assistant, tmp_path)
        .answers.groupBy(F.input_file_name())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in rows_per_file) == ROWS / 3
        and max(count for _, count in rows_per_file) < ROWS / 10
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_propagate_across_all_null_slices(events, skewed, backwards):
    df = events.selectExpr(
        "*",
        *[f"IF(id % 1500 = 300, id, NULL) AS {name}" for name in ("low", "high")],
        "1L AS n",
    )
    slices = RangeSlices.measure(events, ["key"], ["time", "id"])
    expected = []
    for group in group_by(
        sorted(skewed, key=lambda row: row[1:], reverse=backwards), lambda row: row[0]
    ).values():
        seen = []
        for row in group:
            seen += [row[2]] * (row[2] % 1500 == 300)
            expected.append(
                (*row, min(seen, default=None), max(seen, default=None), len(group))
            )
    assert_same_rows(
        running(
            df, slices, {"low": "min", "high": "max", "n": "total"}, backwards=backwards
        ),
        expected,
    )


def test_quantiles_are_exact(events, skewed):
    quantiles = {
        "median": interpolated(50),
        "p95": interpolated(95),
        "rank95": nearest_rank(95),
    }
    actual_df = exact_quantiles(
        events.selectExpr("key", "sqrt(id % 2500) AS value"),
        ["key"],
        "value",
        quantiles,
    )
    expected = []
    for key, rows in group_by(skewed, lambda row: row[0]).items():
        values = np.sqrt([row[2] % 2500 for row in rows])
        expected.append(
            (
                key,
                *np.quantile(values, [0.5, 0.95]),
                np.sort(values)[-(-95 * len(values) // 100) - 1],
            )
        )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    facts_df = events.selectExpr("coalesce(key, 'k0') AS key", "id")
    lookup_df = frame(
        spark, [(f"k{i // 2}", i) for i in range(900)], "key STRING, extra INT"
    )
    joined_df = salted_join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how).collect())
    assert how != "left_semi" or max_partition_fraction(joined_df) < 0.2


def test_lookup_is_broadcast_only_if_total_file_size_is_within_threshold(
    spark, events, capsys
):
    lookup_df = materialize(
        spark.range(5000).selectExpr("concat('k', id) AS key", "uuid() AS other")
    )
    for threshold, is_salted in (
        (estimate_input_bytes(lookup_df), False),
        (estimate_input_bytes(lookup_df) - 1, True),
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
            salted_join(
                events, lookup_df.select("key"), ["key"], spread_by=["id"]
            ).explain(extended=True)
        plan = capsys.readouterr().out
        assert ("_salt" in plan, "strategy=broadcast" in plan) == (
            is_salted,
            not is_salted,
        )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = [f"n{i}" for i in random.Random(0).sample(range(900), 900)]
    chain = nodes[:300]
    star = nodes[300:600]
    pairs = list(zip(nodes[600::2], nodes[601::2]))
    edges = [
        *itertools.pairwise(chain),
        *[(max(star), node) for node in star],
        *pairs,
        *pairs,
    ]
    random.Random(1).shuffle(edges)
    actual_df = connected_components(
        frame(spark, edges, "one STRING, other STRING"), batch_rows=100
    )
    components = [chain, star, *pairs]
    assert_same_rows(
        actual_df,
        [
            (node, min(component))
            for component in components
            for node in component
            if node != min(component)
        ],
    )


def test_resolve_roots_classifies_rooted_orphaned_and_cyclic_nodes(spark):
    rooted = [(i, i - 1 if i else None) for i in range(130)]
    orphaned = [(i, i - 1) for i in range(200, 265)]
    cyclic = [(300 + i, 300 + (i + 1) % 64) for i in range(64)] + [
        (i, i - 1) for i in range(364, 400)
    ]
    cyclic += [(i, max(500, i - 1)) for i in range(500, 510)]
    expected = [(i, "rooted", 0, i) for i, _ in rooted] + [
        (i, "orphaned", 200, i - 200) for i, _ in orphaned
    ]
    nodes = random.Random(0).sample(
        rooted + orphaned + cyclic, len(rooted + orphaned + cyclic)
    )
    actual_df = resolve_roots(
        frame(spark, nodes, "node INT, parent INT"), batch_rows=40
    )
    assert_same_rows(
        actual_df, expected + [(i, "cyclic", None, None) for i, _ in cyclic]
    )


def test_greedy_cover_matches_sequential_reference(spark):
    rng = random.Random(0)
    subsets = {
        f"m{i}": set(rng.sample(range(20), rng.randint(1, 4))) for i in range(60)
    }
    expected, covered = [], set()
    while (
        gain := subsets[
            member := min(
                subsets, key=lambda name: (-len(subsets[name] - covered), name)
            )
        ]
        - covered
    ):
        covered |= gain
        expected.append((len(expected) + 1, member, len(gain), len(covered)))
    coverage_df = frame(
        spark,
        [(member, element) for member in subsets for element in subsets[member]],
        "member STRING, need INT",
    )
    assert_same_rows(greedy_cover(coverage_df), expected)
