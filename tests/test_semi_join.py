"""Tests that semi-join prefiltering limits the shuffle to the cohort's responses. All data is synthetic."""

from tests.helpers import assert_same_rows, frame, task_totals, to_tuples
from vivabench.operators import semi_join
from vivabench.operators.lookups import evaluate_lookups
from vivabench.operators.semi_join import BloomFilter, prefilter_by_keys
from vivabench.operators.services import Service
from vivabench.plans.lookups import AS_OF
from vivabench.storage import materialize


def test_prefilter_reduces_shuffle_without_changing_results(
    spark, tmp_path, monkeypatch
):
    log = spark.range(40_000).selectExpr(
        "id AS response_id",
        "IF(id % 2 = 0, 'plan', 'gradings') AS category",
        "STRING(id DIV 4) AS student_id",
        "'7' AS plan_id",
        "timestamp_seconds(id) AS requested_at",
        "200 AS http_status",
        "STRING(NULL) AS error_text",
        """'{"expedientes":[{"idRefPlan":7}],"note":"' || sha2(STRING(id), 512) || '"}' AS body""",
    )
    log, cohort = materialize(log), spark.range(0, 10_100, 100).selectExpr(
        "STRING(id) AS student_id"
    )

    def run_lookups(run_name):
        with task_totals(spark, tmp_path / run_name) as metrics:
            result = evaluate_lookups(
                cohort, log, [Service("gradings", needs_plan=True)], AS_OF
            ).toArrow()
        return result, metrics["shuffled_bytes"]

    prefiltered, prefiltered_bytes = run_lookups("reduced")
    monkeypatch.setattr(semi_join, "MAX_WORDS", 1)
    baseline, baseline_bytes = run_lookups("whole")
    assert_same_rows(prefiltered, to_tuples(baseline))
    assert (
        prefiltered["stage"].to_pylist().count("qualified") == 100
        and prefiltered_bytes < baseline_bytes / 30
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 20).selectExpr("INT(id) AS id")
    counts = (
        BloomFilter.of(keys_df, "id", 10_000)
        .apply(df)
        .selectExpr("count_if(id % 20 = 0)", "count(1)")
        .first()
    )
    assert counts[0] == 10_000 and counts[1] < 10_000 + 190_000 / 100


def test_prefilter_handles_null_keys_and_empty_key_set(spark, as_if_large):
    df = frame(spark, [("a",), (None,), ("b",)], "key STRING")
    assert to_tuples(prefilter_by_keys(df.limit(0), df, "key")[1]) == []
    assert ("a",) in to_tuples(
        prefilter_by_keys(df.filter("key IS NULL OR key = 'a'"), df, "key")[1]
    )
