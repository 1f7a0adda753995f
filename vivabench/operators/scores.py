"""Score answers from their embeddings and token log-probabilities, and aggregate the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vivabench.functions import vectors
from vivabench.functions.sql import with_pushdown_barrier, listed
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key
from vivabench.operators.quantiles import exact_quantiles, interpolated
from vivabench.operators.skew import salted_join

SCORE_COLUMNS = (
    "data_integration",
    "context_relevance",
    "response_relevance",
    "perplexity",
    "integration_index",
)


def score(
    outputs: DataFrame, passthrough_columns: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Return ``passthrough_columns`` and the five scores for each model output. Undefined scores are null.

    ``data_integration`` and ``response_relevance`` are both the cosine similarity of the actual and expected answers.
    ``context_relevance`` is the cosine similarity of the actual answer and the context. ``integration_index`` is the
    mean of the two relevance scores and ``perplexity``. Perplexity is unbounded and lower is better, so a higher index
    does not imply a better answer.
    """
    components_expr = f"""struct({vectors.cosine_similarity("actual_embedding", "expected_embedding", "_norm")} AS response,
        {vectors.cosine_similarity("actual_embedding", "context_embedding", "_norm")} AS context,
        {vectors.perplexity(vectors.array_mean("token_logprobs"))} AS perplexity)"""
    return (
        outputs.selectExpr("*", f"{vectors.norm('actual_embedding')} AS _norm")
        .selectExpr(
            *passthrough_columns, f"{with_pushdown_barrier(components_expr)} AS _parts"
        )
        .selectExpr(
            *passthrough_columns,
            "_parts.response AS data_integration",
            "_parts.context AS context_relevance",
            "_parts.response AS response_relevance",
            "_parts.perplexity",
            "(_parts.perplexity + _parts.context + _parts.response) / 3 AS integration_index",
        )
    )


def score_logged_outputs(
    outputs: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Score logged model outputs and deduplicate the results. Vectors are never shuffled."""
    return score(outputs, ["sample_id", *passthrough_columns]).distinct()


def compute_similarities(outputs: DataFrame) -> DataFrame:
    """Return distinct samples with a non-null ``data_integration``, reading only the two required embeddings."""
    similarity_expr = with_pushdown_barrier(
        vectors.cosine_similarity("actual_embedding", "expected_embedding")
    )
    scored = outputs.selectExpr(
        "sample_id",
        "question_id",
        "release_no",
        f"{similarity_expr} AS data_integration",
    )
    return scored.filter("data_integration IS NOT NULL").distinct()


def with_topics(
    samples: DataFrame, questions: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add the topic of each sample's question, or null if it is unknown."""
    topics = questions.selectExpr("question_id", "topic")
    return salted_join(
        samples, topics, ["question_id"], "left", spread_by=["sample_id"], census=census
    )


def _unpivot_metrics(
    scores: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    stack_args = listed(f"'{metric}', {metric}" for metric in metrics)
    return scores.selectExpr(
        *keys, f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
    )


def summarize_scores(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts, means and exact medians of ``data_integration`` and ``integration_index`` per group.

    ``scores`` is scanned several times, so it should be materialized.
    """
    metrics = ("data_integration", "integration_index")
    metric_values = _unpivot_metrics(scores, keys, metrics)
    group_keys = [*keys, "metric"]
    means = summarize(
        metric_values,
        group_keys,
        samples="count(1)",
        scored="count(value)",
        mean=vectors.overflow_safe_mean("value"),
    )
    medians = exact_quantiles(
        metric_values, group_keys, "value", {"median": interpolated(50)}
    )
    return summarize(
        means.unionByName(medians, allowMissingColumns=True),
        keys,
        samples="coalesce(max(samples), 0)",
        indexed_samples="coalesce(max(IF(metric = 'integration_index', scored, NULL)), 0)",
        **{
            f"{statistic}_{metric}": f"max(IF(metric = '{metric}', {statistic}, NULL))"
            for metric in metrics
            for statistic in ("mean", "median")
        },
    )


def estimate_score_quantiles(
    scores: DataFrame, keys: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate p05, p50 and p95 of each score using a mergeable sketch with rank error ``1 / accuracy``."""
    metrics = [metric for metric in SCORE_COLUMNS if metric != "response_relevance"]
    metric_values = _unpivot_metrics(scores, keys, metrics).filter("value IS NOT NULL")
    percentiles_expr = f"percentile_approx(value, array(0.05, 0.5, 0.95), {accuracy})"
    return summarize(
        metric_values, [*keys, "metric"], samples="count(1)", found=percentiles_expr
    ).selectExpr(
        "* EXCEPT (found)", "found[0] AS p05", "found[1] AS p50", "found[2] AS p95"
    )


def find_regressions(samples: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Find questions whose mean ``data_integration`` fell by over ``threshold`` since their previous scored release."""
    release_scores = summarize(
        samples.filter("question_id IS NOT NULL"),
        ["question_id", "release_no"],
        samples="count(1)",
        score="avg(data_integration)",
    )
    release_window = "OVER (PARTITION BY question_id ORDER BY release_no)"
    return release_scores.selectExpr(
        "question_id",
        "release_no",
        f"lag(release_no) {release_window} AS previous_release_no",
        "samples",
        f"lag(score) {release_window} AS previous_score",
        "score",
    ).filter(f"round(previous_score - score, 9) > {threshold}D")


def get_worst_samples_per_topic(
    samples: DataFrame, texts: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each topic's samples that are least similar to their expected answer, joined with ``texts``.

    Scores are compared to nine decimal places so that floating-point noise does not break ties.
    """
    order_by = ["round(data_integration, 9)", "sample_id"]
    return top_n_per_key(
        samples.join(texts, "sample_id"), ["topic"], order_by, limit, "rank_no"
    )
