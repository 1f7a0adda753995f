"""Train, save and apply the benchmark's lightweight models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vivabench.functions.text import has_content
from vivabench.models.clusters import (
    compute_cluster_means,
    compute_cluster_distances,
    assign_clusters,
)
from vivabench.models.directions import EMBEDDING_SIZE, normalize_embeddings
from vivabench.models.splits import split
from vivabench.models.topics import fit_topic_model, predict_topics
from vivabench.models.verdicts import fit_pass_rates, predict_verdicts
from vivabench.operators.grouping import summarize
from vivabench.operators.scores import score_logged_outputs
from vivabench.storage import Folder, VersionedOutput, materialize, together


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for all rows and a single row of test set metrics. The model is saved in ``run/model``."""

    run: Folder
    predictions: DataFrame
    test_report: DataFrame


def train_verdict_model(
    logged_outputs: DataFrame, output: str | Folder
) -> TrainingResult:
    """Train a model that predicts reviewer verdicts from scores, and apply it to every fully scored sample."""
    scores = score_logged_outputs(logged_outputs, ["reviewer_pass"]).filter(
        "integration_index IS NOT NULL"
    )
    with VersionedOutput(logged_outputs.sparkSession, output).publish() as run:
        scores = (run / "scores").write(
            scores.selectExpr("*", f"{split('sample_id', 'reviewer_pass')} AS split")
        )
        predictions = predict_verdicts(
            scores,
            (run / "model").write(fit_pass_rates(scores.filter("split = 'train'"))),
        )
        report = summarize(
            predictions.filter("split = 'test'"),
            [],
            test_rows="count(1)",
            mean_squared_error="avg(pow(pass_probability - INT(reviewer_pass), 2))",
            accuracy="avg(INT(predicted_pass = reviewer_pass))",
        )
        return TrainingResult(run, predictions, (run / "test_report").write(report))


def train_topic_model(questions: DataFrame, output: str | Folder) -> TrainingResult:
    """Train a topic classifier on the labelled questions, and predict a topic for every non-blank question."""
    non_blank_df = questions.filter(has_content("question")).selectExpr(
        "question_id", f"{split('question_id', 'topic')} AS split", "topic", "question"
    )
    train_df = non_blank_df.filter("split = 'train'")
    with VersionedOutput(questions.sparkSession, output).publish() as run:
        model = None if train_df.isEmpty() else fit_topic_model(train_df)
        predictions = (
            predict_topics(non_blank_df, model)
            if model
            else non_blank_df.selectExpr("*", "STRING(NULL) AS predicted_topic")
        )
        report = summarize(
            predictions.filter("split = 'test'"),
            [],
            test_rows="count(1)",
            accuracy="avg(INT(predicted_topic = topic))",
        )
        report, _ = together(
            run.spark,
            lambda: (run / "test_report").write(report),
            lambda: model and model.save((run / "model").path),
        )
    return TrainingResult(run, predictions, report)


def group_answers(
    logged_outputs: DataFrame,
    output: str | Folder,
    num_clusters: int = 12,
    seed: int = 0,
    embedding_size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Cluster the answer embeddings, publish the cluster means, and return each sample's cluster and distances."""
    embeddings = materialize(
        normalize_embeddings(
            logged_outputs, "actual_embedding", ["sample_id"], embedding_size
        ).distinct()
    )
    clustered_df = assign_clusters(embeddings, num_clusters, seed)
    with VersionedOutput(logged_outputs.sparkSession, output).publish() as run:
        return compute_cluster_distances(
            clustered_df,
            (run / "means").write(compute_cluster_means(clustered_df, embedding_size)),
        )
