"""Queries that build evaluation samples from answers, score them and train models on the results."""

from pyspark.sql import DataFrame, SparkSession

from vivabench.jobs import evaluate, learn
from vivabench.models.contexts import find_nearest_contexts
from vivabench.models.offline import CODE_POINT_EMBEDDER, WORD_LENGTH_SCORER
from vivabench.models.tokens import Vocabulary, with_token_ids
from vivabench.operators import scores
from vivabench.operators.samples import validate_lines, get_valid_samples
from vivabench.sources.tables import read_table, read_tables
from vivabench.storage import materialize, scratch


def _read_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_lines")


def _read_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_outputs")


def _read_logs_and_questions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "sent_messages", "chat_frames", "test_questions"
    )


def evaluate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median scores of all valid samples from the logged model outputs."""
    return evaluate.evaluate(
        spark,
        _read_sample_lines(spark, data_dir),
        _read_model_outputs(spark, data_dir),
        scratch(spark),
    ).summary


def read_eval_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample line with its validation status and, if valid, its three text fields."""
    return evaluate.validate_sample_lines(
        spark, _read_sample_lines(spark, data_dir), scratch(spark)
    ).drop("raw_line", "kind")


def embed_sample_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each valid sample's three text fields with the offline model, returning one row per vector component."""
    embeddings_df = evaluate.embed_samples(
        spark, _read_sample_lines(spark, data_dir), CODE_POINT_EMBEDDER, scratch(spark)
    )
    return embeddings_df.selectExpr(
        "sample_id", "field_name", "posexplode(vector) AS (dimension_no, component)"
    )


def tokenize_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte-pair token ids and token count of each valid answer."""
    samples_df = get_valid_samples(validate_lines(_read_sample_lines(spark, data_dir)))
    return with_token_ids(
        samples_df, "actual_response", Vocabulary.installed()
    ).selectExpr(
        "sample_id",
        "size(token_ids) AS token_count",
        "array_join(CAST(token_ids AS ARRAY<STRING>), ' ') AS token_ids",
    )


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five scores for each sample with logged model outputs."""
    return scores.score_logged_outputs(_read_model_outputs(spark, data_dir))


def build_eval_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged answers as JSON Lines evaluation samples and read them back."""
    return evaluate.build_samples(
        *_read_logs_and_questions(spark, data_dir), scratch(spark)
    ).samples


def ask_and_score_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged answer with the two offline models."""
    models = evaluate.EvaluationModels(CODE_POINT_EMBEDDER, WORD_LENGTH_SCORER)
    return evaluate.score_logged_answers(
        *_read_logs_and_questions(spark, data_dir), models, scratch(spark)
    ).scores


def score_summary_by_release_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median scores per release and question topic."""
    outputs_df, questions_df = read_tables(
        spark, data_dir, "model_outputs", "test_questions"
    )
    scored_df = scores.with_topics(
        scores.score_logged_outputs(outputs_df, ["question_id", "release_no"]),
        questions_df,
        outputs_df,
    )
    projected_df = scored_df.selectExpr(
        "release_no", "topic", "data_integration", "integration_index"
    )
    return scores.summarize_scores(materialize(projected_df), ["release_no", "topic"])


def score_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions whose answers became less similar to the expected answer in a new release."""
    return scores.find_regressions(
        scores.compute_similarities(_read_model_outputs(spark, data_dir))
    )


def worst_answers_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten answers per topic that are least similar to the expected answer, for manual review."""
    outputs_df, questions_df = read_tables(
        spark, data_dir, "model_outputs", "test_questions"
    )
    similarities_df = scores.with_topics(
        scores.compute_similarities(outputs_df), questions_df, outputs_df
    )
    return scores.get_worst_samples_per_topic(
        similarities_df,
        get_valid_samples(validate_lines(_read_sample_lines(spark, data_dir))),
    ).selectExpr(
        "topic",
        "rank_no",
        "sample_id",
        "release_no",
        "data_integration",
        "actual_response",
        "expected_response",
    )


def answer_token_logprobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid answer's perplexity under a bigram model trained on the expected answers and contexts."""
    return evaluate.score_fluency(
        spark, _read_sample_lines(spark, data_dir), scratch(spark)
    ).drop("token_logprobs")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and spread of each score per release."""
    return scores.estimate_score_quantiles(
        scores.score_logged_outputs(
            _read_model_outputs(spark, data_dir), ["release_no"]
        ),
        ["release_no"],
    )


def approx_nearest_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five question contexts nearest to each answer, to detect answers based on the wrong passage."""
    return find_nearest_contexts(_read_model_outputs(spark, data_dir))


def learn_answer_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on reviewer verdicts and predict each scored sample's pass probability."""
    training_result = learn.train_verdict_model(
        _read_model_outputs(spark, data_dir), scratch(spark)
    )
    return training_result.predictions.selectExpr(
        "sample_id", "split", "reviewer_pass", "pass_probability", "predicted_pass"
    )


def learn_question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each question's topic, so unlabelled questions can be assigned a suitable student."""
    questions_df = read_table(spark, data_dir, "test_questions", costly=True)
    return learn.train_topic_model(questions_df, scratch(spark)).predictions.drop(
        "question"
    )


def cluster_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the answers into at most twelve semantic clusters, so they can be reviewed by type instead of by row."""
    return learn.group_answers(_read_model_outputs(spark, data_dir), scratch(spark))
