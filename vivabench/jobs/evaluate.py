"""Jobs that score the assistant's answers."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vivabench.functions.vectors import array_mean, perplexity
from vivabench.models.bigrams import bigram_scorer
from vivabench.models.inference import TextModel, apply_model, model_outputs
from vivabench.operators.samples import (
    TEXT_FIELDS,
    validate_lines,
    build_samples_from_logs,
    get_valid_samples,
)
from vivabench.operators.scores import score_logged_outputs, score, summarize_scores
from vivabench.sources.sample_files import read_lines
from vivabench.storage import (
    Folder,
    VersionedOutput,
    materialize,
    publish_table,
    staged,
    together,
    write_with_metrics,
    write_tables,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationModels:
    """The embedding model and the scoring model that returns an answer's token log-probabilities."""

    embedder: TextModel
    scorer: TextModel


@dataclass(frozen=True)
class EvaluationResult:
    """The five scores for each sample, and a single summary row of means and medians.

    When inference was run, ``failed`` lists the texts with no model output. These are excluded from the means.
    """

    run: Folder
    scores: DataFrame
    summary: DataFrame
    failed: DataFrame | None = None


@dataclass(frozen=True)
class SampleBuildResult:
    """The samples read back from the output files, and the incomplete answered messages with what each is missing."""

    run: Folder
    samples: DataFrame
    incomplete: DataFrame


def validate_sample_lines(
    spark: SparkSession, samples: str | DataFrame, output: str | Folder
) -> DataFrame:
    """Publish a folder, or a table, of sample lines as ``lines/kind=valid`` and ``lines/kind=quarantine``."""
    with VersionedOutput(spark, output).publish() as run:
        return _write_lines(validate_lines(_load_lines(spark, samples)), run)


def evaluate(
    spark: SparkSession,
    samples: str | DataFrame,
    models: EvaluationModels | DataFrame,
    output: str | Folder,
) -> EvaluationResult:
    """Validate sample lines, score the valid ones and summarise the scores. Invalid lines are quarantined.

    ``models`` is either the two models or their logged outputs keyed by ``sample_id``. Inference results are cached in
    ``output/models``, so a rerun skips completed calls. Samples without model outputs get null scores.
    """
    root = Folder(spark, output)
    validated_lines = validate_lines(_load_lines(spark, samples))
    with VersionedOutput(spark, root).publish() as run:
        if isinstance(models, EvaluationModels):
            return score_with_models(
                get_valid_samples(_write_lines(validated_lines, run)),
                models,
                root / "models",
                run,
            )
        valid_ids = (
            _write_lines(validated_lines.drop(*TEXT_FIELDS), run)
            .filter("kind = 'valid'")
            .selectExpr("sample_id")
        )
        scores = (run / "scores").write(
            valid_ids.join(score_logged_outputs(models), "sample_id", "left")
        )
        return EvaluationResult(
            run, scores, (run / "summary").write(summarize_scores(scores))
        )


def embed_samples(
    spark: SparkSession,
    samples: str | DataFrame,
    embedder: TextModel,
    output: str | Folder,
) -> DataFrame:
    """Publish embeddings for each valid sample's three text fields. Rows flagged ``failed`` have a null ``vector``."""
    valid_samples = materialize(
        get_valid_samples(validate_lines(_load_lines(spark, samples)))
    )
    embeddings = apply_model(
        valid_samples,
        TEXT_FIELDS,
        embedder,
        Folder(spark, output) / "models" / "embeddings",
    )
    vectors = embeddings.selectExpr(
        "sample_id", "field_name", "numbers AS vector", "numbers IS NULL AS failed"
    )
    return publish_table(vectors, output, "vectors")


def score_fluency(
    spark: SparkSession,
    samples: str | DataFrame,
    output: str | Folder,
    scorer: Callable[[DataFrame], DataFrame] = bigram_scorer,
) -> DataFrame:
    """Publish each valid answer's ordered token log-probabilities, with their count, mean and perplexity.

    ``scorer`` takes a DataFrame of samples and returns one with ``sample_id`` and ``token_logprobs`` columns.
    """
    valid_samples = materialize(
        get_valid_samples(validate_lines(_load_lines(spark, samples)))
    )
    fluency = (
        scorer(valid_samples)
        .selectExpr(
            "*",
            "array_size(token_logprobs) AS token_count",
            f"{array_mean('token_logprobs')} AS mean_logprob",
        )
        .selectExpr("*", f"{perplexity('mean_logprob')} AS perplexity")
    )
    return publish_table(fluency, output, "logprobs")


def build_samples(
    messages: DataFrame, frames: DataFrame, questions: DataFrame, output: str | Folder
) -> SampleBuildResult:
    """Publish the logged answers as JSON Lines samples that ``evaluate`` can read."""
    spark = messages.sparkSession
    with VersionedOutput(spark, output).publish() as run, staged(
        build_samples_from_logs(messages, frames, questions)
    ) as samples:
        complete_samples = samples.filter("lacks IS NULL").drop("lacks")
        _, incomplete_samples = together(
            spark,
            lambda: complete_samples.write.json((run / "samples").path),
            lambda: (run / "incomplete").write(
                samples.filter("lacks IS NOT NULL").drop(*TEXT_FIELDS)
            ),
        )
    return SampleBuildResult(
        run,
        spark.read.json((run / "samples").path, complete_samples.schema),
        incomplete_samples,
    )


def score_logged_answers(
    messages: DataFrame,
    frames: DataFrame,
    questions: DataFrame,
    models: EvaluationModels,
    output: str | Folder,
) -> EvaluationResult:
    """Score chat logs end to end: match answers to questions, build samples, run inference, score and summarise."""
    root = Folder(messages.sparkSession, output)
    complete_samples = build_samples_from_logs(messages, frames, questions).filter(
        "lacks IS NULL"
    )
    with VersionedOutput(root.spark, root).publish() as run:
        key_cols = ["message_id", "release_no"]
        samples = (run / "samples").write(
            complete_samples.selectExpr(*key_cols, *TEXT_FIELDS)
        )
        return score_with_models(samples, models, root / "models", run, key_cols)


def score_with_models(
    samples: DataFrame,
    models: EvaluationModels,
    cache_dir: Folder,
    run: Folder,
    key_cols: Sequence[str] = ("sample_id",),
) -> EvaluationResult:
    """Score persisted samples, identified by ``key_cols``, and write the scores, summary and failures to ``run``."""
    outputs = model_outputs(
        samples, models.embedder, models.scorer, cache_dir, key_cols
    )
    scores, metrics = write_with_metrics(
        run / "scores", score(outputs, [*key_cols, "failures"]), failed="size(failures)"
    )
    if metrics["failed"]:
        logger.warning(
            "The models failed on %d texts; see %s/failed.", metrics["failed"], run
        )
    failures = scores.selectExpr(*key_cols, "inline(failures)")
    summary, failed = write_tables(
        run, summary=summarize_scores(scores), failed=failures
    )
    return EvaluationResult(run, scores.drop("failures"), summary, failed)


def _load_lines(spark: SparkSession, samples: str | DataFrame) -> DataFrame:
    return read_lines(spark, samples) if isinstance(samples, str) else samples


def _write_lines(validated_lines: DataFrame, run: Folder) -> DataFrame:
    """Write valid and invalid lines to separate partitions in a single pass. Only invalid lines keep their raw text."""
    classified_lines = validated_lines.selectExpr(
        "* EXCEPT (raw_line)",
        "IF(line_status = 'valid', NULL, raw_line) AS raw_line",
        "IF(line_status = 'valid', 'valid', 'quarantine') AS kind",
    )
    return (run / "lines").write(classified_lines, ["kind"])
