"""Detect answers that were drawn from another question's context."""

from pyspark.sql import DataFrame

from vivabench.models.directions import EMBEDDING_SIZE, normalize_embeddings
from vivabench.models.neighbours import SearchConfig, find_nearest_neighbours
from vivabench.operators.ordering import top_n_per_key

_BLOCK_BYTES = 64 << 20


def find_nearest_contexts(
    outputs: DataFrame,
    config: SearchConfig | None = None,
    embedding_size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Find the questions whose contexts are most similar to each answer, flagging the answer's own question.

    Each question is represented by its valid context embedding with the lowest ``sample_id``.
    """
    config = config or SearchConfig(block_rows=_BLOCK_BYTES // (8 * embedding_size))
    answers = normalize_embeddings(
        outputs, "actual_embedding", ["sample_id"], embedding_size
    ).distinct()
    contexts = normalize_embeddings(
        outputs.filter("question_id IS NOT NULL"),
        "context_embedding",
        ["question_id", "sample_id"],
        embedding_size,
    )
    contexts = top_n_per_key(contexts, ["question_id"], ["sample_id"], 1, "_rank")
    neighbours = find_nearest_neighbours(
        answers.toDF("query_id", "direction"),
        contexts.selectExpr("question_id AS candidate_id", "direction"),
        config,
    )
    return neighbours.join(
        outputs.selectExpr("sample_id AS query_id", "question_id").distinct(),
        "query_id",
    ).selectExpr(
        "query_id AS sample_id",
        "rank_no",
        "candidate_id AS context_question_id",
        "similarity",
        "candidate_id <=> question_id AS own_question",
    )
