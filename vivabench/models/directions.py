"""Normalize embeddings to unit vectors for clustering and search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vivabench.functions.sql import with_pushdown_barrier
from vivabench.functions.vectors import norm

EMBEDDING_SIZE = 32


def normalize_embeddings(
    outputs: DataFrame,
    embedding_col: str,
    keep_cols: Sequence[str],
    embedding_size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Return the valid vectors in ``embedding_col``, L2-normalized, as ``direction``. Duplicates are kept.

    A vector is valid if it has exactly ``embedding_size`` finite values that are not all zero.
    """
    return (
        outputs.filter(f"array_size({embedding_col}) = {embedding_size}")
        .selectExpr(
            *keep_cols,
            embedding_col,
            f"{with_pushdown_barrier(norm(embedding_col))} AS _length",
        )
        .filter("_length > 0")
        .selectExpr(
            *keep_cols, f"transform({embedding_col}, x -> x / _length) AS direction"
        )
    )
