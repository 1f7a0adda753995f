"""Estimate an answer's pass probability from its scores, using reviewer verdicts as labels.

The model is a lookup table of pass rates over a fixed grid of scores. Each cell's rate is smoothed towards that of its
coarser parent cell, with stronger smoothing for cells with fewer verdicts. Training is a single aggregation with exact
counts, so it produces the same model on any cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.operators.grouping import summarize

# 40 data_integration bins x 4 context_relevance bins x 6 log2 perplexity bins.
_NUM_CELLS = 40 * 4 * 6
_CELL_INDEX = """greatest(least(floor((data_integration + 1) * 20), 39), 0) * 24
    + greatest(least(floor((context_relevance + 1) * 2), 3), 0) * 6
    + least(floor(log2(greatest(perplexity, 1))), 5)"""

# (cells per group, prior weight), from coarse to fine. The weight is the coarser rate's pseudo-count of verdicts.
_SMOOTHING_LEVELS = ((_NUM_CELLS, 2), (8 * 24, 2), (24, 10), (1, 30))


def fit_pass_rates(train: DataFrame) -> DataFrame:
    """Fit each grid cell's ``pass_probability`` from scores labelled with ``reviewer_pass``, or 0.5 with no data."""
    counts = summarize(
        train,
        [f"{_CELL_INDEX} AS cell"],
        verdicts="count(1)",
        passes="count_if(reviewer_pass)",
    )
    grid = (
        train.sparkSession.range(_NUM_CELLS, numPartitions=1)
        .toDF("cell")
        .join(counts, "cell", "left")
        .fillna(0)
    )
    rate_expr = "0.5D"
    for group_size, prior_weight in _SMOOTHING_LEVELS:
        window = f"OVER (PARTITION BY cell DIV {_NUM_CELLS}, cell DIV {group_size})"
        rate_expr = f"(sum(passes) {window} + {prior_weight} * {rate_expr}) / (sum(verdicts) {window} + {prior_weight})"
    return grid.selectExpr("cell", f"{rate_expr} AS pass_probability")


def predict_verdicts(scores: DataFrame, pass_rates: DataFrame) -> DataFrame:
    """Add ``pass_probability`` and ``predicted_pass``. The grid has a fixed size, so it is broadcast."""
    return (
        scores.selectExpr("*", f"{_CELL_INDEX} AS cell")
        .join(F.broadcast(pass_rates), "cell")
        .selectExpr(
            *scores.columns,
            "pass_probability",
            "pass_probability >= 0.5 AS predicted_pass",
        )
    )
