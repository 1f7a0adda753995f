"""Test residue arithmetic against Python integers, and triplet mining against a brute-force reference."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import add_colliding_columns
from vivabench.llm.hard_negatives import NegativeMiner
from vivabench.llm.residues import PRIMES, ResidueMatrix, select_primes

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_triplets(rows, miner, is_anchor):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [math.floor(miner.scale * x) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    low, high = (Fraction(str(ratio)) for ratio in miner.window)
    for anchor in filter(is_anchor, valid_rows):
        label, vector = valid_rows[anchor]
        scores = {
            candidate: sum(x * y for x, y in zip(vector, row[1]))
            for candidate, row in valid_rows.items()
            if candidate != anchor
        }
        ranked_ids = sorted(
            scores, key=lambda candidate: (-scores[candidate], candidate)
        )
        negatives = [
            candidate for candidate in ranked_ids if valid_rows[candidate][0] != label
        ]
        for positive in [
            candidate for candidate in ranked_ids if valid_rows[candidate][0] == label
        ][: miner.positives]:
            hard_negatives = [
                candidate
                for candidate in negatives
                if low * scores[positive]
                <= scores[candidate]
                <= high * scores[positive]
            ]
            for rank, negative in enumerate(hard_negatives[: miner.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


@pytest.mark.parametrize(
    "dimensions, largest",
    [(0, 1), (1, 11), (64, 256), (3000, 125), (5, 10**6), (4, 10**9)],
)
def test_dot_products_are_exact_for_extreme_values(dimensions, largest):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (20, dimensions))
    vectors[:3] = [[largest], [-largest], [0]]
    expected = vectors.astype(object) @ vectors.astype(object).T
    assert (
        ResidueMatrix(vectors).products(ResidueMatrix(vectors)).tolist()
        == expected.tolist()
    )


def test_selects_fewest_primes_for_score_bound():
    assert [len(select_primes(bound)) for bound in (0, 125, 126, 256**2, 4e18)] == [
        1,
        1,
        2,
        3,
        len(PRIMES),
    ]
    with pytest.raises(OverflowError):
        select_primes(2.0**62)


@pytest.mark.parametrize("block_components", [600, 1 << 20])
def test_handles_invalid_rows_ties_and_label_skew_across_block_sizes(
    spark, block_components
):
    rng = random.Random(0)

    def generate_vector():
        return [
            rng.randrange(-3, 4) / 4 for _ in range(rng.choice([4] * 9 + [0, 2, 6]))
        ]

    rows = [
        (
            n,
            [0.5] * 4 if n % 5 == 0 else generate_vector(),
            rng.choice([0, 0, 0, 1, 2, n]),
        )
        for n in range(-9, 160)
    ]
    rows += [
        (201, None, 1),
        (204, [1.0], None),
        (None, [1.0], 1),
        (207, [None, 1.0], 1),
        (2**63 - 2, [0.7] * 4, 1),
    ]
    rows += [
        (210 + 3 * n, [1.0, edge_value], 0)
        for n, edge_value in enumerate(
            [math.nan, math.inf, -math.inf, 12345.678, -1e-9]
        )
    ]
    rows += [*rows[:20], (3, [0.1] * 4, -1)]
    miner = NegativeMiner(block_components=block_components)
    embeddings_df = add_colliding_columns(
        frame(spark, rows, EMBEDDINGS_SCHEMA)
    ).selectExpr("*", "0 AS is_anchor", "0 AS components")
    expected = list(brute_force_triplets(rows, miner, lambda vec_id: vec_id % 3 == 0))
    assert_same_rows(miner.mine(embeddings_df, "vec_id % 3 = 0"), expected)
    assert len(expected) > 300 and {0} < {row[4] for row in expected}


def test_score_window_bounds_are_inclusive(spark):
    scores = [1, 100, 96, 95, 50, 49]
    rows = [(n, [float(score)], "ab"[n > 1]) for n, score in enumerate(scores)]
    embeddings_df = frame(
        spark, rows, "vec_id INT, embedding ARRAY<FLOAT>, label STRING"
    )
    triplets_df = NegativeMiner(scale=1).mine(embeddings_df, "vec_id = 0")
    assert_same_rows(triplets_df, [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)])


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [-1.0], 1), (2, [-0.7], 2)]]
)
def test_no_triplets_without_candidates_or_when_positive_scores_below_zero(spark, rows):
    assert NegativeMiner().mine(frame(spark, rows, EMBEDDINGS_SCHEMA)).collect() == []
