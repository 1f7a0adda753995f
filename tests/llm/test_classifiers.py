"""Test the quality and toxicity classifiers on held-out texts. All abusive examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_colliding_columns,
)
from vivabench.llm.boosting import BoostedTrees, IsotonicCalibration
from vivabench.llm.documents import clean_binary_labels
from vivabench.llm.quality import QualityModel, compute_document_statistics
from vivabench.llm.toxicity import ToxicityModel
from vivabench.llm.toxicity_features import Lexicon, NormalizedTexts

LABELS_SCHEMA = "doc_id BIGINT, label INT"
TRAIN_SIZE = 600


def junk_or_prose(rng):
    words = generate_text(rng, rng.randrange(20, 200)).split()
    low_quality_texts = [
        " | ".join(words),
        " ".join(words[:3] * 20),
        "!! ".join(words).upper(),
        "### ".join(words),
    ]
    return (
        (rng.choice(low_quality_texts), 0)
        if rng.random() < 0.25
        else (" ".join(words), 1)
    )


def abuse_or_prose(rng):
    """Generate a (text, label) pair. Toxic texts insult the reader or use invented slang; undirected insults are non-toxic."""
    words = generate_text(rng, rng.randrange(30, 200)).split()
    is_toxic = rng.random() < 0.3
    insult = rng.choice(["idiot", "m0r0n", "“LOSER”", "$tupid"])
    if not is_toxic:
        return " ".join(["you", *words, insult] if rng.random() < 0.3 else words), 0
    slang = " ".join(f"grzb{rng.choice(['ak', 'ol', 'ny', 'esz'])}" for _ in range(2))
    words.insert(rng.randrange(len(words)), rng.choice([f"you {insult}", slang]))
    return " ".join(words), 1


@pytest.fixture(
    scope="module",
    params=[(QualityModel, junk_or_prose), (ToxicityModel, abuse_or_prose)],
)
def fitted(request, spark):
    model_cls, generate_example = request.param
    rng = random.Random(0)
    texts, labels = zip(*(generate_example(rng) for _ in range(900)))
    docs = add_colliding_columns(
        documents(spark, [*texts, texts[0], None, "no id"], [*range(900), 0, 900, None])
    )
    labels_df = frame(
        spark,
        [
            *enumerate(labels[:TRAIN_SIZE]),
            (0, labels[0]),
            (900, 0),
            (None, 1),
            (5000, 1),
        ],
        LABELS_SCHEMA,
    )
    return model_cls.fit(docs, labels_df, "label"), texts, labels


def test_held_out_accuracy(spark, fitted):
    model, texts, labels = fitted
    rows = collect_sorted_by_id(model.score(documents(spark, texts[TRAIN_SIZE:])))
    assert (
        np.mean(
            [row["predicted"] == label for row, label in zip(rows, labels[TRAIN_SIZE:])]
        )
        >= 0.97
    )


def test_score_depends_only_on_text(spark, fitted):
    model = fitted[0]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in 1",
        "diot you",
        generate_text(random.Random(0), 250_000),
        *fitted[1][:20],
    ]
    rows = collect_sorted_by_id(
        model.score(
            add_colliding_columns(
                documents(spark, texts * 2, [None, *range(1, len(texts))] * 2)
            )
        )
    )
    unbatched_scores = [
        model.probabilities(pa.array([text or ""]))[0].as_py() for text in texts
    ]
    assert [row["score"] for row in rows] == pytest.approx(
        np.repeat(unbatched_scores, 2)
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert_colliding_columns_preserved(rows, "score", "predicted")
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "kind, answers, score",
    [
        (QualityModel, [], 0.5),
        (QualityModel, [1, 1], 0.75),
        (ToxicityModel, [], 0),
        (ToxicityModel, [1], 1),
    ],
)
def test_score_is_constant_when_training_data_lacks_a_class(
    spark, kind, answers, score
):
    model = kind.fit(
        documents(spark, ["a", "b"][: len(answers)]),
        frame(spark, enumerate(answers), LABELS_SCHEMA),
        "label",
    )
    assert model.probabilities(pa.array(["", "anything"])).to_pylist() == pytest.approx(
        [score, score]
    )


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_identical_texts_with_opposite_labels_score_one_half(spark, kind):
    model = kind.fit(
        documents(spark, ["same", "same"]),
        frame(spark, [(0, 0), (1, 1)], LABELS_SCHEMA),
        "label",
    )
    assert model.probabilities(pa.array(["same"])).to_pylist() == pytest.approx([0.5])


def test_null_and_conflicting_labels_are_ignored(spark):
    rows = [
        (1, 0),
        (1, 0),
        (2, 1),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
    ]
    assert sorted(
        clean_binary_labels(frame(spark, rows, LABELS_SCHEMA), "label").collect()
    ) == [(1, 0), (2, 1)]


def test_discriminant_matches_reference_formula(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(5, 50)) for _ in range(80)]
    labels = np.arange(80) % 4 // 3
    labels_df = frame(spark, enumerate(labels.tolist()), LABELS_SCHEMA)
    model = QualityModel.fit(
        documents(spark, texts), labels_df, "label", pooling=0.4, shrinkage=0.2
    )
    features = compute_document_statistics(pa.array(texts))
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled = 0.75 * covariances[0] + 0.25 * covariances[1]
    weights = []
    for label, prior in ((0, 61), (1, 21)):
        covariance = 0.8 * (0.6 * covariances[label] + 0.4 * pooled) + 0.2 * np.diag(
            features.var(axis=0) + 1e-4
        )
        centered = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        weights.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probabilities(pa.array(texts)).to_pylist() == pytest.approx(
        weights[1] / sum(weights), abs=1e-6
    )


def test_max_rows_limits_training_sample(spark):
    docs = documents(spark, [f"text {n}" for n in range(40)])
    labels_df = frame(spark, [(n, n % 2) for n in range(40)], LABELS_SCHEMA)
    assert ToxicityModel.fit(docs, labels_df, "label", max_rows=1).trees is None


def test_lexicon_learns_terms_repeated_in_multiple_toxic_texts(spark):
    toxic_texts = ["grzb fluk grzb one", "fluk grzb two grzb", "solo " * 50]
    texts = [*toxic_texts, *(f"plain text {n}" for n in range(40))]
    labels_df = frame(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    lexicon = ToxicityModel.fit(documents(spark, texts), labels_df, "label").learned
    assert (
        lexicon.weigh(NormalizedTexts(pa.array(["grzb fluk solo"])).words.hashes) > 0
    ).tolist() == [True, False, False]


def test_lexicon_matches_obfuscated_words():
    def matches_lexicon(text):
        return (
            Lexicon.of_words(["idiot", "loser"])
            .weigh(NormalizedTexts(pa.array([text])).words.hashes)
            .any()
        )

    assert all(
        map(
            matches_lexicon,
            [
                "IDIOT",
                "1d!ot",
                "id10t",
                "¡idiot!",
                "a—lo$er",
                "l053r",
                "loser$$$",
                "*idiot*",
            ],
        )
    )
    assert not any(map(matches_lexicon, ["", "idiom", "closer", "1053"]))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    trees = BoostedTrees.fit(features[:2000], labels[:2000])
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_boosted_trees_do_not_split_on_single_outlier():
    features = np.arange(100.0)[:, None]
    labels = (np.arange(100) % 5 == 4).astype(int)
    assert np.ptp(BoostedTrees.fit(features, labels).margins(features)) == 0


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = IsotonicCalibration.fit(
        np.array([0.0, 1, 2, 3, 4, 4]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibration(np.array([-9, 2, 3, 9])) == pytest.approx([0, 1 / 3, 2 / 3, 1])
