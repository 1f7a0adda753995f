"""A toxicity classifier: gradient-boosted trees over dense document-level features, with calibrated scores.

In addition to a fixed insult list, the model learns a lexicon from the labels, so it works in any language with
labelled data. Training features use out-of-fold lexicons and calibration uses out-of-fold margins, so both stages
treat training texts like unseen data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.functions.sql import listed
from vivabench.llm.boosting import BoostedTrees, IsotonicCalibration
from vivabench.llm.documents import (
    TEXT,
    clean_binary_labels,
    block_udf,
    pack_rows,
    sparing_disk,
    unpack_rows,
)
from vivabench.llm.toxicity_features import INSULTS, Lexicon, NormalizedTexts, features
from vivabench.llm.words import (
    list_array_to_matrix,
    row_blocks,
    matrix_to_list_array,
    compute_shingle_sets,
)
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key
from vivabench.storage import materialize_with_metrics

MAX_TRAINING_ROWS = 50_000

# Abusive terms tend to repeat within a toxic text, while incidental words usually occur only once.
_MAX_TERM_COUNT_PER_TEXT = 3

_NUM_FOLDS = 5
_COUNT_COLUMNS = [
    f"{class_name}_{fold}"
    for fold in range(_NUM_FOLDS)
    for class_name in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the fixed and learned lexicons, the boosted trees and the margin-to-probability calibration."""

    insults: Lexicon
    learned: Lexicon
    trees: BoostedTrees | None
    calibration: IsotonicCalibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        label_col: str = "toxic",
        insults: Iterable[str] = INSULTS,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> ToxicityModel:
        """Train on a deterministic sample of up to ``max_rows`` documents, joined to 0/1 labels on ``doc_id``.

        The lexicon keeps every predictive term in the sample. Null and conflicting labels are ignored, and texts are
        deduplicated. Unless both classes are present, every text is scored with the base rate of label 1, which is 0
        for an empty sample.
        """
        insult_lexicon = Lexicon.of_words(insults)
        with sparing_disk(docs):
            sample_df = _sample_training_data(
                docs, clean_binary_labels(labels_df, label_col), max_rows
            )
            sample_df, metrics = materialize_with_metrics(
                sample_df, rows="1", toxic="label"
            )
            base_rate = metrics["toxic"] / max(metrics["rows"], 1)
            if base_rate in (0, 1):
                constant_calibration = IsotonicCalibration(
                    np.zeros(1), np.full(1, base_rate)
                )
                return cls(
                    insult_lexicon, Lexicon.of_words([]), None, constant_calibration
                )
            *fold_lexicons, learned_lexicon = _fit_lexicons(sample_df, base_rate)
            extract_features = partial(
                _out_of_fold_features, insult_lexicon, fold_lexicons
            )
            examples = sample_df.mapInArrow(
                extract_features,
                "family BIGINT, fold INT, label INT, point ARRAY<DOUBLE>",
            ).toArrow()

        examples = examples.sort_by([("family", "ascending"), ("label", "ascending")])
        feature_matrix = list_array_to_matrix(examples["point"], -1)
        folds = examples["fold"].to_numpy()
        labels = examples["label"].to_numpy()
        margins = np.zeros(len(examples))
        for fold in np.unique(folds):
            trees = BoostedTrees.fit(
                feature_matrix[folds != fold], labels[folds != fold]
            )
            margins[folds == fold] = trees.margins(feature_matrix[folds == fold])
        calibration = IsotonicCalibration.fit(margins, labels)
        return cls(
            insult_lexicon,
            learned_lexicon,
            BoostedTrees.fit(feature_matrix, labels),
            calibration,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the columns ``score`` (the probability of label 1, based only on the text) and ``predicted``.

        Null texts are treated as empty, identical texts get identical scores, and a score of exactly 0.5 predicts 1.
        """
        scored_df = docs.withColumn(
            "score", block_udf("DOUBLE", self.probabilities)(F.expr(TEXT))
        )
        return scored_df.withColumn("predicted", F.expr("INT(score >= 0.5)"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below ``threshold``, with their columns unchanged."""
        return unpack_rows(
            self.score(pack_rows(docs, "text")).filter(F.col("score") < threshold)
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        if self.trees:
            margins = self.trees.margins(features(texts, self.insults, self.learned))
        return pa.array(self.calibration(margins))


def _sample_training_data(
    docs: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts and assign each a ``family`` and a ``fold``.

    ``family`` is the MinHash of a text's word trigrams, shared by its exact duplicates and most near-duplicates. Texts
    are deduplicated by family and label, so rare words in a heavily duplicated toxic text do not enter the lexicon.
    """
    candidates_df = labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).selectExpr("*", "xxhash64(doc_id) AS draw")
    candidates_df, metrics = materialize_with_metrics(candidates_df, rows="1")
    # Pre-filter to a slightly oversized sample so that each task does not send ``max_rows`` rows to the global limit.
    sample_fraction = (1.2 * max_rows + 100) / max(metrics["rows"], 1)
    sampled_labels_df = (
        candidates_df.filter(f"draw / power(2, 64) + 0.5 <= {sample_fraction}")
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )

    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                int(hashes.sum() >> 1)
                for hashes in compute_shingle_sets(texts, 3, smallest=1)
            ],
            pa.int64(),
        )

    texts_df = docs.selectExpr("doc_id", f"{TEXT} AS text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = top_n_per_key(texts_df, ["doc_id"], ["xxhash64(text)"], 1, "rank")
    texts_df = texts_df.select(
        "draw",
        "label",
        "text",
        block_udf("BIGINT", compute_minhash)(F.col("text")).alias("family"),
    )
    texts_df = top_n_per_key(texts_df, ["family", "label"], ["draw"], 1, "rank")
    return texts_df.selectExpr(
        "family", f"INT(family % {_NUM_FOLDS}) AS fold", "label", "text"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences by fold and class, pre-aggregated per batch."""
    for batch in batches:
        terms = np.empty(0, np.uint64)
        totals = np.empty((0, len(_COUNT_COLUMNS)), np.int32)
        for block in row_blocks([batch], "text"):
            normalized = NormalizedTexts(block["text"])
            hashes, word_idx = normalized.terms
            encoded = pa.array(np.concatenate([terms, hashes])).dictionary_encode()
            codes = encoded.indices.to_numpy()[len(terms) :].astype(np.int64)
            term_text_keys, counts = np.unique(
                codes * len(block) + normalized.words.text_of_word[word_idx],
                return_counts=True,
            )
            (term_idx, text_idx), counts = np.divmod(
                term_text_keys, len(block)
            ), np.minimum(counts, _MAX_TERM_COUNT_PER_TEXT).astype(np.int32)
            terms = encoded.dictionary.to_numpy()
            totals = np.pad(totals, [(0, len(terms) - len(totals)), (0, 0)])
            column_idx = 2 * block["fold"].to_numpy() + block["label"].to_numpy()
            np.add.at(
                totals.reshape(-1),
                term_idx * len(_COUNT_COLUMNS) + column_idx[text_idx],
                counts,
            )
        yield pa.record_batch(
            [terms.view(np.int64), *totals.T], ["term", *_COUNT_COLUMNS]
        )


def _fit_lexicons(sample_df: DataFrame, base_rate: float) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all folds.

    A term's weight is the Wilson lower bound (z = 2) on the fraction of its occurrences in toxic texts, rescaled so
    the base rate maps to 0. Its toxic count must exceed the per-text cap, so no single text can add a term.
    """

    def build_weight_expr(folds: list[int]) -> str:
        toxic, clean = (
            f"DOUBLE({' + '.join(f'{class_name}_{fold}' for fold in folds)})"
            for class_name in ("toxic", "clean")
        )
        lower_bound = f"({toxic} + 2 - 2 * sqrt({toxic} * {clean} / ({toxic} + {clean}) + 1)) / ({toxic} + {clean} + 4)"
        return f"IF({toxic} > {_MAX_TERM_COUNT_PER_TEXT}, ({lower_bound} - {base_rate}D) / {1 - base_rate}D, 0)"

    counts_df = sample_df.mapInArrow(
        _count_terms, f"term BIGINT, {listed(f'{name} INT' for name in _COUNT_COLUMNS)}"
    )
    counts_df = summarize(
        counts_df, ["term"], **{name: f"sum({name})" for name in _COUNT_COLUMNS}
    )
    weight_exprs = [
        build_weight_expr([fold for fold in range(_NUM_FOLDS) if fold != held_out])
        for held_out in range(_NUM_FOLDS + 1)
    ]
    predictive_terms_df = counts_df.selectExpr(
        "term", f"array({listed(weight_exprs)}) AS weights"
    ).filter("array_max(weights) > 0")
    terms_table = predictive_terms_df.toArrow()
    terms = terms_table["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    weight_matrix = list_array_to_matrix(terms_table["weights"], _NUM_FOLDS + 1)[
        order
    ].T
    return [
        Lexicon(terms[order][weights > 0], weights[weights > 0])
        for weights in weight_matrix
    ]


def _out_of_fold_features(
    insults: Lexicon, lexicons: list[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, "text"):
        for fold in block["fold"].unique().to_pylist():
            fold_rows = block.filter(block["fold"].to_numpy() == fold)
            feature_matrix = features(fold_rows["text"], insults, lexicons[fold])
            yield fold_rows.drop_columns("text").append_column(
                "point", matrix_to_list_array(feature_matrix)
            )
