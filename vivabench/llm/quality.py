"""A quality classifier using regularised quadratic discriminant analysis (QDA) on document-level features.

Each class is modelled as a Gaussian with its own covariance. This suits quality filtering because ordinary prose
clusters tightly in feature space, while low-quality text deviates from it in every direction.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.llm.documents import TEXT, clean_binary_labels, block_udf
from vivabench.llm.words import (
    WHITE_SPACE,
    Words,
    list_array_to_matrix,
    byte_lookup_table,
    is_first,
    lengths_to_offsets,
    matrix_to_list_array,
    compute_shingle_sets,
    windows,
)
from vivabench.operators.grouping import summarize
from vivabench.operators.semi_join import prefilter_by_keys

_NON_ASCII = bytes(range(128, 256))
_LETTERS = byte_lookup_table(string.ascii_letters.encode() + _NON_ASCII)
_UPPERCASE = byte_lookup_table(string.ascii_uppercase.encode())
_DIGITS = byte_lookup_table(string.digits.encode())
_PROSE_PUNCTUATION = byte_lookup_table(b".,;:'\"()-?")
_SYMBOLS = ~(_LETTERS | _DIGITS | _PROSE_PUNCTUATION | WHITE_SPACE)


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, stabilising variance with log1p for sizes and arcsine square root for ratios."""
    window_counts, hashes = zip(
        *(_count_word_features(Words(window)) for window in windows(texts))
    )
    (word_counts, word_bytes), byte_class_counts, word_class_counts = np.split(
        sum(window_counts), [2, 6]
    )
    n_words = np.maximum(word_counts, 1)
    n_bytes = np.maximum(word_bytes, 1)
    offsets = lengths_to_offsets(word_counts)
    repeats = np.transpose(
        [
            _count_word_repeats(doc_hashes)
            for doc_hashes in np.split(np.concatenate(hashes), offsets[1:-1])
        ]
    )
    repeated_trigrams = np.maximum(word_counts - 2, word_counts > 0) - [
        len(trigrams) for trigrams in compute_shingle_sets(texts, 3)
    ]
    n_lines, n_distinct_lines = np.transpose(
        [_count_lines(text.as_buffer()) for text in texts]
    )

    sizes = [word_counts, n_bytes / n_words, n_words / np.maximum(n_lines, 1)]
    word_ratios = np.vstack([word_class_counts, repeats, repeated_trigrams]) / n_words
    ratios = [
        *(byte_class_counts / n_bytes),
        *word_ratios,
        (n_lines - n_distinct_lines) / np.maximum(n_lines, 1),
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def _count_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word and byte counts (total and by class), which are additive across windows, and the word hashes."""
    first_bytes = words.raw[words.starts]
    last_bytes = words.raw[words.ends - 1]
    byte_class_counts = [
        words.byte_counts @ mask
        for mask in (_LETTERS, _UPPERCASE, _PROSE_PUNCTUATION, _SYMBOLS)
    ]
    word_class_masks = [
        words.lengths <= 3,
        _UPPERCASE[last_bytes],
        _SYMBOLS[first_bytes] | _SYMBOLS[last_bytes],
    ]
    counts = [
        words.counts,
        words.per_text(words.lengths),
        *byte_class_counts,
        *map(words.per_text, word_class_masks),
    ]
    return np.array(counts), words.hashes


def _count_word_repeats(hashes: np.ndarray) -> tuple[int, int, int]:
    """Count consecutive repeats, repeats of any earlier word, and repeats of the most frequent word."""
    freqs = np.diff(np.flatnonzero(is_first(np.sort(hashes))), append=len(hashes))
    return (
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        len(hashes) - len(freqs),
        freqs.max(initial=1) - 1,
    )


def _count_lines(text: pa.Buffer) -> tuple[int, int]:
    """Return the total and distinct counts of non-empty lines."""
    lines = text.to_pybytes().lower().splitlines()
    return len(lines) - lines.count(b""), len({b"", *lines}) - 1


@dataclass(frozen=True)
class Gaussian:
    """A class distribution: its mean, the inverse Cholesky factor of its covariance, and its log-density constant."""

    mean: np.ndarray
    whitener: np.ndarray
    constant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            -np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``constant`` minus half the squared Mahalanobis distance, omitting the term shared by all classes."""
        return (
            self.constant
            - np.square(
                np.einsum("pj,ij->pi", features - self.mean, self.whitener)
            ).sum(axis=1)
            / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted QDA model: the prior log odds of label 1 and, if both labels had examples, one Gaussian per label."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        pooling: float = 0.5,
        shrinkage: float = 0.1,
    ) -> QualityModel:
        """Fit on documents labelled 0 or 1 in ``labels``, joined on ``doc_id``. Only aggregates reach the driver.

        Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the diagonal of total
        variances by ``shrinkage`` (Friedman, "Regularized Discriminant Analysis", 1989). Null and conflicting labels
        are ignored. If either class has no examples, every text is scored with the smoothed prior of label 1.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "Pooling and shrinkage lie between 0 and 1, and shrinkage cannot be 0."
            )
        moments = _compute_class_moments(docs, clean_binary_labels(labels, label_col))
        class_counts = [
            moments[label][0, 0] if label in moments else 0 for label in (0, 1)
        ]
        prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
        if len(moments) < 2:
            return cls(prior_log_odds)
        class_stats = [_mean_and_covariance(moments[label]) for label in (0, 1)]
        pooled_cov = np.average(
            [cov for _, cov in class_stats], axis=0, weights=class_counts
        )
        variances = np.diag(
            np.diag(_mean_and_covariance(moments[0] + moments[1])[1]) + 1e-4
        )
        classes = [
            Gaussian.of(
                mean,
                (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled_cov)
                + shrinkage * variances,
            )
            for mean, cov in class_stats
        ]
        return cls(prior_log_odds, tuple(classes))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1, based only on the text) and ``predicted`` columns.

        Null text is treated as empty, identical texts get identical scores, and a score of exactly 0.5 predicts 1.
        """
        scored = docs.withColumn(
            "score", block_udf("DOUBLE", self.probabilities)(F.expr(TEXT))
        )
        return scored.withColumn("predicted", F.expr("INT(score >= 0.5)"))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        log_odds = np.full(len(texts), self.prior_log_odds)
        if self.classes:
            features = compute_document_statistics(texts)
            log_odds += self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_class_moments(docs: DataFrame, labels: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products of (1, features) per label. Labels are joined to features to avoid shuffling text."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = np.insert(
                list_array_to_matrix(batch["point"], -1), 0, 1, axis=1
            )
            for label in batch["label"].unique().to_pylist():
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                yield pa.record_batch(
                    {"label": [label], "sums": [(class_rows.T @ class_rows).ravel()]}
                )

    labels, docs = prefilter_by_keys(labels, docs.select("doc_id", "text"), "doc_id")
    features_udf = block_udf(
        "ARRAY<DOUBLE>",
        lambda texts: matrix_to_list_array(compute_document_statistics(texts)),
    )
    features = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", features_udf(F.expr(TEXT)).alias("point")
    )
    sums = features.join(labels, "doc_id").mapInArrow(
        compute_partial_moments, "label BIGINT, sums ARRAY<DOUBLE>"
    )
    moment_entries = summarize(
        sums.selectExpr("label", "posexplode(sums)"), ["label", "pos"], total="sum(col)"
    )
    totals = {}
    for label, _, total in sorted(moment_entries.collect()):
        totals.setdefault(label, []).append(total)
    return {
        label: np.reshape(values, (round(len(values) ** 0.5), -1))
        for label, values in totals.items()
    }
