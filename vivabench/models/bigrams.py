"""A DataFrame-backed word bigram model with add-one smoothing, for computing perplexity without a hosted model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vivabench.functions.text import words
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize, materialize_with_metrics

# The empty string marks the start of a text; no word can equal it.
_BIGRAMS = "arrays_zip(slice(concat(array(''), _words), 1, size(_words)), _words)"
_BIGRAM_ARRAY_TYPE = "ARRAY<STRUCT<previous: STRING, word: STRING>>"


def _explode_bigrams(df: DataFrame, text_col: str, keep_col: str) -> DataFrame:
    """Explode each text into one row per word, with its position (``place``) and the ``previous`` word."""
    return (
        df.selectExpr(keep_col, f"{words(text_col)} AS _words")
        .selectExpr(
            keep_col,
            f"posexplode(CAST({_BIGRAMS} AS {_BIGRAM_ARRAY_TYPE})) AS (place, pair)",
        )
        .selectExpr(keep_col, "place", "pair.*")
    )


@dataclass(frozen=True)
class BigramModel:
    """A bigram language model. ``pairs`` holds the bigram counts and ``openings`` their totals by first word."""

    pairs: DataFrame
    openings: DataFrame
    vocabulary_size: int

    @classmethod
    def learn(cls, texts: DataFrame) -> "BigramModel":
        """Fit the model on the ``text`` column. Duplicate texts are tokenized once and weighted by their count."""
        text_counts = summarize(texts, ["text"], copies="count(1)")
        bigram_counts = summarize(
            _explode_bigrams(text_counts, "text", "copies"),
            ["previous", "word"],
            pair_count="sum(copies)",
        )
        bigram_counts = materialize(bigram_counts)
        unpivoted = bigram_counts.selectExpr(
            "stack(2, previous, pair_count, word, 0L) AS (previous, pair_count)"
        )
        prefix_counts, metrics = materialize_with_metrics(
            summarize(unpivoted, ["previous"], opening_count="sum(pair_count)"),
            words="previous <> ''",
        )
        # Reserve one extra vocabulary entry for out-of-vocabulary words.
        return cls(bigram_counts, prefix_counts, metrics["words"] + 1)

    def token_logprobs(self, samples: DataFrame, text_col: str) -> DataFrame:
        """Return the ordered word log-probabilities for each ``sample_id``. Joins on frequent words are salted."""
        bigrams = materialize(_explode_bigrams(samples, text_col, "sample_id"))
        with_counts = bigrams
        for counts, join_keys in (
            (self.pairs, ["previous", "word"]),
            (self.openings, ["previous"]),
        ):
            with_counts = salted_join(
                with_counts,
                counts,
                join_keys,
                "left",
                spread_by=["sample_id", "place"],
                census=bigrams,
            )
        logprob = f"ln((coalesce(pair_count, 0) + 1) / (coalesce(opening_count, 0) + {self.vocabulary_size}))"
        ordered_logprobs = (
            f"sort_array(collect_list(struct(place, {logprob} AS logprob))).logprob"
        )
        return (
            samples.selectExpr("sample_id")
            .join(
                summarize(with_counts, ["sample_id"], logprobs=ordered_logprobs),
                "sample_id",
                "left",
            )
            .selectExpr("sample_id", "coalesce(logprobs, array()) AS token_logprobs")
        )


def bigram_scorer(samples: DataFrame) -> DataFrame:
    """Score the actual responses with a bigram model trained on the samples' expected responses and contexts."""
    model = BigramModel.learn(
        samples.selectExpr("explode(array(expected_response, context)) AS text")
    )
    return model.token_logprobs(samples, "actual_response")
