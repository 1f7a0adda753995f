"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed to Parquet and read back as the next stage's
input, so losing an executor requires recomputing at most part of one stage. All stages but the last preserve the input
schema, including any extra columns, regardless of their names. Every stage treats null text as an empty string,
processes texts without truncation, and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from vivabench.llm.exact_dedup import drop_exact_duplicates
from vivabench.llm.jaccard import JaccardJoin
from vivabench.llm.mixing import round_robin_weights, mix_documents
from vivabench.llm.queries import (
    SOURCE_WEIGHTS,
    encode_and_decode,
    fit_toxicity_model,
    read_corpus_table,
)
from vivabench.storage import freeing_scratch, scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Identical texts get the same prediction.
    """
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null ids rank last and identical rows count as one."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each cluster.

    Texts are linked when the Jaccard similarity of their five-word shingles is at least 0.8. Null ids rank last,
    identical rows count as one, and a text with no words forms its own cluster.
    """
    return JaccardJoin(width=5, threshold=0.8).drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source, assigning weights 1, 2 and 3 round-robin to the sources (including null).

    Each document appears at most three times, and identical rows are sampled the same number of times.
    """
    return mix_documents(docs, round_robin_weights(SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row, with its token ids and a digest of the decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` of the folder, storing each result under ``spark.checkpoint.dir``.

    A stage's working tables are removed as soon as its result is stored.
    """
    docs = read_corpus_table(spark, sf_dir)
    checkpoint_dir = scratch(spark)
    for name, stage in STAGES:
        with freeing_scratch(spark):
            docs = (checkpoint_dir / name).write(stage(spark, docs, sf_dir))
    return docs
