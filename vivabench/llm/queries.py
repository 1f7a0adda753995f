"""Queries that run the operators on a stored corpus. Each query is a function of ``(spark, data_dir)``.

``data_dir`` must contain the Parquet tables that the query reads: ``documents``, ``labels``, ``pages`` or
``embeddings``. Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from vivabench.llm.alignment import TokenAligner
from vivabench.llm.bpe import Vocabulary, encode_documents
from vivabench.llm.documents import coalesce_small_partitions
from vivabench.llm.exact_dedup import mark_exact_duplicates
from vivabench.llm.hard_negatives import NegativeMiner
from vivabench.llm.host_graph import link_duplicate_articles, extract_host_links
from vivabench.llm.jaccard import JaccardJoin
from vivabench.llm.mixing import round_robin_weights, plan_mix
from vivabench.llm.pii import DETECTORS, PiiSanitizer
from vivabench.llm.quality import QualityModel
from vivabench.llm.spelled_tokenizers import (
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
)
from vivabench.llm.token_files import read_token_files, write_token_files
from vivabench.llm.tokenizer_files import read_tokenizer
from vivabench.llm.toxicity import ToxicityModel
from vivabench.llm.url_filter import UrlFilter, create_rule_table
from vivabench.sources.tables import repartition_if_underutilized
from vivabench.storage import scratch

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
ANCHOR_FILTER = "vec_id % 50 = 0"

# Holdout predicates: these documents' labels are excluded from training so they can be used to measure accuracy.
QUALITY_HELD_OUT = "crc32(STRING(doc_id)) % 3 <=> 1"
TOXICITY_HELD_OUT = "crc32(STRING(doc_id)) % 5 <=> 0"

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_positive,
           list_inner_product(anchor.components, other.components)::BIGINT AS score
    FROM vectors AS anchor JOIN vectors AS other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scores WHERE is_positive
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positives.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positives.vec_id ORDER BY scores.score DESC, scores.vec_id))::INT
           AS rank,
       scores.vec_id AS negative_id, positives.score AS positive_score, scores.score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT scores.is_positive AND 100 * scores.score BETWEEN 50 * positives.score AND 95 * positives.score
QUALIFY rank <= 3
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning text tables that have too few row groups to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return (
        repartition_if_underutilized(df, df)
        if table_name in ("documents", "pages")
        else df
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's token count, SHA-256 hashes of its token ids and decoded text, and the token ids."""
    vocabulary = Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return encode_documents(
        docs.select("doc_id", "text"), vocabulary, decode_again=True
    ).selectExpr(
        "doc_id",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
        "token_ids",
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {TOXICITY_HELD_OUT}"
    )
    return ToxicityModel.fit(read_corpus_table(spark, data_dir), train_labels)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return encode_and_decode(read_corpus_table(spark, data_dir)).drop("token_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each document's contribution to a corpus-sized data mix, repeating each source at most three times."""
    mix_plan = plan_mix(
        read_corpus_table(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to binary shards with 0 as the end-of-document id, then read the shards back."""
    tokenizer = read_tokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    shard_dir = write_token_files(
        coalesce_small_partitions(read_corpus_table(spark, data_dir)),
        scratch(spark),
        tokenizer,
        end_id=0,
    )
    return read_token_files(spark, shard_dir).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir)
    model = QualityModel.fit(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(f"NOT {QUALITY_HELD_OUT}"),
    )
    return model.score(docs).selectExpr(
        "doc_id", f"{QUALITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and revealing terms, along with a hash of its sanitized text."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detected_spans = "filter(spans, span -> span.kind <> 'term')"
    count_exprs = [
        f"BIGINT(size(filter(spans, span -> span.kind = '{d.kind}'))) AS n_{d.kind}"
        for d in DETECTORS
    ]
    sanitized = PiiSanitizer().sanitize(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return sanitized.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans(detected_spans)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        "sha2(sanitized_text, 256) AS sanitized_sha256",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    components = JaccardJoin(width=3, threshold=0.9).groups(
        read_corpus_table(spark, data_dir)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark which document to keep in each group of exact duplicates."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on four fifths of the labels and score every document."""
    scored = fit_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id", f"{TOXICITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the three hardest negatives from all rows for every 50th embedding and each of its top five positives."""
    return NegativeMiner().mine(
        read_corpus_table(spark, data_dir, "embeddings"), ANCHOR_FILTER
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's links and duplicated content."""
    pages = read_corpus_table(spark, data_dir, "pages")
    links = extract_host_links(pages).union(link_duplicate_articles(pages))
    return (
        UrlFilter()
        .judge(
            pages.select("page_id", "url"), create_rule_table(spark, URL_RULES), links
        )
        .drop("url")
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, weighting the aligned pairs by corpus frequency."""
    byte_tokenizer = load_byte_level_tokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    aligner = TokenAligner(
        byte_tokenizer,
        load_sentencepiece_tokenizer(get_tokenizer_path("piece_bpe_32k.model")),
    )
    docs = coalesce_small_partitions(read_corpus_table(spark, data_dir)).select(
        "doc_id", "text"
    )
    digest = "IF(n_groups = 0, '', sha2(groups_text, 256)) AS groups_sha256"
    return aligner.score(docs, aligner.count_pairs(docs)).selectExpr(
        "* EXCEPT (text, groups_text)", digest
    )
