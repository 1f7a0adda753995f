"""Tests for the corpus queries and pipeline against the provided test tables."""

import hashlib
import zlib
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, get_test_data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    documents,
    add_colliding_columns,
)
from tests.llm.test_alignment import (
    compute_expected_metrics,
    libraries,
    count_token_pairs,
)
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_jaccard import brute_force_similar_pairs, components, shingle_set
from tests.llm.test_pii import RULES, find_expected_pii_spans
from tests.llm.test_url_filter import classify_by_scores, match_url_rule
from vivabench.llm import queries
from vivabench.llm.bpe import Vocabulary
from vivabench.storage import freeing_scratch, materialize, scratch


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    table = pq.read_table(f"{get_test_data_dir()}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def test_bpe_round_trip(spark, texts):
    encode = make_tiktoken_encoding(
        Vocabulary.read(queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))
    ).encode_ordinary
    token_ids = {doc_id: encode(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(" ".join(map(str, token_ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, get_test_data_dir()), expected)


@pytest.mark.parametrize(
    "query, table, sql",
    [
        (queries.exact_copies, "documents", queries.EXACT_DUPLICATES_SQL),
        (queries.hard_negatives, "embeddings", queries.HARD_NEGATIVES_SQL),
    ],
    ids=["exact_copies", "hard_negatives"],
)
def test_queries_match_reference_sql(spark, query, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{get_test_data_dir()}/{table}.parquet").create_view(
            table
        )
        assert_same_rows(
            query(spark, get_test_data_dir()), connection.sql(sql).fetchall()
        )


def test_token_alignment(spark, texts):
    pair_counts = count_token_pairs(texts.values())
    rows = [
        (doc_id, *compute_expected_metrics(text, pair_counts))
        for doc_id, text in texts.items()
    ]
    expected = [(*values, groups and sha256(groups)) for *values, groups in rows]
    assert_same_rows(queries.token_alignment(spark, get_test_data_dir()), expected)


def test_url_verdicts(spark):
    pages = (
        pq.read_table(f"{get_test_data_dir()}/pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    for page, row in zip(
        pages,
        sorted(queries.url_verdicts(spark, get_test_data_dir()).collect()),
        strict=True,
    ):
        verdict = queries.URL_RULES.get(
            row.rule, classify_by_scores(row.trust, row.distrust)
        )
        assert row[:5] == (
            page["page_id"],
            *match_url_rule(page["url"], queries.URL_RULES),
            verdict,
        )


def test_token_file_round_trip(spark, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*libraries()[0].encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    actual_df = queries.token_file_round_trip(spark, get_test_data_dir())
    assert_same_rows(
        actual_df.select("doc_id", "start", "n_tokens", "ids_crc32"), expected
    )


def test_source_mix(spark, texts):
    sources = (
        pq.read_table(f"{get_test_data_dir()}/documents.parquet")
        .sort_by("doc_id")["source"]
        .to_pylist()
    )
    rows = collect_sorted_by_id(queries.source_mix(spark, get_test_data_dir()))
    sizes = Counter()
    sampled_sizes = Counter()
    for row, text, source in zip(rows, texts.values(), sources, strict=True):
        assert (
            row["size"] == len(text.encode().split())
            and row["taken"] <= 3 * row["size"]
        )
        sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    low, high = 0, sizes.total()
    for _ in range(100):
        targets = {
            source: min(weights[source] * (low + high) / 2, 3 * size)
            for source, size in sizes.items()
        }
        low, high = (
            (low, (low + high) / 2)
            if sum(targets.values()) > sizes.total()
            else ((low + high) / 2, high)
        )
    for row, source in zip(rows, sources):
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= max(row["size"] for row in rows) / 2
        for source in sizes
    )


def test_jaccard_components(spark, texts):
    doc_ids = list(texts)
    shingle_sets = [set(map(hash, shingle_set(text, 3))) for text in texts.values()]
    labels = components(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, Fraction(9, 10))
    )
    expected = [
        (doc_id, len(shingles), doc_ids[label])
        for doc_id, shingles, label in zip(doc_ids, shingle_sets, labels)
    ]
    assert_same_rows(queries.jaccard_components(spark, get_test_data_dir()), expected)


def test_personal_data(spark, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data(spark, get_test_data_dir())),
        texts.values(),
        strict=True,
    ):
        spans = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in find_expected_pii_spans(text)
        ]
        assert row["base_sha256"] == sha256(",".join(spans))
        assert [row[f"n_{pii_type}"] for pii_type in RULES] == [
            sum(span.startswith(pii_type) for span in spans) for pii_type in RULES
        ]
        assert set(spans) <= set(row["spans"].split(",")) and (
            row["sanitized_sha256"] == sha256(text)
        ) == (not spans)


@pytest.mark.parametrize(
    "query, column, modulus, remainder",
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_per_class_recall_on_holdout_set(spark, query, column, modulus, remainder):
    labels = pq.read_table(f"{get_test_data_dir('sf0.1')}/labels.parquet")
    scored = (
        query(spark, get_test_data_dir("sf0.1"))
        .toArrow()
        .join(labels, "doc_id", join_type="inner")
        .to_pandas()
    )
    assert all(
        scored.held_out
        == [
            zlib.crc32(b"%d" % doc_id) % modulus == remainder
            for doc_id in scored.doc_id
        ]
    )
    for label, rows in scored[scored.held_out].groupby(column):
        assert np.mean(rows.predicted == label) >= 0.93


def test_pipeline_stages_on_edge_case_documents(spark, texts):
    # The insults are synthetic test data.
    clean_words = max(texts.values(), key=len).replace("\n", " ").split(" ")[:60]
    base_text = " ".join(f"{word}{i}" for i, word in enumerate(clean_words * 5))
    rows = {
        -1: f"{base_text[:900]} stupid idiot moron loser scum",
        -2: base_text,
        -3: base_text,
        -4: f"{base_text} more",
        None: "no id",
    }
    rows |= {**dict(enumerate(EDGE_CASE_TEXTS)), 50: "very long " * 150_000}
    docs_df = add_colliding_columns(
        documents(spark, [*rows.values()] * 2, [*rows] * 2, ["a", None] * len(rows))
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        assert_colliding_columns_preserved(collect_sorted_by_id(docs_df))
        docs_df = materialize(stage(spark, docs_df, get_test_data_dir()))
        ids_by_stage[name] = [
            row["doc_id"] for row in collect_sorted_by_id(docs_df.select("doc_id"))
        ]
    assert (
        set(rows) - set(ids_by_stage["toxicity"]) == {-1}
        and len(ids_by_stage["toxicity"]) == 2 * len(rows) - 2
    )
    assert ids_by_stage["exact_dedup"] == [
        None,
        -4,
        -2,
        *range(1, len(EDGE_CASE_TEXTS)),
        50,
    ]
    assert set(ids_by_stage["exact_dedup"]) - set(ids_by_stage["jaccard_join"]) == {
        -2,
        EDGE_CASE_TEXTS.index("Two\tWORDS"),
    }
    assert ids_by_stage["bpe"] == ids_by_stage["mixing"] != ids_by_stage["jaccard_join"]


def test_pipeline_on_empty_tables_leaves_only_stage_outputs(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{get_test_data_dir()}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    with freeing_scratch(spark):
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
        assert {table.name for table in scratch(spark).parent.matching("*/*")} == dict(
            corpus_pipeline.STAGES
        ).keys()
