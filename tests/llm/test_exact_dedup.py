"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    documents,
    add_colliding_columns,
)
from vivabench.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates


def brute_force_dedup(texts, ids):
    ids_by_text = defaultdict(list)
    for text, doc_id in zip(texts, ids):
        ids_by_text[text or ""].append(doc_id)
    for text, member_ids in ids_by_text.items():
        keep_id = max(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )
        for doc_id in member_ids:
            yield doc_id, keep_id, len(member_ids), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    long_text = "long " * 400_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é",
        "é",
        long_text + "a",
        long_text + "b",
        long_text + "a",
        *["hot"] * 150,
    ]
    texts += [f"text {rng.randrange(200)}" for _ in range(300)]
    edge_case_rows = [
        (None, "hot"),
        (None, "no id"),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
        (900, "same id"),
    ]
    ids, texts = zip(
        *zip(rng.sample(range(-9, 800), len(texts)), texts), *edge_case_rows
    )
    return texts, ids


@pytest.mark.parametrize("digest_bits", [64, 7, 1])
def test_groups_by_text_despite_hash_collisions(
    spark, corpus, as_if_large, digest_bits
):
    marked_df = mark_exact_duplicates(
        add_colliding_columns(documents(spark, *corpus)),
        salts=2,
        digest_bits=digest_bits,
    )
    assert_same_rows(marked_df, brute_force_dedup(*corpus))


def test_keeps_one_complete_row_per_text(spark, corpus, as_if_large):
    docs = add_colliding_columns(documents(spark, *corpus))
    deduped_df = drop_exact_duplicates(docs)
    rows = collect_sorted_by_id(deduped_df)
    assert deduped_df.dtypes == docs.dtypes
    assert_colliding_columns_preserved(rows)
    expected = {
        (keep_id, digest) for _, keep_id, _, _, digest in brute_force_dedup(*corpus)
    }
    assert len(rows) == len(expected)
    assert {
        (row["doc_id"], hashlib.sha256((row["text"] or "").encode()).hexdigest())
        for row in rows
    } == expected


def test_deduplicates_on_normalized_text(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, ["One", " one ", "two"]), "lower(trim(text))"
    )
    assert [row["text"] for row in collect_sorted_by_id(deduped_df)] == [" one ", "two"]


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
