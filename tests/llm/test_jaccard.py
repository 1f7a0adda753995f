"""Test the Jaccard similarity join against a brute-force pairwise comparison of shingle sets."""

import hashlib
import random
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    documents,
    mutate_text,
    generate_text,
    add_colliding_columns,
)
from vivabench.llm import words
from vivabench.llm.jaccard import JaccardJoin
from vivabench.llm.prefix_blocks import profile_documents, build_prefix_blocks
from vivabench.llm.signature_tree import SignatureTree
from vivabench.llm.words import compute_shingle_sets


def shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(sets, threshold):
    for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2):
        if (
            left
            and threshold * len(left) <= len(right)
            and threshold * len(right) <= len(left)
        ):
            overlap = len(left & right)
            if overlap >= threshold * (len(left) + len(right) - overlap):
                yield left_id, right_id, overlap / (len(left) + len(right) - overlap)


def components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst, _ in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def to_sorted_arrays(sets):
    return [np.array(sorted(tokens), np.uint64) for tokens in sets]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 150)
    mutation_chain = [generate_text(rng, 100)]
    for _ in range(25):
        mutation_chain.append(mutate_text(rng, mutation_chain[-1], 1))
    numbered_words = [f"w{number}" for number in range(30)]
    long_text = generate_text(rng, 200_000)
    return [
        *EDGE_CASE_TEXTS * 2,
        *mutation_chain,
        *[base] * 40,
        *(mutate_text(rng, base, rng.randrange(1, 4)) for _ in range(70)),
        *(f"{passage} {generate_text(rng, rng.randrange(1, 40))}" for _ in range(40)),
        *(" ".join(numbered_words[:length]) for length in range(1, 30)),
        long_text,
        mutate_text(rng, long_text, 100),
    ]


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize("window_bytes", [700, 1 << 30])
def test_distinct_shingles_have_distinct_hashes(
    texts, monkeypatch, width, window_bytes
):
    monkeypatch.setattr(words, "WINDOW_BYTES", window_bytes)
    texts = [text or "" for text in texts[:-2]] + [
        "a\0",
        "a\0\0",
        "abcdefgh12345678",
        "12345678abcdefgh",
        "b a",
        "a b",
    ]
    actual = compute_shingle_sets(pa.array(["-", *texts])[1:], width)
    expected = [shingle_set(t, width) for t in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(np.unique(np.concatenate(actual))) == len(set().union(*expected))


@pytest.mark.parametrize(
    "families, threshold",
    [(1, "0.9"), (5, "0.5"), (5, "1"), (100, "0.8"), (100, "0.05")],
)
def test_signature_tree_finds_all_similar_pairs(families, threshold):
    rng, threshold = random.Random(families), Fraction(threshold)
    bases = [rng.sample(range(10_000), rng.randrange(1, 40)) for _ in range(families)]
    sets = [
        {t for t in rng.choice(bases) if rng.random() < 0.95} | {rng.randrange(3)}
        for _ in range(300)
    ]
    tree = SignatureTree(to_sorted_arrays(sets))
    expected = list(brute_force_similar_pairs(sets, threshold))
    assert (
        sorted(
            (*sorted(pair), similarity) for *pair, similarity in tree.links(threshold)
        )
        == expected
    )
    spanning_edges = list(tree.links(threshold, np.arange(len(sets))))
    assert components(len(sets), spanning_edges) == components(
        len(sets), expected
    ) and len(spanning_edges) < len(sets)


@pytest.mark.parametrize("own_tokens, links", [(1, 1999), (30, 0)])
def test_signature_tree_prunes_most_pairs_of_overlapping_sets(own_tokens, links):
    tree = SignatureTree(
        to_sorted_arrays(
            {*range(100), *range(100 * n, 100 * n + own_tokens)} for n in range(1, 2001)
        )
    )
    assert len(list(tree.links(Fraction(9, 10), np.arange(2000)))) == links
    assert tree.pairs_tested < 2000 * 1999 / 2 / 10


@pytest.mark.parametrize(
    "width, threshold, piece_bytes", [(3, 0.9, 20_000), (5, 0.8, 3 << 20)]
)
def test_groups_match_brute_force_connected_components(
    spark, texts, width, threshold, piece_bytes
):
    sets = [shingle_set(text, width) for text in texts]
    labels = components(
        len(sets), brute_force_similar_pairs(sets, Fraction(str(threshold)))
    )
    groups_df = JaccardJoin(width, threshold, piece_bytes).groups(
        documents(spark, texts)
    )
    assert_same_rows(
        groups_df.select(groups_df.columns[:4]),
        [
            (n, len(sets[n]), component_id, n == component_id)
            for n, component_id in enumerate(labels)
        ],
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts, as_if_large):
    distinct_texts = sorted(
        {text or "" for text in texts},
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in distinct_texts]
    expected = brute_force_similar_pairs(
        [shingle_set(text, 5) for text in distinct_texts], Fraction(4, 5)
    )
    members_df, edges_df = JaccardJoin(piece_bytes=30_000).links(
        documents(spark, texts)
    )
    assert_same_rows(
        edges_df,
        [
            (digests[left], digests[right], similarity)
            for left, right, similarity in expected
        ],
    )
    assert members_df.count() == len(texts)


def test_shared_boilerplate_creates_no_prefix_blocks(spark):
    rng = random.Random(0)
    boilerplate = generate_text(rng, 100)
    docs = documents(
        spark, [f"{generate_text(rng, 60)} {boilerplate}" for _ in range(200)]
    )
    assert build_prefix_blocks(
        profile_documents(docs, 5, Fraction(4, 5)), Fraction(4, 5)
    ).isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(1, 2)])
def test_pairs_at_threshold_share_block_when_differing_tokens_sort_first(
    spark, threshold
):
    texts = []
    for size in range(2, 300):
        shared_words = [f"{size}-{n}" for n in range(ceil(threshold * size))]
        extra_words = [
            f"longer-word-{size}-{n}" for n in range(len(shared_words), size)
        ]
        texts += [" ".join(shared_words) + " ", " ".join(shared_words + extra_words)]
    blocks_df = build_prefix_blocks(
        profile_documents(documents(spark, texts), 1, threshold), threshold
    )
    assert [
        block_size for _, block_size in blocks_df.groupBy("block").count().collect()
    ] == [2] * 298
    assert all(
        slack >= 0 for _, slack in blocks_df.groupBy("block").sum("slack").collect()
    )


def make_templated_pages(count, unique_word_count):
    """Build pages from a shared 92-word template followed by `unique_word_count(page)` page-specific words."""
    template = " ".join(f"w{n}" for n in range(92))
    return [
        " ".join(
            [template, *(f"own-{page}-{n}" for n in range(unique_word_count(page)))]
        )
        for page in range(count)
    ]


def test_templated_page_pairs_match_brute_force(spark):
    texts = make_templated_pages(150, lambda page: 1 + page % 13)
    index_by_digest = {
        hashlib.sha256(text.encode()).hexdigest(): n for n, text in enumerate(texts)
    }
    edges = (
        JaccardJoin(1, 0.9, piece_bytes=20_000)
        .links(documents(spark, texts))[1]
        .collect()
    )
    actual = sorted(
        (*sorted([index_by_digest[left], index_by_digest[right]]), similarity)
        for left, right, similarity in edges
    )
    assert actual == list(
        brute_force_similar_pairs(
            [shingle_set(text, 1) for text in texts], Fraction(9, 10)
        )
    )


def test_tile_rows_scale_linearly_with_templated_page_count(spark, monkeypatch):
    row_counts = []
    original_search = JaccardJoin._search
    monkeypatch.setattr(
        JaccardJoin,
        "_search",
        lambda *args: row_counts.append(args[1].count()) or original_search(*args),
    )
    texts = make_templated_pages(2000, lambda page: 0 if page == 0 else 8 + page % 5)
    groups_df = JaccardJoin(3, 0.9, piece_bytes=30_000).groups(documents(spark, texts))
    assert_same_rows(
        groups_df.select("doc_id", "component_id"),
        [(n, n if n % 5 > 2 else 0) for n in range(2000)],
    )
    assert sum(row_counts) < 5 * len(texts)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "A B"),
        (None, "a  b"),
        (7, "a b"),
        (5, "other"),
    ]
    rows += [(None, "no id"), (None, "NO ID")]
    rows += [(1, None), (2, ""), (2, "")]
    docs = add_colliding_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduped_df = JaccardJoin().drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_colliding_columns_preserved(collect_sorted_by_id(deduped_df))
    expected = [(5, "a b"), (5, "other"), (None, "no id"), (1, None), (2, "")]
    assert_same_rows(deduped_df.selectExpr("doc_id", "lower(text)"), expected)


def test_empty_table(spark):
    assert JaccardJoin().drop_near_duplicates(documents(spark, [])).collect() == []
