"""Test token alignment against a reference that encodes whole texts with both libraries and aligns byte by byte."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.llm.test_bpe import generate_edge_case_texts
from vivabench.llm import alignment, spelled_tokenizers, token_groups
from vivabench.llm.alignment import TokenAligner
from vivabench.llm.bpe import Vocabulary
from vivabench.llm.queries import get_tokenizer_path
from vivabench.llm.spelled_tokenizers import (
    SpelledTokenizer,
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
)

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
METRIC_COLUMNS = "n_a n_b n_groups n_links n_best count_sum groups_text".split()
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a \u2581 b",
    "<s> </s> <unk> <0x41>",
    "ends in a space ",
    "=" * 999,
    " " * 40,
    "same",
    "same",
]


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(get_tokenizer_path(A_FILE))
    b_tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(B_FILE))
    a_tokenizer.encode_special_tokens = True
    a_bytes = {
        rank: token
        for token, rank in Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))
        .ranks()
        .items()
    }
    pieces = enumerate(map(b_tokenizer.id_to_piece, range(b_tokenizer.vocab_size())))
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )
        for token_id, piece in pieces
    ]
    return a_tokenizer, b_tokenizer, a_bytes, b_bytes


@cache
def aligned(text):
    """Return the reference alignment: groups as pairs of ID lists, links as index pairs, and each link's token IDs."""
    a_tokenizer, b_tokenizer, a_bytes, b_bytes = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    token_bytes = [a_bytes[token_id] for token_id in a_ids], [
        b_bytes[token_id] for token_id in b_ids
    ]
    if not text or {b"".join(tokens) for tokens in token_bytes} != {
        f" {text}".encode()
    }:
        return [], [], []
    byte_to_token = [
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in token_bytes
    ]
    links = sorted(set(zip(*byte_to_token)))
    shared_ends = sorted(
        set(accumulate(map(len, token_bytes[0])))
        & set(accumulate(map(len, token_bytes[1])))
    )
    boundaries = [
        (0, 0),
        *(
            (byte_to_token[0][end - 1] + 1, byte_to_token[1][end - 1] + 1)
            for end in shared_ends
        ),
    ]
    groups = [
        (a_ids[a_start:a_end], b_ids[b_start:b_end])
        for (a_start, b_start), (a_end, b_end) in pairwise(boundaries)
    ]
    return groups, links, [(a_ids[i], b_ids[j]) for i, j in links]


def count_token_pairs(texts):
    counts = Counter(pair for text in texts for pair in aligned(text)[2])
    max_counts = Counter()
    for (_, b_id), link_count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], link_count)
    return {
        pair: (link_count, link_count == max_counts[pair[1]])
        for pair, link_count in counts.items()
    }


def compute_expected_metrics(text, pair_counts):
    groups, links, pairs = aligned(text)
    token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
    pair_totals = [
        sum(pair_counts.get(pair, (0, False))[field_index] for pair in pairs)
        for field_index in (1, 0)
    ]
    groups_text = ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )
    return *token_counts, len(groups), len(links), *pair_totals, groups_text


def plain(row):
    return [tuple(group.values()) for group in row["groups"]], [
        tuple(link.values()) for link in row["links"]
    ]


@pytest.fixture(scope="module")
def tokenizers():
    return load_byte_level_tokenizer(
        get_tokenizer_path(A_FILE)
    ), load_sentencepiece_tokenizer(get_tokenizer_path(B_FILE))


@pytest.mark.parametrize("window", [1, 5, 1 << 16])
def test_alignment_is_independent_of_window_size(tokenizers, monkeypatch, window):
    monkeypatch.setattr(token_groups, "_WINDOW_BYTES", window)
    texts = [*TEXTS, *generate_edge_case_texts(3000 if window > 5 else 100)]
    task_tokenizers = alignment._TaskTokenizers(*tokenizers)
    prefixed_texts = pa.array([f" {text}" if text else "" for text in texts])
    assert list(map(plain, task_tokenizers.align(prefixed_texts).to_pylist())) == [
        aligned(text)[:2] for text in texts
    ]
    dummy_lookup = alignment._PairLookup.of(
        pa.table({"pair": [0], "links": [0], "is_best": [False]})
    )
    assert [
        tuple(row.values())
        for row in task_tokenizers.score(prefixed_texts, dummy_lookup).to_pylist()
    ] == [compute_expected_metrics(text, {}) for text in texts]


@pytest.mark.parametrize("at_once", [1, 2, 7, 1000])
def test_detects_decode_mismatch_per_text_for_any_chunk_size(monkeypatch, at_once):
    monkeypatch.setattr(spelled_tokenizers, "_TOKENS_SPELLED_AT_ONCE", at_once)
    rng = random.Random(at_once)
    vocab = ["a", "b", "ab", "bba", ""]
    tokenizer = SpelledTokenizer(None, pa.array(vocab, pa.binary()))
    for _ in range(200):
        id_lists = [
            rng.choices(range(5), k=rng.choice([0, 1, 3, 12]))
            for _ in range(rng.randrange(1, 6))
        ]
        decoded_texts = [
            "".join(vocab[token_id] for token_id in ids) for ids in id_lists
        ]
        # Mutate some texts so that the decoded tokens are longer, shorter or different in content.
        texts = [
            rng.choice([text, text, text + "a", text[1:], text[:-1], text[::-1], ""])
            for text in decoded_texts
        ]
        matches = tokenizer.spells(
            pa.array(id_lists, pa.list_(pa.int32())), pa.array(["before", *texts])[1:]
        )
        assert matches.tolist() == [
            text == decoded for text, decoded in zip(texts, decoded_texts)
        ]


@pytest.mark.parametrize("max_broadcast_pairs", [0, 10**6])
def test_edge_case_scores_match_reference_with_broadcast_or_join(
    spark, as_if_large, tokenizers, max_broadcast_pairs
):
    texts = [
        *TEXTS,
        generate_text(random.Random(0), 120_000),
        *["a much copied text"] * 30,
    ]
    docs_df = add_colliding_columns(
        documents(
            spark, [*texts, "qzx unseen"], [None, *range(len(texts))], partitions=2
        )
    )
    aligner = TokenAligner(*tokenizers, max_broadcast_pairs)
    pair_counts = count_token_pairs(texts)
    pairs_df = aligner.count_pairs(docs_df.filter("NOT text <=> 'qzx unseen'"))
    assert_same_rows(pairs_df, [(*pair, *stats) for pair, stats in pair_counts.items()])
    rows = collect_sorted_by_id(
        aligner.score(
            docs_df.selectExpr("*", "'x' AS n_best", "'found' AS found"), pairs_df
        )
    )
    assert [tuple(map(row.get, METRIC_COLUMNS)) for row in rows] == [
        compute_expected_metrics(text, pair_counts) for text in [*texts, "qzx unseen"]
    ]
    assert_colliding_columns_preserved(rows)


def test_align_matches_reference_and_handles_empty_input(spark, tokenizers):
    aligner = TokenAligner(*tokenizers)
    empty_df = documents(spark, [])
    rows = collect_sorted_by_id(
        aligner.align(add_colliding_columns(documents(spark, TEXTS, partitions=2)))
    )
    assert list(map(plain, rows)) == [aligned(text)[:2] for text in TEXTS]
    assert_colliding_columns_preserved(rows)
    assert plain(collect_sorted_by_id(aligner.align(documents(spark, [None])))[0]) == (
        [],
        [],
    )
    assert (
        aligner.align(empty_df).collect()
        == aligner.score(empty_df, aligner.count_pairs(empty_df)).collect()
        == []
    )
