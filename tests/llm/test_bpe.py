"""Test byte-level BPE against tiktoken, and the streaming decoder against Python's UTF-8 decoder."""

import base64
import gc
import itertools
import random
import string
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_colliding_columns,
)
from vivabench.llm import word_cache
from vivabench.llm.bpe import (
    Decoder,
    Encoder,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from vivabench.llm.bpe_transducer import BpeTransducer
from vivabench.llm.queries import get_tokenizer_path
from vivabench.llm.utf8 import Utf8StreamDecoder
from vivabench.llm.word_cache import WordCache

EDGE_CASE_CHARACTERS = "  \n\t'stlre aZé日1².,!  　\x1c\x85 ¡—👍"


def make_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )


def generate_edge_case_texts(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_CHARACTERS, k=rng.randrange(30)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name, options",
    [
        ("byte_bpe_50k", {}),
        ("byte_bpe_multi_50k", {}),
        ("byte_bpe_50k", {"pattern": r"\p{N}{1,3}|[^\p{N}]+"}),
        ("byte_bpe_50k", {"pattern": r"( ?)(\S+)|\s"}),
    ],
)
def test_token_ids_match_tiktoken(name, options):
    vocabulary = Vocabulary.read(get_tokenizer_path(f"{name}.tiktoken"), **options)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(random.Random(0), 2000),
        "=" * 1001,
        "ab" * 700,
        *generate_edge_case_texts(3000),
    ]
    actual = Encoder(vocabulary).encode(pa.array(texts)).to_pylist()
    assert actual == make_tiktoken_encoding(vocabulary).encode_ordinary_batch(texts)


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_random_ranks_and_cache_eviction(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token)
        for length in range(2, 6)
        for token in itertools.product(b"ab", repeat=length)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *rng.sample(multibyte_tokens, 30)]
        )
    }
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    transducer = BpeTransducer(ranks, max_bytes=rng.choice([1, 300, 400_000]))
    for count in (0, 1, 50, 100):
        pieces = [
            "".join(rng.choices("ab", k=rng.randrange(rng.choice([6, 40, 150]))))
            for _ in range(count)
        ]
        actual = transducer.encode([piece.encode() for piece in pieces])
        assert actual.to_pylist() == reference.encode_ordinary_batch(pieces)


def test_lookahead_is_bounded_for_long_input(vocabulary):
    transducer = BpeTransducer(vocabulary.ranks())
    transducer.encode([b"thereon" * 50_000])
    assert transducer.lookahead < 20


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_streaming_utf8_decode_matches_builtin_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.finish()]) == b"".join(
        chunks
    ).decode(errors="replace")


def test_decoder_emits_character_on_final_byte(vocabulary):
    ids = [
        [token_id]
        for token_id in map(
            vocabulary.ranks().get, (bytes([b]) for b in "a👍é".encode())
        )
    ]
    assert list(Decoder(vocabulary).stream(ids)) == ["a", "", "", "", "👍", "", "é", ""]
    assert list(Decoder(vocabulary).stream(ids[:3])) == ["a", "", "", "�"]


def test_edge_case_documents_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 250_000),
        "twice",
        "twice",
    ]
    docs = add_colliding_columns(
        documents(
            spark, texts, [None, *range(len(texts) - 2), len(texts) - 3], partitions=2
        )
    )
    rows = collect_sorted_by_id(
        decode_documents(encode_documents(docs, vocabulary), vocabulary)
    )
    texts = [text or "" for text in texts]
    assert [row["token_ids"] for row in rows] == make_tiktoken_encoding(
        vocabulary
    ).encode_ordinary_batch(texts)
    assert [row["decoded_text"] for row in rows] == texts
    assert_colliding_columns_preserved(rows, "token_ids")
    assert (
        collect_sorted_by_id(encode_documents(docs, vocabulary, decode_again=True))
        == rows
    )


def test_decode_handles_unknown_ids_and_empty_tables(spark, vocabulary):
    ids_df = frame(
        spark,
        [(0, None), (1, []), (2, [64, None, -5, 10**6, 64])],
        "doc_id BIGINT, token_ids ARRAY<INT>",
    )
    assert [
        row["decoded_text"]
        for row in collect_sorted_by_id(decode_documents(ids_df, vocabulary))
    ] == ["", "", "a���a"]
    assert (
        decode_documents(
            encode_documents(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_word_cache_encodes_correctly_after_eviction(vocabulary):
    reference_encode = make_tiktoken_encoding(vocabulary).encode_ordinary_batch
    cache = WordCache(
        lambda words: pa.array(
            reference_encode(words.to_pylist()), pa.list_(pa.int32())
        ),
        max_bytes=2000,
    )
    for texts in itertools.batched(generate_edge_case_texts(200), 10):
        assert cache.encode(pa.array(texts)).to_pylist() == reference_encode(texts)


@pytest.mark.parametrize("window", [1, 2, 7, 1000])
def test_encoding_is_independent_of_window_size_and_adjacent_texts(monkeypatch, window):
    multibyte_tokens = [
        bytes(ngram)
        for length in (2, 3)
        for ngram in itertools.product(b" \na", repeat=length)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    vocabulary = Vocabulary(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = [
        "",
        "a  ",
        "a",
        "",
        "\n ",
        "b",
        " ",
        "aaaaaaaaaaaa",
        *generate_edge_case_texts(60),
        "",
    ]
    monkeypatch.setattr(word_cache, "_WINDOW_BYTES", window)
    assert Encoder(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == make_tiktoken_encoding(vocabulary).encode_ordinary_batch(texts)


def test_encoder_respects_memory_budget_and_is_freed_without_gc(vocabulary):
    rng, budget = random.Random(0), 2 << 20
    batches = [
        pa.array(["".join(rng.choices(string.ascii_lowercase + "    ", k=5000))])
        for _ in range(16)
    ]
    gc.disable()
    tracemalloc.start()
    try:
        encoder, sizes = Encoder(vocabulary, budget), []
        encoder.encode(batches[0])
        baseline_bytes = tracemalloc.get_traced_memory()[0]
        for batch in batches:
            encoder.encode(batch)
            sizes.append(encoder.nbytes)
        assert max(sizes) < 1.1 * budget and sizes != sorted(sizes)
        assert (
            baseline_bytes < 16 << 20
            and tracemalloc.get_traced_memory()[0] - baseline_bytes < 2 * budget
        )
        del encoder
        assert tracemalloc.get_traced_memory()[0] < 2 << 20
    finally:
        tracemalloc.stop()
        gc.enable()


def test_vocabulary_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(str(tmp_path / "ranks"))
