"""Tests for binary token shards: lossless round trips, file layout and token ID parity with the tokenizers library."""

import json
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.llm.test_bpe import generate_edge_case_texts
from vivabench.llm import varbytes
from vivabench.llm.queries import get_tokenizer_path
from vivabench.llm.token_files import read_token_files, write_token_files
from vivabench.llm.tokenizer_files import read_tokenizer
from vivabench.llm.words import flatten_bytes

TOKEN_IDS_SCHEMA = "doc_id BIGINT, token_ids ARRAY<INT>"


@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1])
        ),
        min_size=1,
    )
)
@settings(deadline=None, database=None)
def test_varbyte_round_trip(id_lists):
    values = np.array(sum(id_lists, []), np.uint32)
    counts = np.array(list(map(len, id_lists)))
    control, data = varbytes.encode(values, counts)
    assert (
        varbytes.decode(
            flatten_bytes(control)[0], flatten_bytes(data)[0], counts
        ).tolist()
        == values.tolist()
    )


def test_varbyte_encoding_matches_expected_bytes():
    control, data = varbytes.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]


@pytest.mark.parametrize(
    "name, special_as_text",
    [("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def test_token_ids_match_reference_tokenizer(name, special_as_text):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(f"{name}.json"))
    reference_tokenizer.encode_special_tokens = special_as_text
    texts = [*EDGE_CASE_TEXTS[1:], *generate_edge_case_texts(3000)]
    actual = read_tokenizer(get_tokenizer_path(f"{name}.json"), special_as_text)()(
        pa.array(texts)
    )
    assert actual.to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_documents_round_trip_in_order_across_shards(spark, tmp_path):
    rng = random.Random(0)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        *(generate_text(rng, 30) for _ in range(40)),
    ]
    doc_ids = [None, -(2**63), 2**63 - 1, *rng.sample(range(1000), len(texts) - 3)]
    docs_df = add_colliding_columns(
        documents(spark, [*texts, texts[-1]], [*doc_ids, doc_ids[-1]])
    )
    run_dir = write_token_files(
        docs_df,
        str(tmp_path),
        read_tokenizer(tokenizer_path),
        end_id=0,
        min_shard_tokens=1000,
    )
    assert len(list(Path(run_dir.path).glob("*.control"))) == 3

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_docs = sorted(
        [*zip(doc_ids, texts), (doc_ids[-1], texts[-1])],
        key=lambda row: (row[0] is not None, row[0]),
    )
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in sorted_docs
    ]
    assert read_token_files(spark, str(tmp_path)).toArrow().sort_by(
        "start"
    ).to_pydict() == {
        "doc_id": [doc_id for doc_id, _ in sorted_docs],
        "start": list(accumulate(map(len, expected), initial=0))[:-1],
        "n_tokens": list(map(len, expected)),
        "ids_crc32": [
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
            for token_ids in expected
        ],
        "token_ids": expected,
    }
    token_counts = Counter(token for token_ids in expected for token in token_ids)
    assert np.fromfile(f"{run_dir}/ranks.u32", "<u4").tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert (
        sum(file.stat().st_size for file in Path(run_dir.path).glob("*.data"))
        < 1.05 * token_counts.total()
    )


def test_shards_are_sized_by_token_count_with_skewed_document_lengths(spark, tmp_path):
    rows = [
        (doc_id, [doc_id] * (500 if 100 <= doc_id < 140 else 1))
        for doc_id in range(200)
    ]
    run_dir = write_token_files(
        frame(spark, rows, TOKEN_IDS_SCHEMA), str(tmp_path), max_shard_tokens=2000
    )
    shard_sizes = [
        shard["n_tokens"]
        for shard in json.loads(Path(run_dir.path, "manifest.json").read_text())[
            "shards"
        ]
    ]
    assert max(shard_sizes) <= 2000 + 500 and len(shard_sizes) <= 2 * (
        1 + sum(shard_sizes) // 2000
    )
    assert (
        read_token_files(spark, run_dir)
        .orderBy("start")
        .select("doc_id", "token_ids")
        .collect()
        == rows
    )


def test_pretokenized_input_rerun_and_corruption_detection(spark, tmp_path):
    write_token_files(frame(spark, [], TOKEN_IDS_SCHEMA), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    run_dir = write_token_files(
        frame(spark, [(3, [7, 70_000, 7]), (1, None), (2, [])], TOKEN_IDS_SCHEMA),
        str(tmp_path),
    )
    actual = (
        read_token_files(spark, str(tmp_path))
        .select("doc_id", "start", "token_ids")
        .collect()
    )
    assert sorted(actual) == [(1, 0, []), (2, 0, []), (3, 0, [7, 70_000, 7])]

    # Deliberately corrupt the shard.
    next(Path(run_dir.path).glob("*.data")).write_bytes(bytes(4))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, run_dir).collect()


def test_invalid_token_id_fails_without_writing_manifest(spark, tmp_path):
    with pytest.raises(PythonException, match="must lie between"):
        write_token_files(
            frame(spark, [(1, [5, None])], TOKEN_IDS_SCHEMA), str(tmp_path)
        )
    assert not list(tmp_path.rglob("manifest.json"))
