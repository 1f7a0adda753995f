"""Texts that exceed a model's input limit are scored without truncation. All texts are synthetic."""

import hashlib
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import frame
from vivabench.models.offline import CODE_POINT_EMBEDDER, WORD_LENGTH_SCORER
from vivabench.models.windows import WindowSplitter
from vivabench.storage import Folder

LONG_TEXT = " ".join(
    "ñé👍abc"[: random.Random(seed).randrange(1, 7)] for seed in range(500)
)

pytestmark = pytest.mark.usefixtures("few_tasks")


@given(st.text("ab é👍\n", max_size=80), st.integers(4, 30), st.integers(0, 26))
@settings(max_examples=500, deadline=None, database=None)
def test_windows_respect_byte_limit_and_reconstruct_text(text, max_bytes, overlap):
    splitter = WindowSplitter(max_bytes, min(overlap, max_bytes - 4))
    reconstructed = ""
    for context, new_text in splitter.cut(text):
        assert (
            new_text
            and reconstructed.endswith(context)
            and len(context.encode()) <= splitter.overlap_bytes
        )
        assert len((context + new_text).encode()) <= max_bytes
        reconstructed += new_text
    assert reconstructed == text


def make_size_limited_model(model, calls, **overrides):
    """Wrap the model with limits of 200 bytes per text and 500 bytes per batch.

    Batches containing "poison" always fail if they have multiple texts, and otherwise fail only the first time.
    """

    def call_with_limits(texts):
        sizes = [len(text.encode()) for text in texts]
        assert max(sizes) <= 200 and sum(sizes) <= 500
        if any("poison" in text for text in texts) and (
            len(texts) > 1 or calls.note("poison") == 1
        ):
            raise ValueError
        calls.note(len(texts))
        return model.call(texts)

    return replace(
        model,
        call=call_with_limits,
        batch_bytes=500,
        outages=(AssertionError,),
        **overrides,
    )


def results(spark, model, texts, folder):
    rows = model.run(
        frame(spark, zip(texts), "text STRING"), Folder(spark, folder)
    ).collect()
    results_by_key = {
        bytes(row.text_key): row.error_text or row.numbers for row in rows
    }
    assert len(results_by_key) == len(rows)
    return [results_by_key[hashlib.sha256(text.encode()).digest()] for text in texts]


def test_each_token_of_long_text_is_scored_exactly_once(spark, tmp_path, calls):
    texts = ["short one", LONG_TEXT, LONG_TEXT, f"a{' ' * 1000}b"]
    assert results(
        spark, make_size_limited_model(WORD_LENGTH_SCORER, calls), texts[1:2], tmp_path
    ) == ["AssertionError"]
    scorer = make_size_limited_model(
        WORD_LENGTH_SCORER, calls, windows=WindowSplitter(200, 40, per_token=True)
    )
    assert results(spark, scorer, texts, tmp_path) == WORD_LENGTH_SCORER.call(texts)


def test_embeddings_are_averaged_and_rerun_retries_only_failed_window(
    spark, tmp_path, calls
):
    embedder = make_size_limited_model(
        CODE_POINT_EMBEDDER, calls, windows=WindowSplitter(200, 40)
    )
    text = f"poison {LONG_TEXT}"
    assert results(spark, embedder, [text], tmp_path) == ["ValueError"]
    prior_call_count = len(calls.made())
    [vector] = results(spark, embedder, [text], tmp_path)
    assert calls.made()[prior_call_count:] == ["poison", 1]

    windows = list(embedder.windows.cut(text))
    vectors = CODE_POINT_EMBEDDER.call(list(map("".join, windows)))
    weights = [len(new_text) for _, new_text in windows]
    assert vector == pytest.approx(np.average(vectors, axis=0, weights=weights))
    assert vector @ CODE_POINT_EMBEDDER.call([text])[0] / np.linalg.norm(vector) > 0.999
