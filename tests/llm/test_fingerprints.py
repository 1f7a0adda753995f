"""Test bottom-k sketch estimates against exact metrics computed from shingle sets."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    documents,
    mutate_text,
    generate_text,
    add_colliding_columns,
)
from tests.llm.test_jaccard import shingle_set
from vivabench.llm.fingerprints import BottomKSketcher, sketch_to_hex, sketch_from_hex


def estimate_overlap_metrics(spark, sketcher, pairs):
    pairs_df = frame(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id BIGINT, one STRING, other STRING",
    )
    pairs_df = pairs_df.select(
        "doc_id",
        *(sketcher.sketch(F.col(name)).alias(name) for name in ("one", "other")),
    )
    left, right = F.col("one"), F.col("other")
    metric_cols = [
        sketcher.resemblance(left, right),
        sketcher.containment(left, right),
        sketcher.distinct_count(left),
    ]
    return [
        row[1:] for row in sorted(pairs_df.select("doc_id", *metric_cols).collect())
    ]


def compute_exact_overlap_metrics(left, right):
    left, right = (
        shingle_set(re.sub("[日本語のテキスト]", r" \g<0> ", text or ""), 5)
        for text in (left, right)
    )
    overlap = len(left & right)
    return (
        overlap / len(left | right) if left | right else 1,
        overlap / len(left) if left else 1,
        len(left),
    )


def test_short_text_estimates_are_exact(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        base := generate_text(rng, 100),
        mutate_text(rng, base, 3),
        base[:200],
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert estimate_overlap_metrics(spark, BottomKSketcher(), pairs) == [
        pytest.approx(compute_exact_overlap_metrics(*pair)) for pair in pairs
    ]


def test_long_text_estimates_are_within_four_standard_errors(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, num_words) for num_words in (400, 3000, 3000, 200_000)]
    pairs = [
        (variant, text)
        for text in texts
        for variant in (
            mutate_text(rng, text, len(text) // 100),
            text[: len(text) // 2],
        )
    ]
    for pair, (resemblance, containment, count) in zip(
        pairs, estimate_overlap_metrics(spark, BottomKSketcher(k=256), pairs)
    ):
        true_resemblance, true_containment, true_count = compute_exact_overlap_metrics(
            *pair
        )
        assert (resemblance, containment) == pytest.approx(
            (true_resemblance, true_containment), abs=4 * 0.5 / 16
        )
        assert count == pytest.approx(true_count, rel=4 / 16)


def test_cjk_text_is_shingled_by_character(spark):
    rng = random.Random(0)
    text, unrelated = (
        "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(4000))
        for _ in range(2)
    )
    docs = frame(
        spark,
        [(text, text[:3000] + unrelated[:1000], unrelated)],
        "text STRING, changed STRING, unrelated STRING",
    )
    row = (
        BottomKSketcher()
        .compare_texts(docs, edited="changed", other="unrelated")
        .first()
    )
    assert (row.near_edited, row.contained_in_edited) == pytest.approx(
        (0.6, 0.75), abs=0.15
    ) and row.near_other == 0


def test_peak_memory_is_below_input_size_for_long_text():
    texts = pa.array([generate_text(random.Random(0), 1000) * 12_000])
    tracemalloc.start()
    sketch = BottomKSketcher()._sketch_block(texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < texts.nbytes and sketch == BottomKSketcher()._sketch_block(
        pa.array([generate_text(random.Random(0), 1000) * 3])
    )


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(random.Random(0), 2000).split()
    sketcher = BottomKSketcher(k=32)
    chunks = [" ".join(words[start : start + 504]) for start in range(0, 2000, 500)]
    docs = documents(
        spark,
        [" ".join(words), *chunks, chunks[0], None],
        sources=["whole", *[None] * 5, "empty"],
    )
    sketches_df = sketcher.fingerprint_documents(docs)
    merged = dict(sketcher.merge_parts(sketches_df, ["source"]).collect())
    assert (
        merged == {"whole": merged["whole"], None: merged["whole"], "empty": []}
        and len(merged["whole"]) == 32
    )

    null_sketch = F.lit(None).cast("ARRAY<BIGINT>")
    pairwise_df = sketches_df.filter("source IS NULL").select(
        F.aggregate(F.collect_list("sketch"), null_sketch, sketcher.merge)
    )
    assert pairwise_df.first()[0] == merged["whole"]


def test_edge_case_documents_and_hex_round_trip(spark):
    docs = add_colliding_columns(
        documents(
            spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
        )
    )
    rows = collect_sorted_by_id(
        BottomKSketcher()
        .fingerprint_documents(docs)
        .withColumn("again", sketch_from_hex(sketch_to_hex(F.col("sketch"))))
    )
    assert rows[::2] == rows[1::2]
    assert all(row["again"] == row["sketch"] == sorted(row["sketch"]) for row in rows)
    assert [row["distinct_shingles"] for row in rows[::2]] == [
        compute_exact_overlap_metrics(text, text)[2] for text in EDGE_CASE_TEXTS
    ]
    assert_colliding_columns_preserved(rows, "sketch")
    assert BottomKSketcher().fingerprint_documents(documents(spark, [])).collect() == []
