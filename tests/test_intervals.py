"""Check interval operations against equivalent Python set operations on the same offsets."""

import random
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, frame, to_tuples
from vivabench.operators import intervals

SPANS_SCHEMA = "load_id BIGINT, start BIGINT, stop BIGINT"


def offsets(spans):
    return [
        (load_id, offset)
        for load_id, start, stop, *_ in spans
        for offset in range(start, stop)
    ]


@pytest.mark.parametrize("block", [7, 1 << 22])
def test_union_difference_and_lookup(spark, monkeypatch, block):
    monkeypatch.setattr(intervals, "BLOCK_OFFSETS", block)
    rng = random.Random(block)

    def make_random_spans(count):
        return [
            (
                rng.randrange(12),
                start := rng.randrange(-9, 50),
                start + rng.randrange(-1, 16),
            )
            for _ in range(count)
        ]

    pages = [(*span, i) for i, span in enumerate(make_random_spans(70) * 2)]
    covered = make_random_spans(30)
    pages_df = frame(spark, pages, f"{SPANS_SCHEMA}, page BIGINT")
    page_offsets = set(offsets(pages))

    union = to_tuples(intervals.merge_intervals(pages_df, ["load_id"]))
    assert Counter(offsets(union)) == Counter(page_offsets) and not any(
        (key, stop) in page_offsets for key, _, stop in union
    )

    difference = to_tuples(
        intervals.subtract_intervals(
            pages_df, frame(spark, covered, SPANS_SCHEMA), ["load_id"]
        )
    )
    assert Counter(offsets(difference)) == Counter(page_offsets - set(offsets(covered)))
    assert all(
        set(offsets([span])) <= set(offsets([pages[span[3]]])) for span in difference
    )

    bounds = [(key, 3 * key, 70 - 3 * key) for key in range(13)]
    gaps = to_tuples(
        intervals.find_gaps(frame(spark, bounds, SPANS_SCHEMA), pages_df, ["load_id"])
    )
    assert Counter(offsets(gaps)) == Counter(set(offsets(bounds)) - page_offsets)

    points = [(key, offset) for key in range(13) for offset in range(-12, 70)] * 2
    start_by_point = {point: span[1] for span in union for point in offsets([span])}
    input_dfs = frame(spark, points, "load_id BIGINT, at BIGINT"), frame(
        spark, union, SPANS_SCHEMA
    )
    assert_same_rows(
        intervals.with_containing_interval(*input_dfs, ["load_id"], "at"),
        [(*point, start_by_point.get(point)) for point in points],
    )
