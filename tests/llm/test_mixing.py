"""Test source mixing against an exact pure-Python implementation of the water-filling algorithm."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_colliding_columns,
)
from vivabench.llm.mixing import (
    round_robin_weights,
    mix_documents,
    named_weights,
    plan_mix,
)


def compute_exact_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while uncapped := [
        source for source in sizes if source not in capped and weights[source]
    ]:
        tokens_per_weight = Fraction(
            budget - sum(capped.values()), sum(weights[source] for source in uncapped)
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if weights[s] * tokens_per_weight > max_epochs * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * tokens_per_weight)
                for source in sizes
            }
        capped |= newly_capped
    return {source: capped.get(source, 0) for source in sizes}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    doc_counts = {
        "big": 300,
        "B": 60,
        "é": 14,
        "": 9,
        "tiny": 1,
        "\U0001f600": 25,
        "￮": 40,
        None: 30,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    texts = [generate_text(rng, rng.randrange(1, 80)) for _ in sources]
    texts, sources = [*texts, *EDGE_CASE_TEXTS, None, "w " * 5000], [
        *sources,
        *["big"] * len(EDGE_CASE_TEXTS),
        "silent",
        "big",
    ]
    return (
        [*texts, texts[0], "no id"],
        [*range(len(texts)), 0, None],
        [*sources, sources[0], "B"],
    )


def test_plan_meets_water_filling_targets(spark, corpus, as_if_large):
    rows = collect_sorted_by_id(
        plan_mix(
            add_colliding_columns(documents(spark, *corpus)),
            round_robin_weights([1, 2, 3]),
        )
    )
    assert len(rows) == len(corpus[0])
    assert_colliding_columns_preserved(rows, "size", "copies")
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode().split())
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_exact_targets(
        sizes,
        {s: 1 + index % 3 for index, s in enumerate(sorted_sources)},
        sizes.total(),
        3,
    )
    assert (
        2 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert abs(sampled_sizes[row["source"]] - row["target"]) <= 10
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1


def test_sampling_depends_on_seed_but_not_partitioning(spark, corpus):
    def run_mix(num_partitions, seed):
        docs = add_colliding_columns(documents(spark, *corpus, num_partitions))
        mixed_df = mix_documents(
            docs,
            named_weights({"big": 3, None: 1}),
            share=0.25,
            max_epochs=1.5,
            seed=seed,
        )
        assert mixed_df.dtypes == docs.dtypes
        return collect_sorted_by_id(mixed_df)

    rows = run_mix(1, seed=1)
    assert rows == run_mix(4, seed=1) != run_mix(1, seed=2)
    assert_colliding_columns_preserved(rows)
    assert {row["source"] for row in rows} == {"big", None}
    assert set(
        Counter(row["doc_id"] for row in rows if row["source"] is None).values()
    ) == {1, 2}


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    rows = collect_sorted_by_id(
        plan_mix(
            documents(spark, ["a b", "c"], sources=["x", "y"]),
            named_weights({}, 1),
            share=10,
        )
    )
    assert [(row["target"], row["copies"]) for row in rows] == [(6, 3), (3, 3)]


def test_empty_table_and_invalid_weights(spark):
    assert plan_mix(documents(spark, []), round_robin_weights([1, 2])).collect() == []
    with pytest.raises(ValueError, match="Weights"):
        plan_mix(documents(spark, ["a"]), named_weights({None: -1}))
