"""Mix sources according to target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling. Each source is repeated for as many full epochs as fit its target, and the
remainder is sampled from its documents in seeded random order. The resulting plan has one row per source, so applying
it shuffles no text unless there are too many sources to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from vivabench.functions.sql import array_literal, literal
from vivabench.llm.documents import TEXT, pack_rows, sparing_disk, unpack_rows
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key, add_row_numbers
from vivabench.operators.skew import salted_join, get_shuffle_partitions
from vivabench.storage import materialize, materialize_with_metrics

WORD_COUNT = rf"regexp_count({TEXT}, r'[^\x20\x09-\x0D]+')"

# Null-safe join key for the source.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``, one row per source.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a function that assigns weights by source name, using ``default`` for unlisted sources."""
    cases = "".join(
        f"WHEN source <=> {literal(name)} THEN {literal(float(w))} "
        for name, w in weights.items()
    )
    weight_expr = (
        f"CASE {cases} ELSE {literal(float(default))} END"
        if cases
        else literal(float(default))
    )
    return lambda sources: sources.selectExpr("*", f"{weight_expr} AS weight")


def round_robin_weights(cycle: Sequence[float]) -> Weights:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.selectExpr("*", "0 AS corpus", "source IS NULL AS is_last")
        numbered = add_row_numbers(keyed, ["corpus"], ["is_last", "source"], "place")
        return numbered.selectExpr(
            *sources.columns,
            f"{array_literal(cycle)}[INT((place - 1) % {len(cycle)})] AS weight",
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    size: str = WORD_COUNT,
) -> DataFrame:
    """Add each document's ``size``, ``copies`` and ``taken``, along with its source's ``source_size`` and ``target``.

    Targets sum to ``share`` times the corpus size, or as much of that as ``max_epochs`` allows. ``taken`` is
    ``copies * size``, and its total per source is within half a document of the target. Results are deterministic for
    a given seed, regardless of partitioning.

    Null is treated as its own source, and sources with zero weight or size get no copies. Null or empty texts have
    size 0 and are sampled like any other. Duplicate rows are all counted and get the same number of copies.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError(
            "The share cannot be negative, and max_epochs must be above 0."
        )
    sampling_exprs = [
        _SOURCE_KEY,
        f"coalesce(BIGINT({size}), 0) AS size",
        f"xxhash64({seed}L, doc_id, {TEXT}) AS draw",
    ]
    with sparing_disk(docs):
        doc_sizes = materialize(docs.selectExpr("source", *sampling_exprs))
        sources = materialize(
            summarize(doc_sizes, ["source_key", "source"], source_size="sum(size)")
        )
        quotas = _allocate_remainders(
            doc_sizes, _water_fill(weights(sources), share, max_epochs)
        )
    joined = salted_join(
        pack_rows(docs, *sampling_exprs),
        quotas,
        ["source_key"],
        spread_by=["draw"],
        census=doc_sizes,
        wide=True,
    )
    copies = "epochs + IF(draw < first_left OR draw = closing_draw, 1, 0)"
    return unpack_rows(
        joined,
        size="size",
        source_size="source_size",
        target="target",
        copies=copies,
        taken=f"({copies}) * size",
    )


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each document by the number of ``copies`` that ``plan_mix`` assigns it, with its columns unchanged."""
    planned = plan_mix(
        docs.selectExpr("struct(*) AS row", "doc_id", "text", "source"),
        weights,
        **options,
    )
    return unpack_rows(
        planned.selectExpr("row", "explode(array_repeat(0, INT(copies)))")
    )


def _water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a ``remainder``.

    Each iteration clamps the sources that reach their cap at the current level and distributes the remaining budget by
    weight. The level only increases, so the loop ends once an iteration clamps no new source.
    """
    sources = sources.selectExpr(
        "source_key",
        "source_size",
        "coalesce(DOUBLE(weight), 0) AS weight",
        f"source_size * {max_epochs}D AS cap",
    )
    sources, metrics = materialize_with_metrics(
        sources, size="source_size", invalid="NOT weight BETWEEN 0 AND 1e300"
    )
    if metrics["invalid"]:
        raise ValueError("Weights must be finite and cannot be negative.")
    level = 0.0
    while True:
        is_capped = f"weight * {literal(level)} >= cap"
        aggregates = {
            "full": f"sum(IF({is_capped}, cap, 0))",
            "open_weight": f"sum(IF({is_capped}, 0, weight))",
        }
        capped_size, uncapped_weight = summarize(sources, [], **aggregates).first()
        if (
            not uncapped_weight
            or (next_level := (share * metrics["size"] - capped_size) / uncapped_weight)
            <= level
        ):
            break
        level = next_level
    target = f"least(cap, weight * {literal(level)})"
    epochs = f"coalesce(floor(try_divide({target}, source_size)), 0)"
    output_exprs = [
        f"{target} AS target",
        f"{epochs} AS epochs",
        f"{target} - {epochs} * source_size AS remainder",
    ]
    return sources.selectExpr("source_key", "source_size", *output_exprs)


def _allocate_remainders(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Determine which documents of each source get an extra copy to fill the remainder.

    An extra copy goes to every document before ``first_left``, the first draw that no longer fits, and to the one at
    ``closing_draw``, whose size best matches the remaining gap. Draws are uniform, so their leading bits split each
    source into evenly sized slices. Cumulative sums locate the slice containing the cutoff, and only that slice is sorted.
    """

    def join_on_source(
        df: DataFrame, per_source: DataFrame, *extra_keys: str
    ) -> DataFrame:
        return salted_join(
            df, per_source, ["source_key", *extra_keys], spread_by=["slice"]
        )

    def cumulative_size(order_by: str) -> str:
        return f"sum(size) OVER (PARTITION BY source_key ORDER BY {order_by})"

    doc_sizes = doc_sizes.selectExpr(
        "*",
        f"shiftright(draw, {62 - get_shuffle_partitions(doc_sizes).bit_length()}) AS slice",
    )
    slices = summarize(doc_sizes, ["source_key", "slice"], size="sum(size)").join(
        targets, "source_key"
    )
    slices = slices.filter("remainder > 0").selectExpr(
        "*", f"remainder - {cumulative_size('slice')} + size AS room"
    )
    cutoff_slices = materialize(
        slices.filter("0 <= room AND room < size").select("source_key", "slice", "room")
    )

    draws = summarize(
        join_on_source(doc_sizes, cutoff_slices, "slice"),
        ["source_key", "room", "draw"],
        size="sum(size)",
    )
    cutoffs = draws.selectExpr(
        "*", f"room - {cumulative_size('draw')} + size AS gap"
    ).filter("0 <= gap AND gap < size")
    cutoffs = materialize(cutoffs.selectExpr("source_key", "draw AS first_left", "gap"))

    remaining = join_on_source(doc_sizes, cutoffs).filter(
        "draw >= first_left AND size > 0 AND size < 2 * gap"
    )
    candidates = summarize(
        remaining, ["source_key", "gap", "draw"], size="sum(size)"
    ).filter("size < 2 * gap")
    best_fit = top_n_per_key(
        candidates, ["source_key"], ["abs(size - gap)", "draw"], 1, "rank"
    )
    best_fit = best_fit.selectExpr("source_key", "draw AS closing_draw")
    return materialize(
        targets.join(cutoffs, "source_key", "left").join(best_fit, "source_key", "left")
    )
