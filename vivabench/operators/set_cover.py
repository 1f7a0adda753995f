"""Greedy set cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import add_row_numbers
from vivabench.operators.skew import salted_join
from vivabench.storage import IterationCheckpoints


def greedy_cover(coverage: DataFrame) -> DataFrame:
    """Select members by greedy set cover, given distinct pairs of a ``member`` and a ``need`` it covers.

    The result matches the sequential algorithm, which repeatedly selects the member covering the most uncovered needs
    and breaks ties by lowest member. This version takes far fewer iterations: a member that ranks first for all of its
    uncovered needs cannot lose any to a better candidate, so all such members are selected in one batch. Marginal gains
    never increase and ties are broken by member, so sorting recovers the sequential selection order.
    """
    checkpoints = IterationCheckpoints()
    candidates = _deduplicate_by_needs(coverage)
    while True:
        candidates, remaining = checkpoints.store(candidates, "NOT is_picked")
        selected = candidates.filter("is_picked")
        if not remaining:
            return _rank_picks(selected.selectExpr("member", "-size(needs) AS loss"))
        coverage = candidates.filter("NOT is_picked").selectExpr(
            "member", "-size(needs) AS loss", "explode(needs) AS need"
        )
        best_per_need = summarize(
            coverage, ["need"], best="min(struct(loss, member))"
        ).selectExpr("need", "best.*")
        newly_selected = summarize(
            best_per_need, ["member", "loss"], needs="collect_list(need)"
        ).filter("size(needs) = -loss")
        covered_needs = newly_selected.selectExpr("explode(needs) AS need")
        coverage = salted_join(
            coverage, covered_needs, ["need"], "left_anti", spread_by=["member"]
        )
        candidates = (
            _deduplicate_by_needs(coverage)
            .union(newly_selected.selectExpr("needs", "member", "true"))
            .union(selected)
        )


def _deduplicate_by_needs(coverage: DataFrame) -> DataFrame:
    """Keep the lowest member for each distinct set of uncovered needs, since the others can never be selected."""
    needs_by_member = summarize(
        coverage, ["member"], needs="sort_array(collect_list(need))"
    )
    return summarize(
        needs_by_member, ["needs"], member="min(member)", is_picked="false"
    )


def _rank_picks(selected: DataFrame) -> DataFrame:
    """Rank selected members by numbering them within each marginal gain and adding a cumulative offset.

    The number of distinct gains is bounded by the most needs that any one member covers.
    """
    higher_gain_window = (
        "OVER (ORDER BY loss ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    offsets = summarize(selected, ["loss"], picks="count(1)").selectExpr(
        "loss",
        f"coalesce(sum(picks) {higher_gain_window}, 0) AS picks",
        f"coalesce(sum(-loss * picks) {higher_gain_window}, 0) AS covered",
    )
    numbered = add_row_numbers(selected, ["loss"], ["member"], "place").join(
        F.broadcast(offsets), "loss"
    )
    return numbered.selectExpr(
        "INT(picks + place) AS pick_no",
        "member",
        "BIGINT(-loss) AS newly_covered",
        "covered - loss * place AS total_covered",
    )
