"""Exact quantiles for groups of any size.

Spark's built-in ``median`` and ``percentile`` collect all distinct values of a group in a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import RangeSlices, running

Quantile = Callable[[str], str]


def interpolated(percent: int) -> Quantile:
    """Return a quantile interpolated linearly at zero-based index ``percent / 100 * (n - 1)``. 50 is the median."""

    def build_expr(column: str) -> str:
        scaled_index = f"({percent} * (_size - 1))"
        lower = _value_at_rank(column, f"{scaled_index} DIV 100 + 1")
        upper = _value_at_rank(column, f"({scaled_index} + 99) DIV 100 + 1")
        return f"{lower} + (DOUBLE({upper}) - {lower}) * (max({scaled_index} % 100) / 100D)"

    return build_expr


def nearest_rank(percent: int) -> Quantile:
    """Return a quantile that selects the k-th smallest value, where k is ``ceil(percent / 100 * n)``."""
    return lambda column: _value_at_rank(column, f"({percent} * _size + 99) DIV 100")


def _value_at_rank(column: str, rank: str) -> str:
    return f"min(IF(_reached >= {rank}, {column}, NULL))"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, Quantile],
    census: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group that has a non-null value, with one column per requested quantile.

    Rows are first counted per distinct value. A cumulative sum of those counts then gives each value its rank.
    """
    is_not_null = f"{column} IS NOT NULL"
    slices = RangeSlices.measure(
        (df if census is None else census).filter(is_not_null), keys, [column]
    )
    value_counts = summarize(
        df.filter(is_not_null), [*keys, column], _reached="count(1)", _size="count(1)"
    )
    ranked = running(value_counts, slices, {"_reached": "sum", "_size": "total"})
    return summarize(
        ranked, keys, **{name: quantile(column) for name, quantile in quantiles.items()}
    )
