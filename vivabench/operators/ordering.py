"""Ranking and window operations that stay distributed under key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vivabench.functions.sql import with_pushdown_barrier, listed
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import HotKeys
from vivabench.storage import materialize_with_metrics

_SAMPLES_PER_SLICE = 20


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark also applies the limit map-side (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
    so each task shuffles at most ``n`` rows per key, regardless of skew.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {listed(order)}) AS {rank_column}"
    return rows.selectExpr("*", rank_expr).filter(f"{rank_column} <= {n}")


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values. Rows are reduced before the shuffle."""
    return top_n_per_key(
        rows, keys, [f"{column} DESC" for column in order], 1, "_rank"
    ).drop("_rank")


@dataclass(frozen=True)
class RangeBoundaries:
    """Range partition boundaries, stored as a sorted array in a materialized single-row table. Nulls sort first."""

    order: Sequence[str]
    table: DataFrame
    count: int

    @classmethod
    def every(
        cls, rows: DataFrame, order: Sequence[str], slice_rows: int
    ) -> RangeBoundaries:
        """Choose boundaries about ``slice_rows`` rows apart, using a fixed sample size per slice."""
        step = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = rows.selectExpr(f"struct({listed(order)}) AS place").sample(
            step / slice_rows, seed=0
        )
        bounds = summarize(
            sample,
            [],
            cuts=f"filter(sort_array(collect_list(place)), (cut, at) -> at % {step} = 0)",
        )
        table, counts = materialize_with_metrics(bounds, cuts="size(cuts)")
        return cls(order, table, counts["cuts"])

    def passed(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add the number of boundaries at or before each row, using binary search."""
        strides = listed(
            str(1 << power)
            for power in reversed(range(max(self.count.bit_length(), 1)))
        )
        search = f"""aggregate(array({strides}), 0, (passed, stride) ->
            IF(get(_cuts, passed + stride - 1) <= struct({listed(self.order)}), passed + stride, passed))"""
        return (
            rows.select("*", self.table.scalar().alias("_cuts"))
            .selectExpr("*", f"{search} AS {output_column}")
            .drop("_cuts")
        )


@dataclass(frozen=True)
class RangeSlices:
    """A per-key sort order, with each hot key range-partitioned into contiguous, task-sized slices."""

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None = None
    cuts: RangeBoundaries | None = None

    @classmethod
    def measure(
        cls, reference: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> RangeSlices:
        """Detect hot keys and choose their range boundaries, limited in number by the shuffle partition count.

        Boundaries do not affect results, so ``reference`` only needs to approximate the target table's distribution.
        """
        hot = HotKeys.find(reference, keys)
        if not hot:
            return cls(keys, order)
        return cls(
            keys,
            order,
            hot,
            RangeBoundaries.every(reference.filter(hot.is_hot), order, hot.piece_rows),
        )

    def numbered(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add each row's slice number: 1-based for hot keys, 0 for all other keys."""
        if not self.hot:
            return rows.selectExpr("*", f"0 AS {output_column}")
        slice_no = with_pushdown_barrier(f"IF({self.hot.is_hot}, _passed + 1, 0)")
        return (
            self.cuts.passed(rows, "_passed")
            .selectExpr("*", f"{slice_no} AS {output_column}")
            .drop("_passed")
        )


def running(
    rows: DataFrame,
    slices: RangeSlices,
    aggregates: Mapping[str, str],
    *,
    then_by: Sequence[str] = (),
    backwards: bool = False,
    drop_copies: bool = False,
) -> DataFrame:
    """Replace columns with their running aggregate per key, up to and including the current row.

    ``aggregates`` maps a column to 'sum', 'min' or 'max', or to 'total' for the sum over the whole key. ``then_by``
    breaks ties in the slices' sort order. A running sum of ones gives row numbers; a running max or min of a struct
    implements an as-of join without generating row pairs. ``drop_copies`` deduplicates the rows first, which needs
    an extra shuffle only if there are hot keys.

    Each slice of a hot key is a separate window partition. It is seeded with an extra row holding the aggregate of
    the preceding slices, computed from one pre-aggregated row per slice.
    """
    direction = "DESC NULLS FIRST" if backwards else "ASC NULLS FIRST"
    order = listed(f"{column} {direction}" for column in [*slices.order, *then_by])

    def build_exprs(window_keys: Sequence[str]) -> list[str]:
        window_prefix = f"PARTITION BY {listed(window_keys)} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING"
        window_exprs = {
            column: (
                f"sum({column}) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS {column}"
                if agg_func == "total"
                else f"{agg_func}({column}) OVER ({window_prefix} AND CURRENT ROW) AS {column}"
            )
            for column, agg_func in aggregates.items()
        }
        return [window_exprs.get(column, column) for column in rows.columns]

    if not slices.hot:
        return (
            rows.repartition(*slices.keys).distinct() if drop_copies else rows
        ).selectExpr(*build_exprs(slices.keys))

    slice_keys = [*slices.keys, "_slice"]
    # The hot-key filter is not pushed below the slice number projection, so both branches reuse the preceding shuffle.
    sliced = slices.numbered(rows.distinct() if drop_copies else rows, "_slice")
    seed_rows = _aggregate_other_slices(
        sliced.filter("_slice > 0"), slices.keys, aggregates, direction
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .repartition(*slice_keys)
        .selectExpr(*build_exprs(slice_keys), "_carried")
        .filter("_carried IS NULL")
        .drop("_carried")
    )


def _aggregate_other_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    direction: str,
) -> DataFrame:
    """Return one seed row per slice that aggregates the key's preceding slices, or all other slices for 'total'."""
    key_window = f"PARTITION BY {listed(keys)}"
    preceding_window = f"{key_window} ORDER BY _slice {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_aggs, seed_exprs = {}, []
    for column, agg_func in aggregates.items():
        if agg_func == "total":
            slice_aggs[column] = f"sum({column})"
            seed_exprs.append(
                f"sum({column}) OVER ({key_window}) - {column} AS {column}"
            )
        else:
            slice_aggs[column] = f"{agg_func}({column})"
            seed_exprs.append(
                f"{agg_func}({column}) OVER ({preceding_window}) AS {column}"
            )
    return summarize(sliced, [*keys, "_slice"], **slice_aggs).selectExpr(
        *keys, "_slice", *seed_exprs, "true AS _carried"
    )


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based BIGINT row number within each key."""
    slices = RangeSlices.measure(rows, keys, order)
    return running(
        rows.selectExpr("*", f"1L AS {output_column}"),
        slices,
        {output_column: "sum"},
        then_by=then_by,
    )
