"""Operations on sets of offsets, stored per key as half-open intervals ``[start, stop)``.

Intervals are split into fixed-size offset blocks for sweep-line processing, which distributes hot keys across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vivabench.functions.sql import listed
from vivabench.operators.grouping import summarize

BLOCK_OFFSETS = 1 << 22

_UNBOUNDED_FRAME_PREFIX = "ROWS BETWEEN UNBOUNDED PRECEDING AND"


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent intervals, first per block to reduce the input to the final per-key merge."""
    return _merge_islands(
        _merge_islands(_split_into_blocks(intervals), [*keys, "_block"]), keys
    )


def subtract_intervals(
    intervals: DataFrame, covered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Subtract ``covered`` from ``intervals``, returning non-overlapping segments with all original columns.

    An offset in several intervals is assigned to the one that extends furthest. Ties go to the row with the greatest
    values in the remaining columns.
    """
    value_columns = [
        column for column in intervals.columns if column not in (*keys, "start", "stop")
    ]
    event_exprs = *keys, "_block", "explode(array(start, stop)) AS edge"
    interval_events = _split_into_blocks(intervals).selectExpr(
        *event_exprs, f"struct({listed(['stop', *value_columns])}) AS holder"
    )
    covered_events = _split_into_blocks(covered).selectExpr(
        *event_exprs, "stop AS covered_to"
    )
    window = f"OVER (PARTITION BY {listed([*keys, '_block'])} ORDER BY edge)"
    segments = interval_events.unionByName(
        covered_events, allowMissingColumns=True
    ).selectExpr(
        *keys,
        "edge AS start",
        f"lead(edge) {window} AS stop",
        f"max(holder) {window} AS holder",
        f"max(covered_to) {window} AS covered_to",
    )
    uncovered = segments.filter(
        "start < stop AND start < holder.stop AND (start < covered_to) IS NOT TRUE"
    )
    return uncovered.selectExpr(
        *keys, "start", "stop", *(f"holder.{column}" for column in value_columns)
    )


def find_gaps(bounds: DataFrame, covered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal gaps in ``covered`` within ``bounds``, which has one interval of any length per key."""
    boundaries = merge_intervals(covered, keys).union(
        bounds.selectExpr(*keys, "stop", "stop")
    )
    prev_stop = f"max(stop) OVER (PARTITION BY {listed(keys)} ORDER BY start {_UNBOUNDED_FRAME_PREFIX} 1 PRECEDING) AS _low"
    gaps = boundaries.selectExpr(*keys, prev_stop, "start AS _high").join(
        bounds, list(keys)
    )
    clipped_gaps = gaps.selectExpr(
        *keys, "greatest(_low, start) AS start", "least(_high, stop) AS stop"
    )
    return clipped_gaps.filter("start < stop")


def with_containing_interval(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], offset: str
) -> DataFrame:
    """Add the ``start`` of the interval containing each point's ``offset``, or null. Avoids a range join."""
    markers = _split_into_blocks(
        intervals.selectExpr(*keys, "start", "stop", "struct(stop, start) AS _holder")
    )
    markers = markers.selectExpr(*keys, "_block", f"start AS {offset}", "_holder")
    binned = points.selectExpr("*", f"{_block_start(offset)} AS _block")
    furthest_interval = f"max(_holder) OVER (PARTITION BY {listed([*keys, '_block'])} ORDER BY {offset}) AS _reaching"
    candidates = (
        binned.unionByName(markers, allowMissingColumns=True)
        .selectExpr("*", furthest_interval)
        .filter("_holder IS NULL")
    )
    return candidates.selectExpr(
        *points.columns,
        f"IF({offset} < _reaching.stop, _reaching.start, NULL) AS start",
    )


def _block_start(offset: str) -> str:
    """Build SQL for the first offset of the block containing ``offset``."""
    return f"({offset} - pmod({offset}, {BLOCK_OFFSETS}))"


def _split_into_blocks(intervals: DataFrame) -> DataFrame:
    blocks = f"explode(sequence({_block_start('start')}, stop - 1, {BLOCK_OFFSETS})) AS _block"
    bounds = (
        "greatest(start, _block) AS start",
        f"least(stop, try_add(_block, {BLOCK_OFFSETS})) AS stop",
    )
    return (
        intervals.filter("start < stop")
        .selectExpr("*", blocks)
        .selectExpr("* EXCEPT (start, stop)", *bounds)
    )


def _merge_islands(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = f"PARTITION BY {listed(keys)} ORDER BY start {_UNBOUNDED_FRAME_PREFIX}"
    flagged = intervals.selectExpr(
        "*",
        f"IF(start <= max(stop) OVER ({window} 1 PRECEDING), NULL, start) AS _opening",
    )
    islands = flagged.selectExpr(
        *keys, "stop", f"max(_opening) OVER ({window} CURRENT ROW) AS start"
    )
    return summarize(islands, [*keys, "start"], stop="max(stop)")
