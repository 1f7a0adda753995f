"""Event-time ranges covered by a batch. Late data typically produces a few short, widely separated ranges."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vivabench.operators.grouping import summarize

_MICROS_PER_HOUR = 3_600_000_000
_MAX_PERIODS = 16


@dataclass(frozen=True)
class Periods:
    """Disjoint closed time ranges in microseconds, in ascending order."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, ranges: Iterable[tuple[int, int]]) -> Periods:
        """Merge ranges into at most ``_MAX_PERIODS`` periods, merging across the smallest gaps if needed."""
        sorted_ranges, gaps = sorted(ranges), []
        if not sorted_ranges:
            return cls(())
        max_end = sorted_ranges[0][1]
        for start, end in sorted_ranges:
            if start > max_end + 1:
                gaps.append((max_end, start))
            max_end = max(max_end, end)
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_PERIODS - 1]
        )
        bounds = [
            sorted_ranges[0][0],
            *(bound for gap in largest_gaps for bound in gap),
            max_end,
        ]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    @classmethod
    def of(cls, df: DataFrame, time_expr: str) -> Periods:
        """Compute the periods covering a DataFrame. Collects one row per non-empty event-time hour to the driver."""
        hours = summarize(
            df,
            [f"{time_expr} DIV {_MICROS_PER_HOUR}"],
            first=f"min({time_expr})",
            last=f"max({time_expr})",
        )
        return cls.covering(
            map(tuple, hours.select("first", "last").dropna().collect())
        )

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def moved(self, start_offset: int, end_offset: int) -> Periods:
        """Return the periods with their start and end bounds shifted by the given offsets in microseconds."""
        return self.covering(
            (start + start_offset, end + end_offset) for start, end in self.ranges
        )

    def contain(self, time_expr: str) -> str:
        """Build a SQL predicate that checks whether ``time_expr`` falls within any period."""
        return (
            " OR ".join(
                f"{time_expr} >= {start}L AND {time_expr} <= {end}L"
                for start, end in self.ranges
            )
            or "false"
        )

    def number(self, time_expr: str) -> str:
        """Build a SQL expression that counts the periods starting at or before ``time_expr``."""
        return (
            " + ".join(f"INT({time_expr} >= {start}L)" for start, _ in self.ranges)
            or "0"
        )
