"""Time ranges used to prune partitions and filter table reads."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame

from tracelake.functions.sql import columns
from tracelake.functions.times import DAY, MINUTE, floor_to

# Maximum ranges per filter. Above this limit the closest ranges are merged, which may read extra rows but misses none.
MAX_RANGES = 32
_MAX_TIMESTAMP_US = 2**62


class TimeRanges:
    """A union of inclusive time ranges, in microseconds."""

    def __init__(self, ranges: Iterable[tuple[int, int]] = ()) -> None:
        sorted_ranges = sorted(ranges)
        starts = [start for start, _ in sorted_ranges]
        ends = list(accumulate((end for _, end in sorted_ranges), max))
        gaps = sorted(
            (starts[i] - ends[i - 1], i) for i in range(1, len(sorted_ranges))
        )[-(MAX_RANGES - 1) :]
        split_indices = sorted(
            {0, *(i for width, i in gaps if width > 1), len(sorted_ranges)}
        )
        self.ranges = [
            (starts[start_idx], ends[stop_idx - 1])
            for start_idx, stop_idx in pairwise(split_indices)
        ]

    @classmethod
    def since(cls, start: int | None) -> TimeRanges:
        """Return an open-ended range from `start`, or no ranges if `start` is None."""
        return cls([] if start is None else [(start, _MAX_TIMESTAMP_US)])

    @classmethod
    def covering(cls, df: DataFrame, start: str, end: str | None = None) -> TimeRanges:
        """Return minute-aligned ranges covering each row's `start` to `end`. Collects at most one row per minute."""
        grouped_by_minute = df.groupBy(*columns(start=floor_to(start, MINUTE)))
        return cls(
            grouped_by_minute.agg(
                *columns(
                    end=f"{floor_to(f'max({end or start})', MINUTE)} + {MINUTE - 1}"
                )
            ).collect()
        )

    def __or__(self, other: TimeRanges) -> TimeRanges:
        return TimeRanges(self.ranges + other.ranges)

    def widened(self, padding_us: int) -> TimeRanges:
        """Return the ranges extended by `padding_us` on both sides."""
        return TimeRanges(
            (start - padding_us, end + padding_us) for start, end in self.ranges
        )

    def touch_day(self, epoch_day: int) -> bool:
        """Return whether any range overlaps the given UTC day, expressed as days since the epoch."""
        return any(
            start // DAY <= epoch_day <= end // DAY for start, end in self.ranges
        )

    def condition(self, time_expr: str) -> str:
        """Return a SQL predicate that is true when `time_expr` falls within any range."""
        predicates = (
            f"{time_expr} >= {start}L AND {time_expr} <= {end}L"
            for start, end in self.ranges
        )
        return f"({' OR '.join(predicates) or 'false'})"
