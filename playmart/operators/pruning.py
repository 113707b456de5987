"""Time-range pruning: read only the parts of a table's history that overlap a new batch."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import DAY_MS, HOUR_MS, hours_since_epoch

MAX_RANGES = 32
# A shorter gap prunes too little to justify another range predicate, which is evaluated for every row read.
MIN_GAP_MS = 6 * HOUR_MS
# Days are clamped to a century either side of the epoch; timestamps beyond that fall into two unbounded buckets.
# This limits what is collected to the driver, even for a batch with corrupt timestamps.
_MAX_ABS_DAY = 36_525
_LOWEST_MS, _HIGHEST_MS = -(2**63), 2**63 - 1

Range = tuple[int, int]


def clamp_day(day: Column) -> Column:
    """Clamp an epoch day number to the supported range."""
    return F.when(day > _MAX_ABS_DAY, _MAX_ABS_DAY).otherwise(
        F.greatest(day, F.lit(-_MAX_ABS_DAY))
    )


@dataclass(frozen=True)
class TimeRanges:
    """At most :data:`MAX_RANGES` inclusive ranges of epoch milliseconds.

    Their predicates are pushed down to the Parquet reader, which skips row groups outside the ranges. A single
    min-to-max range is not enough: one late-arriving row could extend it over the entire history.
    """

    ranges: Sequence[Range]

    @classmethod
    def of(cls, df: DataFrame, ms_col: str) -> TimeRanges:
        """Build ranges that cover every row by collecting the min and max timestamp of each day."""
        day = F.expr(
            f"greatest(least({ms_col} div {DAY_MS}, {_MAX_ABS_DAY}), {-_MAX_ABS_DAY}) AS day"
        )
        daily_bounds = (
            df.filter(f"{ms_col} IS NOT NULL")
            .groupBy(day)
            .agg(F.min(ms_col), F.max(ms_col))
        )
        return cls.covering((start, end) for _, start, end in daily_bounds.collect())

    @classmethod
    def of_timestamps(cls, df: DataFrame, timestamp_col: str) -> TimeRanges:
        """Build ranges that cover the whole clock hour of every row."""
        hours = df.select((hours_since_epoch(timestamp_col) * HOUR_MS).alias("hour_ms"))
        return cls.of(hours, "hour_ms").in_whole(HOUR_MS)

    @classmethod
    def covering(cls, intervals: Iterable[Range]) -> TimeRanges:
        """Build ranges that cover the given disjoint intervals, excluding the widest gaps between them."""
        intervals = sorted(intervals)
        if not intervals:
            return cls([])
        gaps = [
            (gap_start, gap_end)
            for (_, gap_start), (gap_end, _) in itertools.pairwise(intervals)
        ]
        long_gaps = [
            (gap_start, gap_end)
            for gap_start, gap_end in gaps
            if gap_end - gap_start >= MIN_GAP_MS
        ]
        widest_gaps = sorted(
            heapq.nlargest(MAX_RANGES - 1, long_gaps, key=lambda gap: gap[1] - gap[0])
        )
        starts = [intervals[0][0], *(gap_end for _, gap_end in widest_gaps)]
        ends = [*(gap_start for gap_start, _ in widest_gaps), intervals[-1][1]]
        return cls(list(zip(starts, ends, strict=True)))

    def widened(self, margin_ms: int) -> TimeRanges:
        """Return the ranges padded by ``margin_ms`` on both sides."""
        return self._clamped(
            (start - margin_ms, end + margin_ms) for start, end in self.ranges
        )

    def in_whole(self, period_ms: int) -> TimeRanges:
        """Return the ranges expanded to period boundaries, such as clock hours."""
        return self._clamped(
            (start - start % period_ms, end - end % period_ms + period_ms - 1)
            for start, end in self.ranges
        )

    def meet_day(self, day: int) -> bool:
        """Return whether a day bucket from :func:`clamp_day` overlaps any range."""
        day_start = day * DAY_MS if day > -_MAX_ABS_DAY else _LOWEST_MS
        day_end = (day + 1) * DAY_MS - 1 if day < _MAX_ABS_DAY else _HIGHEST_MS
        return any(day_end >= start and day_start <= end for start, end in self.ranges)

    def hold(self, ms_col: str) -> Column:
        """Build a predicate for whether a timestamp in epoch milliseconds falls within any range."""
        return self.overlap(ms_col, ms_col)

    def hold_hour(self, hour: str) -> Column:
        """Build a predicate for whether a clock hour, numbered from the epoch, overlaps any range."""
        return _any_of(
            f"{hour} >= {start // HOUR_MS} AND {hour} <= {end // HOUR_MS}"
            for start, end in self.ranges
        )

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Build a predicate for whether an interval in epoch milliseconds overlaps any range."""
        return _any_of(
            f"{end_col} >= {start} AND {start_col} <= {end}"
            for start, end in self.ranges
        )

    @classmethod
    def _clamped(cls, ranges: Iterable[Range]) -> TimeRanges:
        """Clamp sorted ranges to 64-bit bounds and merge those that are adjacent or overlapping."""
        merged: list[Range] = []
        for start, end in ranges:
            if merged and start <= merged[-1][1] + 1:
                start = merged.pop()[0]
            merged.append((max(start, _LOWEST_MS), min(end, _HIGHEST_MS)))
        return cls(merged)


def _any_of(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")
