"""Sets of time ranges, expressed as predicates that can be pushed down to the Parquet scan."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from math import inf
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, expr, struct, unix_micros

from fleetpulse.functions.time import (
    DAY,
    HOUR,
    TimestampLike,
    time_bucket_index,
    micros,
)

EARLIEST, LATEST = -(2**63), 2**63 - 1


def any_of(conditions: Sequence[str]) -> str:
    """Combine SQL conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    return f"({any_of(conditions[::2])} OR {any_of(conditions[1::2])})"


class Spans(NamedTuple):
    """Time ranges in epoch microseconds, with inclusive bounds."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def between(
        cls, first: TimestampLike = EARLIEST, last: TimestampLike = LATEST
    ) -> "Spans":
        return cls(((micros(first), micros(last)),))

    @staticmethod
    def hours(first: Column | str, last: Column | str) -> Column:
        """Return the start and end hour indices of a row's interval. `metric` can read them from `hours_col`."""
        return array(time_bucket_index(first, HOUR), time_bucket_index(last, HOUR))

    @staticmethod
    def metric(
        first: Column | str,
        last: Column | str | None = None,
        hours_col: str | None = None,
    ) -> Column:
        """Aggregate timestamps or intervals into their overall bounds and distinct hour ranges.

        The result size scales with the number of distinct hour ranges rather than the row count.
        """
        last = first if last is None else last
        hours = collect_set(hours_col or Spans.hours(first, last)).alias("hours")
        return struct(
            unix_micros(F.min(first)).alias("low"),
            unix_micros(F.max(last)).alias("high"),
            hours,
        )

    @classmethod
    def observed(cls, metric: Mapping) -> "Spans":
        """Merge the hour ranges of an observed `metric`, clipped to its minimum and maximum timestamps."""
        ranges = []
        for first, last in sorted(
            hours for hours in metric["hours"] if None not in hours
        ):
            low = max(first * micros(HOUR), metric["low"])
            high = min((last + 1) * micros(HOUR) - 1, metric["high"])
            if ranges and low <= ranges[-1][1] + 1:
                low = ranges[-1][0]
                high = max(high, ranges.pop()[1])
            ranges.append((low, high))
        return cls(tuple(ranges))

    def widened(self, grain: timedelta) -> "Spans":
        """Expand each range to `grain` boundaries."""
        step = micros(grain)
        aligned = (
            (low - low % step, high - high % step + step - 1)
            for low, high in self.ranges
        )
        return Spans(
            tuple((max(low, EARLIEST), min(high, LATEST)) for low, high in aligned)
        )

    def dates_among(self, dates: Iterable[date]) -> set[date]:
        """Return the UTC `dates` that overlap the ranges. `date.min` and `date.max` are treated as open-ended."""

        def overlaps_day(day: date) -> bool:
            low = -inf if day == date.min else micros(day.isoformat())
            high = inf if day == date.max else micros(day.isoformat()) + micros(DAY) - 1
            return any(max(start, low) <= min(end, high) for start, end in self.ranges)

        return set(filter(overlaps_day, dates))

    def meets(self, first: str, last: str) -> Column:
        """Check whether the interval between columns `first` and `last` overlaps any range."""

        def bound_sql(column: str, operator: str, limit: int, unbounded: int) -> str:
            return (
                "true"
                if limit == unbounded
                else f"`{column}` {operator} timestamp_micros({limit})"
            )

        bounds = (
            (bound_sql(last, ">=", low, EARLIEST), bound_sql(first, "<=", high, LATEST))
            for low, high in self.ranges
        )
        return expr(any_of(list(map(" AND ".join, bounds))))

    def contains(self, time_col: str) -> Column:
        return self.meets(time_col, time_col)


EMPTY_SPANS = Spans(())
