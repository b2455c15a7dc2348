"""UTC time arithmetic on epoch microseconds, independent of the session's time zone."""

import calendar
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    greatest,
    least,
    lit,
    make_dt_interval,
    pmod,
    timestamp_micros,
    unix_micros,
)

from fleetpulse.schemas import SECONDS_TYPE

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A datetime, an ISO 8601 string, or epoch microseconds.
TimestampLike = datetime | str | int


def instant(moment: TimestampLike) -> datetime:
    """Convert `moment` to a UTC datetime. Values without a time zone are treated as UTC."""
    if isinstance(moment, int):
        return EPOCH + moment * MICROSECOND
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def micros(value: TimestampLike | timedelta) -> int:
    """Convert a duration to microseconds, or a timestamp to epoch microseconds."""
    if isinstance(value, int):
        return value
    return (
        value if isinstance(value, timedelta) else instant(value) - EPOCH
    ) // MICROSECOND


def floor_instant(moment: TimestampLike, width: timedelta) -> datetime:
    return instant(moment) - (instant(moment) - EPOCH) % width


def subtract_month(moment: TimestampLike) -> datetime:
    """Subtract one calendar month, clamping the day to the last day of the resulting month."""
    moment = instant(moment)
    year, month = (
        (moment.year, moment.month - 1) if moment.month > 1 else (moment.year - 1, 12)
    )
    return moment.replace(
        year=year, month=month, day=min(moment.day, calendar.monthrange(year, month)[1])
    )


def timestamp_lit(moment: TimestampLike) -> Column:
    return timestamp_micros(lit(micros(moment)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket_index(time_col: Column | str, width: timedelta) -> Column:
    """Return the index of the `width`-sized bucket containing `time_col`, counted from the epoch."""
    return floor_div(unix_micros(time_col), micros(width))


def bucket(time_col: Column | str, width: timedelta) -> Column:
    """Truncate `time_col` to the start of its bucket. Widths that evenly divide a day align to midnight UTC."""
    epoch_micros = unix_micros(time_col)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(width))))


def shift_timestamp(time_col: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(time_col) + micros(offset))


def utc_date(time_col: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(time_col, DAY).cast("int"))


def clamped_utc_date(time_col: Column | str) -> Column:
    """Return `utc_date` clamped to [0001-01-01, 9999-12-31], to handle out-of-range timestamps from faulty clocks."""
    return greatest(
        least(utc_date(time_col), expr("DATE '9999-12-31'")), expr("DATE '0001-01-01'")
    )


def format_utc(time_col: Column) -> Column:
    """Format `time_col` as a UTC string such as 2025-03-30 06:15:00, truncating fractional seconds."""
    elapsed = make_dt_interval(secs=time_bucket_index(time_col, SECOND))
    return (lit("1970-01-01").cast("timestamp_ntz") + elapsed).cast("string")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(microseconds: Column) -> Column:
    return (microseconds.cast("decimal(20,0)") * lit(Decimal("0.000001"))).cast(
        SECONDS_TYPE
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_to_seconds(micros_between(start, end))


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds. It is empty if `end` is before `start`."""

    start: datetime
    end: datetime

    @classmethod
    def between(cls, start: TimestampLike, end: TimestampLike) -> "Period":
        return cls(instant(start), instant(end))

    @classmethod
    def last(cls, length: timedelta, until: TimestampLike | None = None) -> "Period":
        """Return the period of the given `length` ending at `until`, which defaults to now."""
        end = instant(until or datetime.now(UTC))
        return cls(end - length, end)

    @classmethod
    def around(cls, moment: TimestampLike, margin: timedelta) -> "Period":
        return cls(instant(moment) - margin, instant(moment) + margin)

    @property
    def length(self) -> timedelta:
        return self.end - self.start

    def without_start(self) -> "Period":
        return Period(self.start + MICROSECOND, self.end)

    def without_end(self) -> "Period":
        return Period(self.start, self.end - MICROSECOND)

    def floored(self, width: timedelta) -> "Period":
        """Round both bounds down to the start of their buckets."""
        return Period(floor_instant(self.start, width), floor_instant(self.end, width))

    def widened(self, width: timedelta) -> "Period":
        """Expand the period to bucket boundaries."""
        floored = self.floored(width)
        return Period(floored.start, floored.end + width).without_end()

    def contains(self, time_col: str = "datetime") -> Column:
        return col(time_col).between(timestamp_lit(self.start), timestamp_lit(self.end))
