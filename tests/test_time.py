from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetpulse.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    Period,
    bucket,
    floor_instant,
    instant,
    subtract_month,
    utc_date,
    format_utc,
)
from fleetpulse.operators.resample import (
    BUCKET_WIDTHS,
    GRID_BUCKET_TIERS,
    SPARSE_BUCKET_TIERS,
    bucket_width,
)
from fleetpulse.operators.selection import filter_by_period
from fleetpulse.schemas import MEASUREMENTS
from tests.support import T0, at, create_df, collect_sorted_rows


def test_naive_timestamps_are_parsed_as_utc():
    assert instant("2024-01-01 01:00:00+01:00") == instant("2024-01-01") == T0


@pytest.mark.parametrize(
    ("now", "expected"),
    [
        ("2025-03-31", "2025-02-28"),
        ("2024-03-30", "2024-02-29"),
        ("2025-01-15", "2024-12-15"),
    ],
)
def test_subtract_month_clamps_to_month_end(now, expected):
    assert subtract_month(now) == instant(expected)


@given(
    st.integers(-(10**16), 10**16),
    st.integers(0, 10**13),
    st.sampled_from(BUCKET_WIDTHS),
)
def test_widened_period_expands_to_nearest_bucket_boundaries(start, length, width):
    period = Period(at(microseconds=start), at(microseconds=start + length))
    widened = period.widened(width)
    assert timedelta(0) <= period.start - widened.start < width
    assert timedelta(0) <= widened.end - period.end < width
    assert (widened.length + MICROSECOND) % width == timedelta(0)


@pytest.mark.parametrize(
    ("ladder", "limit", "up_to", "beyond"),
    [
        (GRID_BUCKET_TIERS, 48 * HOUR, 1, 5),
        (GRID_BUCKET_TIERS, 4 * DAY, 5, 10),
        (GRID_BUCKET_TIERS, 8 * DAY, 10, 30),
        (GRID_BUCKET_TIERS, 15 * DAY, 30, 60),
        (SPARSE_BUCKET_TIERS, 6 * HOUR, 1, 5),
        (SPARSE_BUCKET_TIERS, 24 * HOUR, 5, 10),
        (SPARSE_BUCKET_TIERS, 7 * DAY, 10, 30),
        (SPARSE_BUCKET_TIERS, 15 * DAY, 30, 60),
    ],
)
def test_bucket_tier_upper_bound_is_inclusive(ladder, limit, up_to, beyond):
    assert bucket_width(Period.last(limit, T0), ladder) == up_to * MINUTE
    assert bucket_width(Period.last(limit + MICROSECOND, T0), ladder) == beyond * MINUTE


def test_bucket_date_and_format_use_utc_including_pre_epoch(spark):
    times = [instant("1969-12-31 23:59:59.999999"), instant("2025-03-30 23:45:07.9")]
    df = create_df(spark, MEASUREMENTS, [(time, 1) for time in times])
    actual_df = df.select(
        bucket("datetime", HOUR), utc_date("datetime"), format_utc(col("datetime"))
    )
    assert collect_sorted_rows(actual_df) == [
        (floor_instant(time, HOUR), time.date(), f"{time:%Y-%m-%d %H:%M:%S}")
        for time in times
    ]


def test_filter_by_period_supports_inclusive_and_exclusive_bounds(spark):
    df = create_df(spark, MEASUREMENTS, [(at(minute), minute) for minute in range(5)])
    period = Period(at(1), at(3))
    assert collect_sorted_rows(filter_by_period(df, period), "du_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        filter_by_period(df, period.without_start()), "du_id"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(filter_by_period(df, period.without_end()), "du_id") == [
        (1,),
        (2,),
    ]
