"""Tests against hand-calculated results. Device 3 is registered but has no data; device 9 has data but is unregistered."""

from decimal import Decimal

import pytest

from fleetpulse.functions.time import DAY, Period
from fleetpulse.operators import availability, report, resample, spectra, uptime
from fleetpulse.schemas import DEVICES, FREQUENCY_AXES, MEASUREMENTS, SPECTRA
from tests.support import at, create_df, collect_sorted_rows

TEMPERATURES = {
    1: {0: 10.0, 1: 20.0, 2: 30.0, 3: 40.0, 120: 50.0},
    2: {0: 5.0, 2: None, 3: 7.0},
    9: {1: 1.0},
}
STORED_UPTIME = {(1, 1): Decimal(60), (2, 0): Decimal(500)}
TWO_HOURS = Period(at(0), at(120))


@pytest.fixture(scope="module")
def measurements(spark):
    rows = [
        {
            "datetime": at(minute),
            "du_id": du_id,
            "temperature": value,
            "uptime": STORED_UPTIME.get((du_id, minute)),
        }
        for du_id, series in TEMPERATURES.items()
        for minute, value in series.items()
    ]
    return create_df(spark, MEASUREMENTS, rows)


@pytest.fixture(scope="module")
def devices(spark):
    return create_df(spark, DEVICES, [(du_id, 0.0, 0.0) for du_id in (1, 2, 3)])


def collect_time_series(df, device_col: str, time_col: str, value_col: str) -> dict:
    series_by_device = {}
    for du_id, _, value in collect_sorted_rows(df, device_col, time_col, value_col):
        series_by_device.setdefault(du_id, []).append(value)
    return series_by_device


def collect_uptime_percentages(df) -> dict:
    return {
        du_id: pct and round(pct, 4)
        for du_id, pct in collect_sorted_rows(df, "du_id", "uptime_percentage")
    }


def test_running_uptime_resets_on_missing_sample_but_not_on_fleet_wide_gap(
    measurements,
):
    expected = {1: [0, 60, 120, 180, 7200], 2: [0, 0, 0, 60, 0], 9: [0] * 5}
    assert (
        collect_time_series(uptime.running_uptime(measurements), "du", "dt", "uptime")
        == expected
    )


def test_running_uptime_lookback_excludes_15_minute_boundary(measurements):
    expected = {1: [0, 60, 7080], 2: [0, 60, 0], 9: [0] * 3}
    assert (
        collect_time_series(
            uptime.running_uptime(measurements, at(16)), "du", "dt", "uptime"
        )
        == expected
    )


def test_uptime_in_range_counts_short_intervals_between_non_null_temperatures(
    measurements,
):
    expected = [(1, 240, Decimal("3.31")), (2, 60, Decimal("0.83")), (9, 0, 0)]
    assert (
        collect_sorted_rows(uptime.uptime_in_range(measurements, TWO_HOURS)) == expected
    )


def test_uptime_in_an_empty_range_is_zero(measurements):
    assert collect_sorted_rows(
        uptime.uptime_in_range(measurements, Period(at(5), at(9)))
    ) == [(1, 0, 0), (2, 0, 0), (9, 0, 0)]


def test_uptime_percentage_rounds_half_up(spark):
    measurements_df = create_df(
        spark, MEASUREMENTS, [(at(0), 1, 0.0), (at(159), 1, 0.0)]
    )
    assert collect_sorted_rows(
        uptime.uptime_in_range(measurements_df, Period(at(0), at(200)))
    ) == [(1, 60, Decimal("0.63"))]


def test_time_to_next_sample_is_neither_capped_nor_cumulative(measurements):
    expected = {1: [60, 60, 60, 7020, 0], 2: [120, 60, 0], 9: [0]}
    assert (
        collect_time_series(
            uptime.time_to_next_sample(measurements), "du", "date", "uptime_seconds"
        )
        == expected
    )


def test_incremental_uptime_continues_from_the_last_stored_value(measurements):
    expected = {1: [None, 60, 60, 120, 7140], 2: [500, 500, 560], 9: [None]}
    assert (
        collect_time_series(
            uptime.incremental_uptime(measurements, at(2)),
            "du_id",
            "datetime",
            "uptime",
        )
        == expected
    )


def test_availability_methods_differ_in_device_set_and_denominator(
    measurements, devices
):
    binned_df = availability.availability_binned(measurements, devices, TWO_HOURS)
    effective_df = availability.availability_effective(measurements, devices, TWO_HOURS)
    inclusive_df = availability.availability_inclusive(measurements, TWO_HOURS)
    half_open_df = availability.availability_half_open(measurements, TWO_HOURS)
    assert collect_uptime_percentages(binned_df) == {1: 8.2645, 2: 4.1322, 3: 0}
    assert collect_uptime_percentages(effective_df) == {1: 4.1667, 2: 1.6667, 3: 0}
    assert collect_uptime_percentages(inclusive_df) == {1: 4.1322, 2: 1.6529, 9: 0.8264}
    assert collect_uptime_percentages(half_open_df) == {1: 3.3333, 2: 2.5, 9: 0.8333}


def test_availability_for_zero_length_period(measurements, devices):
    result_df = availability.availability_comparison(
        measurements, devices, Period(at(1), at(1))
    )
    assert collect_sorted_rows(result_df)[0] == (1, 100, None, 100, 0)


def test_hours_without_measurements_have_zero_active_devices(measurements):
    assert collect_sorted_rows(
        resample.active_devices_hourly(measurements, TWO_HOURS)
    ) == [(at(0), 3), (at(60), 0), (at(120), 1)]


def test_reversed_period_returns_no_rows(measurements, devices):
    reversed_period = Period(at(300), at(0))
    assert resample.active_devices_hourly(measurements, reversed_period).isEmpty()
    assert resample.hourly_series(
        measurements, devices, reversed_period, "temperature"
    ).isEmpty()
    assert resample.bucketed_grid(measurements, devices, reversed_period).isEmpty()


def test_boundary_bucket_mean_includes_samples_outside_period(measurements, devices):
    grid_df = resample.bucketed_grid(
        measurements, devices, Period(at(2), at(2) + 3 * DAY)
    )
    assert collect_time_series(grid_df, "du_id", "time", "temperature") == {
        1: [25, 50],
        2: [6, None],
        3: [None, None],
    }


def test_bucket_means_round_decimal_halves_away_from_zero(spark, devices):
    measurements_df = create_df(
        spark, MEASUREMENTS, [(at(0), 1, 1.0049999999999997), (at(0), 2, -2.675)]
    )
    grid_df = resample.bucketed_grid(measurements_df, devices, TWO_HOURS)
    assert collect_sorted_rows(grid_df, "du_id", "temperature") == [
        (1, 1.01),
        (2, -2.68),
        (3, None),
    ]


def test_interval_of_exactly_two_minutes_has_no_gap_marker(measurements):
    assert collect_sorted_rows(
        report.gap_markers(measurements, "temperature").filter("is_marker")
    ) == [(1, at(5), None, True)]


def test_threshold_band_lower_bound_is_inclusive(spark):
    values_df = spark.createDataFrame(
        [(None,), (-1.0,), (0.0,), (49.9,), (50.0,), (80.0,)], "value double"
    )
    bands = [
        band
        for _, band in collect_sorted_rows(
            report.threshold_bands(values_df, "value", report.PERCENT_THRESHOLDS)
        )
    ]
    assert bands == [None, None, 0, 0, 50, 80]


@pytest.mark.parametrize(
    ("picked", "du_ids", "expected"),
    [
        ("All", None, [(1, 0.2, 5, 2, 4, None), (1, 0.3, 7, 2, 3, None)]),
        (
            "2024-01-01 00:01:00",
            [1],
            [(1, 0.2, 2, 8, 4, None), (1, 0.3, 4, 8, None, None)],
        ),
        ("All", [2], []),
    ],
)
def test_weighted_spectrum_uses_same_denominator_for_all_channels(
    spark, picked, du_ids, expected
):
    axes_df = create_df(spark, FREQUENCY_AXES, [(8, [0, 0.1, 0.2, 0.3])])
    spectra_rows = [
        (at(0), 1, 8, [9, 9, 2, 4], [9, 9, 8, 8], [9, 9, 4], None, 1),
        (at(5), 1, 8, [9, 9, 6, 8], None, [9, 9, 4, 4, 7], None, 3),
    ]
    result_df = spectra.weighted_spectrum(
        create_df(spark, SPECTRA, spectra_rows), axes_df, TWO_HOURS, du_ids, picked
    )
    assert collect_sorted_rows(result_df) == expected
