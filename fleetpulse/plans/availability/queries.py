"""Availability queries. See `fleetpulse.operators.availability` for a comparison of the four definitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.time import Period
from fleetpulse.operators import availability, report, selection
from fleetpulse.plans.defaults import LAST_30_DAYS, LAST_DAY
from fleetpulse.schemas import DEVICES, MEASUREMENTS
from fleetpulse.sources.tables import read_table

GAUGE_DEVICES = (9991, 9992, 9995, 9996, 10000, 10002)


def availability_binned(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return each registered device's coverage of the period in five-minute bins, for the uptime gauge."""
    measurements = read_table(spark, data_dir, MEASUREMENTS, period)
    return availability.availability_binned(
        measurements, read_table(spark, data_dir, DEVICES), period
    )


def availability_effective(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return each registered device's percentage of minutes with a temperature reading, for the data-taking gauge."""
    measurements = read_table(spark, data_dir, MEASUREMENTS, period)
    return availability.availability_effective(
        measurements, read_table(spark, data_dir, DEVICES), period
    )


def availability_inclusive(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return uncapped availability for every device ever observed, over whole minutes with inclusive bounds."""
    return availability.availability_inclusive(
        read_table(spark, data_dir, MEASUREMENTS), period
    )


def availability_half_open(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Rank every device ever observed by its row count in the half-open period, lowest first."""
    return availability.availability_half_open(
        read_table(spark, data_dir, MEASUREMENTS), period
    )


def availability_comparison(
    spark: SparkSession, data_dir: str, period: Period = LAST_DAY
) -> DataFrame:
    """Return all four availability metrics per device to show where the definitions differ."""
    measurements = read_table(spark, data_dir, MEASUREMENTS)
    return availability.availability_comparison(
        measurements, read_table(spark, data_dir, DEVICES), period
    )


def keep_devices(
    spark: SparkSession,
    data_dir: str,
    period: Period = LAST_30_DAYS,
    du_ids: Sequence[int] = GAUGE_DEVICES,
) -> DataFrame:
    """Return binned and effective availability with one column per requested device; null for unregistered devices."""
    measurements = selection.filter_by_devices(
        read_table(spark, data_dir, MEASUREMENTS, period), du_ids
    )
    devices = selection.filter_by_devices(read_table(spark, data_dir, DEVICES), du_ids)
    availability_df = availability.registered_availability(
        measurements, devices, period
    )
    return report.gauges_by_device(availability_df, ["binned", "effective"], du_ids)


def threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each registered device's daily data-taking availability using the gauge's colour thresholds."""
    measurements = read_table(spark, data_dir, MEASUREMENTS)
    daily_df = availability.daily_availability(
        measurements, read_table(spark, data_dir, DEVICES)
    )
    return report.threshold_bands(
        daily_df, "uptime_percentage", report.PERCENT_THRESHOLDS
    )
