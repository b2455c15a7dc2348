"""Temperature, voltage and activity queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.time import TimestampLike, Period
from fleetpulse.jobs import dashboards
from fleetpulse.models import environment as models
from fleetpulse.operators import as_of, report, resample, selection, sketches, spatial
from fleetpulse.plans.defaults import LAST_7_DAYS, LAST_30_DAYS, NOW, TODAY
from fleetpulse.plans.workspace import with_sized_session
from fleetpulse.schemas import DEVICES, MEASUREMENTS, METRICS, RAW_SAMPLES
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import read_table


def environment_dashboard(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Refresh every panel of the environment dashboard and return each device's legend and gauge metrics."""
    store = Store.temporary(spark)
    measurements = read_table(spark, data_dir, MEASUREMENTS, period)
    dashboards.refresh_environment_dashboard(
        store, measurements, read_table(spark, data_dir, DEVICES), period
    )
    return dashboards.environment_legend(store)


def bucketed_temperature(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return the temperature chart data: mean per time bucket and registered device, null for empty buckets."""
    measurements = read_table(spark, data_dir, MEASUREMENTS, period)
    return resample.bucketed_grid(
        measurements, read_table(spark, data_dir, DEVICES), period, ["temperature"]
    )


def bucketed_voltage(
    spark: SparkSession, data_dir: str, period: Period = LAST_7_DAYS
) -> DataFrame:
    """Return the battery chart data: mean voltage per time bucket and registered device, null for empty buckets."""
    measurements = read_table(spark, data_dir, MEASUREMENTS, period)
    return resample.bucketed_grid(
        measurements, read_table(spark, data_dir, DEVICES), period, ["voltage"]
    )


def bucketed_sparse(
    spark: SparkSession, data_dir: str, period: Period = LAST_7_DAYS
) -> DataFrame:
    """Return unrounded mean temperature and voltage per time bucket and device, omitting empty buckets."""
    return resample.bucketed_sparse(
        read_table(spark, data_dir, MEASUREMENTS, period), period
    )


@with_sized_session(MEASUREMENTS)
def bucket_ladder_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the means at all five bucket widths so that each zoom level reads a small table."""
    store = Store.temporary(spark)
    dashboards.refresh_zoom_rollups(store, read_table(spark, data_dir, MEASUREMENTS))
    return store[dashboards.ZOOM_ROLLUPS].read()


def active_devices_hourly(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return the hourly count of active devices and its colour band."""
    counts_df = resample.active_devices_hourly(
        read_table(spark, data_dir, MEASUREMENTS, period), period
    )
    return report.threshold_bands(counts_df, "count", report.ACTIVE_DEVICE_THRESHOLDS)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device counts per hour, per day and overall from stored hourly sketches."""
    store = Store.temporary(spark)
    dashboards.refresh_device_sketches(store, read_table(spark, data_dir, MEASUREMENTS))
    return sketches.active_device_estimates(store[dashboards.DEVICE_SKETCHES].read())


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and voltage quantiles per device, giving a typical range that is robust to outliers."""
    return sketches.sensor_quantiles(read_table(spark, data_dir, RAW_SAMPLES))


def time_range(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Export the measurements in a period, each labelled with its chart bucket (`time`)."""
    period_df = selection.filter_by_period(
        read_table(spark, data_dir, MEASUREMENTS, period), period
    )
    return resample.with_time_bucket(period_df, resample.bucket_width(period))


def fill_time_spine(
    spark: SparkSession, data_dir: str, period: Period = LAST_7_DAYS
) -> DataFrame:
    """Return a dense hourly temperature series for every registered device, including hours with no data."""
    measurements = read_table(spark, data_dir, MEASUREMENTS, period)
    return resample.hourly_series(
        measurements, read_table(spark, data_dir, DEVICES), period, "temperature"
    )


def gap_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature series with a null point in each long gap so that charts break the line."""
    return report.gap_markers(read_table(spark, data_dir, MEASUREMENTS), "temperature")


def pivot_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly temperatures as a matrix: one row per hour, one cell per registered device."""
    store = Store.temporary(spark)
    measurements = read_table(spark, data_dir, MEASUREMENTS)
    dashboards.refresh_temperature_matrix(
        store, measurements, read_table(spark, data_dir, DEVICES)
    )
    return store[dashboards.TEMPERATURE_MATRIX].read()


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum, mean and last known temperature and voltage per device."""
    return report.series_summary(read_table(spark, data_dir, MEASUREMENTS))


def last_value_as_of(
    spark: SparkSession, data_dir: str, timestamp: TimestampLike = NOW
) -> DataFrame:
    """Return each device's last known temperature, voltage and stored uptime as of `timestamp`."""
    return as_of.last_value_as_of(
        read_table(spark, data_dir, MEASUREMENTS), timestamp, (*METRICS, "uptime")
    )


def device_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every registered device for the map."""
    return selection.device_positions(read_table(spark, data_dir, DEVICES))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's hourly temperature with its neighbours' median to detect drifting or stuck sensors."""
    measurements = read_table(spark, data_dir, MEASUREMENTS)
    return spatial.neighbour_temperature_check(
        measurements, read_table(spark, data_dir, DEVICES)
    )


def voltage_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit voltage against temperature per device to find batteries whose voltage drops at low temperatures."""
    return models.voltage_temperature_fit(read_table(spark, data_dir, MEASUREMENTS))


def temperature_forecast(
    spark: SparkSession, data_dir: str, start: TimestampLike = TODAY
) -> DataFrame:
    """Return each device's forecast and actual hourly temperatures for one day."""
    return models.temperature_forecast(read_table(spark, data_dir, MEASUREMENTS), start)
