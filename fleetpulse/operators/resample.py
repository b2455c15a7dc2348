"""Resample temperature, voltage and activity into regular time buckets. All means are unweighted."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    struct,
    timestamp_micros,
)

from fleetpulse.functions.time import DAY, HOUR, MINUTE, Period, bucket, micros
from fleetpulse.operators.ordered import explode_range
from fleetpulse.operators.selection import filter_by_period
from fleetpulse.runtime import shuffled, spread
from fleetpulse.schemas import METRICS

BucketTiers = Sequence[tuple[timedelta, timedelta]]

# Resolution tiers as (maximum period length, bucket width). Longer periods use MAX_BUCKET_WIDTH.
GRID_BUCKET_TIERS = (
    (48 * HOUR, MINUTE),
    (4 * DAY, 5 * MINUTE),
    (8 * DAY, 10 * MINUTE),
    (15 * DAY, 30 * MINUTE),
)
SPARSE_BUCKET_TIERS = (
    (6 * HOUR, MINUTE),
    (24 * HOUR, 5 * MINUTE),
    (7 * DAY, 10 * MINUTE),
    (15 * DAY, 30 * MINUTE),
)
MAX_BUCKET_WIDTH = HOUR

BUCKET_WIDTHS = (*(width for _, width in GRID_BUCKET_TIERS), MAX_BUCKET_WIDTH)


def bucket_width(period: Period, tiers: BucketTiers = GRID_BUCKET_TIERS) -> timedelta:
    """Return the bucket width to use when charting `period`."""
    return next(
        (width for max_length, width in tiers if period.length <= max_length),
        MAX_BUCKET_WIDTH,
    )


def with_time_bucket(df: DataFrame, width: timedelta) -> DataFrame:
    """Add `time`, the start of the bucket that contains each row's datetime."""
    return df.withColumn("time", bucket("datetime", width))


def bucket_means(
    measurements: DataFrame, width: timedelta, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the row count (n_rows) and metric means for each bucket and device with data."""
    grouped = with_time_bucket(measurements, width).groupBy("time", "du_id")
    return grouped.agg(
        count("*").alias("n_rows"), *(avg(metric).alias(metric) for metric in metrics)
    )


def bucketed_sparse(
    measurements: DataFrame, period: Period, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute unrounded bucket means using only the rows within the period."""
    return bucket_means(
        filter_by_period(measurements, period),
        bucket_width(period, SPARSE_BUCKET_TIERS),
        metrics,
    ).drop("n_rows")


def build_device_bucket_grid(devices: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Return one (time, du_id) row for each device and each bucket present in `bucketed`.

    The bucket list is exploded per device. Its length is bounded by the time range, regardless of fleet size.
    """
    buckets = bucketed.select("time").distinct().select(collect_list("time")).scalar()
    return spread(devices.select("du_id"), "du_id").select(
        explode(buckets).alias("time"), "du_id"
    )


def _round_for_display(mean: str) -> Column:
    """Round to two decimals, half away from zero. The inner round removes floating-point error."""
    return F.round(F.round(mean, 10), 2).alias(mean)


def bucketed_grid(
    measurements: DataFrame,
    devices: DataFrame,
    period: Period,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute rounded means for every registered device in every bucket in which the fleet reported.

    Devices without data get null. The first and last buckets are averaged in full, including rows outside the period.
    """
    width = bucket_width(period)
    grid = build_device_bucket_grid(
        devices, with_time_bucket(filter_by_period(measurements, period), width)
    )
    means = bucket_means(
        filter_by_period(measurements, period.widened(width)), width, metrics
    )
    return grid.join(shuffled(means), ["time", "du_id"], "left").select(
        "time", "du_id", *map(_round_for_display, metrics)
    )


def bucket_ladder_rollups(
    measurements: DataFrame, widths: Sequence[timedelta] = BUCKET_WIDTHS
) -> DataFrame:
    """Compute bucket means at several widths with one scan and one shuffle."""
    buckets = [
        struct(
            lit(width // MINUTE).alias("width_minutes"),
            bucket("datetime", width).alias("time"),
        )
        for width in widths
    ]
    exploded = measurements.select(inline(array(*buckets)), "du_id", *METRICS)
    return exploded.groupBy("width_minutes", "time", "du_id").agg(
        count("*").alias("n_rows"), *(avg(metric).alias(metric) for metric in METRICS)
    )


def fill_time_spine(
    series: DataFrame,
    period: Period,
    step: timedelta,
    defaults: Mapping[str, object],
    devices: DataFrame | None = None,
) -> DataFrame:
    """Gap-fill a bucketed series so it has a row at every `step` of the period, per device if `devices` is given.

    Missing points take the values in `defaults`, and null in other columns.
    """
    bounds = period.floored(step)
    last_index = bounds.length // step
    time = timestamp_micros(col("id") * micros(step) + micros(bounds.start)).alias(
        "time"
    )
    if devices is None:
        spine = series.sparkSession.range(last_index + 1).select(time)
    else:
        spine = explode_range(devices.select("du_id"), 0, last_index, "id").select(
            time, "du_id"
        )
    return spine.join(series, spine.columns, "left").fillna(dict(defaults))


def hourly_series(
    measurements: DataFrame, devices: DataFrame, period: Period, metric: str
) -> DataFrame:
    """Compute the row count and mean per registered device and hour of the period, including empty hours."""
    means = bucket_means(filter_by_period(measurements, period), HOUR, [metric])
    return fill_time_spine(shuffled(means), period, HOUR, {"n_rows": 0}, devices)


def active_hours(measurements: DataFrame) -> DataFrame:
    """Return the distinct (time, du_id) pairs for the hours in which each device reported."""
    return with_time_bucket(measurements, HOUR).select("time", "du_id").distinct()


def active_devices_hourly(measurements: DataFrame, period: Period) -> DataFrame:
    """Return the exact number of devices that reported in each hour of the period, or 0 for empty hours."""
    counts = (
        active_hours(filter_by_period(measurements, period)).groupBy("time").count()
    )
    return fill_time_spine(counts, period, HOUR, {"count": 0})
