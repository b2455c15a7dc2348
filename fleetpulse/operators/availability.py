"""Device availability as a percentage of a period, under four definitions.

| definition | fleet      | numerator                            | denominator      | capped |
| binned     | registered | five-minute bins with a temperature  | minutes + 1      | yes    |
| effective  | registered | rows with a temperature              | minutes          | yes    |
| inclusive  | observed   | the same, between truncated bounds   | minutes + 1      | no     |
| half-open  | observed   | all rows, end bound excluded         | exact duration   | no     |

"Minutes" is the difference between the bounds after truncating each to the minute.
A device with no data in the period has 0% availability.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, least, lit, try_divide

from fleetpulse.functions.time import (
    DAY,
    MINUTE,
    Period,
    time_bucket_index,
    floor_div,
    utc_date,
)
from fleetpulse.operators.ordered import number_rows
from fleetpulse.operators.resample import build_device_bucket_grid, with_time_bucket
from fleetpulse.operators.selection import filter_by_period

BIN_MINUTES = 5
MINUTES_PER_DAY = DAY // MINUTE


def _count_minutes(period: Period) -> int:
    return period.floored(MINUTE).length // MINUTE


def _percentage(count: Column, total: float) -> Column:
    return try_divide(100.0 * count, lit(total))


def _capped_percentage(count: Column, total: int) -> Column:
    return _percentage(least(coalesce(count, lit(0)), lit(total)), total)


def registered_availability(
    measurements: DataFrame, devices: DataFrame, period: Period
) -> DataFrame:
    """Compute `binned` and `effective` availability for every registered device in one scan.

    Distinct bins are counted with 64-bit bitmaps so they can be partially aggregated before the shuffle.
    """
    readings = filter_by_period(measurements, period).filter(
        col("temperature").isNotNull()
    )
    bitmap_counts = (
        readings.withColumn("bin", time_bucket_index("datetime", BIN_MINUTES * MINUTE))
        .groupBy("du_id", floor_div(col("bin"), 64))
        .agg(
            expr("bit_count(bit_or(shiftleft(1L, int(pmod(bin, 64)))))").alias("bins"),
            F.count("*").alias("n"),
        )
    )
    counts = bitmap_counts.groupBy("du_id").agg(
        F.sum("bins").alias("bins"), F.sum("n").alias("readings")
    )
    return devices.join(counts, "du_id", "left").select(
        "du_id",
        _capped_percentage(BIN_MINUTES * col("bins"), _count_minutes(period) + 1).alias(
            "binned"
        ),
        _capped_percentage(col("readings"), _count_minutes(period)).alias("effective"),
    )


def observed_availability(measurements: DataFrame, period: Period) -> DataFrame:
    """Compute `inclusive` and `half_open` availability for every device ever observed, in one scan."""
    total_minutes = period.length / MINUTE
    reading_count = count_if(
        period.floored(MINUTE).contains() & col("temperature").isNotNull()
    )
    row_count = count_if(period.without_end().contains())
    return measurements.groupBy("du_id").agg(
        _percentage(reading_count, _count_minutes(period) + 1).alias("inclusive"),
        (
            _percentage(row_count, total_minutes) if total_minutes > 0 else lit(0.0)
        ).alias("half_open"),
        row_count.alias("up_minutes"),
        lit(total_minutes).alias("total_minutes"),
    )


def _as_gauge(availability: DataFrame, definition: str) -> DataFrame:
    return availability.select("du_id", col(definition).alias("uptime_percentage"))


def availability_binned(
    measurements: DataFrame, devices: DataFrame, period: Period
) -> DataFrame:
    """Return binned availability for every registered device."""
    return _as_gauge(registered_availability(measurements, devices, period), "binned")


def availability_effective(
    measurements: DataFrame, devices: DataFrame, period: Period
) -> DataFrame:
    """Return effective availability for every registered device, or null if both bounds are in the same minute."""
    return _as_gauge(
        registered_availability(measurements, devices, period), "effective"
    )


def availability_inclusive(measurements: DataFrame, period: Period) -> DataFrame:
    """Return inclusive availability for every device ever observed."""
    return _as_gauge(observed_availability(measurements, period), "inclusive")


def availability_half_open(measurements: DataFrame, period: Period) -> DataFrame:
    """Return half-open availability for every device ever observed, ranked lowest first in `position`."""
    availability = observed_availability(measurements, period).select(
        "du_id",
        "up_minutes",
        "total_minutes",
        col("half_open").alias("uptime_percentage"),
    )
    return number_rows(availability, "uptime_percentage", "du_id").rows


def availability_comparison(
    measurements: DataFrame, devices: DataFrame, period: Period
) -> DataFrame:
    """Return all four percentages per device, with null where a device is outside a definition's fleet."""
    registered = registered_availability(measurements, devices, period)
    joined = registered.join(
        observed_availability(measurements, period), "du_id", "full"
    )
    return joined.select("du_id", "binned", "effective", "inclusive", "half_open")


def daily_availability(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Return effective availability per registered device for each day on which any device reported."""
    daily = with_time_bucket(measurements, DAY)
    counts = daily.groupBy("time", "du_id").agg(
        F.count("temperature").alias("readings")
    )
    grid = build_device_bucket_grid(devices, daily)
    return grid.join(counts, ["time", "du_id"], "left").select(
        utc_date("time").alias("day"),
        "du_id",
        coalesce("readings", lit(0)).alias("up_minutes"),
        _capped_percentage(col("readings"), MINUTES_PER_DAY).alias("uptime_percentage"),
    )
