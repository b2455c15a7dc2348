"""Per-device models of battery voltage and of the daily temperature cycle."""

import math
from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    lit,
    pmod,
    sin,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from fleetpulse.functions.time import (
    DAY,
    HOUR,
    TimestampLike,
    Period,
    bucket,
    floor_instant,
    micros,
    shift_timestamp,
    timestamp_lit,
)
from fleetpulse.operators.resample import bucket_means, fill_time_spine
from fleetpulse.operators.selection import filter_by_period
from fleetpulse.runtime import checkpoint

# Exclusive bounds for valid temperatures, in degrees Celsius. Other values indicate a sensor fault.
COLDEST, HOTTEST = -60, 80

# Ridge penalty that shrinks a device's cycle toward the fleet's. Equivalent to four evenly spaced hourly means.
FLEET_PRIOR = 2.0

# Small ridge penalty that shrinks the fleet's amplitudes toward zero, so the fit is defined for any data.
FLAT_PRIOR = 1e-3


def filter_valid_readings(measurements: DataFrame) -> DataFrame:
    """Drop rows whose temperature is null or indicates a sensor fault."""
    return measurements.filter(
        (col("temperature") > COLDEST) & (col("temperature") < HOTTEST)
    )


def voltage_temperature_fit(measurements: DataFrame) -> DataFrame:
    """Fit a least-squares line of voltage on temperature per device. The fit is null if temperature is constant."""
    readings = filter_valid_readings(measurements).filter(col("voltage").isNotNull())
    covariance = covar_pop("temperature", "voltage")
    temperature_varies = F.min("temperature") < F.max("temperature")
    slope = when(temperature_varies, try_divide(covariance, var_pop("temperature")))
    residual_variance = greatest(var_pop("voltage") - slope * covariance, lit(0.0))
    return readings.groupBy("du_id").agg(
        count("*").alias("n"),
        slope.alias("slope"),
        (avg("voltage") - slope * avg("temperature")).alias("intercept"),
        when(temperature_varies, sqrt(residual_variance)).alias("rmse"),
    )


def _daily_phase(time: Column | str) -> Column:
    return pmod(unix_micros(time), lit(micros(DAY))) * (2 * math.pi / micros(DAY))


def _solve_amplitudes(
    get_sum: Callable[[str], Column], ridge: float, prior_cos: Column, prior_sin: Column
) -> Column:
    """Solve the two normal equations for the (cos, sin) amplitudes, regularised toward a prior by `ridge`.

    `get_sum` returns the centred sum of products for a given column name.
    """
    cos_cos = get_sum("cos_cos") + ridge
    sin_sin = get_sum("sin_sin") + ridge
    cos_sin = get_sum("cos_sin")
    rhs_cos = get_sum("cos_temperature") + ridge * prior_cos
    rhs_sin = get_sum("sin_temperature") + ridge * prior_sin
    determinant = cos_cos * sin_sin - cos_sin * cos_sin
    return struct(
        ((rhs_cos * sin_sin - rhs_sin * cos_sin) / determinant).alias("cos"),
        ((rhs_sin * cos_cos - rhs_cos * cos_sin) / determinant).alias("sin"),
    )


def fit_daily_cycles(readings: DataFrame) -> DataFrame:
    """Fit a 24-hour sinusoid to each device's hourly means. Return du_id, level, and the cos and sin amplitudes.

    Amplitudes shrink toward the fleet-wide fit when a device's readings cover few hours of the day.
    """
    phase = _daily_phase("datetime")
    terms = {"cos": cos(phase), "sin": sin(phase), "temperature": col("temperature")}
    hourly = readings.groupBy("du_id", bucket("datetime", HOUR)).agg(
        *(avg(terms[name]).alias(name) for name in terms)
    )
    pairs = combinations_with_replacement(terms, 2)
    products = ((covar_pop(a, b) * count("*")).alias(f"{a}_{b}") for a, b in pairs)
    moments = checkpoint(
        hourly.groupBy("du_id").agg(
            *(avg(name).alias(f"mean_{name}") for name in terms), *products
        )
    )

    fleet_amplitudes = moments.select(
        _solve_amplitudes(F.sum, FLAT_PRIOR, lit(0.0), lit(0.0))
    ).scalar()
    device_amplitudes = _solve_amplitudes(
        col, FLEET_PRIOR, col("fleet.cos"), col("fleet.sin")
    )
    level = (
        col("mean_temperature")
        - col("own.cos") * col("mean_cos")
        - col("own.sin") * col("mean_sin")
    )
    fitted = moments.withColumn("fleet", fleet_amplitudes).withColumn(
        "own", device_amplitudes
    )
    return fitted.select("du_id", level.alias("level"), "own.cos", "own.sin")


def temperature_forecast(measurements: DataFrame, start: TimestampLike) -> DataFrame:
    """Forecast each device's hourly mean temperature for the 24 hours from `start`, using only earlier readings."""
    start = floor_instant(start, HOUR)
    day = Period(start, start + DAY).without_end()
    readings = filter_valid_readings(measurements)
    cycles = fit_daily_cycles(readings.filter(col("datetime") < timestamp_lit(start)))
    actual = fill_time_spine(
        bucket_means(filter_by_period(readings, day), HOUR, ["temperature"]),
        day,
        HOUR,
        {},
        cycles,
    )
    phase = _daily_phase(shift_timestamp("time", HOUR / 2))
    predicted = col("level") + col("cos") * cos(phase) + col("sin") * sin(phase)
    return actual.join(cycles, "du_id", "left").select(
        "du_id",
        "time",
        col("temperature").alias("actual"),
        predicted.alias("predicted"),
    )
