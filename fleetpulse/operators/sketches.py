"""Approximate aggregations using mergeable sketches, so no group is ever collected in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from fleetpulse.functions.time import DAY, HOUR, bucket
from fleetpulse.operators.spectra import POINT_POWERS, band_points
from fleetpulse.schemas import CHANNELS, METRICS

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
SKETCH_PRECISION = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def hourly_device_sketches(measurements: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of device IDs per hour."""
    return measurements.groupBy(bucket("datetime", HOUR).alias("time")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("du_id", SKETCH_PRECISION).alias("sketch"),
    )


def active_device_estimates(sketches: DataFrame) -> DataFrame:
    """Merge any set of hourly sketches into hourly, daily and overall row counts and distinct device estimates."""
    hour, day = col("time"), bucket("time", DAY)
    grains = (
        ("hour", hour, hour),
        ("day", day, day),
        ("all", lit(None).cast("timestamp"), day),
    )
    grain_structs = [
        struct(lit(grain).alias("grain"), period.alias("period"), start.alias("start"))
        for grain, period, start in grains
    ]
    return (
        sketches.select(inline(array(*grain_structs)), "n_rows", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.min("start").alias("time"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_devices"),
        )
        .drop("period")
    )


def _quantiles(
    df: DataFrame, key: str, label_col: str, series: Sequence[tuple[object, str]]
) -> DataFrame:
    """Compute counts and approximate quantiles, with one row per `key` and (label, column) pair in `series`."""

    def summarise(label: object, column: str) -> Column:
        percentiles = percentile_approx(
            column, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        quantile_cols = (percentiles[i].alias(name) for i, name in enumerate(QUANTILES))
        return struct(
            lit(label).alias(label_col), count(column).alias("n"), *quantile_cols
        )

    summaries = df.groupBy(key).agg(
        array(*(summarise(*pair) for pair in series)).alias("summaries")
    )
    return summaries.select(key, inline("summaries")).filter(col("n") > 0)


def sensor_quantiles(raw_samples: DataFrame) -> DataFrame:
    """Estimate each device's operating range as temperature and voltage quantiles."""
    return _quantiles(
        raw_samples.filter(col("du_id").isNotNull()),
        "du_id",
        "metric",
        list(zip(METRICS, METRICS)),
    )


def spectrum_quantiles(spectra: DataFrame, axes: DataFrame) -> DataFrame:
    """Estimate the fleet's noise envelope: p05, p50 and p95 power per channel and frequency."""
    envelope = _quantiles(
        band_points(spectra, axes), "freq", "channel", list(zip(CHANNELS, POINT_POWERS))
    )
    return envelope.select("channel", "freq", "n", *QUANTILES)
