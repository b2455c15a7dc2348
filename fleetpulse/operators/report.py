"""Reshape results for charts, legends and gauges."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from fleetpulse.functions.arrays import or_empty
from fleetpulse.functions.time import SECOND, micros, micros_between, shift_timestamp
from fleetpulse.operators.as_of import time_if_not_null, last_known
from fleetpulse.operators.resample import build_device_bucket_grid
from fleetpulse.operators.uptime import with_next_report
from fleetpulse.runtime import checkpoint, shuffled
from fleetpulse.schemas import METRICS

# Colour thresholds for the percentage gauges and the active-device count.
PERCENT_THRESHOLDS = (0, 50, 80)
ACTIVE_DEVICE_THRESHOLDS = (0, 30, 60)

# Charts break a line when consecutive points are further apart than this.
GAP_THRESHOLD = 120 * SECOND


def threshold_bands(
    df: DataFrame, value_col: str, thresholds: Sequence[int]
) -> DataFrame:
    """Add `band`, the highest threshold that `value_col` meets, or null if it meets none."""
    return df.withColumn(
        "band",
        coalesce(*(when(col(value_col) >= t, t) for t in sorted(thresholds)[::-1])),
    )


def gap_markers(
    measurements: DataFrame, metric: str, threshold: timedelta = GAP_THRESHOLD
) -> DataFrame:
    """Return a metric's points, plus a null marker for each per-device gap longer than `threshold`.

    Each marker is placed `threshold` after the start of its gap.
    """
    points = measurements.select(
        "du_id", col("datetime").alias("time"), metric, lit(False).alias("is_marker")
    )
    intervals = with_next_report(measurements.select("du_id", "datetime"))
    markers = intervals.filter(
        micros_between("datetime", "next_time") > micros(threshold)
    ).select(
        "du_id",
        shift_timestamp("datetime", threshold).alias("time"),
        lit(True).alias("is_marker"),
    )
    return points.unionByName(markers, allowMissingColumns=True)


def series_summary(
    df: DataFrame,
    metrics: Sequence[str] = METRICS,
    keys: Sequence[str] = ("du_id",),
    time_col: str = "datetime",
) -> DataFrame:
    """Compute the count, min, max, mean and last non-null value per `keys` and metric."""
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("n"),
            F.min(metric).alias("min_value"),
            F.max(metric).alias("max_value"),
            avg(metric).alias("mean_value"),
            last_known(metric, time_col).alias("last_not_null"),
            F.max(time_if_not_null(metric, time_col)).alias("last_time"),
        )
        for metric in metrics
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*summaries).alias("summaries"))
        .select(*keys, inline("summaries"))
    )


def pivot_by_device(
    df: DataFrame, index_col: str, value_col: str, du_ids: Sequence[int]
) -> DataFrame:
    """Pivot a short list of devices into one `du_<id>` column each, with null for missing values."""
    columns = (
        F.max(when(col("du_id") == du_id, col(value_col))).alias(f"du_{du_id}")
        for du_id in du_ids
    )
    return df.groupBy(index_col).agg(*columns)


def gauges_by_device(
    device_stats: DataFrame, gauge_cols: Sequence[str], du_ids: Sequence[int]
) -> DataFrame:
    """Transpose `device_stats` to one row per gauge and one column per requested device, even if it has no data."""
    devices = device_stats.sparkSession.range(1).select(
        explode(lit(list(du_ids))).alias("du_id")
    )
    unpivoted = devices.join(device_stats, "du_id", "left").unpivot(
        "du_id", list(gauge_cols), "gauge", "value"
    )
    return pivot_by_device(unpivoted, "gauge", "value", du_ids)


def device_matrix(
    df: DataFrame, devices: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Pivot a whole fleet into one array per timestamp, with one element per device in du_id order."""
    df = checkpoint(df.select("time", "du_id", value_col))
    filled = build_device_bucket_grid(devices, df).join(
        shuffled(df), ["time", "du_id"], "left"
    )
    matrix = filled.groupBy("time").agg(
        sort_array(collect_list(struct("du_id", value_col)))[value_col].alias(
            output_col
        )
    )
    times = df.select("time").distinct()
    return times.join(shuffled(matrix), "time", "left").withColumn(
        output_col, or_empty(output_col)
    )
