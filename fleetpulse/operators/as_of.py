"""As-of lookups of each device's last known metric values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from fleetpulse.functions.time import (
    HOUR,
    TimestampLike,
    time_bucket_index,
    timestamp_lit,
)
from fleetpulse.operators.ordered import with_previous_non_null


def time_if_not_null(column: str, time_col: str = "datetime") -> Column:
    """Return the row's timestamp if `column` is not null, otherwise null."""
    return when(col(column).isNotNull(), col(time_col))


def last_known(column: str, time_col: str = "datetime") -> Column:
    """Return an aggregate expression for the latest non-null value of `column`."""
    return max_by(column, time_if_not_null(column, time_col))


def last_value_as_of(
    measurements: DataFrame, as_of_time: TimestampLike, metrics: Sequence[str]
) -> DataFrame:
    """Return the latest non-null value per device and metric at or before `as_of_time`, with no lookback limit."""
    latest_structs = [
        struct(
            lit(metric).alias("metric"),
            F.max(time_if_not_null(metric)).alias("last_time"),
            last_known(metric).cast("double").alias("value"),
        )
        for metric in metrics
    ]
    history = measurements.filter(col("datetime") <= timestamp_lit(as_of_time))
    per_device = history.groupBy("du_id").agg(array(*latest_structs).alias("latest"))
    return per_device.select("du_id", inline("latest")).filter(
        col("last_time").isNotNull()
    )


def with_last_known(
    events: DataFrame, measurements: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """As-of join each event to the last known value of each metric and its timestamp, `<metric>_at`."""
    readings = measurements.select(
        "du_id", "datetime", *metrics, lit(False).alias("_is_event")
    )
    combined = events.withColumn("_is_event", lit(True)).unionByName(
        readings, allowMissingColumns=True
    )
    fill_exprs = {}
    for metric in metrics:
        fill_exprs |= {metric: col(metric), f"{metric}_at": time_if_not_null(metric)}
    filled = with_previous_non_null(
        combined,
        ["du_id"],
        ["datetime", "_is_event"],
        time_bucket_index("datetime", HOUR),
        fill_exprs,
    )
    return filled.filter("_is_event").select(*events.columns, *fill_exprs)
