"""Device uptime calculations. See `presence` for the definitions of ticks and runs.

A fleet-wide outage produces no ticks, so it does not end a run.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from fleetpulse.functions.time import (
    HOUR,
    MINUTE,
    TimestampLike,
    Period,
    micros_to_seconds,
    time_bucket_index,
    instant,
    micros,
    micros_between,
    seconds_between,
    timestamp_lit,
)
from fleetpulse.operators.as_of import last_known
from fleetpulse.operators.ordered import with_next_value
from fleetpulse.operators.presence import Presence
from fleetpulse.operators.selection import observed_devices, filter_by_period
from fleetpulse.operators.timeline import Timeline
from fleetpulse.runtime import broadcast_if_small, prepare_join_side
from fleetpulse.schemas import SECONDS_TYPE

# Uptime parameters: the default start time, the lookback window before the start, the uptime
# credited for the first tick, and the gap between ticks at or above which no uptime is credited.
DEFAULT_START = "2024-01-01 00:00:00"
LOOK_BACK = 15 * MINUTE
FIRST_TICK_CREDIT = MINUTE
MAX_CREDITED_GAP = HOUR


def _coalesce_zero(seconds: Column | str) -> Column:
    return coalesce(seconds, lit(0).cast(SECONDS_TYPE))


def presence_grid(measurements: DataFrame, period: Period) -> DataFrame:
    """Return a presence flag for every tick in the period and every device ever observed."""
    return (
        Presence(filter_by_period(measurements, period))
        .grid(observed_devices(measurements))
        .drop("run_started")
    )


def running_uptime(
    measurements: DataFrame, start: TimestampLike = DEFAULT_START
) -> DataFrame:
    """Return seconds of continuous uptime per tick and device, from 15 minutes before `start`; 0 when absent."""
    recent_df = measurements.filter(
        col("datetime") > timestamp_lit(instant(start) - LOOK_BACK)
    )
    grid_df = Presence(recent_df).grid(observed_devices(measurements))
    return grid_df.select(
        col("datetime").alias("dt"),
        col("du_id").alias("du"),
        _coalesce_zero(seconds_between("run_started", "datetime")).alias("uptime"),
    )


def stored_uptime_series(measurements: DataFrame, period: Period) -> DataFrame:
    """Return the stored uptime for every tick in the period and every device ever observed, defaulting to 0."""
    stored_df = filter_by_period(measurements, period).select(
        "datetime", "du_id", "uptime"
    )
    absent_df = (
        presence_grid(measurements, period)
        .filter(~col("is_present"))
        .drop("is_present")
    )
    return stored_df.unionByName(absent_df, allowMissingColumns=True).select(
        col("datetime").alias("dt"),
        col("du_id").cast("string").alias("du"),
        _coalesce_zero("uptime").alias("uptime"),
    )


def observed_span(measurements: DataFrame, period: Period) -> DataFrame:
    """Return the first and last tick in the period and the duration they cover, in seconds."""
    bounds_df = filter_by_period(measurements, period).agg(
        F.min("datetime").alias("min_time"), F.max("datetime").alias("max_time")
    )
    duration = micros_to_seconds(
        micros_between("min_time", "max_time") + micros(FIRST_TICK_CREDIT)
    )
    return bounds_df.select(duration.alias("duration"), "min_time", "max_time")


def uptime_in_range(
    measurements: DataFrame, period: Period, gap_threshold: timedelta = MAX_CREDITED_GAP
) -> DataFrame:
    """Return each device's uptime in seconds and as a percentage of the observed span.

    An interval between consecutive ticks counts if it is shorter than `gap_threshold` and the device
    reported a temperature at both ends. A temperature at the first tick counts as one minute.
    """
    period_df = filter_by_period(measurements, period)
    timeline = Timeline(period_df)
    reports_df = Presence(
        period_df.filter(col("temperature").isNotNull()), timeline
    ).reports()
    intervals_df = reports_df.join(
        broadcast_if_small(timeline.steps(), timeline.size), "tick"
    )

    gap_micros = micros_between("datetime", "next_time")
    interval_credit = when(
        col("stays") & (gap_micros < micros(gap_threshold)), gap_micros
    ).otherwise(0)
    first_tick_credit = when(col("tick") == 1, micros(FIRST_TICK_CREDIT)).otherwise(0)
    uptime_df = intervals_df.groupBy("du_id").agg(
        micros_to_seconds(F.sum(interval_credit + first_tick_credit)).alias("seconds")
    )

    span = observed_span(measurements, period).select("duration").scalar()
    totals_df = (
        observed_devices(measurements)
        .join(uptime_df, "du_id", "left")
        .withColumn("span", span)
    )
    # Use integer division so the exact quotient is rounded half-up only once.
    percentage = expr("(20000 * seconds + span) div (2 * span)") * lit(Decimal("0.01"))
    return totals_df.select(
        col("du_id").alias("du"),
        _coalesce_zero("seconds").alias("uptime_seconds"),
        coalesce(percentage, lit(0)).cast("decimal(5,2)").alias("uptime_percentage"),
    )


def with_next_report(df: DataFrame, output_col: str = "next_time") -> DataFrame:
    """Add the datetime of the same device's next row, or null for its last row."""
    return with_next_value(
        df, ["du_id"], "datetime", time_bucket_index("datetime", HOUR), output_col
    )


def time_to_next_sample(measurements: DataFrame) -> DataFrame:
    """Return the seconds from each row to the same device's next row, or 0 for its last row."""
    return with_next_report(measurements.select("datetime", "du_id")).select(
        col("datetime").alias("date"),
        col("du_id").alias("du"),
        _coalesce_zero(seconds_between("datetime", "next_time")).alias(
            "uptime_seconds"
        ),
    )


def with_uptime(
    df: DataFrame, output_col: str = "uptime", among: DataFrame | None = None
) -> DataFrame:
    """Set `output_col` to the seconds since the first tick of each row's run.

    Runs are computed from `among` if provided, otherwise from `df`. Rows missing from `among` get null.
    """
    runs_df = Presence(df if among is None else among).with_run(df)
    return runs_df.withColumn(
        output_col, seconds_between("run_started", "datetime")
    ).drop("run_start", "run_started")


def incremental_uptime(
    measurements: DataFrame,
    start: TimestampLike = DEFAULT_START,
    history: DataFrame | None = None,
) -> DataFrame:
    """Recompute `uptime` for rows at or after `start`, leaving earlier rows unchanged.

    A run that begins at the first recomputed tick continues from the device's last stored uptime
    at or before `start`, looked up in `history` if provided. The time in between is not counted,
    so the result matches a full recomputation only if `start` is a tick whose uptime is stored.
    """
    start_ts = timestamp_lit(start)
    history = measurements if history is None else history
    stored_df = history.filter(
        (col("datetime") <= start_ts) & col("uptime").isNotNull()
    )
    base_uptime_df = stored_df.groupBy("du_id").agg(last_known("uptime").alias("base"))
    incremental_df = measurements.filter(col("datetime") >= start_ts)
    runs_df = (
        Presence(incremental_df)
        .with_run(incremental_df)
        .join(prepare_join_side(base_uptime_df), "du_id", "left")
    )
    uptime_offset = _coalesce_zero(when(col("run_start") == 1, col("base")))
    uptime = (seconds_between("run_started", "datetime") + uptime_offset).cast(
        SECONDS_TYPE
    )
    recomputed_df = runs_df.withColumn("uptime", uptime).select(*measurements.columns)
    return measurements.filter(col("datetime") < start_ts).union(recomputed_df)


def uptime_changes(stored_df: DataFrame, inserts_df: DataFrame) -> DataFrame:
    """Return the keys whose uptime is new or changed after appending `inserts_df` (new keys only) to `stored_df`.

    One inserted row can merge two runs of its device, or create a tick that splits the runs of all other devices.
    """
    old_keys_df = stored_df.select("datetime", "du_id")
    all_keys_df = old_keys_df.union(inserts_df.select("datetime", "du_id"))
    candidates_df = all_keys_df.filter(
        col("datetime") >= inserts_df.select(F.min("datetime")).scalar()
    )
    comparison_df = with_uptime(
        with_uptime(candidates_df, "old_uptime", among=old_keys_df),
        "new_uptime",
        among=all_keys_df,
    )
    return comparison_df.filter(~col("old_uptime").eqNullSafe(col("new_uptime")))
