"""Device reliability metrics: uptime runs, failures, outages and sample completeness."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_prepend,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    lag,
    lit,
    sort_array,
    transform,
    try_divide,
    when,
    zip_with,
)

from fleetpulse.functions.time import (
    MINUTE,
    SECOND,
    floor_div,
    micros,
    micros_between,
    seconds_between,
    utc_date,
)
from fleetpulse.operators.ordered import number_rows, with_next_value
from fleetpulse.operators.presence import Presence
from fleetpulse.operators.timeline import Timeline
from fleetpulse.operators.uptime import with_uptime
from fleetpulse.runtime import prepare_join_side, shuffled
from fleetpulse.schemas import SECONDS_TYPE

# A device or the fleet is considered offline after this long without a measurement.
SILENCE_THRESHOLD = 120 * SECOND

# Devices sample every 10 s, so an interval longer than this indicates a missing sample.
MAX_SAMPLE_INTERVAL = 15 * SECOND

# Chunk sizes for partitioning a single device's runs and sample times.
TICKS_PER_CHUNK = 65_536
SAMPLE_BUCKET_WIDTH = 15 * MINUTE


def _runs_with_next_start(presence: Presence) -> DataFrame:
    chunk = floor_div(col("first_tick"), TICKS_PER_CHUNK)
    return with_next_value(
        presence.runs(), ["du_id"], "first_tick", chunk, "return_tick"
    )


def uptime_runs(measurements: DataFrame) -> DataFrame:
    """Return each device's continuous uptime runs and the downtime after each run."""
    presence = Presence(measurements)
    runs = _runs_with_next_start(presence).withColumn(
        "missed_tick", col("last_tick") + 1
    )
    time_cols = {
        "first_tick": "started",
        "last_tick": "ended",
        "missed_tick": "missed_at",
        "return_tick": "returned",
    }
    for tick_col, time_col in time_cols.items():
        runs = presence.timeline.with_time(runs, tick_col, time_col)
    return runs.select(
        "du_id",
        "started",
        "ended",
        (col("missed_tick") - col("first_tick")).alias("ticks"),
        seconds_between("started", "ended").alias("up_seconds"),
        "missed_at",
        seconds_between("missed_at", "returned").alias("down_seconds"),
    )


def device_reliability(measurements: DataFrame) -> DataFrame:
    """Rank devices by failure count, with time between failures and time to recovery in ticks."""
    presence = Presence(measurements)
    ticks_down = col("return_tick") - col("last_tick") - 1
    failures = count_if(col("last_tick") < presence.timeline.size)
    up_ticks = F.sum(col("last_tick") - col("first_tick") + 1)
    per_device = (
        _runs_with_next_start(presence)
        .groupBy("du_id")
        .agg(
            failures.alias("failures"),
            up_ticks.alias("up_ticks"),
            try_divide(up_ticks, failures).alias("ticks_per_failure"),
            avg(ticks_down).alias("mean_ticks_down"),
            F.max(ticks_down).alias("max_ticks_down"),
        )
    )
    return number_rows(per_device, desc("failures"), "du_id").rows


def fleet_outages(
    measurements: DataFrame, threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Find periods in which no device reported, and count the devices that did not recover."""
    gaps = (
        Timeline(measurements)
        .steps()
        .filter(micros_between("datetime", "next_time") > micros(threshold))
    )
    outages = gaps.select(
        col("datetime").alias("last_tick"), col("next_time").alias("next_tick")
    )
    boundaries = outages.withColumn(
        "datetime", explode(array("last_tick", "next_tick"))
    )
    per_device = (
        measurements.join(prepare_join_side(boundaries), "datetime")
        .groupBy("last_tick", "next_tick", "du_id")
        .agg(
            bool_or(col("datetime") == col("last_tick")).alias("before"),
            bool_or(col("datetime") == col("next_tick")).alias("after"),
        )
    )
    return per_device.groupBy("last_tick", "next_tick").agg(
        seconds_between("last_tick", "next_tick").alias("gap_seconds"),
        count_if("before").alias("devices_before"),
        count_if("after").alias("devices_after"),
        count_if(~col("after")).alias("devices_lost"),
    )


def stale_uptime_audit(measurements: DataFrame) -> DataFrame:
    """Compare each device's stored uptime with a full recomputation and find the earliest row to repair."""
    recomputed = with_uptime(
        measurements.select("datetime", "du_id", "uptime"), "true_uptime"
    )
    error = F.abs(col("uptime") - col("true_uptime"))
    return recomputed.groupBy("du_id").agg(
        count_if(error.isNull()).alias("n_unset"),
        count_if(error == 0).alias("n_right"),
        count_if(error > 0).alias("n_stale"),
        F.max(error).cast(SECONDS_TYPE).alias("max_error"),
        F.min(when(~error.eqNullSafe(0), col("datetime"))).alias("repair_from"),
    )


def _sample_times_by_bucket(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collect the sorted, distinct sample `times` per key and 15-minute bucket."""

    def bucket_index(ts: Column) -> Column:
        return floor_div(ts, micros(SAMPLE_BUCKET_WIDTH))

    # Nearly all lists fit in one bucket and are shuffled intact; the rest are split into single-element arrays.
    in_single_bucket = bucket_index(array_min("ts_list")) == bucket_index(
        array_max("ts_list")
    )
    chunks = when(in_single_bucket, array("ts_list")).otherwise(
        transform("ts_list", lambda ts: array(ts))
    )
    return (
        df.select(*keys, explode(chunks).alias("piece"))
        .groupBy(*keys, bucket_index(array_min("piece")).alias("stretch"))
        .agg(
            sort_array(
                array_except(flatten(collect_set("piece")), array(lit(None)))
            ).alias("times")
        )
    )


def sample_completeness(
    measurements: DataFrame, max_interval: timedelta = MAX_SAMPLE_INTERVAL
) -> DataFrame:
    """Count samples and gaps per device and day from the stored sample times.

    Intervals are measured within each 15-minute bucket first, then across bucket boundaries.
    """
    keys = ["du_id", "day"]
    df = measurements.withColumn("day", utc_date("datetime"))
    weight_matches = coalesce(col("weight") == array_size("ts_list"), lit(False))
    row_counts = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), count_if(~weight_matches).alias("n_mismatched")
    )

    previous_times = array_prepend("times", lit(None).cast("bigint"))
    intervals = zip_with(
        "times", previous_times, lambda ts, previous_ts: ts - previous_ts
    )
    with_intervals = _sample_times_by_bucket(df, keys).withColumn("steps", intervals)
    bucket_stats = with_intervals.select(
        *keys,
        "stretch",
        array_size("times").alias("samples"),
        array_size(
            F.filter("steps", lambda interval: interval > micros(max_interval))
        ).alias("gaps"),
        array_max("steps").alias("longest"),
        array_min("times").alias("first"),
        array_max("times").alias("last"),
    )
    boundary_interval = col("first") - lag("last").over(
        Window.partitionBy(*keys).orderBy("stretch")
    )
    with_boundary_interval = bucket_stats.withColumn("step_in", boundary_interval)
    sample_stats = with_boundary_interval.groupBy(*keys).agg(
        F.sum("samples").alias("samples"),
        (F.sum("gaps") + count_if(col("step_in") > micros(max_interval))).alias("gaps"),
        F.max(greatest("longest", "step_in")).alias("longest_step_us"),
    )
    return row_counts.join(shuffled(sample_stats), keys, "left").fillna(
        0, ["samples", "gaps"]
    )
