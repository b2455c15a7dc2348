"""Uptime queries. A tick is a timestamp at which at least one device reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetpulse.functions.time import (
    MINUTE,
    TimestampLike,
    Period,
    bucket,
    floor_instant,
    micros,
)
from fleetpulse.jobs import uptime as jobs
from fleetpulse.models import dropout
from fleetpulse.operators import reliability, spatial, uptime
from fleetpulse.operators.uptime_functions import register_uptime_functions
from fleetpulse.plans.defaults import LAST_7_DAYS, LAST_30_DAYS, TODAY
from fleetpulse.plans.workspace import with_sized_session, create_temp_store
from fleetpulse.schemas import DEVICES, MEASUREMENTS, RAW_SAMPLES
from fleetpulse.sources.tables import read_table

RECOMPUTE_FROM = "2025-03-10 12:00:30"

FUNCTION_CALLS = """
WITH calls (call_name, du_id, seconds) AS (
    SELECT 'running_default', du, uptime FROM running_uptime()
    UNION ALL
    SELECT 'running_from', du, uptime FROM running_uptime(timestamp_micros(:start))
    UNION ALL
    SELECT 'in_range', du, uptime_seconds FROM uptime_in_range(timestamp_micros(:start), timestamp_micros(:end))
    UNION ALL
    SELECT 'next_sample', du, uptime_seconds FROM time_to_next_sample()
    UNION ALL
    SELECT 'stored', bigint(du), uptime FROM stored_uptime_series(timestamp_micros(:start), timestamp_micros(:end))
)
SELECT call_name, du_id, count(*) AS n_rows, sum(seconds) AS total_seconds FROM calls GROUP BY call_name, du_id
"""


def running_uptime(
    spark: SparkSession, data_dir: str, start: TimestampLike = uptime.DEFAULT_START
) -> DataFrame:
    """Return seconds of continuous uptime per tick and device, resetting when the device misses a tick."""
    return uptime.running_uptime(read_table(spark, data_dir, MEASUREMENTS), start)


def uptime_in_range(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return uptime seconds and percentage per device, counting short intervals with a temperature at both ends."""
    return uptime.uptime_in_range(read_table(spark, data_dir, MEASUREMENTS), period)


def time_to_next_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds from each measurement to the same device's next measurement."""
    return uptime.time_to_next_sample(read_table(spark, data_dir, MEASUREMENTS))


def stored_uptime_series(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return the stored uptime per tick and device, filling missing values with 0."""
    return uptime.stored_uptime_series(
        read_table(spark, data_dir, MEASUREMENTS), period
    )


def presence_grid(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return whether each device reported at each tick."""
    return uptime.presence_grid(read_table(spark, data_dir, MEASUREMENTS), period)


def observed_span(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return the period's first and last tick and the duration used as the denominator of uptime percentages."""
    return uptime.observed_span(
        read_table(spark, data_dir, MEASUREMENTS, period), period
    )


def sql_table_functions(
    spark: SparkSession, data_dir: str, period: Period = LAST_7_DAYS
) -> DataFrame:
    """Call the four uptime table functions from SQL and return row counts and total seconds per call and device."""
    read_table(spark, data_dir, MEASUREMENTS).createOrReplaceTempView(
        "fleet_measurements"
    )
    register_uptime_functions(spark, "fleet_measurements")
    return spark.sql(
        FUNCTION_CALLS,
        {
            "start": micros(floor_instant(period.start, MINUTE)),
            "end": micros(period.end),
        },
    )


@with_sized_session(MEASUREMENTS)
def update_uptime(
    spark: SparkSession, data_dir: str, start: TimestampLike = RECOMPUTE_FROM
) -> DataFrame:
    """Recompute uptime from `start` onwards and return the updated measurements table."""
    store = create_temp_store(spark, data_dir, MEASUREMENTS)
    jobs.update_uptime(store, start)
    return store[MEASUREMENTS].read()


@with_sized_session(RAW_SAMPLES, MEASUREMENTS)
def load_and_repair_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending samples and return the resulting new or changed uptime values across all devices."""
    store = create_temp_store(spark, data_dir, MEASUREMENTS)
    jobs.load_and_repair_uptime(store, read_table(spark, data_dir, RAW_SAMPLES))
    return store[jobs.UPTIME_REPAIRS].read()


@with_sized_session(MEASUREMENTS)
def stale_uptime_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and recomputed uptime per device and report the earliest timestamp that needs repair."""
    return reliability.stale_uptime_audit(read_table(spark, data_dir, MEASUREMENTS))


def uptime_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's continuous uptime runs and the downtime after each run."""
    return reliability.uptime_runs(read_table(spark, data_dir, MEASUREMENTS))


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices for maintenance by dropout frequency.

    Rows not aligned to a minute boundary are excluded: each would create a tick that all other devices appear to miss.
    """
    measurements = read_table(spark, data_dir, MEASUREMENTS)
    return reliability.device_reliability(
        measurements.filter(col("datetime") == bucket("datetime", MINUTE))
    )


def fleet_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which no device reported. Running uptime does not reflect these outages."""
    return reliability.fleet_outages(read_table(spark, data_dir, MEASUREMENTS))


def outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices down in the same hour into spatially connected clusters to separate shared and isolated faults."""
    return spatial.outage_clusters(
        read_table(spark, data_dir, MEASUREMENTS), read_table(spark, data_dir, DEVICES)
    )


def sample_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sampling completeness per device and mismatches between weights and sample times."""
    return reliability.sample_completeness(read_table(spark, data_dir, MEASUREMENTS))


def dropout_risk(
    spark: SparkSession, data_dir: str, start: TimestampLike = TODAY
) -> DataFrame:
    """Estimate the probability that a device stops reporting after each measurement from `start` onwards."""
    return dropout.dropout_risk(read_table(spark, data_dir, MEASUREMENTS), start)
