"""Derive acquisition runs from the filenames in the ledger and summarise the data recorded in each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    regexp_extract,
    try_make_timestamp,
)

from fleetpulse.functions.time import DAY, MINUTE, bucket, time_bucket_index
from fleetpulse.operators.ordered import with_previous_non_null
from fleetpulse.runtime import checkpoint, prepare_join_side

# Matches the prefix of an acquisition filename, capturing year, month, day, hour, minute and run.
RUN_NAME_PATTERN = (
    r"\ASITE1_(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)[0-5]\d_RUN(\d{1,9})_"
)


def acquisition_runs(ledger: DataFrame, pattern: str = RUN_NAME_PATTERN) -> DataFrame:
    """Return (run, started, files) from filenames with a valid UTC time. `started` is the run's earliest minute."""
    *time_parts, run = (
        regexp_extract("filename", pattern, group).try_cast("int")
        for group in range(1, 7)
    )
    minute = try_make_timestamp(*time_parts, lit(0), lit("UTC"))
    parsed_files = ledger.select(
        run.cast("bigint").alias("run"), minute.alias("minute")
    ).dropna()
    return parsed_files.groupBy("run").agg(
        F.min("minute").alias("started"), count("*").alias("files")
    )


def _assign_runs_to_minutes(minutes: DataFrame, runs: DataFrame) -> DataFrame:
    """As-of join each `minute` to the latest `run` started at or before it, breaking ties by highest run number."""
    starts = runs.groupBy(col("started").alias("minute")).agg(
        F.max("run").alias("starting")
    )
    events = starts.unionByName(minutes, allowMissingColumns=True).withColumn(
        "is_data", isnull("starting")
    )
    filled = with_previous_non_null(
        events,
        [],
        ["minute", "is_data"],
        time_bucket_index("minute", DAY),
        {"run": col("starting")},
    )
    return filled.filter("is_data AND run IS NOT NULL").select(*minutes.columns, "run")


def run_report(
    ledger: DataFrame, measurements: DataFrame, spectra: DataFrame
) -> DataFrame:
    """Summarise each run's files, rows, devices, device-minutes, peak devices per minute and spectra.

    Device-minutes and peak devices count only devices with a temperature reading in that minute.
    Rows are pre-aggregated by minute, so runs are matched to minutes rather than to individual fact rows.
    """
    runs = checkpoint(acquisition_runs(ledger))
    minute = bucket("datetime", MINUTE).alias("minute")
    per_device = measurements.groupBy(minute, "du_id").agg(
        count("*").alias("n_rows"),
        count("temperature").alias("readings"),
        F.max("datetime").alias("last_tick"),
    )
    measurement_stats = per_device.groupBy("minute").agg(
        F.sum("n_rows").alias("n_rows"),
        count_if(col("readings") > 0).alias("devices"),
        F.max("last_tick").alias("last_tick"),
    )
    spectra_counts = spectra.groupBy(minute).agg(count("*").alias("n_spectra"))
    minutes = checkpoint(
        _assign_runs_to_minutes(
            checkpoint(measurement_stats.join(spectra_counts, "minute", "full")), runs
        )
    )

    totals = minutes.groupBy("run").agg(
        F.max("last_tick").alias("last_tick"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("devices").alias("device_minutes"),
        F.max("devices").alias("peak_devices"),
        F.sum("n_spectra").alias("n_spectra"),
    )
    run_devices = measurements.select(minute, "du_id").join(
        prepare_join_side(minutes.select("minute", "run")), "minute"
    )
    device_counts = run_devices.groupBy("run").agg(
        count_distinct("du_id").alias("n_devices")
    )
    count_cols = [
        "files",
        "n_rows",
        "n_devices",
        "device_minutes",
        "peak_devices",
        "n_spectra",
    ]
    report = (
        runs.join(totals, "run", "left")
        .join(device_counts, "run", "left")
        .fillna(0, count_cols)
    )
    return report.select("run", "started", "last_tick", *count_cols)
