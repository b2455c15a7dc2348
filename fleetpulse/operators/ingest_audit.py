"""Ingestion audits: latency, missing files, retries and traffic spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    regexp_extract,
    struct,
    unix_micros,
    when,
)

from fleetpulse.functions.arrays import longest
from fleetpulse.functions.paths import is_direct_child, file_name
from fleetpulse.functions.time import (
    DAY,
    HOUR,
    SECOND,
    bucket,
    floor_div,
    micros,
    micros_between,
)
from fleetpulse.operators.files import DEFAULT_RULES, WatchRules, arrivals
from fleetpulse.operators.logs import logged_failures
from fleetpulse.operators.ordered import values_at_ranks, with_next_value
from fleetpulse.operators.rollup import has_key, with_minute
from fleetpulse.runtime import checkpoint, prefilter_by_keys, shuffled
from fleetpulse.schemas import TRACES

# Matches an acquisition filename, capturing its run, station and sequence number.
RUN_FILE_PATTERN = (
    r"\ASITE1_\d{8}_\d{6}_RUN(\d{1,9})_MD_st(\d{1,9})-10s-(\d{1,9})\.bin\z"
)

FILES_PER_CHUNK = 65_536


def build_ledger_entries(raw_samples: DataFrame) -> DataFrame:
    """Build one ledger row per source file, timestamped with its latest `received_at`."""
    return raw_samples.groupBy("filename").agg(
        F.max("received_at").alias("date_record")
    )


def ingest_latency(
    file_events: DataFrame, ledger: DataFrame, rules: WatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return hourly ledger file counts and exact percentiles of the latency from first arrival event to ledger entry."""
    first_arrivals = (
        arrivals(file_events)
        .filter(is_direct_child("path", rules.folder))
        .groupBy(file_name("path").alias("filename"))
        .agg(F.min("seen_at").alias("announced"))
    )
    latency = micros_between("announced", "date_record") / micros(SECOND)
    files = ledger.withColumn("time", bucket("date_record", HOUR))
    latencies = (
        files.join(first_arrivals, "filename")
        .select("time", latency.alias("wait"))
        .filter(col("wait") >= 0)
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    ranks = {
        name: ceil(col("n") * percentile / 100)
        for name, percentile in percentiles.items()
    }
    hourly_counts = files.groupBy("time").agg(count("*").alias("files"))
    return hourly_counts.join(
        values_at_ranks(latencies, ["time"], "wait", ranks), "time", "left"
    ).select("time", "files", coalesce("n", lit(0)).alias("timed"), *percentiles)


def missing_run_files(
    filenames: DataFrame, pattern: str = RUN_FILE_PATTERN
) -> DataFrame:
    """Find gaps in the sequence numbers parsed from `filename`, per run and station."""
    fields = (
        regexp_extract("filename", pattern, group).try_cast("bigint").alias(name)
        for group, name in enumerate(("run", "station", "number"), 1)
    )
    parsed = filenames.filter(col("filename").rlike(pattern)).select(*fields).distinct()
    adjacent_pairs = with_next_value(
        parsed,
        ["run", "station"],
        "number",
        floor_div(col("number"), FILES_PER_CHUNK),
        "next_number",
    )
    return adjacent_pairs.filter(col("next_number") > col("number") + 1).select(
        "run",
        "station",
        (col("number") + 1).alias("first_missing"),
        (col("next_number") - 1).alias("last_missing"),
    )


def known_filenames(
    ledger: DataFrame, raw_samples: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the distinct filenames across the ledger, raw samples and deliveries."""
    delivered = deliveries.select(file_name("path"))
    # Checkpoint to block predicate pushdown, which would run a downstream regex per sample instead of per filename.
    return checkpoint(
        ledger.select("filename")
        .union(raw_samples.select("filename"))
        .union(delivered)
        .distinct()
    )


def retry_backlog(
    watcher_logs: DataFrame,
    ledger: DataFrame,
    deliveries: DataFrame,
    raw_samples: DataFrame,
    rules: WatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Classify failed files missing from the ledger as converted, waiting (still in the watched folder) or lost."""
    failed = (
        logged_failures(watcher_logs)
        .groupBy("filename")
        .agg(
            count_distinct("failed_at").alias("attempts"),
            F.max("failed_at").alias("last_failed"),
        )
        .join(ledger, "filename", "left_anti")
    )
    converted = (
        raw_samples.select("filename")
        .distinct()
        .withColumn("converted", lit("converted"))
    )
    in_folder = deliveries.filter(is_direct_child("path", rules.folder)).select(
        file_name("path").alias("filename")
    )
    waiting = in_folder.distinct().withColumn("waiting", lit("waiting"))
    return (
        failed.join(converted, "filename", "left")
        .join(waiting, "filename", "left")
        .select(
            *failed.columns,
            coalesce("converted", "waiting", lit("lost")).alias("status"),
        )
    )


def raw_traffic_profile(raw_samples: DataFrame) -> DataFrame:
    """Return each device's row count, distinct sample count, share of fleet samples, peak minute and late arrivals."""
    samples = (
        raw_samples.filter(has_key())
        .groupBy("du_id", "ts")
        .agg(
            count("*").alias("n_rows"),
            micros_between("ts", F.min("received_at")).alias("delay"),
        )
    )
    minute_stats = (
        with_minute(samples)
        .groupBy("du_id", "datetime")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("samples"),
            count_if(col("delay") > micros(HOUR)).alias("late_hour"),
            count_if(col("delay") > micros(DAY)).alias("late_day"),
        )
    )
    device_stats = checkpoint(
        minute_stats.groupBy("du_id").agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_rows", "samples", "late_hour", "late_day")
            ),
            F.max("samples").alias("peak_samples"),
            min_by("datetime", struct(-col("samples"), "datetime")).alias(
                "peak_minute"
            ),
        )
    )
    share = col("samples") / device_stats.select(F.sum("samples")).scalar()
    return device_stats.select(
        "du_id",
        "n_rows",
        "samples",
        share.alias("share"),
        "peak_samples",
        "peak_minute",
        "late_hour",
        "late_day",
    )


def verify_loaded_files(
    raw_samples: DataFrame,
    measurements: DataFrame,
    spectra: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Reconcile each converted file against the fact tables and the ledger.

    Samples and waveforms count as missing if no stored `ts_list` contains them. Files in the ledger
    are `verified` or `incomplete`. Other files are `unrecorded` if fully loaded, otherwise `waiting`.
    """
    timestamped = raw_samples.withColumn("at", when(has_key(), unix_micros("ts")))
    samples = timestamped.groupBy("filename", "du_id", "at").agg(
        bool_or(longest(TRACES).isNotNull()).alias("traced")
    )
    hour = expr(f"at div {micros(HOUR)}").alias("hour")
    source_hours = checkpoint(timestamped.select(hour).distinct())

    def explode_timestamps(table: DataFrame, is_spectrum: bool) -> DataFrame:
        return table.select(
            "du_id",
            explode("ts_list").alias("at"),
            lit(is_spectrum).alias("is_spectrum"),
        )

    # Prefilter to the hours covered by the files to avoid shuffling the full history.
    stored_samples = prefilter_by_keys(
        explode_timestamps(measurements, False)
        .union(explode_timestamps(spectra, True))
        .select("*", hour),
        source_hours,
    )
    load_flags = stored_samples.groupBy("du_id", "at").agg(
        bool_or(~col("is_spectrum")).alias("has_reading"),
        bool_or("is_spectrum").alias("has_spectrum"),
    )
    reconciled = (
        samples.filter("at IS NOT NULL")
        .join(shuffled(load_flags), ["du_id", "at"], "left")
        .fillna(False)
    )
    unkeyed = samples.filter("at IS NULL").select("filename")
    file_stats = (
        reconciled.unionByName(unkeyed, allowMissingColumns=True)
        .groupBy("filename")
        .agg(
            count("at").alias("samples"),
            count_if("traced").alias("waveforms"),
            count_if(~col("has_reading")).alias("missing_samples"),
            count_if(col("traced") & ~col("has_spectrum")).alias("missing_waveforms"),
        )
    )
    is_complete = expr("samples > 0 AND missing_samples = 0 AND missing_waveforms = 0")
    in_ledger = col("date_record").isNotNull()
    status = (
        when(in_ledger & is_complete, "verified")
        .when(in_ledger, "incomplete")
        .when(is_complete, "unrecorded")
    )
    return file_stats.join(ledger, "filename", "left").select(
        *file_stats.columns, status.otherwise("waiting").alias("status")
    )
