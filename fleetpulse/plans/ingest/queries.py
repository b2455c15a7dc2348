"""File ingestion queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetpulse.jobs import bookkeeping, convert
from fleetpulse.operators import acquisition, ingest_audit
from fleetpulse.plans.workspace import (
    with_sized_session,
    create_temp_store,
    with_match_flag,
)
from fleetpulse.schemas import (
    FILE_EVENTS,
    LEDGER,
    LISTINGS,
    MEASUREMENTS,
    RAW_FILES,
    RAW_SAMPLES,
    REJECTS,
    SPECTRA,
    WATCHER_LOGS,
)
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import read_table, read_tables


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log incoming files that never reached a stable size, do not match the pattern or cannot be decoded."""
    store = Store.temporary(spark)
    bookkeeping.log_rejects(
        store, *read_tables(spark, data_dir, FILE_EVENTS, LISTINGS, RAW_FILES, LEDGER)
    )
    return store[REJECTS].read()


def record_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the converted files in the ledger and return it with new entries flagged."""
    store = create_temp_store(spark, data_dir, LEDGER)
    existing_df = store[LEDGER].read()
    bookkeeping.record_processed(store, read_table(spark, data_dir, RAW_SAMPLES))
    return with_match_flag(
        store[LEDGER].read(), existing_df, LEDGER, "is_new", matched=False
    )


def restore_processed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the set of processed filenames from the text log and the ledger to prevent duplicate loads."""
    store = create_temp_store(spark, data_dir, LEDGER)
    bookkeeping.restore_processed_names(
        store, read_table(spark, data_dir, WATCHER_LOGS, missing_ok=True)
    )
    return store[bookkeeping.PROCESSED_NAMES].read()


def parse_watcher_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the three text reject logs into a typed table and return all lines, including malformed ones."""
    store = Store.temporary(spark)
    bookkeeping.import_reject_logs(store, read_table(spark, data_dir, WATCHER_LOGS))
    malformed_df = (
        store[bookkeeping.QUARANTINED_LOG_LINES]
        .read()
        .withColumn("well_formed", lit(False))
    )
    parsed_df = (
        store[bookkeeping.LOGGED_REJECTS].read().withColumn("well_formed", lit(True))
    )
    return malformed_df.unionByName(parsed_df, allowMissingColumns=True)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly count of recorded files and their latency from file event to ledger entry."""
    return ingest_audit.ingest_latency(
        *read_tables(spark, data_dir, FILE_EVENTS, LEDGER)
    )


def missing_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each acquisition run's file sequence so that missing files can be requested again."""
    filenames_df = ingest_audit.known_filenames(
        *read_tables(spark, data_dir, LEDGER, RAW_SAMPLES, RAW_FILES)
    )
    return ingest_audit.missing_run_files(filenames_df)


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unprocessed files that failed or timed out, and whether each is available for a retry."""
    return ingest_audit.retry_backlog(
        *read_tables(spark, data_dir, WATCHER_LOGS, LEDGER, RAW_FILES, RAW_SAMPLES)
    )


def verify_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw file's samples and waveforms with the stored tables and the ledger before it is deleted."""
    return ingest_audit.verify_loaded_files(
        *read_tables(spark, data_dir, RAW_SAMPLES, MEASUREMENTS, SPECTRA, LEDGER)
    )


def acquisition_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the files, devices, minutes of data and spectra in each acquisition run."""
    return acquisition.run_report(
        *read_tables(spark, data_dir, LEDGER, MEASUREMENTS, SPECTRA)
    )


@with_sized_session(RAW_SAMPLES)
def raw_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each device's raw traffic for excessive volume, duplicates and late-arriving samples."""
    return ingest_audit.raw_traffic_profile(read_table(spark, data_dir, RAW_SAMPLES))
