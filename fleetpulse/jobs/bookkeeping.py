"""Jobs that maintain the processed-file ledger and the reject logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from fleetpulse.jobs.changes import insert_missing
from fleetpulse.operators import files, logs
from fleetpulse.operators.ingest_audit import build_ledger_entries
from fleetpulse.runtime import checkpoint, run_concurrently
from fleetpulse.schemas import LEDGER, REJECTS, WATCHER_LOGS, Schema
from fleetpulse.sources.decoders import JSON_LINES, Decoder
from fleetpulse.sources.store import Store

PROCESSED_NAMES = Schema(
    "processed_names",
    {
        "filename": "string",
        "log_lines": "bigint",
        "in_ledger": "boolean",
        "date_record": "timestamp",
    },
    key=("filename",),
)
QUARANTINED_LOG_LINES = Schema(
    "quarantined_log_lines",
    {**WATCHER_LOGS.columns, "n": "bigint"},
    key=("log_name", "line"),
)
LOGGED_REJECTS = Schema(
    "logged_rejects",
    {
        **QUARANTINED_LOG_LINES.columns,
        "logged_at": "timestamp",
        "path": "string",
        "message": "string",
    },
    key=QUARANTINED_LOG_LINES.key,
    split_by="log_name",
)


def record_processed(store: Store, raw_samples: DataFrame) -> None:
    """Record the samples' source files in the ledger. Existing entries keep their original timestamp."""
    insert_missing(store[LEDGER], build_ledger_entries(raw_samples))


def restore_processed_names(store: Store, watcher_logs: DataFrame) -> None:
    """Reconcile the text log of processed files with the ledger, so that the next ingest skips them all.

    File names found only in the log are added to the ledger with the current timestamp.
    """
    store[PROCESSED_NAMES].overwrite(
        logs.processed_names(watcher_logs, store[LEDGER].read())
    )
    missing_from_ledger = store[PROCESSED_NAMES].read().filter("NOT in_ledger")
    store[LEDGER].append(
        missing_from_ledger.withColumn("date_record", current_timestamp())
    )


def import_reject_logs(store: Store, watcher_logs: DataFrame) -> None:
    """Parse the text reject logs, overwrite the logged rejects table and quarantine malformed lines."""
    parsed_lines = checkpoint(logs.parse_reject_logs(watcher_logs))
    run_concurrently(
        store.spark,
        lambda: store[LOGGED_REJECTS].overwrite(parsed_lines.filter("well_formed")),
        lambda: store[QUARANTINED_LOG_LINES].overwrite(
            parsed_lines.filter("NOT well_formed")
        ),
    )


def log_rejects(
    store: Store,
    file_events: DataFrame,
    listings: DataFrame,
    deliveries: DataFrame,
    ledger: DataFrame,
    rules: files.WatchRules = files.DEFAULT_RULES,
    decoder: Decoder = JSON_LINES,
) -> None:
    """Add files from `file_events` that fail the watcher's validation to the reject log, without duplicates."""
    insert_missing(
        store[REJECTS],
        files.reject_log(file_events, listings, deliveries, ledger, rules, decoder),
    )
