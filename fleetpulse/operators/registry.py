"""Validate batches of new devices and reconcile the registry against reported data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, regexp_extract, when

_DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"

# Line format: longitude,latitude,du_id,altitude. Only the altitude may be empty.
LINE_FIELDS = {
    "longitude": "double",
    "latitude": "double",
    "du_id": "bigint",
    "altitude": "double",
}
LINE_PATTERN = rf"\A *({_DECIMAL_PATTERN}) *, *({_DECIMAL_PATTERN}) *, *(\d{{1,18}}) *, *+({_DECIMAL_PATTERN})? *\z"


def parse_registry_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields, keeping its batch_id. Malformed lines get a null du_id."""
    fields = (
        regexp_extract("line", LINE_PATTERN, group).try_cast(data_type).alias(name)
        for group, (name, data_type) in enumerate(LINE_FIELDS.items(), 1)
    )
    return lines.select("batch_id", *fields)


def find_rejected_batches(parsed: DataFrame, registered: DataFrame) -> DataFrame:
    """Return (batch_id, reason) for every batch that must not be loaded.

    A batch is valid if every line is well formed and its IDs are unique and not already registered.
    A valid batch is still rejected if it shares an ID with any earlier valid batch.
    """
    id_counts = parsed.groupBy("batch_id", "du_id").count()
    flagged = id_counts.join(
        registered.select("du_id", lit(True).alias("registered")), "du_id", "left"
    )
    reason = (
        when(bool_or(col("du_id").isNull()), "a line is malformed")
        .when(F.max("count") > 1, "a du_id occurs twice")
        .when(bool_or("registered"), "a du_id is already registered")
    )
    invalid_batches = flagged.groupBy("batch_id").agg(reason.alias("reason")).dropna()

    valid_entries = id_counts.join(invalid_batches, "batch_id", "left_anti")
    first_occurrences = valid_entries.groupBy("du_id").agg(
        F.min("batch_id").alias("batch_id")
    )
    conflicting_batches = (
        valid_entries.join(first_occurrences, ["batch_id", "du_id"], "left_anti")
        .select("batch_id")
        .distinct()
    )
    return invalid_batches.union(
        conflicting_batches.withColumn("reason", lit("a du_id is in an earlier batch"))
    )


def registry_reconciliation(
    devices: DataFrame,
    measurements: DataFrame,
    spectra: DataFrame,
    raw_samples: DataFrame,
) -> DataFrame:
    """Classify every known device as unregistered, silent or reporting, with its row counts and last-seen time."""
    raw_entries = (
        raw_samples.filter(col("du_id").isNotNull())
        .select("filename", "entry_no", "du_id", "ts")
        .distinct()
    )
    sources = {
        "registered": devices.select(
            "du_id", lit(None).cast("timestamp").alias("datetime")
        ),
        "n_measurements": measurements.select("du_id", "datetime"),
        "n_spectra": spectra.select("du_id", "datetime"),
        "n_raw": raw_entries.select("du_id", "ts"),
    }
    combined = reduce(
        DataFrame.union,
        (df.withColumn("source", lit(name)) for name, df in sources.items()),
    )
    counts = combined.groupBy("du_id").agg(
        *(count_if(col("source") == name).alias(name) for name in sources),
        F.max("datetime").alias("last_seen"),
    )
    record_count = col("n_measurements") + col("n_spectra") + col("n_raw")
    status = (
        when(col("registered") == 0, "unregistered")
        .when(record_count == 0, "silent")
        .otherwise("reporting")
    )
    return counts.select(
        "du_id",
        status.alias("status"),
        "n_measurements",
        "n_spectra",
        "n_raw",
        "last_seen",
    )
