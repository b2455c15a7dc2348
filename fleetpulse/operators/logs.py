"""Parsers for the text logs written by previous watcher sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    when,
)

from fleetpulse.functions.paths import file_name
from fleetpulse.operators.files import UNSTABLE_MESSAGE

PROCESSED_LOG = "processed"
FAILURE_LOGS = ("error.log", "unstable.log")

# Line patterns for the reject logs. Each captures the timestamp, path and message.
LINE_PATTERNS = {
    "notprocessed": r"(.*?) \| (.*)()",
    "error.log": r"(.*?) \| (.*?) \| ERROR: (.+)",
    "unstable.log": rf"(.*?) \| (.*) \| ({UNSTABLE_MESSAGE})",
}
LOG_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\+00:00\z"


def _parse_log_time(text: Column) -> Column:
    """The instant of a time like 2025-03-01T00:17:49+00:00; null for any other text or an impossible date."""
    return when(text.rlike(LOG_TIME_PATTERN), text.try_cast("timestamp"))


def parse_reject_logs(watcher_logs: DataFrame) -> DataFrame:
    """Parse each distinct non-blank reject log line. Malformed lines keep their raw text, with null parsed fields."""
    lines = (
        watcher_logs.filter(col("log_name").isin(list(LINE_PATTERNS)))
        .groupBy("log_name", "line")
        .agg(count("*").alias("n"))
        .withColumn("text", expr(r"TRIM(TRAILING ' \t\r' FROM line)"))
        .filter(col("text") != "")
    )

    def extract_group(group: int) -> Column:
        matches = (
            when(
                col("log_name") == log_name,
                regexp_extract("text", rf"(?s)\A{pattern}\z", group),
            )
            for log_name, pattern in LINE_PATTERNS.items()
        )
        return nullif(coalesce(*matches), lit(""))

    parsed = lines.withColumns(
        {
            "logged_at": _parse_log_time(extract_group(1)),
            "path": extract_group(2),
            "message": extract_group(3),
        }
    )
    well_formed = col("logged_at").isNotNull() & col("path").isNotNull()
    fields = (
        when(well_formed, col(name)).alias(name)
        for name in ("logged_at", "path", "message")
    )
    return parsed.select(
        "log_name", "line", "n", well_formed.alias("well_formed"), *fields
    )


def logged_failures(watcher_logs: DataFrame) -> DataFrame:
    """Return (filename, failed_at) for every logged error or timeout, even if its message is truncated."""
    fields = split("line", r" \| ", 3)
    failures = watcher_logs.filter(
        col("log_name").isin(*FAILURE_LOGS) & (array_size(fields) == 3)
    )
    return failures.select(
        file_name(get(fields, 1)).alias("filename"),
        _parse_log_time(get(fields, 0)).alias("failed_at"),
    ).dropna()


def processed_names(watcher_logs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return every filename in the processed log or the ledger, showing which sources contain it."""
    log_counts = (
        watcher_logs.filter(col("log_name") == PROCESSED_LOG)
        .groupBy(btrim("line", lit(" \t\r\n")).alias("filename"))
        .count()
        .filter(col("filename") != "")
    )
    return log_counts.join(ledger, "filename", "full").select(
        "filename",
        coalesce("count", lit(0)).alias("log_lines"),
        col("date_record").isNotNull().alias("in_ledger"),
        "date_record",
    )
