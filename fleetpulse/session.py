"""SparkSession builder with defaults tuned for this library.

Results do not depend on these settings: every job also runs in an externally created session, in any time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep small shuffles parallel: a task that writes many small files is slow regardless of data size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # Listing a few hundred directories on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Spark's default timestamp encoding (INT96) has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent long-running streams from accumulating checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingest batch overflows the default codegen cache, which would force all its classes to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; `settings` override the defaults above."""
    builder = SparkSession.builder.appName("fleetpulse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
