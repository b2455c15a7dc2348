"""Streaming queries that process all available data in a source table and return the sink table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.time import DAY, TimestampLike, Period
from fleetpulse.jobs.dashboards import read_tiered_panel
from fleetpulse.jobs.uptime import UPTIME
from fleetpulse.plans.defaults import LAST_7_DAYS, LAST_30_DAYS, NOW
from fleetpulse.plans.workspace import with_sized_session, create_temp_store
from fleetpulse.schemas import (
    DEVICES,
    FILE_EVENTS,
    FREQUENCY_AXES,
    LEDGER,
    LISTINGS,
    MEASUREMENTS,
    RAW_FILES,
    RAW_SAMPLES,
    SPECTRA,
)
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import stream_table
from fleetpulse.streaming import live_fleet, live_spectra, settling, status

UNTIL_TOMORROW = Period.between("2025-03-01", NOW + DAY)

# Jobs that tolerate out-of-order data read large tables in multiple micro-batches. The others use
# a single micro-batch, because file order does not guarantee row order.
_stream_in_batches = partial(stream_table, files_per_batch=10_000)


@with_sized_session(LISTINGS)
def stream_stable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream file size polls and return the files marked as stable or timed out."""
    store = Store.temporary(spark)
    settling.decide_stable_files(
        stream_table(spark, data_dir, LISTINGS), store
    ).awaitTermination()
    return store[settling.FILE_DECISIONS].read()


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream measurements and return one status row per device with its last known readings."""
    store = create_temp_store(spark, data_dir, DEVICES)
    status.track_device_status(
        _stream_in_batches(spark, data_dir, MEASUREMENTS), store
    ).awaitTermination()
    return store[status.DEVICE_STATUS].read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each reporting gap over two minutes. Alerts stay open until the device reports again."""
    store = Store.temporary(spark)
    status.alert_on_silence(
        stream_table(spark, data_dir, MEASUREMENTS), store
    ).awaitTermination()
    return store[status.SILENCE_ALERTS].read()
