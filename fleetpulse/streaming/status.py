"""Live state per device: last known readings and silence alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.time import micros, micros_between, timestamp_lit
from fleetpulse.jobs.changes import merge, upsert
from fleetpulse.operators.as_of import last_known
from fleetpulse.operators.reliability import SILENCE_THRESHOLD
from fleetpulse.operators.uptime import with_next_report
from fleetpulse.runtime import checkpoint, prepare_join_side, staged
from fleetpulse.schemas import DEVICES, FACT_KEY, METRICS, Schema
from fleetpulse.sources.store import MicroBatch, Store
from fleetpulse.streaming.run import AVAILABLE_NOW, StreamConfig

DEVICE_STATUS = Schema(
    "device_status",
    {
        "du_id": "bigint",
        "registered": "boolean",
        "n_rows": "bigint",
        "last_seen": "timestamp",
    }
    | dict.fromkeys(METRICS, "double"),
    key=("du_id",),
)
SILENCE_ALERTS = Schema(
    "silence_alerts",
    {"du_id": "bigint", "last_seen": "timestamp", "resumed_at": "timestamp"},
    key=("du_id", "last_seen"),
    dated_by="last_seen",
)
LAST_HEARTBEATS = Schema(
    "last_signs",
    {"du_id": "bigint", "datetime": "timestamp", "alerted": "boolean"},
    key=("du_id",),
)


def track_device_status(
    measurements: DataFrame, store: Store, run: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one status row per device, regardless of arrival order. Spark's state holds one row per device."""
    status = measurements.groupBy("du_id").agg(
        count("*").alias("n_rows"),
        F.max("datetime").alias("last_seen"),
        *(last_known(metric).alias(metric) for metric in METRICS),
    )

    def merge_status(existing: DataFrame, updates: DataFrame) -> DataFrame:
        merged = (
            existing.drop("registered")
            .join(updates, "du_id", "left_anti")
            .unionByName(updates)
        )
        registry = store[DEVICES].read().select("du_id", lit(True).alias("registered"))
        return merged.join(registry, "du_id", "left").fillna(False, "registered")

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        with staged(batch_df) as updates:
            merge(store[DEVICE_STATUS], updates, merge_status)

    return run.start("track_device_status", status, store, process_batch, mode="update")


def alert_on_silence(
    measurements: DataFrame,
    store: Store,
    run: StreamConfig = AVAILABLE_NOW,
    silence: timedelta = SILENCE_THRESHOLD,
) -> StreamingQuery:
    """Open an alert when a device stops reporting, and close that alert when it resumes.

    Silence is measured against the latest event time across all devices, so an in-order replay raises the
    same alerts as the live run. Rows older than their device's last heartbeat do not affect alerts.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        heartbeat_table = store[LAST_HEARTBEATS]
        previous_heartbeats = prepare_join_side(
            heartbeat_table.read().select("du_id", col("datetime").alias("known"))
        )
        new_heartbeats = batch_df.join(previous_heartbeats, "du_id", "left").filter(
            "known IS NULL OR datetime > known"
        )
        heartbeats = heartbeat_table.read().union(
            new_heartbeats.select("du_id", "datetime", lit(False))
        )
        latest_heartbeats = checkpoint(
            heartbeats.groupBy("du_id").agg(F.max("datetime").alias("datetime"))
        )
        max_event_time = timestamp_lit(
            latest_heartbeats.select(unix_micros(F.max("datetime"))).first()[0] or 0
        )

        def is_silent_until(end_time: Column) -> Column:
            return micros_between("datetime", end_time) > micros(silence)

        should_open = is_silent_until(coalesce("resumed_at", max_event_time))
        should_close = col("resumed_at").isNotNull()
        alerts = with_next_report(heartbeats, "resumed_at").filter(
            when(col("alerted"), should_close).otherwise(should_open)
        )
        upsert(store[SILENCE_ALERTS], alerts.withColumnRenamed("datetime", "last_seen"))
        heartbeat_table.overwrite(
            latest_heartbeats.withColumn("alerted", is_silent_until(max_event_time))
        )

    return run.start(
        "alert_on_silence", measurements.select(*FACT_KEY), store, process_batch
    )
