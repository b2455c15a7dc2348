"""Incrementally update live fleet metrics from newly ingested per-minute rows.

Updates are limited to the affected data, however late a row arrives. The run index identifies the rows whose
uptime changes. Only the device-hours containing those rows are re-aggregated, and the delta is applied to
each device's totals. Every step is idempotent.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, max_by, struct, when

from fleetpulse.functions.time import (
    HOUR,
    MICROSECOND,
    bucket,
    shift_timestamp,
    timestamp_lit,
)
from fleetpulse.jobs.changes import (
    LocatedRows,
    locate_rows,
    merge,
    read_candidate_rows,
    upsert,
)
from fleetpulse.jobs.dashboards import ZOOM_ROLLUPS
from fleetpulse.jobs.run_index import RunIndex
from fleetpulse.jobs.silences import (
    split_silences,
    get_closed_silences,
    is_silence,
    get_latest_silences,
)
from fleetpulse.jobs.uptime import repair_uptime
from fleetpulse.operators.resample import bucket_ladder_rollups
from fleetpulse.runtime import checkpoint, run_concurrently
from fleetpulse.schemas import FACT_KEY, MEASUREMENTS, METRICS, SECONDS_TYPE, Schema
from fleetpulse.sources.store import Store
from fleetpulse.streaming.minutes import ACTIVE_DEVICES

FLEET_STATUS = Schema(
    "fleet_status",
    {
        "du_id": "bigint",
        "n_rows": "bigint",
        "active_hours": "bigint",
        "last_seen": "timestamp",
        "uptime": SECONDS_TYPE,
        "total_uptime": "decimal(30,6)",
        **dict.fromkeys(METRICS, "double"),
        "closed_alerts": "bigint",
        "open_alert": "boolean",
    },
    key=("du_id",),
)

_SUM_COLUMNS = ("n_rows", "active_hours", "total_uptime")
_LATEST_VALUE_COLUMNS = ("uptime", *METRICS)

# Hourly aggregates per device, plus all-time totals stored under `date.max`. Both are updated in one commit.
DEVICE_HOURS = Schema(
    "device_hours",
    {"overall": "boolean", "time": "timestamp", "du_id": "bigint"}
    | {name: FLEET_STATUS.columns[name] for name in _SUM_COLUMNS}
    | {
        name: f"struct<seen: timestamp, value: {FLEET_STATUS.columns[name]}>"
        for name in _LATEST_VALUE_COLUMNS
    },
    key=("overall", "time", "du_id"),
    dated_by="time",
    bucketed=True,
)


def _read_affected_device_hours(store: Store, keys: DataFrame) -> DataFrame:
    """Read the measurements for the device-hours that contain `keys`, adding the hour bucket as `time`."""
    table = store[MEASUREMENTS]
    device_hours = keys.select(
        bucket("datetime", HOUR).alias("datetime"), "du_id"
    ).distinct()
    located_hours = locate_rows(
        table,
        device_hours.withColumn(
            "until", shift_timestamp("datetime", HOUR - MICROSECOND)
        ),
        "until",
    )
    candidates = (
        read_candidate_rows(table, located_hours)
        .drop("ts_list")
        .withColumn("time", bucket("datetime", HOUR))
    )
    return checkpoint(
        candidates.join(
            located_hours.side().withColumnRenamed("datetime", "time"),
            ["time", "du_id"],
            "left_semi",
        )
    )


def _update_hourly_aggregates(store: Store, rows: DataFrame) -> None:
    """Upsert hourly aggregates and apply the deltas to device totals. `rows` must contain complete device-hours."""

    def timestamped_value(name: str) -> Column:
        return when(
            isnotnull(name),
            struct(col("datetime").alias("seen"), col(name).alias("value")),
        )

    def merge_with_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        hourly_updates = updates.filter("NOT overall")
        combined = existing.withColumn("new", lit(False)).unionByName(
            hourly_updates.withColumn("new", lit(True))
        )
        totals = combined.groupBy("du_id").agg(
            *(
                expr(f"sum(IF(new OR overall, {name}, -{name})) AS {name}")
                for name in _SUM_COLUMNS
            ),
            *(
                max_by(name, struct(f"{name}.seen", "new")).alias(name)
                for name in _LATEST_VALUE_COLUMNS
            ),
        )
        return hourly_updates.unionByName(totals.withColumns(totals_key_columns))

    totals_key_columns = {
        "overall": lit(True),
        "time": timestamp_lit(date.max.isoformat()),
    }
    hourly_aggregates = rows.groupBy(lit(False).alias("overall"), "time", "du_id").agg(
        count("*").alias("n_rows"),
        lit(1).alias("active_hours"),
        F.sum("uptime").alias("total_uptime"),
        *(F.max(timestamped_value(name)).alias(name) for name in _LATEST_VALUE_COLUMNS),
    )
    totals_keys = rows.select("du_id").distinct().withColumns(totals_key_columns)
    merge(
        store[DEVICE_HOURS],
        hourly_aggregates.unionByName(totals_keys, allowMissingColumns=True),
        merge_with_totals,
    )


def _build_device_status(store: Store) -> DataFrame:
    totals = store[DEVICE_HOURS].read({date.max}).filter("overall")
    silences = get_latest_silences(store)
    silences = silences.withColumn(
        "open_alert",
        is_silence("last_seen", silences.select(F.max("last_seen")).scalar()),
    )
    return totals.withColumns(
        {name: col(f"{name}.value") for name in _LATEST_VALUE_COLUMNS}
    ).join(silences, "du_id")


def follow_fleet(
    store: Store, changed: LocatedRows | None = None, everything: bool = False
) -> None:
    """Update uptime, alerts, status, hourly active devices and chart rollups for the `changed` minutes.

    The first call on a store runs a full refresh. Set `everything` to force one after loading rows another way.
    The status table is written last, so its existence marks the initial refresh as complete.
    """
    if everything := everything or not store[FLEET_STATUS].exists():
        changed = locate_rows(
            store[MEASUREMENTS], store[MEASUREMENTS].read().select(*FACT_KEY)
        )
    if not (changed and changed.spans.ranges):
        return

    def update_uptime_and_aggregates() -> None:
        revision = RunIndex(store).revise(changed)
        checked_keys = repair_uptime(store, revision, trusted=not everything)
        rows = _read_affected_device_hours(
            store, checked_keys.unionByName(changed.rows.select(*FACT_KEY))
        )
        rollups = bucket_ladder_rollups(
            rows.filter(hour_spans.contains("datetime")).drop("time")
        )
        writes = (
            partial(_update_hourly_aggregates, store, rows),
            partial(upsert, store[ZOOM_ROLLUPS], rollups),
        )
        commit_run_index, *_ = run_concurrently(store.spark, revision.stage, *writes)
        commit_run_index()
        upsert(
            store[ACTIVE_DEVICES],
            store[DEVICE_HOURS]
            .within(hour_spans)
            .filter("NOT overall")
            .groupBy("time")
            .count(),
        )

    hour_spans = changed.spans.widened(HOUR)
    run_concurrently(
        store.spark,
        update_uptime_and_aggregates,
        lambda: split_silences(store, changed),
    )
    store[FLEET_STATUS].overwrite(_build_device_status(store))


def silence_alerts(store: Store) -> DataFrame:
    """Return all silence alerts detected by `follow_fleet`. `resumed_at` is null for open alerts."""
    open_alerts = (
        store[FLEET_STATUS].read().filter("open_alert").select("du_id", "last_seen")
    )
    return get_closed_silences(store).unionByName(open_alerts, allowMissingColumns=True)
