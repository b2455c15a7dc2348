"""Incrementally maintain each device's silences (reporting gaps), with exact results for out-of-order data.

A new row can only shorten the silence that contains it. The intervals before a device's first row and after
its last are also stored as silences, with a null bound, so measurements never need to be reread.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when, zeroifnull

from fleetpulse.functions.spans import Spans
from fleetpulse.functions.time import (
    HOUR,
    time_bucket_index,
    clamped_utc_date,
    micros,
    micros_between,
    timestamp_lit,
)
from fleetpulse.jobs.changes import LocatedRows, snapshot_rows, stage_replace
from fleetpulse.operators.ordered import with_next_value
from fleetpulse.operators.reliability import SILENCE_THRESHOLD
from fleetpulse.operators.runs import on_each_date
from fleetpulse.runtime import checkpoint, shuffled
from fleetpulse.schemas import Schema
from fleetpulse.sources.store import Store

# `until` is `resumed_at`, or `date.max` for a device's latest silence. That row holds the `closed_alerts` count.
SILENCES = Schema(
    "silences",
    {
        "du_id": "bigint",
        **dict.fromkeys(("last_seen", "resumed_at", "until"), "timestamp"),
        "closed_alerts": "bigint",
    },
    key=("du_id", "until"),
    dated_by="until",
)


def is_silence(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) > micros(SILENCE_THRESHOLD)


def get_latest_silences(store: Store) -> DataFrame:
    """Return each device's `du_id`, `last_seen` timestamp and `closed_alerts` count."""
    return (
        store[SILENCES]
        .read({date.max})
        .filter("resumed_at IS NULL")
        .select("du_id", "last_seen", "closed_alerts")
    )


def get_closed_silences(store: Store) -> DataFrame:
    return store[SILENCES].read().select("du_id", "last_seen", "resumed_at").dropna()


def split_silences(store: Store, keys: LocatedRows) -> None:
    """Split the silences that contain `keys` (datetime, du_id). Keys that were already processed have no effect."""
    if not keys.spans.ranges:
        return
    table = store[SILENCES]
    max_timestamp = timestamp_lit(date.max.isoformat())
    folders = table.folders_on(
        Spans.between(min(keys.spans.ranges)[0]).dates_among(table.dates())
    )
    is_unbounded = expr("last_seen IS NULL OR resumed_at IS NULL")
    stored = table.layout.read(folders, labelled=True).filter(
        is_unbounded | keys.spans.meets("last_seen", "resumed_at")
    )

    # Always rewrite each device's latest silence to update its count. For a new device, both bounds are null.
    latest = (
        keys.rows.select("du_id")
        .distinct()
        .join(shuffled(stored.filter("resumed_at IS NULL")), "du_id", "left")
    )
    latest = latest.withColumn("until", max_timestamp)
    silence_start = coalesce("last_seen", timestamp_lit(date.min.isoformat()))
    silences_by_date = on_each_date(
        stored.dropna(subset="resumed_at").unionByName(latest),
        silence_start,
        "until",
        keys.dates,
    )
    candidates = keys.rows.withColumn("date", clamped_utc_date("datetime")).join(
        shuffled(silences_by_date), ["du_id", "date"]
    )
    matches = candidates.filter(
        "coalesce(last_seen < datetime, true) AND coalesce(datetime < resumed_at, true)"
    ).drop("date")
    affected = checkpoint(matches.unionByName(latest, allowMissingColumns=True))
    snapshot = snapshot_rows(table, affected.drop("datetime").distinct())

    interval_cols = ("du_id", "until", "resumed_at")
    starts = snapshot.rows.select(*interval_cols, "last_seen").union(
        affected.select(*interval_cols, "datetime").dropna(subset="datetime")
    )
    intervals = with_next_value(
        starts,
        ["du_id", "until"],
        "last_seen",
        time_bucket_index("last_seen", HOUR),
        "next",
    )
    intervals = intervals.withColumn("resumed_at", coalesce("next", "resumed_at"))
    new_silences = intervals.filter(
        is_unbounded | is_silence("last_seen", "resumed_at")
    ).withColumn("sign", lit(1))
    deltas = new_silences.unionByName(
        snapshot.rows.withColumn("sign", lit(-1)), allowMissingColumns=True
    )
    alert_count = F.sum(
        when(is_unbounded, zeroifnull("closed_alerts")).otherwise(col("sign"))
    )
    updated_cols = {
        "closed_alerts": when(
            isnull("resumed_at"), alert_count.over(Window.partitionBy("du_id"))
        ),
        "until": coalesce("resumed_at", max_timestamp),
    }
    stage_replace(
        table, snapshot, deltas.withColumns(updated_cols).filter("sign > 0")
    )()
