"""Incremental maintenance of stored uptime, including late-arriving rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_date, when

from fleetpulse.functions.time import (
    DAY,
    MICROSECOND,
    TimestampLike,
    clamped_utc_date,
    instant,
    micros,
    shift_timestamp,
)
from fleetpulse.jobs.changes import (
    locate_rows,
    missing,
    read_candidate_rows,
    update_by_key,
)
from fleetpulse.jobs.run_index import Revision, RunIndex
from fleetpulse.operators.merge import keyed_update, merge_measurements
from fleetpulse.operators.rollup import deduplicate_samples, minute_readings
from fleetpulse.operators.runs import on_each_date, with_run_uptime
from fleetpulse.operators.uptime import (
    DEFAULT_START,
    incremental_uptime,
    uptime_changes,
)
from fleetpulse.runtime import checkpoint, run_concurrently, shuffled, staged
from fleetpulse.schemas import FACT_KEY, MEASUREMENTS, SECONDS_TYPE
from fleetpulse.sources.store import Store

_KEY_COLUMNS = {name: MEASUREMENTS.columns[name] for name in FACT_KEY}

# Projection of the measurements table that reads only the key and uptime columns.
UPTIME = MEASUREMENTS.named(
    MEASUREMENTS.name, columns={**_KEY_COLUMNS, "uptime": SECONDS_TYPE}
)
UPTIME_REPAIRS = UPTIME.named(
    "uptime_repairs",
    columns={**_KEY_COLUMNS, "old_uptime": SECONDS_TYPE, "new_uptime": SECONDS_TYPE},
)


def update_uptime(store: Store, start: TimestampLike = DEFAULT_START) -> None:
    """Recompute the uptime column of the stored measurements from `start` on. Earlier dates are only read."""
    table = store[MEASUREMENTS]
    start_date = instant(start).date()
    dates = {day for day in table.dates() if day >= start_date}
    history = table.read({day for day in table.dates() if day <= start_date})
    table.replace_dates(incremental_uptime(table.read(dates), start, history), dates)


def load_and_repair_uptime(store: Store, raw_samples: DataFrame) -> None:
    """Merge samples into the per-minute measurements and repair the affected uptime values on all devices.

    Repairs from the latest load that added rows are saved to a separate table, which is written
    first. Measurements and uptime are then updated in a single write, so a rerun never sees a
    partially applied load.
    """
    table = store[MEASUREMENTS]
    with staged(minute_readings(deduplicate_samples(raw_samples))) as readings:
        dates = (keys := locate_rows(table, readings.select(*FACT_KEY))).dates
        new_keys = checkpoint(
            keys.rows.join(shuffled(table.read(dates)), list(FACT_KEY), "left_anti")
        )
        if new_keys.isEmpty():
            table.replace_dates(merge_measurements(table.read(dates), readings), dates)
            return
        store[UPTIME_REPAIRS].overwrite(uptime_changes(table.read(), new_keys))
        repairs = store[UPTIME_REPAIRS].read().withColumnRenamed("new_uptime", "uptime")
        dates.update(store[UPTIME_REPAIRS].dates())
        merged = merge_measurements(table.read(dates), readings)
        table.replace_dates(
            keyed_update(merged, shuffled(repairs), FACT_KEY, ["uptime"]), dates
        )


def _split_runs_by_date(
    revision: Revision, dates: set[date], only_moved: bool
) -> DataFrame:
    segments = revision.pieces.rows.filter(
        f"first <= last AND (moved OR NOT {only_moved})"
    )
    return on_each_date(
        segments.select("du_id", "first", "last", "started"), "first", "last", dates
    )


def repair_uptime(store: Store, revision: Revision, trusted: bool = True) -> DataFrame:
    """Update the uptime values affected by a run index revision and return the keys of the checked rows.

    If the stored column is `trusted`, only rows newly assigned to a run are read, pruned by date and device
    bucket. Otherwise, all rows in the revision's run segments are read.
    """
    table = store[MEASUREMENTS]
    day_start = timestamp_micros(unix_date("date") * micros(DAY))
    day_end = shift_timestamp(day_start, DAY - MICROSECOND)
    clipped_bounds = {
        "datetime": when(clamped_utc_date("first") < col("date"), day_start).otherwise(
            col("first")
        ),
        "until": when(clamped_utc_date("last") > col("date"), day_end).otherwise(
            col("last")
        ),
    }
    segments = locate_rows(
        table,
        _split_runs_by_date(revision, set(table.dates()), trusted).withColumns(
            clipped_bounds
        ),
        "until",
    )
    stored = read_candidate_rows(table, segments, labelled=True).selectExpr(
        *FACT_KEY, "folder", "uptime AS stored"
    )
    recomputed = checkpoint(
        with_run_uptime(stored, segments.side(segments.rows.drop(*clipped_bounds)))
    )
    update_by_key(
        table,
        recomputed.filter("uptime IS DISTINCT FROM stored"),
        ["uptime"],
        labelled=True,
    )
    return recomputed.select(*FACT_KEY)


def extend_uptime(store: Store, measurements: DataFrame) -> None:
    """Append new measurements with their uptime and repair the affected uptime values on all devices.

    The first call on a store also backfills the run index and uptime for existing rows.
    """
    table = store[MEASUREMENTS]
    index = RunIndex(store)
    keys = measurements.select(*FACT_KEY)
    if needs_backfill := bool(table.folders) and not index.table.folders:
        keys = keys.union(table.read().select(*FACT_KEY)).distinct()
    revision = index.revise(incoming := locate_rows(table, keys))

    def write_measurements() -> None:
        if table.folders:
            repair_uptime(store, revision, trusted=not needs_backfill)
        segments = shuffled(
            _split_runs_by_date(revision, incoming.dates, only_moved=True)
        )
        store[MEASUREMENTS].append(
            with_run_uptime(missing(table, measurements), segments)
        )

    commit_runs, _ = run_concurrently(store.spark, revision.stage, write_measurements)
    commit_runs()
