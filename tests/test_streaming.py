"""Compare streaming output with full-batch results across multiple micro-batches and mid-batch failures."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from fleetpulse.jobs.dashboards import read_tiered_panel
from fleetpulse.jobs.maintenance import compact
from fleetpulse.schemas import (
    FILE_EVENTS,
    LISTINGS,
    MEASUREMENTS,
    RAW_FILES,
    RAW_SAMPLES,
    Schema,
)
from fleetpulse.streaming import settling, status
from tests.support import (
    Feed,
    query_duckdb,
    at,
    collect_sorted_rows,
)


class Case(NamedTuple):
    source: Schema
    ordered_by: str | None
    job: Callable
    result: Callable
    last_written: Schema
    seeded: tuple[Schema, ...] = ()


def table(schema: Schema, *drop_columns: str) -> Callable:
    return lambda store: store[schema].read().drop(*drop_columns)


def split_into_three_batches(
    rows: pa.Table, order_column: str | None
) -> list[pa.Table]:
    """Split rows into three batches by `order_column`, keeping ties together, or randomly if it is None."""
    if order_column:
        ranks = pc.rank(rows[order_column], tiebreaker="dense").to_numpy()
        batch_ids = (ranks - 1) * 3 // ranks.max()
    else:
        batch_ids = np.random.default_rng(0).integers(3, size=len(rows))
    return [rows.filter(batch_ids == batch_id) for batch_id in range(3)]


def test_idle_file_is_evicted_from_state_and_keeps_original_deadline(store, tmp_path):
    def make_poll_rows(path: str, *seconds: float) -> list[tuple]:
        return [(path, at(seconds=second), 7) for second in seconds]

    feed = Feed(tmp_path, LISTINGS, settling.decide_stable_files, store)
    feed.add(
        make_poll_rows("quiet", 0, 1, 2) + make_poll_rows("slow", 200, 201, 400)
    ).run()
    assert collect_sorted_rows(store[settling.EXPIRED_FILES].read()) == [
        ("quiet", at(5))
    ]
    assert collect_sorted_rows(store[settling.FILE_DECISIONS].read()) == []

    feed.add(
        make_poll_rows("quiet", 401, 402, 403, 404)
        + make_poll_rows("slow", 500)
        + make_poll_rows("backlog", -9, -8, -7, -6)
    ).run()

    assert collect_sorted_rows(store[settling.FILE_DECISIONS].read()) == [
        ("backlog", "stable", at(seconds=-6), 7),
        ("quiet", "unstable", at(5), None),
        ("slow", "stable", at(seconds=500), 7),
    ]


def test_silence_alert_opens_on_timeout_closes_on_recovery_and_ignores_late_rows(
    store, tmp_path
):
    feed = Feed(tmp_path, MEASUREMENTS, status.alert_on_silence, store)
    feed.add([(at(0), 1), (at(0), 2), (at(2), 2)]).run()
    assert collect_sorted_rows(store[status.SILENCE_ALERTS].read()) == []
    feed.add([(at(3), 2)]).run()
    assert collect_sorted_rows(store[status.SILENCE_ALERTS].read()) == [
        (1, at(0), None)
    ]
    feed.add([(at(4), 1), (at(-60), 2)]).run()
    assert collect_sorted_rows(store[status.SILENCE_ALERTS].read()) == [
        (1, at(0), at(4))
    ]


def make_batch_samples(batch_id: int) -> list:
    """Build a batch of samples covering the second half of one minute and the first half of the next."""
    return [
        (
            f"file {batch_id}",
            n,
            n % 2,
            at(batch_id, seconds=30 + 10 * n),
            1.0,
            *[None] * 5,
            at(batch_id),
        )
        for n in range(6)
    ]
