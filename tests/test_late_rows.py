"""Tests that late-arriving rows give the same results as a full recomputation while touching minimal stored data."""

from collections.abc import Iterable
from datetime import date, datetime
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
import pytest
from fleetpulse.functions.time import EPOCH, Period
from fleetpulse.jobs.changes import locate_rows
from fleetpulse.jobs.uptime import extend_uptime
from fleetpulse.schemas import FACT_KEY, MEASUREMENTS, RAW_SAMPLES
from fleetpulse.sources.store import Store
from fleetpulse.streaming.live_fleet import follow_fleet
from tests.support import (
    InjectedFailure,
    FaultInjectingStore,
    at,
    create_df,
    collect_sorted_rows,
    run_cases_concurrently,
)

Key = tuple[datetime, int]


def reference_runs(keys: set[Key]) -> list[tuple[int, list[datetime]]]:
    timestamps = sorted({ts for ts, _ in keys})
    runs = []
    for du_id in sorted({du_id for _, du_id in keys}):
        runs += [
            (du_id, list(run))
            for is_present, run in groupby(timestamps, lambda ts: (ts, du_id) in keys)
            if is_present
        ]
    return runs


def reference_uptime(keys: set[Key]) -> list[tuple]:
    return sorted(
        (ts, du_id, (ts - run[0]).total_seconds())
        for du_id, run in reference_runs(keys)
        for ts in run
    )


def reference_coverage(keys: set[Key], period: Period) -> list[tuple]:
    keys_in_period = {key for key in keys if period.start <= key[0] <= period.end}
    timestamps = {ts for ts, _ in keys_in_period}
    rows = []
    for du_id, device_runs in groupby(
        reference_runs(keys_in_period), lambda run: run[0]
    ):
        runs = [run for _, run in device_runs]
        n_present = sum(map(len, runs))
        durations = [(run[-1] - run[0]).total_seconds() for run in runs]
        dropouts = sum(run[-1] < max(timestamps) for run in runs)
        rows.append(
            (
                du_id,
                len(runs),
                dropouts,
                n_present,
                n_present / len(timestamps),
                sum(durations),
                max(durations),
            )
        )
    return rows


def simulate_batch_arrival(
    store: Store, new_keys: Iterable[Key], duplicate_keys: Iterable[Key] = ()
):
    store[MEASUREMENTS].append(create_df(store.spark, MEASUREMENTS, new_keys))
    return locate_rows(
        store[MEASUREMENTS],
        create_df(store.spark, MEASUREMENTS, [*new_keys, *duplicate_keys]).select(
            *FACT_KEY
        ),
    )


def generate_out_of_order_batches(seed: int) -> list[set[Key]]:
    """Generate three batches, delaying whole timestamps and individual rows so later batches split and merge runs."""
    rng, batches = Random(seed), [set(), set(), set()]
    for ts in [
        EPOCH,
        *(
            at(days=day, seconds=30 * step)
            for day in (0, 1, 9, 30)
            for step in range(-9, 9)
        ),
    ]:
        default_batch_id = rng.choice([0, 0, 0, 1, 2])
        for du_id, reliability in enumerate((1, 1, 0.95, 0.8, 0.5, 0.1)):
            if rng.random() < reliability:
                batches[
                    (
                        default_batch_id
                        if rng.random() < 0.85
                        else rng.randint(default_batch_id, 2)
                    )
                ].add((ts, du_id))
    return batches


@pytest.fixture(scope="module")
def followed(request, spark):
    def run_case(seed: int) -> tuple[Store, set[Key]]:
        store, loaded_keys = Store.temporary(spark), set()
        for batch_id, batch in enumerate(generate_out_of_order_batches(seed)):
            changed_rows = simulate_batch_arrival(
                store, batch, sorted(loaded_keys)[::7]
            )
            if batch_id == 1:
                with pytest.raises(InjectedFailure):
                    follow_fleet(FaultInjectingStore(store, after=seed), changed_rows)
            follow_fleet(store, changed_rows)
            loaded_keys |= batch
        return store, loaded_keys

    yield from run_cases_concurrently(request, run_case)


def test_extend_uptime_recomputes_all_rows_when_store_has_no_index(spark, store):
    existing_keys, new_keys, _ = generate_out_of_order_batches(0)
    store[MEASUREMENTS].overwrite(create_df(spark, MEASUREMENTS, existing_keys))
    extend_uptime(store, create_df(spark, MEASUREMENTS, new_keys))
    assert collect_sorted_rows(
        store[MEASUREMENTS].read(), *FACT_KEY, "uptime"
    ) == reference_uptime(existing_keys | new_keys)
