"""Tests for batch job outputs and for idempotent reruns after a failure at any commit."""

import shutil
from datetime import date

import pytest

from fleetpulse.functions.time import micros
from fleetpulse.jobs import bookkeeping, convert, dashboards, load, uptime
from fleetpulse.operators.resample import bucket_ladder_rollups
from fleetpulse.operators.spectra import recent_tier
from fleetpulse.plans.spectra.queries import tiered_spectrum
from fleetpulse.schemas import (
    DEVICES,
    FILE_EVENTS,
    FREQUENCY_AXES,
    LEDGER,
    LISTINGS,
    MEASUREMENTS,
    RAW_FILES,
    RAW_SAMPLES,
    REGISTRY_LINES,
    REJECTS,
    SPECTRA,
)
from fleetpulse.sources.tables import read_tables
from tests.support import (
    assert_tables_equal,
    at,
    create_df,
    collect_sorted_rows,
    encode_sample_lines,
)

DAY_TWO = 1440

# Device 1 completes a partial minute, device 2 fills a gap with two waveform lengths, and one row has a null device ID.
SAMPLES = [
    ("a", 0, 1, at(DAY_TWO), 99.0, None, None, None, None, None, at(2000)),
    (
        "a",
        1,
        1,
        at(DAY_TWO, seconds=10),
        20.0,
        12.0,
        [1.0, 1.0],
        None,
        None,
        None,
        at(2000),
    ),
    ("a", 2, 2, at(DAY_TWO + 1), 5.0, None, [1.0], None, None, None, at(2000)),
    (
        "a",
        3,
        2,
        at(DAY_TWO + 1, seconds=10),
        7.0,
        None,
        [1.0, 2.0, 3.0],
        None,
        None,
        None,
        at(2000),
    ),
    *[("a", 4, None, at(0), 1.0, None, None, None, None, None, at(2000))] * 2,
]

# Synthetic inputs: a valid file, a truncated file and an unrelated file.
FILES = [
    (
        "/data/raw/SITE1_MD_a-10s-1",
        at(2000),
        encode_sample_lines((1, at(DAY_TWO, seconds=10), 20.0, [1.0, 1.0])),
    ),
    ("/data/raw/SITE1_MD_a-10s-2", at(2001), b'{"du_id": 1, "ts'),
    ("/data/raw/notes.txt", at(2002), b"hello"),
]

LINES = [
    (1, "0,0,11,"),
    (2, "0,0,11,"),
    (2, "0,0,12,"),
    (3, "0,0,12,"),
    (4, "0,0,13,"),
    (4, "x"),
    (5, "0,0,1,"),
]


def with_input(job, schema, rows):
    return lambda store: job(store, create_df(store.spark, schema, rows))


def test_log_rejects_is_idempotent(spark, store, awkward_dir):
    for _ in range(2):
        bookkeeping.log_rejects(
            store,
            *read_tables(spark, awkward_dir, FILE_EVENTS, LISTINGS, RAW_FILES, LEDGER)
        )
    paths = collect_sorted_rows(store[REJECTS].read(), "path")
    assert len(paths) == len(set(paths)) > 0
    assert all("/status=" in file for file in store[REJECTS].read().inputFiles())


@pytest.mark.parametrize(
    "changed_since", [None, at(days=30)], ids=["whole", "incremental"]
)
def test_recent_tier_refresh_drops_expired_rows_without_adding_duplicates(
    spark, store, changed_since
):
    axes_df = create_df(spark, FREQUENCY_AXES, [(2, [1.0, 2.0])])
    rows = [(at(days=day), 1, 2, [3.0, 4.0]) for day in (0, 2.25, 2.75, 15, 30, 33)]
    dashboards.refresh_recent_spectra(
        store, create_df(spark, SPECTRA, rows[:-1]), axes_df, at(days=30)
    )

    spectra_df = create_df(spark, SPECTRA, rows)
    now = at(days=33.5)
    dashboards.refresh_recent_spectra(store, spectra_df, axes_df, now, changed_since)

    assert store[dashboards.RECENT_SPECTRA].read().count() == 8
    assert_tables_equal(
        store[dashboards.RECENT_SPECTRA].read(), recent_tier(spectra_df, axes_df, now)
    )


def test_log_samples_recomputes_minute_rollup_from_original_row(spark, store):
    """The stored minute already includes the first sample, with a different value. The last waveform causes mixed lengths."""
    store[MEASUREMENTS].overwrite(
        create_df(
            spark, MEASUREMENTS, [(at(0), 1, 10.0, None, 1, None, [micros(at(0))])]
        )
    )
    store[SPECTRA].overwrite(create_df(spark, SPECTRA, [(at(0), 1, 8, [5.0])]))
    batches = [[(0, 99.0, [1.0]), (10, None, None)], [(20, 40.0, [1.0, 1.0])]]
    lengths = []
    for batch_id, batch in enumerate(batches):
        rows = [
            (
                str(batch_id),
                sec,
                1,
                at(seconds=sec),
                value,
                None,
                trace,
                *[None] * 3,
                at(9),
            )
            for sec, value, trace in batch
        ]
        load.log_samples(store, create_df(spark, RAW_SAMPLES, rows * 2))
        lengths += collect_sorted_rows(store[SPECTRA].read(), "len")

    assert collect_sorted_rows(store[MEASUREMENTS].read(), "temperature", "weight") == [
        (25, 3)
    ]
    assert lengths == [(1,), (8,)]
    assert store[load.SAMPLE_LOG].read().count() == 3


def test_temperature_matrix_is_written_with_position_to_device_mapping(spark, store):
    devices_df = create_df(spark, DEVICES, [(du_id, 0.0, 0.0) for du_id in (10, -1, 9)])
    rows = [(at(0), 10, 1.0), (at(59), 10, 2.0), (at(1), -1, 5.0), (at(60), 77, 9.0)]
    dashboards.refresh_temperature_matrix(
        store, create_df(spark, MEASUREMENTS, rows), devices_df
    )
    assert collect_sorted_rows(store[dashboards.MATRIX_DEVICES].read()) == [
        (1, -1),
        (2, 9),
        (3, 10),
    ]
    assert collect_sorted_rows(store[dashboards.TEMPERATURE_MATRIX].read()) == [
        (at(0), [5, None, 1.5]),
        (at(60), [None] * 3),
    ]
