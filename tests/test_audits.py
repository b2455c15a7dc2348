"""Boundary tests for the audit thresholds."""

from fleetpulse.operators.ingest_audit import ingest_latency
from fleetpulse.operators.radio_health import channel_health, interference_lines
from fleetpulse.schemas import FILE_EVENTS, FREQUENCY_AXES, LEDGER, SPECTRA
from tests.support import T0, at, create_df, collect_sorted_rows


def test_ingest_latency_includes_zero_and_excludes_negative_delays(spark):
    delays = range(-1, 20)
    ledger_df = create_df(
        spark, LEDGER, [(str(delay), at(30)) for delay in (*delays, "unannounced")]
    )
    events = [
        (at(30, seconds=-delay), "created", f"/data/raw/{delay}", None, False)
        for delay in delays
    ]
    assert collect_sorted_rows(
        ingest_latency(create_df(spark, FILE_EVENTS, events), ledger_df)
    ) == [(T0, 22, 20, 9, 18, 19)]


def test_interference_line_requires_over_three_times_the_power_of_two_positive_neighbours(
    spark,
):
    axes_df = create_df(spark, FREQUENCY_AXES, [(3, [1.0, 2.0, 3.0])])
    power_arrays = [
        [1, 7, 2],
        [1, 6, 2],
        [0, 7, 2],
        [2, 7, 0],
        [None, 7, 2],
        [1, 7],
        [9, 1, 9],
    ]
    spectra_df = create_df(
        spark,
        SPECTRA,
        [(T0, du_id, 3, powers) for du_id, powers in enumerate(power_arrays)],
    )
    assert collect_sorted_rows(interference_lines(spectra_df, axes_df)) == [
        (0, 3, 0, 2, 2, 7, 3.5)
    ]


def test_channel_health_is_ok_at_exactly_one_tenth_or_ten_times_median(spark):
    axes_df = create_df(spark, FREQUENCY_AXES, [(1, [5.0])])
    powers = [None, 0.5, 1, 8, 12, 100, 101]
    spectra_df = create_df(
        spark, SPECTRA, [(T0, du_id, 1, [power]) for du_id, power in enumerate(powers)]
    )
    actual = collect_sorted_rows(
        channel_health(spectra_df, axes_df).filter("channel = 0"),
        "du_id",
        "fleet_median",
        "status",
    )
    expected_statuses = ["missing", "dead", "ok", "ok", "ok", "ok", "noisy"]
    assert actual == [
        (du_id, 10, status) for du_id, status in enumerate(expected_statuses)
    ]
