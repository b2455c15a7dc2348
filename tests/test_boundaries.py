"""End-to-end boundary cases for queries, with hand-computed expected results. Files and log lines are synthetic."""

from datetime import date

import pytest

from fleetpulse.functions.time import DAY, MICROSECOND, micros
from fleetpulse.jobs import bookkeeping, dashboards
from fleetpulse.plans.catalog import all_queries
from fleetpulse.plans.defaults import LAST_7_DAYS, NOW
from fleetpulse.schemas import FREQUENCY_AXES, SPECTRA, WATCHER_LOGS
from tests.support import (
    T0,
    at,
    create_df,
    collect_sorted_rows,
    run_cases_concurrently,
    write_tables,
)

TIME = "2024-01-01T00:00:00+00:00"
INVALID_TIMESTAMP = "2023-02-29T00:00:00+00:00"


def make_run_filename(sequence_number: str, station: str = "1") -> str:
    return f"SITE1_20250301_000000_RUN7_MD_st{station}-10s-{sequence_number}.bin"


def make_spectrum_row(
    timestamp, du_id: int, axis_key: int, weight: int | None, *powers: list
) -> tuple:
    return (timestamp, du_id, axis_key, *powers, *[None] * (4 - len(powers)), weight)


CASES = {
    "route_file_events": (
        {
            "file_events": [
                *[(at(1), "created", "/data/raw/SITE_MD_-10s-", None, False)] * 2,
                (at(0), "moved", "/data/raw/.x", "/data/raw/SITE_MD_-10s-", False),
                (at(2), "created", "/data/raw/.known", None, False),
                (at(3), "created", "/data/raw/known", None, False),
                (at(4), "created", "/data/raw/site_MD_-10s-", None, False),
                (at(5), "created", "/data/raw2/known", None, False),
                (at(6), "moved", "/data/raw/a", None, False),
                (at(6), "Created", "/data/raw/b", None, False),
                (at(6), "created", "/data/raw/c", None, True),
            ],
            "ledger": [("known", T0), (".known", T0)],
        },
        [
            ("/data/raw/.known", ".known", at(2), 1, "hidden"),
            ("/data/raw/SITE_MD_-10s-", "SITE_MD_-10s-", at(0), 2, "accepted"),
            ("/data/raw/known", "known", at(3), 1, "skipped"),
            ("/data/raw/site_MD_-10s-", "site_MD_-10s-", at(4), 1, "notprocessed"),
            ("/data/raw2/known", "known", at(5), 1, "elsewhere"),
        ],
    ),
    "parse_watcher_logs": (
        {
            "watcher_logs": [
                *[("error.log", f"{TIME} | a | b | ERROR: c | ERROR: d \r")] * 2,
                ("error.log", f"{TIME} | a | ERROR: "),
                ("notprocessed", f"{INVALID_TIMESTAMP} | a"),
                ("unstable.log", f"{TIME} | a | Unstable/timeout"),
                ("unstable.log", " \t\r"),
                ("processed", "a"),
            ]
        },
        [
            ("error.log", f"{TIME} | a | ERROR: ", 1, False, None, None, None),
            (
                "error.log",
                f"{TIME} | a | b | ERROR: c | ERROR: d \r",
                2,
                True,
                T0,
                "a | b",
                "c | ERROR: d",
            ),
            ("notprocessed", f"{INVALID_TIMESTAMP} | a", 1, False, None, None, None),
            (
                "unstable.log",
                f"{TIME} | a | Unstable/timeout",
                1,
                True,
                T0,
                "a",
                "Unstable/timeout",
            ),
        ],
    ),
    "constraint_violations": (
        {
            "raw_samples": [
                ("a", 0, None, None),
                *[("a", 1, 1, T0, None, 2.0, [1.0])] * 2,
                ("a", 2, 1, at(seconds=59.999999), 5.0, None, [], [1.0, None]),
                ("a", 3, 1, at(1), 5.0, None, [1.0, 2.0, 3.0]),
                ("b", 0, 1, at(1), None, None, []),
            ]
        },
        [
            ("conflicting_values", f"1|{micros(at(1))}", 2),
            ("duplicate_key", f"1|{micros(T0)}", 2),
            ("duplicate_key", f"1|{micros(at(1))}", 2),
            ("mixed_len", f"1|{micros(T0)}", 2),
            ("null_du_id", "a", 1),
            ("null_ts", "a", 1),
        ],
    ),
    "sample_completeness": (
        {
            "measurements": [
                (at(0), 1, None, None, 3, None, [0, 15_000_000, None]),
                (at(1), 1, None, None, 1, None, [30_000_001, 0]),
                (at(days=1), 1, None, None, None, None, [7]),
            ]
        },
        [
            (1, date(2024, 1, 1), 2, 1, 3, 1, 15_000_001),
            (1, date(2024, 1, 2), 1, 1, 1, 0, None),
        ],
    ),
    "device_reliability": (
        {
            "measurements": [
                *((at(minute), 1) for minute in (0, 1, 2, 3, 4, 900)),
                *((at(minute), 2) for minute in (0, 2, 900)),
                *((at(minute), 3) for minute in (1, 3)),
                (at(0.5), 4),
            ]
        },
        [
            (1, 0, 6, None, None, None, 3),
            (2, 2, 3, 1.5, 1.5, 2, 1),
            (3, 2, 2, 1, 1, 1, 2),
        ],
    ),
    "fleet_outages": (
        {
            "measurements": [
                (at(0), 1),
                (at(2), 1),
                (at(2), 2),
                (at(4, seconds=0.5), 2),
                (at(4, seconds=0.5), 3),
            ]
        },
        [(at(2), at(4, seconds=0.5), 120.5, 2, 2, 1)],
    ),
    "fleet_spectrogram": (
        {
            "frequency_axes": [(1, [0.1, 5.0]), (2, [5.0, 5.0])],
            "spectra": [
                make_spectrum_row(at(0), 1, 1, 2, [9.0, 4.0, 9.0], [9.0]),
                make_spectrum_row(at(59), 1, 2, 1, [1.0, 3.0], [None, 8.0]),
                make_spectrum_row(at(59), 2, 1, None, [9.0, 9.0]),
                make_spectrum_row(at(59), 3, 77, 1, [9.0, 9.0]),
                make_spectrum_row(at(60), 1, 1, 0, [9.0, 9.0]),
            ],
        },
        [(at(0), 5, 2, 3, 2, None, None), (at(60), 5, 1, None, None, None, None)],
    ),
    "tiered_spectrum": (
        {
            "frequency_axes": [(1, [0.1, 5.0])],
            "spectra": [
                make_spectrum_row(
                    NOW - 31 * DAY - MICROSECOND, 1, 1, 1, [9.0, 1.0, 9.0]
                ),
                make_spectrum_row(NOW - 31 * DAY, 1, 1, 100, [9.0, 2.0], [9.0, 6.0]),
                make_spectrum_row(NOW - DAY, 1, 1, 1, [], [9.0, 9.0]),
                make_spectrum_row(NOW, 1, 1, None, [9.0, 4.0], [9.0]),
                make_spectrum_row(NOW + MICROSECOND, 1, 1, 1, [9.0, 9.0]),
            ],
        },
        [(1, "old", 5, 1, None, None), (1, "recent", 5, 3, 6, None)],
    ),
    "spectrum_dashboard": (
        {
            "frequency_axes": [(1, [0.1, 5.0, 7.0])],
            "spectra": [
                make_spectrum_row(
                    NOW - 7 * DAY - MICROSECOND, 1, 1, 1, [9.0, 9.0, 99.0]
                ),
                make_spectrum_row(
                    NOW - 7 * DAY, 1, 1, 1, [9.0, 1.0, 4.0], [9.0, None, 8.0]
                ),
                make_spectrum_row(NOW, 1, 1, 3, [9.0, 5.0, 4.0]),
                make_spectrum_row(NOW, 2, 77, 1, [9.0, 9.0]),
            ],
        },
        [(1, 2, 4, 5, 2, 7, *[None] * 4), (2, 0, *[None] * 8)],
    ),
    "retry_backlog": (
        {
            "watcher_logs": [
                *(
                    ("error.log", f"{TIME} | /in/{name} | x")
                    for name in ("a", "a", "b", "c", "done")
                ),
                ("unstable.log", "2024-01-01T00:01:00+00:00 | a | "),
                ("error.log", f"{TIME} | two fields"),
                ("error.log", f"{INVALID_TIMESTAMP} | never | x"),
                ("notprocessed", f"{TIME} | other log | x"),
            ],
            "ledger": [("done", T0)],
            "raw_samples": [("a", 0)],
            "raw_files": [
                (path, T0, b"")
                for path in ("/data/raw/a", "/data/raw/b", "/data/raw2/c")
            ],
        },
        [("a", 2, at(1), "converted"), ("b", 1, T0, "waiting"), ("c", 1, T0, "lost")],
    ),
    "missing_run_files": (
        {
            "ledger": [
                (make_run_filename("0002"), T0),
                (make_run_filename("4") + " ", T0),
                (make_run_filename("9", station="2"), T0),
            ],
            "raw_samples": [
                (make_run_filename("6", station="01"), 0),
                (make_run_filename("7"), 0),
            ],
            "raw_files": [(f"/elsewhere/{make_run_filename('9')}", T0, b"")],
        },
        [(7, 1, 3, 5), (7, 1, 8, 8)],
    ),
    "verify_loaded_files": (
        {
            "raw_samples": [
                *[("both", 0, 1, T0, None, None, [None])] * 2,
                ("both", 1, 1, T0),
                ("keyless", 0, None, T0, None, None, [1.0]),
                ("no spectrum", 0, 1, at(1), None, None, [1.0]),
                ("no trace", 0, 1, at(1), None, None, []),
                ("other device", 0, 2, T0),
            ],
            "measurements": [
                (
                    at(days=9),
                    1,
                    None,
                    None,
                    None,
                    None,
                    [micros(T0), None, micros(at(1)), micros(T0)],
                )
            ],
            "spectra": [
                (*make_spectrum_row(T0, 1, 1, 0), [micros(T0)]),
                make_spectrum_row(T0, 2, 1, 1),
            ],
            "ledger": [("both", T0), ("keyless", T0), ("No trace", T0)],
        },
        [
            ("both", 1, 1, 0, 0, "verified"),
            ("keyless", 0, 0, 0, 0, "incomplete"),
            ("no spectrum", 1, 1, 0, 1, "waiting"),
            ("no trace", 1, 0, 0, 0, "unrecorded"),
            ("other device", 1, 0, 1, 0, "waiting"),
        ],
    ),
    "acquisition_run_report": (
        {
            "ledger": [
                (f"SITE1_{timestamp}_RUN{run_id}_x", T0)
                for timestamp, run_id in (
                    *(
                        ("20240101_000159", "1"),
                        ("20240101_000900", "01"),
                        ("20230229_000000", "1"),
                    ),
                    *(
                        ("20240101_000530", "2"),
                        ("20240101_000500", "3"),
                        ("20240101_000060", "4"),
                    ),
                )
            ],
            "measurements": [
                (at(0), 1, 1.0),
                (at(1), 1, 1.0),
                (at(1.5), 1, 1.0),
                (at(1), 2, 1.0),
                (at(4), 3, None),
            ],
            "spectra": [make_spectrum_row(at(days=400), 1, 1, None)],
        },
        [
            (1, at(1), at(4), 2, 4, 3, 2, 2, 0),
            (2, at(5), None, 1, 0, 0, 0, 0, 0),
            (3, at(5), None, 1, 0, 0, 0, 0, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("boundaries")

    def run_case(name: str) -> list[tuple]:
        return collect_sorted_rows(
            all_queries()[name](spark, write_tables(folder / name, CASES[name][0]))
        )

    yield from run_cases_concurrently(request, run_case)


def test_log_import_partitions_by_log_name_and_quarantines_malformed_lines(
    spark, store
):
    bookkeeping.import_reject_logs(
        store,
        create_df(spark, WATCHER_LOGS, CASES["parse_watcher_logs"][0]["watcher_logs"]),
    )
    rejects_df = store[bookkeeping.LOGGED_REJECTS].read()
    assert collect_sorted_rows(rejects_df, "log_name", "path") == [
        ("error.log", "a | b"),
        ("unstable.log", "a"),
    ]
    assert all("/log_name=" in file for file in rejects_df.inputFiles())
    assert collect_sorted_rows(
        store[bookkeeping.QUARANTINED_LOG_LINES].read(), "log_name"
    ) == [("error.log",), ("notprocessed",)]


def test_spectrum_dashboard_writes_time_and_device_filter_options(spark, store):
    input_dfs = (
        create_df(spark, schema, CASES["spectrum_dashboard"][0][schema.name])
        for schema in (SPECTRA, FREQUENCY_AXES)
    )
    dashboards.refresh_spectrum_dashboard(store, *input_dfs, LAST_7_DAYS)
    time_choices = collect_sorted_rows(
        store[dashboards.TIME_CHOICES].read(), "position", "time_str"
    )
    assert time_choices == [
        (1, "All"),
        (2, "2025-04-03 22:47:30"),
        (3, "2025-03-27 22:47:30"),
    ]
    assert collect_sorted_rows(store[dashboards.DEVICE_CHOICES].read()) == [(1,), (2,)]
