"""Test file deliveries whose size takes several batches to stabilize. All files are synthetic."""

import pyarrow.parquet as pq
import pytest

from fleetpulse.jobs.open_attempts import ATTEMPT_LOG, OpenAttempts
from fleetpulse.schemas import LISTINGS, RAW_FILES
from tests.support import at, create_df, collect_sorted_rows, encode_sample_lines


def path(name: str) -> str:
    return f"/data/raw/SITE1_MD_st1-10s-{name}"


def make_raw_file_row(name: str, second: int, du_id: int) -> tuple:
    return path(name), at(seconds=second), encode_sample_lines((du_id, at(0), 20.0))


def make_poll_rows(name: str, *seconds: int) -> list[tuple]:
    return [(path(name), at(seconds=second), 7) for second in seconds]


def test_resumes_only_open_attempts_with_new_events_and_skips_cleanup_below_threshold(
    spark, store
):
    open_rows = [
        (name, at(0), None, b"content", at(0), False)
        for name in ("closed", "polled", "silent")
    ]
    store[ATTEMPT_LOG].append(
        create_df(
            spark, ATTEMPT_LOG, [*open_rows, ("closed", None, None, None, at(0), True)]
        )
    )
    open_attempts = OpenAttempts(store)
    folders_before = store[ATTEMPT_LOG].folders

    events_df = open_attempts.resumed_by(
        create_df(spark, LISTINGS, [("closed", at(1), 7), ("polled", at(1), 7)])
    )
    open_attempts.sweep()

    assert collect_sorted_rows(events_df, "path", "content") == [
        ("closed", None),
        ("polled", None),
        ("polled", b"content"),
    ]
    assert store[ATTEMPT_LOG].folders == folders_before
