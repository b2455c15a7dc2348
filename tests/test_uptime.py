"""Test uptime against a reference implementation that iterates over every timestamp and device."""

from decimal import Decimal
from itertools import chain
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.functions.time import micros
from fleetpulse.operators import uptime
from fleetpulse.operators.reliability import uptime_runs
from fleetpulse.operators.uptime_functions import register_uptime_functions
from fleetpulse.schemas import MEASUREMENTS
from tests.support import at, create_df, collect_sorted_rows


def reference_uptime(keys: set[tuple]) -> dict[tuple, Decimal]:
    """Return the expected uptime in seconds for each (datetime, du_id) key."""
    uptimes, run_starts = {}, {}
    for tick in sorted({time for time, _ in keys}):
        run_starts = {
            du_id: run_starts.get(du_id, tick) for time, du_id in keys if time == tick
        }
        uptimes |= {
            (tick, du_id): Decimal(micros(tick - start)) / 10**6
            for du_id, start in run_starts.items()
        }
    return uptimes


@pytest.fixture(scope="module")
def keys() -> set[tuple]:
    """Build (datetime, du_id) keys whose runs start and end at, just before and just after 60-tick word boundaries."""
    rng = Random(3)
    minutes = chain(range(200), (300 + step / 3 for step in range(200)))
    ticks = [at(minute, microseconds=index % 7) for index, minute in enumerate(minutes)]
    boundaries = [0, 57, 58, 59, 60, 117, 118, 119, 120, 238, 239, 399]
    absences = [set(), *({boundary} for boundary in boundaries)]
    absences += [set(range(*sorted(rng.sample(boundaries, 2)))) for _ in range(12)]
    absences.append(set(rng.sample(range(400), 200)))
    return {
        (tick, du_id)
        for du_id, absent in enumerate(absences)
        for n, tick in enumerate(ticks)
        if n not in absent
    }


def test_uptime_in_range_sql_function_scales_to_high_cardinality_timestamps(spark):
    """Each device has three unique timestamps. Replicating all timestamps for every device would take 240 GB."""
    timestamp_expr = f"timestamp_micros({micros(at(0))} + 1000 * id) AS datetime"
    samples_df = spark.range(300_000).selectExpr(
        timestamp_expr, "id div 3 AS du_id", "IF(id % 6 = 2, NULL, 1D) AS temperature"
    )
    create_df(spark, MEASUREMENTS, []).unionByName(
        samples_df, allowMissingColumns=True
    ).createOrReplaceTempView("minutes")
    register_uptime_functions(spark, "minutes")

    result_df = spark.sql(
        f"SELECT * FROM uptime_in_range(TIMESTAMP '{at(0)}', TIMESTAMP '{at(60)}')"
    )

    expected = [
        (Decimal("0.001"), 49_999),
        (Decimal("0.002"), 50_000),
        (Decimal("60.001"), 1),
    ]
    assert collect_sorted_rows(result_df.groupBy("uptime_seconds").count()) == expected


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    sample_keys=st.sets(st.tuples(st.integers(0, 9), st.integers(1, 3)), min_size=12),
    data=st.data(),
)
def test_incremental_uptime_matches_full_recomputation(spark, sample_keys, data):
    expected = reference_uptime({(at(minute), du_id) for minute, du_id in sample_keys})
    start, _ = data.draw(st.sampled_from(sorted(expected)))
    stored_rows = [
        {"datetime": time, "du_id": du_id, "uptime": value if time <= start else None}
        for (time, du_id), value in expected.items()
    ]
    result_df = uptime.incremental_uptime(
        create_df(spark, MEASUREMENTS, stored_rows), start
    )
    assert collect_sorted_rows(result_df, "datetime", "du_id", "uptime") == sorted(
        (*key, value) for key, value in expected.items()
    )
