"""Tests for decoding raw files into samples and spectra. All files, including corrupt ones, are synthetic."""

import os
import struct
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from fleetpulse.functions.paths import file_stem, matches_glob
from fleetpulse.jobs.load import UNKEYED_SAMPLES
from fleetpulse.operators.rollup import power_spectrum
from fleetpulse.schemas import RAW_FILES, RAW_SAMPLES
from tests.support import T0, at, create_df, collect_sorted_rows


def create_raw_files_df(spark, contents):
    return create_df(
        spark,
        RAW_FILES,
        [(f"/in/{index:02d}", T0, content) for index, content in enumerate(contents)],
    )


def test_file_stem_and_glob_matching_follow_shell_semantics(spark):
    names = [
        "a.bin",
        "a.tar.gz",
        ".a",
        "..a.b",
        "a.",
        "...",
        "ab",
        "a\n.b\n",
        "b.bin\n",
    ]
    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    actual_df = names_df.select(
        "name",
        file_stem(concat(lit("/x.y/"), "name")),
        matches_glob(col("name"), "[ab].b?*n"),
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (name, os.path.splitext(name)[0], name == "a.bin") for name in names
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    traces=st.lists(
        st.lists(st.floats(-1000, 1000), min_size=1, max_size=40),
        min_size=10,
        max_size=30,
    )
)
def test_power_spectrum_preserves_trace_energy(spark, traces):
    samples_df = create_df(
        spark,
        RAW_SAMPLES,
        [
            {"du_id": du_id, "ts": T0, "trace_2": trace}
            for du_id, trace in enumerate(traces)
        ],
    )
    spectrum_rows = collect_sorted_rows(
        power_spectrum(samples_df), "du_id", "len", "powers_2"
    )
    energies = [
        sum(powers) + sum(powers[1 : (length + 1) // 2])
        for _, length, powers in spectrum_rows
    ]
    assert energies == pytest.approx([np.square(trace).sum() for trace in traces])
