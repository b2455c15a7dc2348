"""Compare the chunked ordering operators with standard window functions and sorted lists."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lead, lit

from fleetpulse.functions.time import floor_div
from fleetpulse.operators.ordered import (
    number_rows,
    values_at_ranks,
    explode_range,
    with_previous_non_null,
    with_next_value,
)
from tests.support import assert_tables_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(5)
    records = [
        (
            rng.choice("aaaab"),
            step,
            rng.choice([None, None, None, float(rng.randrange(5))]),
        )
        for step in rng.sample(range(-900, 900), 300)
    ]
    return spark.createDataFrame(
        [*records, ("lone", 0, None)], "key string, step bigint, value double"
    )


def test_with_next_value_matches_lead_across_sparse_chunks(rows):
    expected_df = rows.withColumn(
        "next", lead("step").over(Window.partitionBy("key").orderBy("step"))
    )
    assert_tables_equal(
        with_next_value(rows, ["key"], "step", floor_div(col("step"), 16), "next"),
        expected_df,
    )


def test_with_previous_non_null_forward_fills_across_all_null_chunks(rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_previous_non_null(
        rows, ["key"], ["step"], floor_div(col("step"), 16), {"last": col("value")}
    )
    assert_tables_equal(
        actual_df,
        rows.withColumn(
            "last", F.last("value", ignorenulls=True).over(preceding_window)
        ),
    )


def test_row_numbers_are_consecutive_across_partitions(rows, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = number_rows(rows, "key", "step")
    assert result.rows.rdd.getNumPartitions() > 1
    assert result.count == 301
    assert [
        position
        for *_, position in collect_sorted_rows(result.rows, "key", "step", "position")
    ] == list(range(1, 302))


def test_values_at_ranks_counts_duplicates(rows, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranks = {"least": lit(1), "middle": ceil(col("n") / 2), "greatest": col("n")}
    non_null_rows = collect_sorted_rows(rows.dropna(), "key", "value")
    groups = {
        key: [value for row_key, value in non_null_rows if row_key == key]
        for key in "ab"
    }
    expected = [
        (key, len(values), values[0], values[(len(values) - 1) // 2], values[-1])
        for key, values in groups.items()
    ]
    assert (
        collect_sorted_rows(values_at_ranks(rows, ["key"], "value", ranks)) == expected
    )


@pytest.mark.parametrize(("first", "last"), [(1, 0), (0, 0), (1, 1024), (0, 2048)])
def test_explode_range_emits_each_number_once_per_row(spark, first, last):
    actual = collect_sorted_rows(explode_range(spark.range(2), first, last, "number"))
    assert actual == [
        (row_id, number) for row_id in range(2) for number in range(first, last + 1)
    ]
