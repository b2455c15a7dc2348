"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_seconds
from fleetpulse.operators.uptime import time_to_next_sample
from fleetpulse.operators.uptime_functions import register_uptime_functions
from fleetpulse.plans.catalog import all_queries
from fleetpulse.schemas import MEASUREMENTS, RAW_FILES
from fleetpulse.sources.tables import read_table
from tests.support import plan_of


@pytest.fixture
def plan(spark, data_root, setting):
    """Return a function that gets a named query's plan, with automatic broadcast joins disabled."""
    setting("spark.sql.maxMetadataStringLength", "2000")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: plan_of(all_queries()[name](spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    ("name", "table", "unread"),
    [
        ("bucketed_temperature", "measurements", ["voltage", "uptime", "ts_list"]),
        ("availability_binned", "measurements", ["voltage", "uptime", "ts_list"]),
        ("active_devices_hourly", "measurements", ["temperature", "ts_list"]),
        ("weighted_spectrum", "spectra", ["ts_list"]),
        ("devices_in_range", "spectra", ["powers_0", "ts_list"]),
    ],
)
def test_panel_queries_push_down_time_filters_and_prune_columns(
    plan, name, table, unread
):
    scans = [line for line in plan(name).splitlines() if f"{table}.parquet" in line]
    assert scans
    for scan in scans:
        assert (
            "GreaterThanOrEqual(datetime" in scan and "LessThanOrEqual(datetime" in scan
        )
        assert not [column for column in unread if column in scan]


def test_rollup_deduplicates_before_shuffle_and_prunes_trace_columns(plan):
    pre_shuffle_plan = plan("rollup_readings").rpartition("Exchange")[2]
    assert re.search(r"WindowGroupLimit.*Partial", pre_shuffle_plan)
    assert "trace_0" not in pre_shuffle_plan


@pytest.mark.parametrize(
    "name",
    ["running_uptime", "presence_grid", "stored_uptime_series", "uptime_in_range"],
)
def test_uptime_queries_do_not_shuffle_measurements_or_grid(plan, name):
    assert not re.findall(
        r"Exchange \w+partitioning\([^)]*(?:datetime|tick)#", plan(name)
    )


def test_ticks_are_broadcast_only_within_row_limit(plan, monkeypatch):
    assert "BroadcastExchange" in plan("running_uptime")
    monkeypatch.setattr("fleetpulse.runtime.BROADCAST_ROWS", 10)
    assert "BroadcastExchange" not in plan("running_uptime")


def test_uptime_sql_functions_limit_scans_and_generate_grid_only_when_returned(
    spark, plan, data_root
):
    read_table(spark, str(data_root / "sf0.001"), MEASUREMENTS).createOrReplaceTempView(
        "minutes"
    )
    register_uptime_functions(spark, "minutes")
    period = "TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-01'"
    max_scans_by_call = {
        "running_uptime()": 3,
        f"stored_uptime_series({period})": 4,
        f"uptime_in_range({period})": 4,
    }
    for call, max_scans in max_scans_by_call.items():
        plan_text = plan_of(spark.sql(f"SELECT * FROM {call}"))
        assert len(set(re.findall(r"FileScan.*", plan_text))) <= max_scans
        assert not re.search(r"keys=\[\], functions=\[collect", plan_text)
        assert ("Generate" in plan_text) != call.startswith("uptime_in_range")


@pytest.mark.parametrize("operator", [time_to_next_sample])
def test_skewed_device_is_distributed_across_tasks(spark, setting, operator):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(60_000).select(
        timestamp_seconds(col("id") * 10).alias("datetime"),
        (col("id") % 2 * col("id") % 100).alias("du_id"),
    )
    rows_per_task = (
        operator(skewed_df)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    assert rows_per_task.sum() == 60_000
    assert rows_per_task.max() < 15_000
