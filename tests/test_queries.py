"""Every ready-made query against its DuckDB statement, on given, awkward and empty tables."""

from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, length, when

from fleetpulse.plans.catalog import all_queries, duckdb_statements
from tests.support import (
    query_duckdb,
    assert_tables_equal,
    plan_of,
    run_cases_concurrently,
    write_tables,
)

QUERIES = all_queries()
STATEMENTS = duckdb_statements()

# Estimates and fitted models, which test_estimates.py and test_models.py check in other ways.
QUERIES_WITHOUT_SQL = {
    "approx_active_devices",
    "approx_sensor_quantiles",
    "approx_spectrum_quantiles",
    "clipped_spectrum",
    "dropout_risk",
    "spectrum_anomaly_scores",
    "spectrum_shape_clusters",
    "temperature_forecast",
}

# A root mean square near zero keeps only half the digits of the variances behind it.
TOLERANCES = {"voltage_temperature_fit": 1e-6}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def strip_error_messages(result: DataFrame) -> DataFrame:
    if "error" in result.columns:
        return result.withColumn("error", when(length("error") > 0, "corrupt"))
    if {"status", "message"} <= set(result.columns):
        has_reason = (col("status") == "error") & (length("message") > 0)
        return result.withColumn(
            "message", when(has_reason, "corrupt").otherwise(col("message"))
        )
    return result


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, tmp_path_factory) -> str:
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"), {})
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture(scope="module")
def scalable_steps(spark, data_dir, awkward_dir):
    """A job's result is only a read of what it wrote, so the plans of its writes and checkpoints are checked too."""

    def checked(action: Callable, rows_of: Callable) -> Callable:
        def run(target, *arguments, **options):
            plan = plan_of(rows_of(target))
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ]
            return action(target, *arguments, **options)

        return run

    with pytest.MonkeyPatch.context() as patch:
        if data_dir == awkward_dir:
            frames = type(spark.range(0))
            patch.setattr(
                frames, "checkpoint", checked(frames.checkpoint, lambda rows: rows)
            )
            for write in (DataFrameWriter.parquet, DataFrameWriter.insertInto):
                patch.setattr(
                    DataFrameWriter,
                    write.__name__,
                    checked(write, lambda writer: writer._df),
                )
        yield


@pytest.fixture(scope="module")
def results(request, spark, data_dir, scalable_steps):
    """The rows and plan of each selected query."""

    def run(name: str) -> tuple[pa.Table, str]:
        result = strip_error_messages(QUERIES[name](spark, data_dir))
        return result.toArrow(), plan_of(result)

    yield from run_cases_concurrently(request, run)


@pytest.mark.parametrize("name", QUERIES)
def test_query(results, data_dir, name):
    rows, plan = results[name].result()

    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name not in QUERIES_WITHOUT_SQL:
        assert_tables_equal(
            rows, query_duckdb(data_dir, STATEMENTS[name]), TOLERANCES.get(name, 1e-9)
        )
