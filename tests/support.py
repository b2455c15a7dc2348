"""Test helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpulse import schemas
from fleetpulse.functions.time import instant, micros
from fleetpulse.schemas import Schema
from fleetpulse.sources.store import Store, Table
from fleetpulse.sources.tables import stream_table

INPUT_TABLES = (
    *schemas.CORE_TABLES,
    schemas.RAW_SAMPLES,
    schemas.RAW_FILES,
    schemas.FILE_EVENTS,
    schemas.LISTINGS,
    schemas.WATCHER_LOGS,
    schemas.REGISTRY_LINES,
)

T0 = instant("2024-01-01")


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from T0."""
    return T0 + timedelta(minutes=minutes, **timedelta_kwargs)


def create_arrow_table(schema: Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schema.ddl))
    )


def create_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema.ddl)


def write_tables(folder: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every input table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for schema in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(schema, tables.get(schema.name, [])),
            folder / f"{schema.name}.parquet",
        )
    return str(folder)


def encode_sample_lines(*samples: tuple) -> bytes:
    """Encode (du_id, time, temperature[, trace]) samples as the JSON Lines content of a raw file."""
    fields = ("du_id", "ts", "temperature", "trace_0")
    return "".join(
        json.dumps(dict(zip(fields, sample)), default=micros) + "\n"
        for sample in samples
    ).encode()


def put_file(path: Path, content: bytes, modified: datetime = T0) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (modified.timestamp(), modified.timestamp()))


def list_files_by_date(table: Table) -> dict[date, set[str]]:
    return {day: set(table.read({day}).inputFiles()) for day in table.dates()}


class Feed:
    """A streaming source table that grows one file at a time. Each `run` restarts the query that reads it."""

    def __init__(self, folder: Path, schema: Schema, job: Callable, store: Store):
        self.folder = folder
        self.schema = schema
        self.job = job
        self.store = store
        self.table = folder / f"{schema.name}.parquet"
        self.table.mkdir(parents=True)

    def add(self, rows: pa.Table | list, modified: datetime = T0) -> "Feed":
        file_index = len(list(self.table.iterdir()))
        staging_file = self.folder / "next.parquet"
        pq.write_table(
            (
                rows
                if isinstance(rows, pa.Table)
                else create_arrow_table(self.schema, rows)
            ),
            staging_file,
        )
        os.utime(staging_file, (modified.timestamp() + file_index,) * 2)
        staging_file.rename(self.table / f"{file_index}.parquet")
        return self

    def run(self, store: Store | None = None) -> None:
        stream_df = stream_table(
            self.store.spark, str(self.folder), self.schema, files_per_batch=1
        )
        self.job(stream_df, store or self.store).awaitTermination()


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


class FaultInjectingStore(Store):
    """A store wrapper that injects failures after `after` successful commits to table `of` (any table if None).

    InjectedFailure is raised just before each later commit, or just after it if `committed` is set.
    """

    def __init__(
        self,
        store: Store,
        of: Schema | None = None,
        after: int = 0,
        committed: bool = False,
    ):
        super().__init__(store.spark, store.root)
        self.of = of
        self.after = after
        self.committed = committed
        self.commits = count()

    def __getitem__(self, schema: Schema) -> Table:
        table = super().__getitem__(schema)
        original_publish = table._commits.publish_text

        def publish_or_fail(name: str, text: str) -> None:
            should_fail = self.of in (None, schema) and next(self.commits) >= self.after
            if self.committed or not should_fail:
                original_publish(name, text)
            if should_fail:
                raise InjectedFailure

        table._commits.publish_text = publish_or_fail
        return table


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run_case(name)` for each selected test that uses the calling fixture, and yield the futures by name.

    Spark is mostly idle on tables this small, so several cases run concurrently.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    case_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_case, name) for name in case_names}
        pool.shutdown(cancel_futures=True)


def query_duckdb(folder: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB, with the tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for schema in INPUT_TABLES:
            path = Path(folder) / f"{schema.name}.parquet"
            connection.execute(
                f"CREATE VIEW {schema.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    return (1, value)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    return (
        "instant"
        if pa.types.is_timestamp(arrow_type) and arrow_type.tz
        else str(arrow_type)
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = [(field.name, _normalize_type(field.type)) for field in actual.schema]
    assert columns == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    sort_cols = [
        name
        for name, dtype in sorted(columns, key=lambda column: "double" in column[1])
    ]
    actual_rows = collect_sorted_rows(actual, *sort_cols)
    expected_rows = collect_sorted_rows(expected, *sort_cols)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _is_close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ in {sort_cols}, first {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)
