"""Physical layout of stored tables: partition folders, device buckets and Bloom filters.

    measurements/write=4f1c.../slice=0/bucket=2/date=2025-03-01/part-..._00002.c000.snappy.parquet

New rows are written to slice 0. Unchanged rows copied by a later rewrite move to a higher slice (one per
hour in hourly tables), so the next nearby change rewrites few or none of them. Data skipping within
a folder relies on Parquet statistics and Bloom filters.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, when

from fleetpulse.filesystem import Folder
from fleetpulse.functions.time import HOUR, time_bucket_index, clamped_utc_date
from fleetpulse.runtime import clone_session
from fleetpulse.schemas import Schema, ddl

# Sized for about 1,000 devices. For larger sites, use one bucket per few hundred devices.
DEFAULT_BUCKETS = 4

_PARTITION_COLUMN_TYPES = {
    "write": "string",
    "slice": "int",
    "bucket": "int",
    "date": "date",
}

# Allow bucketed joins with additional join keys, and keep the tasks of such joins separate in a union.
_BUCKET_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.unionOutputPartitioning": "false",
}


def labels_of(folder: str) -> dict[str, str]:
    return dict(segment.split("=") for segment in folder.split("/"))


def date_of(folder: str) -> date | None:
    _, separator, date_str = folder.rpartition("/date=")
    return date.fromisoformat(date_str) if separator else None


def _bloom_filter_options(column: str) -> dict[str, object]:
    """Return writer options for a Bloom filter sized to its row group and selective for thousands of keys at once."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 1e-7,
        f"parquet.bloom.filter.candidates.number#{column}": 12,
        f"parquet.enable.dictionary#{column}": False,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 8 << 20,
        "maxRecordsPerFile": 1_000_000,
    }


@dataclass(frozen=True)
class Layout:
    spark: SparkSession
    path: str
    schema: Schema
    buckets: int

    @property
    def partitions(self) -> list[str]:
        optional_cols = (
            self.schema.split_by,
            self.schema.bucketed and "bucket",
            self.schema.dated_by and "date",
        )
        return ["slice", *filter(None, optional_cols)]

    def bucket(self) -> Column:
        """Return the bucket ID that Spark assigns to a row's device."""
        return expr(f"pmod(hash(bigint(du_id)), {self.buckets})")

    def folders_of(self, write_dir: str) -> list[str]:
        return Folder(self.spark, self.path).find(
            "/".join([write_dir, *(f"{name}=*" for name in self.partitions)])
        )

    def write(self, df: DataFrame, target: str, in_place: bool = False) -> None:
        """Write the schema's columns of `df` to files sorted by time or key. `df` may include a `carried` flag.

        Rows are rebalanced into evenly sized files unless `in_place`, i.e. still partitioned as read from this table.
        """
        time_col = self.schema.dated_by
        carried_slice = (
            pmod(time_bucket_index(time_col, HOUR), lit(24)) + 1
            if self.schema.hourly
            else 1
        )
        partition_exprs = {
            "slice": (
                when(col("carried"), carried_slice).otherwise(0)
                if "carried" in df.columns
                else lit(0)
            )
        }
        if self.schema.bucketed:
            partition_exprs["bucket"] = self.bucket()
        if time_col:
            partition_exprs["date"] = clamped_utc_date(time_col)
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self._columns(self.partitions).items()
        )
        df = df.withColumns(partition_exprs).selectExpr(*cast_exprs)
        if not in_place:
            df = df.hint("rebalance", *list(partition_exprs)[1:])
        if self.schema.bucketed:
            with self._in_catalog(df.sparkSession, target, self.partitions) as table:
                df.write.insertInto(table)
        else:
            options = (
                _bloom_filter_options(self.schema.key[0])
                if self.schema.keyed_by_name
                else {}
            )
            sorted_df = df.sortWithinPartitions(
                *self.partitions, *([time_col] if time_col else self.schema.key)
            )
            sorted_df.write.options(**options).partitionBy(*self.partitions).parquet(
                target
            )

    def read(self, folders: Sequence[str], labelled: bool = False) -> DataFrame:
        """Read the given partition folders. If `labelled`, add the `folder` and `carried` metadata columns."""
        columns = self._columns(["write", *self.partitions])
        if not folders:
            # LIMIT 0 lets the optimizer detect the empty relation and eliminate joins with it.
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return self._shown(self.spark.sql(f"SELECT {nulls} LIMIT 0"), labelled)
        reader = self.spark.read.schema(ddl(columns)).option("basePath", self.path)
        return self._shown(
            reader.parquet(*(f"{self.path}/{folder}" for folder in folders)), labelled
        )

    @contextmanager
    def by_bucket(self, folders: Sequence[str]) -> Iterator[DataFrame]:
        """Yield one or more folders as a bucketed table with metadata columns. Joins on du_id do not shuffle it."""
        session = clone_session(self.spark, _BUCKET_JOIN_SETTINGS)
        with self._in_catalog(
            session, Folder(session, self.path).qualified, ["write", *self.partitions]
        ) as table:
            specs = (
                ", ".join(
                    f"{name} = '{value}'" for name, value in labels_of(path).items()
                )
                for path in folders
            )
            session.sql(
                f"ALTER TABLE {table} ADD "
                + " ".join(f"PARTITION ({spec})" for spec in specs)
            )
            yield self._shown(session.table(table), labelled=True)

    def _columns(self, partition_cols: list[str]) -> dict[str, str]:
        """Map column names to types, with the partition columns last."""
        dtypes = _PARTITION_COLUMN_TYPES | dict(self.schema.columns)
        data_cols = [name for name in self.schema.columns if name not in partition_cols]
        return {name: dtypes[name] for name in data_cols + partition_cols}

    def _shown(self, df: DataFrame, labelled: bool) -> DataFrame:
        folder_expr = " || '/' || ".join(
            f"'{name}=' || string({name})" for name in ("write", *self.partitions)
        )
        metadata_exprs = (
            [f"{folder_expr} AS folder", "slice > 0 AS carried"] if labelled else []
        )
        return df.selectExpr(*self.schema.columns, *metadata_exprs)

    @contextmanager
    def _in_catalog(
        self, session: SparkSession, location: str, partition_cols: list[str]
    ) -> Iterator[str]:
        """Temporarily register an external table, as bucketing requires the catalog. Dropping it keeps the files."""
        table = f"fleetpulse_{uuid4().hex}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        session.sql(
            f"CREATE TABLE {table} ({ddl(self._columns(partition_cols))}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_cols)}) CLUSTERED BY (du_id) SORTED BY ({self.schema.dated_by}) "
            f"INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        try:
            yield table
        finally:
            session.sql(f"DROP TABLE {table}")
