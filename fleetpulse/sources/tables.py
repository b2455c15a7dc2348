"""Read input tables with their declared schemas, as a batch or as a stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    when,
)

from fleetpulse.filesystem import Folder
from fleetpulse.functions.literals import try_cast_text
from fleetpulse.functions.time import DAY, Period
from fleetpulse.schemas import Schema
from fleetpulse.sources.store import Store

# By default, Spark's file streams silently skip a file that is a week older than the newest one.
UNLIMITED_FILE_AGE = "1000000000d"


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    return spark.read.schema(schema.ddl).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table exported from a SQL database: CSV with a header, arrays written like {1.5,NULL}.

    Columns are matched by name and timestamps without a time zone are read as UTC. A value that cannot
    be cast to its column type fails the job, which prevents partial loads.
    """

    def cast_or_raise(name: str, data_type: str) -> Column:
        cast_error = raise_error(concat(lit(f"{name}: not a {data_type}: "), name))
        return when(
            isnotnull(name), coalesce(try_cast_text(col(name), data_type), cast_error)
        ).alias(name)

    raw_df = spark.read.csv(path, header=True, mode="FAILFAST", escape='"')
    return raw_df.select(
        *(cast_or_raise(name, data_type) for name, data_type in schema.columns.items())
    )


def read_table(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    period: Period | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read `folder/NAME.parquet`, `folder/NAME.csv`, or the stored table of that name if `folder` is a store.

    With `period`, only the full UTC days that overlap it are read. With `missing_ok`, a
    missing table is returned as an empty DataFrame.
    """
    date_range = period and period.widened(DAY)
    for filename, reader in (
        (f"{schema.name}.parquet", read_parquet),
        (f"{schema.name}.csv", read_csv),
    ):
        if Folder(spark, folder).exists(filename):
            df = reader(spark, f"{folder}/{filename}", schema)
            return df.filter(date_range.contains(schema.dated_by)) if date_range else df
    table = Store(spark, folder)[schema]
    if not (missing_ok or table.exists()):
        raise FileNotFoundError(f"{folder} holds no table {schema.name}")
    return table.scan(date_range) if date_range else table.read()


def read_tables(spark: SparkSession, folder: str, *schemas: Schema) -> list[DataFrame]:
    return [read_table(spark, folder, schema) for schema in schemas]


def table_bytes(spark: SparkSession, folder: str, schema: Schema) -> int:
    """Return the size in bytes of the table that `read_table` would read, or 0 if it does not exist."""
    root = Folder(spark, folder)
    candidate_names = (schema.name + suffix for suffix in (".parquet", ".csv", ""))
    return next((root.size(name) for name in candidate_names if root.exists(name)), 0)


def stream_table(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `folder/NAME.parquet`, a single file or a directory that receives new files, oldest file first.

    Files are never skipped because of their age, so the stream tracks the name of every file it has read.
    """
    if not Folder(spark, folder).exists(f"{schema.name}.parquet"):
        raise FileNotFoundError(f"{folder} holds no {schema.name}.parquet to follow")
    reader = spark.readStream.schema(schema.ddl).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob; Spark treats any non-glob path as a directory.
    return reader.parquet(f"{folder}/{{{schema.name}.parquet}}")
