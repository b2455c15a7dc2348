"""A table whose Parquet files are grouped into numbered shards."""

import json
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct, to_json
from pyspark.sql.types import StructType

from fleetpulse.filesystem import Folder
from fleetpulse.llm.tables import unique_column_name
from fleetpulse.runtime import broadcast_if_small

MANIFEST = "_shards.json"

_MANIFEST_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file": pa.int64(),
        "shard": pa.int32(),
        "first_slot": pa.int64(),
        "partition": pa.map_(pa.string(), pa.string()),
    }
)


class ShardFile(NamedTuple):
    """A manifest entry. `partition` is a JSON object of partition values, which are stored in the path, not the file."""

    path: str
    rows: int
    shard: int
    partition: str = "{}"


def _quoted_col(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))


def count_rows_per_file(
    df: DataFrame, partition_cols: Iterable[str] = ()
) -> list[tuple[str, str, int]]:
    """Return sorted (URI, partition, row count) tuples for a Parquet scan's non-empty files. Reads no data columns."""
    partition = to_json(
        struct(
            *(_quoted_col(name).cast("string").alias(name) for name in partition_cols)
        )
    )
    counts = df.groupBy(df.metadataColumn("_metadata")["file_path"], partition).count()
    return sorted(map(tuple, counts.collect()))


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


@dataclass(frozen=True)
class ShardedTable:
    """A table with shards numbered 0 to `shards` - 1. Each shard contains the rows of its files in manifest order."""

    spark: SparkSession
    schema: StructType
    shards: int
    files: tuple[ShardFile, ...]

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, n_shards: int) -> "ShardedTable":
        """Wrap an existing Parquet table in place, partitioned or not, assigning its files to shards round-robin."""
        unpartitioned = spark.read.parquet(path, recursiveFileLookup=True)
        table = (
            spark.read.parquet(path)
            if Folder(spark, path).find_last("*=*")
            else unpartitioned
        )
        file_stats = enumerate(
            count_rows_per_file(
                table,
                [name for name in table.columns if name not in unpartitioned.columns],
            )
        )
        files = (
            ShardFile(uri, n_rows, index % n_shards, partition)
            for index, (uri, partition, n_rows) in file_stats
        )
        return cls(spark, table.schema, n_shards, tuple(files))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ShardedTable":
        manifest = json.loads(Folder(spark, folder).read_text(MANIFEST))
        files = tuple(ShardFile(*file) for file in manifest["files"])
        return cls(
            spark, StructType.fromJson(manifest["schema"]), manifest["shards"], files
        )

    def save(self, folder: str) -> None:
        """Write the manifest to `folder`. The data files it references may be stored elsewhere."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "shards": self.shards,
            "files": self.files,
        }
        Folder(self.spark, folder).publish_text(MANIFEST, json.dumps(manifest))

    def read(
        self, file_indices: Iterable[int] | None = None, **derived_cols: Column
    ) -> DataFrame:
        """Read the table as (row, shard, slot, file, position), plus `derived_cols` computed from its columns.

        `row` is a struct of the table's columns, which may have any names. `slot` and `position` are zero-based row
        indices within the shard and the file. `file` is an index into `files`; pass `file_indices` to read a subset.
        """
        paths = [
            _escape_glob_path(self.files[i].path)
            for i in (range(len(self.files)) if file_indices is None else file_indices)
        ]
        source = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        metadata_col, entry_col = (
            unique_column_name(name, self.schema.names) for name in ("origin", "entry")
        )
        rows = source.select(
            "*", source.metadataColumn("_metadata").alias(metadata_col)
        )
        manifest = broadcast_if_small(
            self._listing().select(struct("*").alias(entry_col)), len(self.files)
        )
        joined = rows.join(
            manifest, rows[metadata_col]["file_path"] == manifest[entry_col]["path"]
        )
        for name in {
            name for file in self.files for name in json.loads(file.partition)
        }:
            partition_value = col(entry_col)["partition"][name].cast(
                self.schema[name].dataType
            )
            joined = joined.withColumn(
                name, coalesce(_quoted_col(name), partition_value)
            )
        return joined.select(
            struct(*map(_quoted_col, self.schema.names)).alias("row"),
            f"{entry_col}.shard",
            expr(f"{entry_col}.first_slot + {metadata_col}.row_index AS slot"),
            f"{entry_col}.file",
            col(f"{metadata_col}.row_index").alias("position"),
            *(column.alias(name) for name, column in derived_cols.items()),
        )

    def _listing(self) -> DataFrame:
        shard_offsets, entries = Counter(), []
        for index, file in enumerate(self.files):
            fields = {
                "file": index,
                "first_slot": shard_offsets[file.shard],
                "partition": json.loads(file.partition),
            }
            entries.append(file._asdict() | fields)
            shard_offsets[file.shard] += file.rows
        return self.spark.createDataFrame(
            pa.Table.from_pylist(entries, _MANIFEST_SCHEMA)
        )
