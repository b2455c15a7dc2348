"""Parquet tables with atomic commits.

Overwriting Parquet in place loses data if a job fails midway, and the job cannot read the files it is
replacing. Each write is therefore staged in new folders, then committed by a manifest listing the folders
that make up the table. See `layout` for the folder structure and `jobs.changes` for row changes by key.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.filesystem import Folder, UniqueFolder
from fleetpulse.functions.spans import Spans
from fleetpulse.functions.time import Period
from fleetpulse.runtime import current_streaming_query_id, scratch_folder
from fleetpulse.schemas import MEASUREMENTS, Schema
from fleetpulse.sources.layout import DEFAULT_BUCKETS, Layout, date_of

Commit = Callable[[], None]


class MicroBatch(NamedTuple):
    """Identifier of a micro-batch within a streaming query."""

    stream: str
    number: int


class Table:
    """A snapshot of a stored table taken at construction, plus any writes made through this instance.

    Supports one writer at a time. If another job has committed since, a write raises FileExistsError with no effect.
    """

    def __init__(self, store: "Store", schema: Schema, buckets: int):
        self.store = store
        self.spark = store.spark
        self.schema = schema
        self.path = f"{store.root}/{schema.name}"
        self._commits = Folder(self.spark, f"{self.path}/_commits")
        self._number = 0
        self.folders = []
        self.batches = {}
        for shard in reversed(self._commits.find("[0-9]*")):
            if latest := self._commits.find_last(f"{shard}/*.json"):
                manifest = self._commits.read_text(f"{shard}/{latest}")
                self._number, buckets, self.batches, self.folders = json.loads(manifest)
                break
        self.layout = Layout(self.spark, self.path, schema, buckets)

    def exists(self) -> bool:
        return self._number > 0

    def has_applied(self, batch: MicroBatch) -> bool:
        """Return whether a write tagged with this micro-batch, or a later one, has been committed."""
        return self.batches.get(batch.stream, -1) >= batch.number

    def dates(self) -> list[date]:
        """Return the UTC partition dates that contain data, in ascending order."""
        return sorted(set(map(date_of, self.folders)))

    def folders_on(self, dates: Collection[date]) -> list[str]:
        return [folder for folder in self.folders if date_of(folder) in dates]

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally limited to `dates`. Later writes do not affect the result."""
        return self.layout.read(
            self.folders if dates is None else self.folders_on(dates)
        )

    def within(self, spans: Spans) -> DataFrame:
        """Read the rows in the given time ranges. Other date partitions are pruned without being listed or opened."""
        return self.read(spans.dates_among(self.dates())).filter(
            spans.contains(self.schema.dated_by)
        )

    def scan(self, period: Period) -> DataFrame:
        return self.within(Spans.between(period.start, period.end))

    def stage(
        self,
        df: DataFrame,
        replaced: Collection[str] = (),
        batch: MicroBatch | None = None,
        in_place: bool = False,
    ) -> Commit:
        """Write `df` without committing, and return a callable that commits it in place of the `replaced` folders."""
        write_dir = UniqueFolder(self.spark, self.path, "write=")
        self.layout.write(df, write_dir.qualified, in_place)
        if not (added := self.layout.folders_of(write_dir.name)):
            write_dir.discard()
        return partial(self._commit, added, replaced, batch)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        self.stage(df, (), batch)()

    def overwrite(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        self.stage(df, self.folders, batch)()

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Atomically drop the partitions for `dates` and append `df`. Files for other dates are untouched."""
        self.stage(df, self.folders_on(dates))()

    def _commit(
        self, added: list[str], replaced: Collection[str], batch: MicroBatch | None
    ) -> None:
        if added or replaced or not self.exists():
            version = self._number + 1
            folders = sorted({*self.folders, *added} - {*replaced})
            batches = self.batches | dict([batch] if batch else [])
            manifest = json.dumps([version, self.layout.buckets, batches, folders])
            self._commits.publish_text(
                f"{version // 1000:09d}/{version:012d}.json", manifest
            )
            self._number, self.folders, self.batches = version, folders, batches
            self.store.written[current_streaming_query_id(self.spark)][
                self.schema.name
            ] = self.schema


class Store:
    """Tables under one root folder, e.g. `store[MEASUREMENTS].read()`. `written` tracks those each stream modified.

    The number of device `buckets` is fixed by the first write to the measurements table.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._buckets_if_new = buckets
        self.written: dict[str | None, dict[str, Schema]] = defaultdict(dict)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch folder for the lifetime of the application."""
        return cls(spark, scratch_folder(spark).path)

    @cached_property
    def buckets(self) -> int:
        return Table(self, MEASUREMENTS, self._buckets_if_new).layout.buckets

    def __getitem__(self, schema: Schema) -> Table:
        return Table(self, schema, self.buckets)

    def restart_state(self, stream: str) -> str:
        """Return the default checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_streams/{stream}"
