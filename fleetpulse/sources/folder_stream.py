"""Streaming source for files arriving in a filesystem folder.

An offset is a listing's sequence number. Whenever the folder changes, the source saves a listing to
its journal, recording the offset at which each file was first seen. A micro-batch contains the files
first seen between two offsets, so new-file detection does not rely on name or timestamp order, and a
batch replayed after a restart contains the same files. Deleted files are dropped from the journal, so
its size tracks the folder's contents rather than its history. The exception is an empty listing, which
drops nothing, because a disconnected mount looks like an empty folder.

Only the listing runs on the driver. Tasks read the contents, in partitions of roughly equal byte size.
"""

import json
import logging
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from hashlib import file_digest
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetpulse.functions.time import SECOND
from fleetpulse.sources.raw_folder import UNREADABLE, RawFolder

MAX_CONTENT_BYTES = 1 << 30
BYTES_PER_TASK = 64 << 20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 256 << 10

_OUTPUT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_time": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "content": pa.binary(),
        "digest": pa.string(),
        "error": pa.string(),
    }
)
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "file_time": pa.int64(),
        "shown": pa.int64(),
    }
)

# (path, size, modification time)
FileVersion = tuple[str, int, int]


class FolderUnavailableError(OSError):
    """Raised when the watched folder cannot be listed, e.g. because a network mount is disconnected."""


class Journal:
    """Persistent log of folder listings and of the files that tasks failed to read."""

    def __init__(self, folder: str):
        self.listings = RawFolder.at(f"{folder}/listings")
        self.notes = RawFolder.at(f"{folder}/unread")
        self._saved_here: list[int] = []
        self._noted: dict[str, list] = {}

    @cached_property
    def latest(self) -> int:
        for folder in (self.listings, self.notes):
            folder.system.create_dir(folder.root)
        names = (path.rpartition("/")[2] for path in self.listings.listing())
        return max((int(name) for name in names if name.isdigit()), default=0)

    def load(self, offset: int) -> dict[FileVersion, int]:
        if not offset:
            return {}
        with self.listings.open(f"{offset:012d}") as file:
            return {
                row[:3]: row[3]
                for row in zip(*pq.ParquetFile(file).read().to_pydict().values())
            }

    def save(self, file_offsets: Mapping[FileVersion, int]) -> None:
        rows = [
            dict(zip(_LISTING_SCHEMA.names, (*entry, offset)))
            for entry, offset in file_offsets.items()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, _LISTING_SCHEMA),
            buffer := pa.BufferOutputStream(),
        )
        self._publish(self.listings, f"{self.latest + 1:012d}", buffer.getvalue())
        self.latest += 1
        self._saved_here.append(self.latest)

    def forget_before(self, offset: int) -> None:
        """Delete the listings older than `offset` that this instance saved."""
        while self._saved_here and self._saved_here[0] < offset:
            self.listings.system.delete_file(
                self.listings.location(f"{self._saved_here.pop(0):012d}")
            )

    def note_unread(self, file_offsets: Mapping[FileVersion, int]) -> None:
        self._publish(
            self.notes,
            f"{uuid4().hex}.json",
            json.dumps(list(file_offsets.items())).encode(),
        )

    def unread(self) -> set[tuple[FileVersion, int]]:
        for path in self.notes.listing().keys() - self._noted.keys():
            if path.endswith(".json"):
                with self.notes.open(path) as file:
                    self._noted[path] = json.load(file)
        return {
            (tuple(entry), offset)
            for failures in self._noted.values()
            for entry, offset in failures
        }

    @staticmethod
    def _publish(folder: RawFolder, name: str, content: bytes) -> None:
        with folder.system.open_output_stream(
            temp_path := folder.location(f"draft-{uuid4().hex}")
        ) as file:
            file.write(content)
        folder.system.move(temp_path, folder.location(name))


@dataclass
class FilePartition(InputPartition):
    shown: dict[FileVersion, int]


class FolderReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self.folder = RawFolder.at(options["folder"])
        self.journal = Journal(options["journal"])
        self.settle_seconds = float(options["settle_seconds"])
        self.drained = options.get("drained") == "true"
        self.most_bytes = int(options["most_bytes"])
        self.bytes_per_task = int(options["bytes_per_task"])
        self.digests = options.get("digests") != "false"
        self._has_listed = False

    @cached_property
    def _shown(self) -> dict[FileVersion, int]:
        return self.journal.load(self.journal.latest)

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        try:
            self._save_changes()
        except FolderUnavailableError as error:
            if not self._has_listed:
                raise
            logging.getLogger(__name__).warning("%s; waiting for it to return", error)
        self._has_listed = True
        return {"listing": self.journal.latest}

    def _save_changes(self) -> None:
        if not (listed := self._visible()) and not self.drained:
            return
        known = {
            entry: offset
            for entry, offset in self._shown.items()
            if entry in listed and not self.drained
        }
        retryable = {
            entry
            for entry, offset in self.journal.unread()
            if known.get(entry) == offset and self._opens(entry[0])
        }
        if (pending := listed - known.keys() | retryable) and self.settle_seconds:
            time.sleep(self.settle_seconds)
            pending &= self._visible()
        if pending or len(known) < len(self._shown):
            self._shown = known | dict.fromkeys(pending, self.journal.latest + 1)
            self.journal.save(self._shown)

    def partitions(self, start: dict, end: dict) -> list[FilePartition]:
        partitions, remaining_bytes = [], 0
        for entry, offset in sorted(self.journal.load(end["listing"]).items()):
            if offset > start["listing"]:
                cost = OPEN_COST_BYTES + (
                    entry[1] if entry[1] <= self.most_bytes else 0
                )
                if cost > remaining_bytes:
                    partitions.append(FilePartition({}))
                    remaining_bytes = self.bytes_per_task
                partitions[-1].shown[entry] = offset
                remaining_bytes -= cost
        return partitions

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        """Read a partition, recording missed files for retry, since a task's view of the folder may lag the listing."""
        rows = {entry: row for entry in partition.shown if (row := self._row(entry))}
        failed = {
            entry: offset
            for entry, offset in partition.shown.items()
            if entry not in rows or "error" in rows[entry]
        }
        if failed and not self.drained:
            self.journal.note_unread(failed)
        if rows:
            yield pa.RecordBatch.from_pylist(list(rows.values()), _OUTPUT_SCHEMA)

    def commit(self, end: dict) -> None:
        self.journal.forget_before(end["listing"])

    def _row(self, entry: FileVersion) -> dict | None:
        """Return a row with the file's content, digest or read error, or None if it was deleted or replaced."""
        (path, length, _), row = entry, dict(zip(_LISTING_SCHEMA.names, entry))
        try:
            with self.folder.open(path) as file:
                if length <= self.most_bytes:
                    payload = {"content": file.read(length)}
                else:
                    payload = (
                        {"digest": file_digest(file, "sha256").hexdigest()}
                        if self.digests
                        else {}
                    )
            return (
                row | payload
                if not payload or self.folder.version(path) == entry[1:]
                else None
            )
        except OSError as error:
            is_deleted = isinstance(error, FileNotFoundError) and self.folder.exists()
            return None if is_deleted else row | {"error": f"{UNREADABLE}{error}"}

    def _visible(self) -> set[FileVersion]:
        try:
            listing = self.folder.listing().items()
        except OSError as error:
            raise FolderUnavailableError(
                f"cannot list {self.folder.path}: {error}"
            ) from error
        return {
            (path, *version)
            for path, version in listing
            if not path.rpartition("/")[2].startswith(".")
        }

    def _opens(self, path: str) -> bool:
        try:
            with self.folder.open(path) as file:
                file.read(1)
        except OSError:
            return False
        return True


class FolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "fleetpulse_folder"

    def schema(self) -> StructType:
        return from_arrow_schema(_OUTPUT_SCHEMA)

    def streamReader(self, schema: StructType) -> FolderReader:
        return FolderReader(self.options)


def stream_folder(
    spark: SparkSession,
    folder: str,
    journal: str,
    settle_time: timedelta = SECOND,
    most_bytes: int = MAX_CONTENT_BYTES,
    bytes_per_task: int = BYTES_PER_TASK,
    drained: bool = False,
    digests: bool = True,
) -> DataFrame:
    """Stream existing and new files directly in `folder` as (path, file_time, length, content, digest, error).

    Each file version is emitted once, regardless of name, age or size; only dotfiles are skipped. A path is
    re-emitted when its modification time or size changes and then stays stable for `settle_time`. A file deleted
    or replaced before it is read produces no row, unless it is still in the next listing. An unreadable file
    produces an `error` instead of content, and is re-emitted once readable. A file larger than `most_bytes` is
    emitted without content, for `read_parts`. With `digests`, it has a SHA-256 instead, computed in bounded memory.

    The folder must exist at startup. If it later becomes unavailable or temporarily appears empty, the stream
    waits, and files that reappear with it are not re-emitted.
    Set `drained` if the consumer removes the files it has processed; every file present then counts as new.

    `journal` is a folder on shared storage owned by one streaming query. Keep it with that query's checkpoint.
    """
    spark.dataSource.register(FolderSource)
    # Without this, an availableNow run would stop after replaying an unfinished batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    return spark.readStream.format(FolderSource.name()).load(
        folder=RawFolder.of(spark, folder).path,
        journal=RawFolder.of(spark, journal).path,
        settle_seconds=settle_time.total_seconds(),
        most_bytes=most_bytes,
        bytes_per_task=bytes_per_task,
        drained=drained,
        digests=digests,
    )
