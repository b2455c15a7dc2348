"""Read files of any size as chunks of whole lines, each tagged with its starting line number.

Text files are split into byte ranges. Each range owns the lines that follow its line feeds, and reads past
its end to finish the last one. A first pass counts the line feeds per range, and their cumulative sum gives
the line numbers. A task therefore holds only one range and one line in memory at a time.

Native files are not splittable, so a single task streams each one through its decoder.
"""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.runtime import spread
from fleetpulse.sources.decoders import JSON_LINES, Decoder, complaint
from fleetpulse.sources.json_lines import NOT_TEXT
from fleetpulse.sources.raw_folder import UNREADABLE, RawFolder

SPLIT_BYTES = 1 << 20

# A line must fit in a single Spark column value.
MOST_LINE_BYTES = 512 << 20

# Error for a file that changed after it was listed. All data read from it must be discarded.
FILE_CHANGED_ERROR = "changed while being read"

_RANGE_SCHEMA = pa.schema(
    {"path": pa.string(), **dict.fromkeys(("size", "at", "start", "feeds"), pa.int64())}
)
_PART_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "at": pa.int64(),
        "first_line": pa.int64(),
        "text": pa.binary(),
        "fault": pa.string(),
    }
)

TextChunk = tuple[int | None, bytes | None, str | None]


def _count_line_feeds(
    batches: Iterable[pa.RecordBatch], folder: RawFolder, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Add each range's line feed count as `feeds`, or null if the range is unreadable."""
    for batch in batches:
        for split in (splits := batch.to_pylist()):
            with suppress(OSError), folder.open(split["path"]) as file:
                file.seek(split["start"])
                split["feeds"] = file.read(split_bytes).count(b"\n")
        yield pa.RecordBatch.from_pylist(splits, _RANGE_SCHEMA)


def _validate_utf8(first_line: int, text: bytes) -> Iterator[TextChunk]:
    """Yield an error for the first line that is not valid UTF-8, if any, and the valid text up to that line."""
    try:
        text.decode()
    except UnicodeDecodeError as error:
        text = text[: text.rfind(b"\n", 0, error.start) + 1]
        yield first_line + text.count(b"\n"), None, NOT_TEXT
    yield first_line, text, None


def _read_range_chunks(
    file: BinaryIO, start: int, prior_line_feeds: int | None, split_bytes: int
) -> Iterator[TextChunk]:
    file.seek(start)
    text, first_line = file.read(split_bytes), 1
    if prior_line_feeds is None:
        raise OSError("its lines could not be counted")
    if start:
        (_, line_feed, text), first_line = text.partition(b"\n"), prior_line_feeds + 2
        if not line_feed:
            return
    if len(remainder := file.readline(MOST_LINE_BYTES)) == MOST_LINE_BYTES:
        text = text[: text.rfind(b"\n") + 1]
        remainder = b""
        yield first_line + text.count(b"\n"), None, "the line is too long"
    yield from _validate_utf8(first_line, text + remainder)


def _read_converted_chunks(file: BinaryIO, decoder: Decoder) -> Iterator[TextChunk]:
    first_line = 1
    try:
        for text in decoder.convert(file):
            yield from _validate_utf8(first_line, text)
            first_line += text.count(b"\n")
    except Exception as error:
        yield None, None, complaint(error)
    yield first_line, b"", None


def _read_split_chunks(
    folder: RawFolder, split: dict, decoder: Decoder, split_bytes: int
) -> Iterator[TextChunk]:
    def check_file_unchanged() -> None:
        if folder.version(split["path"]) != (split["size"], split["at"]):
            raise FileNotFoundError

    try:
        check_file_unchanged()
        with folder.open(split["path"]) as file:
            if decoder.convert:
                yield from _read_converted_chunks(file, decoder)
            else:
                yield from _read_range_chunks(
                    file, split["start"], split["feeds"], split_bytes
                )
        check_file_unchanged()
    except FileNotFoundError:
        yield None, None, FILE_CHANGED_ERROR
    except OSError as error:
        yield None, None, f"{UNREADABLE}{error}"


def _read_splits(
    batches: Iterable[pa.RecordBatch], folder: RawFolder, **options: object
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for chunk in _read_split_chunks(folder, split, **options):
            buffer.append(
                dict(zip(_PART_SCHEMA.names, (split["path"], split["at"], *chunk)))
            )
            if (
                buffered_bytes := buffered_bytes
                + len(split["path"])
                + len(chunk[1] or b"")
            ) >= SPLIT_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _PART_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _PART_SCHEMA)


def read_parts(
    listing_df: DataFrame,
    folder: str,
    decoder: Decoder = JSON_LINES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the files (path, size, modified_at) in `folder` as chunks (path, modified_at, first_line, text, fault).

    Lines end at LF and are numbered from 1 per file. Every file produces at least one chunk. A chunk with an error
    in `fault` has no text, and its `first_line` is the offending line, or null for a file-level error.
    """
    raw_folder = RawFolder.of(listing_df.sparkSession, folder)
    files_df = listing_df.select("path", "size", unix_micros("modified_at").alias("at"))
    splits_df = files_df.withColumns(
        {"start": lit(0).cast("long"), "feeds": lit(0).cast("long")}
    )
    if not decoder.convert:
        is_large = col("size") > split_bytes
        offsets = sequence(lit(0), col("size") - 1, lit(split_bytes))
        ranges_df = spread(
            files_df.where(is_large).withColumn("start", explode(offsets)),
            "path",
            "start",
        )
        count_fn = partial(
            _count_line_feeds, folder=raw_folder, split_bytes=split_bytes
        )
        prior_line_feeds = F.sum("feeds").over(
            Window.partitionBy("path").orderBy("start")
        ) - col("feeds")
        counted_df = ranges_df.mapInArrow(
            count_fn, from_arrow_schema(_RANGE_SCHEMA)
        ).withColumn("feeds", prior_line_feeds)
        splits_df = splits_df.where(~is_large).union(counted_df)
    read_fn = partial(
        _read_splits, folder=raw_folder, decoder=decoder, split_bytes=split_bytes
    )
    chunks_df = spread(splits_df, "path", "start").mapInArrow(
        read_fn, from_arrow_schema(_PART_SCHEMA)
    )
    return chunks_df.select(
        "path",
        timestamp_micros("at").alias("modified_at"),
        "first_line",
        "text",
        "fault",
    )
