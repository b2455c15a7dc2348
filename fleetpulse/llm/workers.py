"""Helpers for code that runs inside Python workers."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Built], source: bytes
) -> Callable[[], Built]:
    """Broadcast `source` and return a getter that caches `factory(source)` on each worker across tasks."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a binary array. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return ((text.as_py() or b"").decode(errors="replace") for text in texts)


def slice_by_size(sizes: pa.Array, batch_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the first row, is below `batch_size`."""
    cumulative_sizes = sizes.fill_null(0).to_numpy().cumsum(dtype=np.int64)
    _, starts = np.unique(cumulative_sizes // batch_size, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


class TextBatch(NamedTuple):
    """A batch of text chunks: the row index and length of each, and their concatenated code points."""

    rows: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def batch_text_chunks(
    chunks: Iterable[tuple[int, str]], batch_chars: int
) -> Iterator[TextBatch]:
    """Batch (row, chunk) pairs, flushing at `batch_chars` characters to bound the memory used by array operations."""

    def build_batch() -> TextBatch:
        symbols = np.frombuffer(b"".join(encoded_chunks), np.uint32)
        return TextBatch(
            np.array(rows),
            np.array([len(encoded) // 4 for encoded in encoded_chunks]),
            symbols,
        )

    rows, encoded_chunks, buffered_chars = [], [], 0
    for row, chunk in chunks:
        rows.append(row)
        encoded_chunks.append(chunk.encode("utf-32-le", "surrogatepass"))
        buffered_chars += len(chunk)
        if buffered_chars >= batch_chars:
            yield build_batch()
            rows, encoded_chunks, buffered_chars = [], [], 0
    if rows:
        yield build_batch()
