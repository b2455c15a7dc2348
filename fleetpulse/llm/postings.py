"""Tokenization and compressed posting lists for one shard of documents, built and read within a single task.

A posting list stores a term's (document, frequency) pairs in varint-encoded blocks. Each block also
records its last document and maximum impact, so a search can skip the block without decoding it.

Impacts depend on the average document length. Each shard uses its own average, so it can be built independently
and stays valid as the corpus grows; `rescale_impact_bounds` converts its impacts to corpus-wide upper bounds.
"""

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SIZE = 64
BLOCKS_TYPE = "array<struct<last: int, peak: int, data: binary>>"

# Approximate number of bytes of text to tokenize at a time.
TEXT_CHUNK_BYTES = 1 << 20

# Terms consist of ASCII alphanumerics and non-ASCII bytes. This table lowercases A-Z and maps non-term bytes to spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def tokenize(text: bytes | None) -> Iterator[list[bytes]]:
    """Yield the terms of a UTF-8 text in chunks of bounded length."""
    normalised = (text or b"").translate(_NORMALISATION_TABLE)
    start = 0
    while start < len(normalised):
        if (stop := normalised.find(b" ", start + TEXT_CHUNK_BYTES)) < 0:
            stop = len(normalised)
        yield normalised[start:stop].split()
        start = stop


def count_terms(text: bytes | None) -> Counter:
    counts = Counter()
    for terms in tokenize(text):
        counts.update(terms)
    return counts


class CorpusSize(NamedTuple):
    """The number of documents with at least one term, and their total term count."""

    documents: int
    terms: int

    @classmethod
    def of(cls, lengths: np.ndarray) -> "CorpusSize":
        return cls(len(lengths), int(lengths.sum()))

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return BM25 length norms (b = 0.25) as percentages, using Python integers to avoid overflow."""
        return (75 + 25 * self.documents * lengths.astype(object) // self.terms).astype(
            np.int64
        )


def compute_impacts(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Compute the BM25 saturated term frequency (k1 = 1.2), scaled by 1e6."""
    frequencies = frequencies.astype(np.int64)
    return 10**9 * frequencies // (1000 * frequencies + 12 * norms)


def rescale_impact_bounds(max_impacts: np.ndarray, norm_ratio: float) -> np.ndarray:
    """Rescale `max_impacts` to upper bounds that hold when every norm is scaled by at least `norm_ratio`."""
    min_damping = 1e9 / (max_impacts + 1) - 1000
    return np.ceil(1e9 / (1000 + norm_ratio * min_damping)).astype(np.int64)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as unsigned LEB128 varints, returning the bytes and each value's start offset."""
    sizes = sum(
        ((values >> shift) > 0 for shift in (7, 14, 21, 28)),
        np.ones(len(values), np.int8),
    )
    offsets = np.concatenate([[0], sizes], dtype=np.int32).cumsum(dtype=np.int32)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = (values & 127).astype(np.uint8) | has_more.view(np.uint8) << 7
        values, positions = values[has_more] >> 7, positions[has_more] + 1
    return data, offsets


def decode_postings(blocks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one or more blocks into the block index, document number and term frequency of each posting."""
    data = np.frombuffer(b"".join(blocks), np.uint8)
    varint_ends = np.flatnonzero(data < 128)
    values = data[varint_ends].astype(np.int64)
    pending = np.arange(len(varint_ends))
    positions = varint_ends - 1
    while (has_more := data[positions] > 127).any():
        pending = pending[has_more]
        positions = positions[has_more]
        values[pending] = values[pending] << 7 | data[positions] & 127
        positions -= 1

    block_ends = np.searchsorted(varint_ends, np.cumsum(list(map(len, blocks)))) // 2
    block_indices = np.arange(len(blocks)).repeat(np.diff(block_ends, prepend=0))
    delta_sums = values[::2].cumsum()
    return (
        block_indices,
        delta_sums - np.append(0, delta_sums[block_ends - 1])[block_indices],
        values[1::2],
    )


def _encode_blocks(
    starts: np.ndarray,
    documents: np.ndarray,
    frequencies: np.ndarray,
    norms: np.ndarray,
) -> pa.Array:
    """Compress postings into blocks beginning at `starts`, delta-encoding all but each block's first document."""
    deltas = np.diff(documents, prepend=np.int32(0))
    deltas[starts] = documents[starts]
    data, varint_offsets = _encode_varints(
        np.column_stack([deltas, frequencies]).ravel()
    )
    offsets = varint_offsets[2 * np.append(starts, len(documents))]
    fields = {
        "last": np.maximum.reduceat(documents, starts),
        "peak": np.maximum.reduceat(
            compute_impacts(frequencies, norms[documents]), starts
        ).astype(np.int32),
        "data": pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        ),
    }
    return pa.record_batch(fields).to_struct_array()


class ShardBuilder:
    """Accumulates documents and builds their inverted index. Documents are numbered in id order, nulls last."""

    def __init__(self):
        self.vocabulary = defaultdict(count().__next__)
        self.terms = array("i")
        self.frequencies = array("i")
        self.ids = []
        self.lengths = []
        self.distinct_terms = []

    def add(self, doc_id: object, text: bytes | None) -> None:
        if counts := count_terms(text):
            self.terms.extend(map(self.vocabulary.__getitem__, counts))
            self.frequencies.extend(counts.values())
            self.ids.append(doc_id)
            self.lengths.append(counts.total())
            self.distinct_terms.append(len(counts))

    def inverted(self, id_type: pa.DataType) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the documents as (id, length), and the posting lists as (term, df, blocks) sorted by term."""
        documents = pa.record_batch(
            {"id": pa.array(self.ids, id_type), "length": self.lengths}
        )
        vocabulary = pa.array(self.vocabulary.keys(), pa.binary())
        id_order = pc.sort_indices(documents["id"]).to_numpy()
        term_order = pc.sort_indices(vocabulary).to_numpy()
        documents = documents.take(id_order)

        term_ids = term_order.argsort()[np.asarray(self.terms)]
        doc_indices = id_order.argsort().astype(np.int32).repeat(self.distinct_terms)
        order = (term_ids << 32 | doc_indices).argsort()
        doc_freqs = np.bincount(term_ids)
        n_blocks = -(-doc_freqs // BLOCK_SIZE)
        offsets = np.append(0, n_blocks.cumsum())
        starts = (doc_freqs.cumsum() - doc_freqs - offsets[:-1] * BLOCK_SIZE).repeat(
            n_blocks
        ) + np.arange(offsets[-1]) * BLOCK_SIZE
        norms = CorpusSize.of(lengths := documents["length"].to_numpy()).norms(lengths)
        blocks = _encode_blocks(
            starts, doc_indices[order], np.asarray(self.frequencies)[order], norms
        )
        postings = {
            "term": vocabulary.take(term_order),
            "df": doc_freqs,
            "blocks": pa.ListArray.from_arrays(offsets, blocks),
        }
        return documents, pa.record_batch(postings)
