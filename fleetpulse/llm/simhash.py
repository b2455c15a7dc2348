"""Near-duplicate detection with SimHash: all fingerprint pairs within a Hamming radius are connected.

Identical fingerprints are first deduplicated into one node. The 64 bits are split into more blocks than
the radius, so two close fingerprints differ in at most `radius` blocks and share a bucket in at least one
hash table. Buckets are compared using bit slicing, and each task emits only a spanning forest of its edges.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, posexplode, xxhash64

from fleetpulse.llm.bit_slices import find_hamming_pairs, to_bits
from fleetpulse.llm.buckets import build_tiles, unpack_tiles
from fleetpulse.llm.components import union_components, with_component_min
from fleetpulse.llm.tables import (
    salted_left_join,
    filter_kept_rows,
    precedence,
    written,
)

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Process long texts in batches of this many shingles so the per-bit counts fit in 16 bits.
SHINGLES_PER_BATCH = 50_000

# Longer keys need more hash tables. Beyond this limit, larger buckets are cheaper than replicating nodes further.
MAX_TABLES = 128


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += to_bits(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. Each shingle is hashed with XXH64, and a
    fingerprint bit is set if it is set in more than half of the hashes. A text with fewer than
    `shingle_words` words forms a single shingle. Null and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(text.cast("binary"))


def key_masks(num_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Return one bit mask per hash table, such that values within `radius` bits match under at least one mask.

    Keys are lengthened until the average bucket fits `bucket_size`, subject to `MAX_TABLES`. Key length
    affects performance but never the result.
    """
    selected_masks: list[int] = []
    for num_blocks in range(radius + 1, FINGERPRINT_BITS + 1):
        blocks = [
            sum(1 << bit for bit in range(start, FINGERPRINT_BITS, num_blocks))
            for start in range(num_blocks)
        ]
        masks = [
            sum(key_blocks) for key_blocks in combinations(blocks, num_blocks - radius)
        ]
        if len(masks) > MAX_TABLES:
            break
        selected_masks = masks
        if num_fingerprints <= bucket_size << min(mask.bit_count() for mask in masks):
            break
    return np.array(selected_masks, np.uint64).view(np.int64).tolist()


def hamming_links(nodes: DataFrame, radius: int, part_size: int = 2048) -> DataFrame:
    """Return edges (a, b) over distinct 64-bit `node` values, preserving the connectivity of pairs within `radius` bits."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS - 1}")

    def build_spanning_forest(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in unpack_tiles(batches):
            values = tiles.members.field("node").to_numpy()
            roots = np.arange(len(values))
            for a, b in find_hamming_pairs(values, tiles.first, tiles.stop, radius):
                union_components(roots, a, b)
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"a": values[is_non_root], "b": values[roots[is_non_root]]}
            )

    keys = array(
        *(
            col("node").bitwiseAND(mask)
            for mask in key_masks(nodes.count(), radius, part_size // 2)
        )
    )
    members = nodes.select(
        posexplode(keys).alias("table", "key"),
        "node",
        lit(None).cast("int").alias("clique"),
    )
    return build_tiles(members, part_size).mapInArrow(
        build_spanning_forest, "a long, b long"
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Return `id_col`, fingerprint, component_id, kept and text_hash (`xxhash64` of the raw text) for each row.

    `component_id` is the smallest id reachable through fingerprints at most `radius` bits apart. Exactly
    one row per component is kept: the one with that id, with nulls last and ties broken by input order.
    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows each produce
    an output row, other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = written(
        docs.select(
            fingerprint(col(text_col), shingle_words).alias("node"),
            precedence(col(id_col)).alias("precedence"),
            xxhash64(text_col).alias("text_hash"),
        )
    )
    nodes = written(
        fingerprints.groupBy("node").agg(F.min("precedence").alias("first"))
    )
    components = with_component_min(
        nodes, hamming_links(nodes, radius), "first"
    ).select("node", "least")
    return salted_left_join(
        fingerprints, components, "node", spread_by="precedence"
    ).select(
        col("precedence.id").alias(id_col),
        col("node").alias("fingerprint"),
        col("least.id").alias("component_id"),
        (col("precedence.row") == col("least.row")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their original columns unchanged."""
    return filter_kept_rows(
        docs,
        find_near_duplicates(docs, id_col, text_col, shingle_words, radius),
        id_col,
        text_col,
    )
