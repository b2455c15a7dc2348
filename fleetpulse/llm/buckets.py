"""All-pairs comparison within hash buckets, using bounded-size tiles instead of one row per pair.

A small bucket forms a single *tile*. An oversized bucket is split into parts, and each part and each pair
of parts becomes a tile, so every pair of members is still compared exactly once across all tasks.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from fleetpulse.llm.tables import written
from fleetpulse.llm.workers import slice_by_size
from fleetpulse.runtime import broadcast_if_small

# Number of members a task unpacks at a time.
MEMBERS_PER_BATCH = 1 << 15


def _plan_bucket_splits(members: DataFrame, part_size: int) -> DataFrame:
    """Compute the part counts for each oversized bucket, giving its largest clique dedicated parts."""
    clique_counts = members.groupBy("table", "key", "clique").count()
    largest_clique = F.max(when(col("clique").isNotNull(), struct("count", "clique")))
    bucket_stats = clique_counts.groupBy("table", "key").agg(
        F.sum("count").alias("size"), largest_clique.alias("largest")
    )
    clique_size = coalesce("largest.count", lit(0))
    return bucket_stats.filter(col("size") > part_size).select(
        "table",
        "key",
        col("largest.clique").alias("main_clique"),
        ceil((col("size") - clique_size) / part_size).alias("open_parts"),
        ceil(clique_size / part_size).alias("clique_parts"),
    )


def build_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Group `members` (table, key, node, clique, and any payload) into tiles (table, key, members, split).

    The first `split` members of a tile are to be compared with the rest; a `split` of 0 means all pairs.
    A non-null `clique` marks members already known to be similar. No tiles are built within a split
    bucket's largest clique, so the cost of a bucket skewed by one clique is linear in its size.
    """
    split_plan = broadcast_if_small(written(_plan_bucket_splits(members, part_size)))
    with_plan = members.join(split_plan, ["table", "key"], "left").fillna(
        {"open_parts": 1, "clique_parts": 0}
    )

    open_parts = col("open_parts")
    clique_parts = col("clique_parts")
    salt = xxhash64("node")
    in_clique = col("clique") == col("main_clique")
    salted = with_plan.select(
        "table",
        "key",
        struct(*members.drop("table", "key").columns).alias("member"),
        when(in_clique, open_parts + pmod(salt, clique_parts))
        .otherwise(pmod(salt, open_parts))
        .alias("part"),
        when(in_clique, open_parts)
        .otherwise(open_parts + clique_parts)
        .alias("partners"),
    )
    replicated = salted.filter("partners > 0").withColumn(
        "other", explode(sequence(lit(0), col("partners") - 1))
    )

    is_front = col("part") < col("other")
    tiles = replicated.groupBy(
        "table", "key", least("part", "other"), greatest("part", "other")
    ).agg(
        collect_list(when(is_front, col("member"))).alias("front"),
        collect_list(when(~is_front, col("member"))).alias("back"),
        bool_and(col("part") == col("other")).alias("alone"),
    )
    tiles_with_pairs = tiles.filter(
        "IF(alone, size(back) > 1, size(front) > 0 AND size(back) > 0)"
    )
    return tiles_with_pairs.select(
        "table",
        "key",
        concat("front", "back").alias("members"),
        size("front").alias("split"),
    )


class TileBatch(NamedTuple):
    """Flattened members of a batch of tiles. Member i is compared with the members in `first[i]:stop[i]`."""

    members: pa.StructArray
    table: np.ndarray
    key: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def unpack_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Flatten Arrow batches of `build_tiles` output, processing many small tiles at a time."""
    for batch in batches:
        for rows in slice_by_size(batch["members"].value_lengths(), MEMBERS_PER_BATCH):
            tiles = batch[rows]
            sizes = tiles["members"].value_lengths().to_numpy().astype(np.int64)
            table, key, split = (
                tiles[name].to_numpy().repeat(sizes)
                for name in ("table", "key", "split")
            )
            stop = sizes.cumsum().repeat(sizes)
            member_idx = np.arange(len(stop))
            split_idx = stop - sizes.repeat(sizes) + split
            start = np.where(
                split == 0,
                member_idx + 1,
                np.where(member_idx < split_idx, split_idx, stop),
            )
            yield TileBatch(tiles["members"].flatten(), table, key, start, stop)


def ranges(
    start: np.ndarray, stop: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every (i, j) with `start[i]` <= j < `stop[i]`, as pairs of arrays of at most `batch_size` elements."""
    end_offsets = (stop - start).cumsum()
    for offset in range(0, int(end_offsets[-1]), batch_size):
        pair_idx = np.arange(offset, min(offset + batch_size, end_offsets[-1]))
        range_idx = np.searchsorted(end_offsets, pair_idx, side="right")
        yield range_idx, stop[range_idx] - (end_offsets[range_idx] - pair_idx)
