"""Resharding with minimal data movement.

Spark splits the table into blocks of consecutive rows with roughly equal byte sizes. A minimum-cost flow from
the old shard sizes to the new capacities determines how many bytes to move between each pair of shards, and
blocks are assigned to those transfers. Only files with outgoing rows are rewritten, by the tasks that
read them.

Planning uses one row per file and block, plus a matrix of old by new shards, none of which grows
with the row count. It scales to a few thousand shards, each with any number of files.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    max_by,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from fleetpulse.llm.min_cost_flow import solve_min_cost_flow
from fleetpulse.llm.shards import ShardedTable, ShardFile, count_rows_per_file
from fleetpulse.llm.tables import broadcast_or_salted_join, unique_column_name, written
from fleetpulse.runtime import broadcast_if_small

# Blocks larger than this fraction of a shard are assigned first, in descending size, so small blocks can fill the gaps.
HEAVY_BLOCK_FRACTION = 1 / 128


class ReshardResult(NamedTuple):
    """The resharded table, the planned bytes per (old, new) shard pair, and the bytes actually moved."""

    table: ShardedTable
    flow: np.ndarray
    moved_bytes: int


def unit_cost(old: int, new: int) -> int:
    """Return a cost of 0 if the shard is unchanged and 1 for any move."""
    return int(old != new)


def assign_blocks(
    source_shards: np.ndarray, sizes: np.ndarray, flow: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Return each block's target shard, following `flow` as closely as possible without splitting blocks.

    Small blocks are assigned in input order and stay in their shard while it has capacity, so adjacent blocks move
    together and few files are split. A block that fits no transfer falls back to the shard with the most free capacity.
    """
    flow, free_bytes, targets = (
        flow.copy(),
        capacity.copy(),
        np.zeros(len(sizes), np.int32),
    )
    candidates = [
        np.array(sorted(outflow.nonzero()[0].tolist(), key=old.__ne__), int)
        for old, outflow in enumerate(flow)
    ]
    for block in np.argsort(
        np.where(sizes > HEAVY_BLOCK_FRACTION * capacity.max(), -sizes, 0),
        kind="stable",
    ):
        old, block_bytes = source_shards[block], sizes[block]
        if (
            fits := np.minimum(flow[old, candidates[old]], free_bytes[candidates[old]])
            >= block_bytes
        ).any():
            new = candidates[old][fits.argmax()]
        else:
            new = (
                old
                if old < len(free_bytes) and free_bytes[old] >= max(block_bytes, 1)
                else free_bytes.argmax()
            )
        flow[old, new] -= block_bytes
        free_bytes[new] -= block_bytes
        targets[block] = new
    return targets


def _find_split_points(row_sizes: DataFrame, block_bytes: int) -> DataFrame:
    """Return (stretch, cuts) for row ranges larger than two blocks, where `cuts` lists the block start positions."""
    oversized = written(
        row_sizes.groupBy("stretch")
        .agg(F.sum("size").alias("bytes"))
        .filter(col("bytes") > 2 * block_bytes)
    )
    running_total = F.sum("size").over(Window.partitionBy("stretch").orderBy("place"))
    rows = row_sizes.join(broadcast_if_small(oversized), "stretch").withColumn(
        "part", floor(running_total / block_bytes)
    )
    block_starts = rows.groupBy("stretch", "part").agg(F.min("place").alias("place"))
    return block_starts.groupBy("stretch").agg(collect_list("place").alias("cuts"))


def _assign_group_blocks(block_group_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return (group, home) for multi-block groups of at most `max_bytes`; `home` is the block with the largest share."""
    primary_block = max_by("block", struct("size", xxhash64("group", "block")))
    groups = block_group_sizes.filter(col("group").isNotNull()).groupBy("group")
    groups = groups.agg(
        primary_block.alias("home"),
        count("*").alias("blocks"),
        F.sum("size").alias("size"),
    )
    return groups.filter((col("blocks") > 1) & (col("size") <= max_bytes)).select(
        "group", "home"
    )


def _rewrite_shards(
    table: ShardedTable, routed: DataFrame, rebalance_groups: bool, folder: str
) -> list[ShardFile]:
    """Write (row, target, home) rows to `folder`, partitioned by target shard, and return the new files."""
    if rebalance_groups:
        # Rows being co-located by group are few and scattered; shuffle them to avoid a small file per task and shard.
        colocated = routed.filter(col("home").isNotNull()).hint("rebalance", "target")
        routed = routed.filter(col("home").isNull()).union(colocated)
    shard_col = unique_column_name("shard", table.schema.names)
    routed.select("row.*", col("target").alias(shard_col)).write.partitionBy(
        shard_col
    ).parquet(folder)
    files = count_rows_per_file(
        table.spark.read.schema(table.schema).parquet(folder, recursiveFileLookup=True)
    )
    return [
        ShardFile(uri, n_rows, int(uri.split("/")[-2].rpartition("=")[2]))
        for uri, _, n_rows in files
    ]


def reshard(
    table: ShardedTable,
    shares: Sequence[float],
    folder: str,
    row_size: Column,
    group: Column | None = None,
    cost: Callable[[int, int], int] = unit_cost,
    blocks_per_shard: int = 512,
) -> ReshardResult:
    """Reshard `table` into `len(shares)` shards with byte sizes proportional to `shares`, to within about one block.

    `row_size` is a row's size in bytes (null counts as 0), and `cost(old, new)` is the integer cost of moving one
    byte between shards. Rows with the same `group` key are co-located with the block holding their largest share,
    unless the key is null or the group is larger than the smallest shard, since balance takes priority.

    New files and the manifest are written to `folder`, which must not exist. Unchanged files are referenced in
    place and nothing is deleted, so the original table stays readable even if the run fails.
    All rows are preserved unchanged, including duplicates, nulls, partition columns and arbitrary column names.
    A row larger than a shard overfills the shard with the most free capacity. An empty table produces empty shards.
    """
    if not any(shares) or min(shares) < 0:
        raise ValueError("shares must not be negative, and one must be positive")
    n_blocks = blocks_per_shard * len(shares)
    rows_per_range = max(1, sum(file.rows for file in table.files) // n_blocks)
    group_hash = (
        lit(None).cast("long")
        if group is None
        else when(group.isNotNull(), xxhash64(group))
    )

    def read_with_sizes(file_indices: list[int] | None = None) -> DataFrame:
        rows = table.read(
            file_indices, size=coalesce(row_size.cast("long"), lit(0)), group=group_hash
        )
        row_id = shiftleft("file", 32) + col("position")
        return rows.withColumns(
            {"place": row_id, "stretch": row_id - col("position") % rows_per_range}
        )

    row_sizes = written(read_with_sizes().drop("row", "slot", "position"))
    total_bytes = row_sizes.agg(F.sum("size")).first()[0] or 0
    split_points = broadcast_if_small(
        written(_find_split_points(row_sizes, max(1, total_bytes // n_blocks)))
    )

    def add_block_ids(rows: DataFrame) -> DataFrame:
        block_id = expr(
            "coalesce(array_max(filter(cuts, cut -> cut <= place)), stretch)"
        )
        return (
            rows.join(split_points, "stretch", "left")
            .withColumn("block", block_id)
            .drop("cuts")
        )

    block_group_sizes = written(
        add_block_ids(row_sizes)
        .groupBy("shard", "file", "block", "group")
        .agg(F.sum("size").alias("size"))
    )
    capacity = np.array(
        [
            ceil(total_bytes * Fraction(share) / sum(map(Fraction, shares)))
            for share in shares
        ]
    )
    primary_blocks = written(
        _assign_group_blocks(
            block_group_sizes, int(capacity[capacity > 0].min(initial=total_bytes))
        )
    )
    n_colocated_groups = primary_blocks.count()

    def colocate_groups(rows: DataFrame) -> DataFrame:
        joined = broadcast_or_salted_join(
            rows, primary_blocks, "group", spread_by="block", count=n_colocated_groups
        )
        return joined.withColumn("block", coalesce("home", "block"))

    blocks = (
        colocate_groups(block_group_sizes)
        .groupBy("block")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("block")
    )
    source_shards = np.array([file.shard for file in table.files], int)[
        blocks["block"].to_numpy() >> 32
    ]
    supply = np.zeros(table.shards, np.int64)
    np.add.at(supply, source_shards, blocks["size"].to_numpy())
    cost_matrix = np.array(
        [[cost(old, new) for new in range(len(shares))] for old in range(table.shards)]
    )
    flow = solve_min_cost_flow(supply, capacity, cost_matrix)
    plan = {
        "block": blocks["block"],
        "target": assign_blocks(
            source_shards, blocks["size"].to_numpy(), flow, capacity
        ),
    }
    targets = broadcast_if_small(
        table.spark.createDataFrame(pa.table(plan)), len(blocks)
    )

    moves = (
        colocate_groups(block_group_sizes)
        .join(targets, "block")
        .filter("target != shard")
    )
    moved_bytes_by_file = dict(moves.groupBy("file").sum("size").collect())
    files = [
        file
        for index, file in enumerate(table.files)
        if index not in moved_bytes_by_file
    ]
    if moved_bytes_by_file:
        routed = colocate_groups(
            add_block_ids(read_with_sizes(sorted(moved_bytes_by_file)))
        ).join(targets, "block")
        files += _rewrite_shards(table, routed, n_colocated_groups > 0, folder)
    resharded = ShardedTable(table.spark, table.schema, len(shares), tuple(files))
    resharded.save(folder)
    return ReshardResult(resharded, flow, sum(moved_bytes_by_file.values()))
