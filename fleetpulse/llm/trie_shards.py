"""Build trie nodes in range-partitioned shards and merge them at shard boundaries.

Paths are sorted into shards of bounded size, so a hot prefix or a heavily duplicated path just spans more
shards. Each shard dictionary-encodes its turns, inserts its paths medians first into a ternary
search tree, and aggregates node totals bottom-up.

Because paths are sorted, only nodes on a shard's first or last path can occur in another shard. Only
these boundary nodes need merging; all others are already final.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.llm.tables import written
from fleetpulse.llm.ternary_tree import TernaryTree
from fleetpulse.llm.workers import slice_by_size
from fleetpulse.runtime import broadcast_if_small, shuffled

DIGEST_BYTES = 16
ROOT_ID = bytes(DIGEST_BYTES)

TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SUM_COLUMNS = (*TOTAL_COLUMNS, "more_leaves")
_SHARD_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("node_id", "parent_id"), pa.binary()),
        **dict.fromkeys(
            ("shard", "depth", "tokens", "conv_id", "parent_conv_id", *_SUM_COLUMNS),
            pa.int64(),
        ),
        "ends": pa.list_(pa.int64()),
        "boundary": pa.bool_(),
    }
)


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def _encode_paths(
    shard: pa.RecordBatch,
) -> tuple[list[list[int]], list[list[dict]], list[bytes], list[int]]:
    """Return the distinct paths encoded as turn ids, the rows for each path, and each id's digest and token count."""
    digests = np.frombuffer(b"".join(shard["path"].to_pylist()), f"V{DIGEST_BYTES}")
    dictionary, first_indices, turn_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    offsets = np.append(0, pc.list_value_length(shard["tokens"]).to_numpy().cumsum())
    paths = pa.LargeListArray.from_arrays(offsets, turn_ids).to_pylist()
    rows = zip(paths, shard.drop_columns(["path", "tokens"]).to_pylist())
    path_groups = [
        (path, [row for _, row in group])
        for path, group in groupby(rows, itemgetter(0))
    ]
    return (
        *zip(*path_groups),
        dictionary.tolist(),
        shard["tokens"].flatten().take(first_indices).to_pylist(),
    )


def _terminal_node_stats(terminal_rows: list[dict]) -> dict:
    """Compute a node's initial stats from the rows whose paths end at it, which must be sorted by conv_id."""
    conv_ids = [row["conv_id"] for row in terminal_rows]
    return dict.fromkeys(_SUM_COLUMNS, 0) | {
        "ends": conv_ids,
        "n_convs": len(conv_ids),
        "conv_id": conv_ids[0] if conv_ids else np.inf,
        "start": terminal_rows[0]["start"] if conv_ids else 0,
        "more_leaves": sum(row.get("more_leaves", 0) for row in terminal_rows),
        "saved_tokens": sum(row.get("more_saved", 0) for row in terminal_rows),
    }


def _build_shard_nodes(shard: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    """Build the local trie for one shard's sorted paths, independently of other shards."""
    paths, rows, digests, tokens = _encode_paths(shard)
    nodes = []
    for parent_index, symbol, path_index in TernaryTree(paths).prefixes():
        node = _terminal_node_stats([] if path_index is None else rows[path_index])
        node |= {"shard": shard_id, "boundary": path_index in (0, len(paths) - 1)}
        if parent_index is None:
            node |= {"node_id": ROOT_ID, "depth": 0, "tokens": 0}
        else:
            parent = node["parent"] = nodes[parent_index]
            node["node_id"] = blake2b(
                parent["node_id"] + digests[symbol], digest_size=DIGEST_BYTES
            ).digest()
            node |= {
                "parent_id": parent["node_id"],
                "depth": parent["depth"] + 1,
                "tokens": tokens[symbol],
            }
        nodes.append(node)

    for node in reversed(nodes):
        node["n_leaves"] = max(node["n_leaves"], 1)
        node["saved_tokens"] += (node["n_convs"] - 1) * node["tokens"]
        if parent := node.get("parent"):
            parent["n_children"] += 1
            parent["boundary"] |= node["boundary"]
            parent |= {
                "conv_id": min(parent["conv_id"], node["conv_id"]),
                "start": node["start"],
            }
            for metric in ("n_convs", "n_leaves", "more_leaves", "saved_tokens"):
                parent[metric] += node[metric]
    for node in nodes[1:]:
        node["parent_conv_id"] = node.pop("parent")["conv_id"]
        node["depth"] += max(node["start"] - 1, 0)
    return pa.RecordBatch.from_pylist(nodes, _SHARD_NODE_SCHEMA)


def _build_shards(
    batches: Iterable[pa.RecordBatch], turns_per_shard: int
) -> Iterator[pa.RecordBatch]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in slice_by_size(
            pc.add(pc.list_value_length(batch["tokens"]), 1), turns_per_shard
        ):
            yield _build_shard_nodes(batch[row_slice], next(shard_ids))


def _merge_boundary_nodes(boundary: DataFrame) -> DataFrame:
    """Merge each boundary node's per-shard rows into one. The rows must include `first_shard` and `last_shard`.

    Nodes shared with an earlier shard form a path from the root, as do nodes shared with a later one.
    The former are not counted as children again, and all their conversations count towards saved tokens.
    The latter are not counted as leaves of this shard, even without local children. Other totals are additive.
    """
    in_earlier = col("shard") > col("first_shard")
    in_later = col("shard") < col("last_shard")
    depth_window = Window.partitionBy("shard").orderBy(desc("depth"))
    corrections = {
        "saved_tokens": when(
            in_earlier, F.sum(when(in_earlier, col("tokens"))).over(depth_window)
        ),
        "n_children": when(
            in_earlier & (count_if(in_earlier).over(depth_window) > 1), -1
        ),
        "n_leaves": when(
            in_later, -count_if(in_later & (col("n_children") == 0)).over(depth_window)
        ),
    }
    adjusted = boundary.withColumns(
        {
            name: col(name) + coalesce(delta, lit(0))
            for name, delta in corrections.items()
        }
    )
    return adjusted.groupBy("node_id", "parent_id", "depth", "tokens").agg(
        *(F.min(name).alias(name) for name in ("shard", "conv_id", "parent_conv_id")),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )


def build_sharded_trie(paths: DataFrame, turns_per_shard: int) -> Trie:
    """Build a trie from the rows produced by `trie_segments`, with or without descendant totals."""
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    build_partition = partial(_build_shards, turns_per_shard=turns_per_shard)
    shard_nodes = written(
        sorted_paths.mapInArrow(build_partition, from_arrow_schema(_SHARD_NODE_SCHEMA))
    )
    interior, boundary = (
        shard_nodes.where(condition).drop("ends", "boundary")
        for condition in ("NOT boundary", "boundary")
    )
    shard_ranges = boundary.groupBy("node_id").agg(
        F.min("shard").alias("first_shard"),
        F.max("shard").alias("last_shard"),
        F.min("conv_id").alias("smallest"),
    )
    boundary = written(boundary.join(shuffled(shard_ranges), "node_id"))

    # Include the shard in the join key to avoid skew from parents with many children, such as the root.
    parents = boundary.where("smallest < conv_id").selectExpr(
        "shard", "node_id AS parent_id", "smallest"
    )
    nodes = interior.unionByName(_merge_boundary_nodes(boundary)).join(
        broadcast_if_small(parents), ["shard", "parent_id"], "left"
    )
    final_cols = {
        "parent_conv_id": least("smallest", "parent_conv_id"),
        "n_leaves": expr("n_leaves + more_leaves"),
    }
    nodes = nodes.withColumns(final_cols)
    return Trie(
        nodes.select(
            "node_id",
            "parent_id",
            "depth",
            "tokens",
            "conv_id",
            "parent_conv_id",
            *TOTAL_COLUMNS,
        ),
        shard_nodes.where(size("ends") > 0).selectExpr(
            "node_id", "parent_id", "depth", "shard", "ends AS conv_ids"
        ),
    )
