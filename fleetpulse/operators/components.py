"""Connected components for graphs with local edges, such as spatial proximity graphs."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from fleetpulse.runtime import checkpoint, shuffled

Region = Callable[[Column], Column]


def _roots_by_region(edges: DataFrame, graph_col: str, region_fn: Region) -> DataFrame:
    """Return (`graph_col`, _node, _root), where the root is the smallest node ID reachable within the region."""

    def find_roots(group: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([group["a"].to_numpy(), group["b"].to_numpy()]),
            return_inverse=True,
        )
        a, b = np.split(endpoints, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.table(
            {
                graph_col: pa.repeat(group[graph_col][0], len(nodes)),
                "_node": nodes,
                "_root": nodes[root],
            }
        )

    schema = f"`{graph_col}` bigint, _node bigint, _root bigint"
    return (
        edges.withColumn("_region", region_fn(col("a")))
        .groupBy(graph_col, "_region")
        .applyInArrow(find_roots, schema)
    )


def _replace_with_roots(
    df: DataFrame, roots: DataFrame, graph_col: str, node_col: str
) -> DataFrame:
    joined = df.join(
        shuffled(roots.withColumnRenamed("_node", node_col)),
        [graph_col, node_col],
        "left",
    )
    return joined.withColumn(node_col, coalesce("_root", node_col)).drop("_root")


def with_component(
    df: DataFrame,
    edges: DataFrame,
    graph_col: str,
    node_col: str,
    region_fns: Sequence[Region],
) -> DataFrame:
    """Add `component`, the smallest node ID reachable from `node_col` through `edges` (`graph_col`, a, b).

    Node IDs are numeric, as is `graph_col`, which identifies independent graphs. `region_fns` map a
    node to successively larger regions, the last of which must cover all nodes. Each level merges
    components within its regions and passes only cross-region edges to the next. A task therefore
    processes one small region or the boundary edges within a large one, and the number of levels
    is independent of the graph's diameter.
    """
    labelled = df.withColumn("component", col(node_col))
    for region_fn in region_fns:
        edges = checkpoint(edges.distinct())
        same_region = region_fn(col("a")) == region_fn(col("b"))
        roots = checkpoint(
            _roots_by_region(edges.filter(same_region), graph_col, region_fn)
        )
        labelled = _replace_with_roots(labelled, roots, graph_col, "component")
        boundary_edges = edges.filter(~same_region)
        if boundary_edges.isEmpty():
            break
        edges = _replace_with_roots(
            _replace_with_roots(boundary_edges, roots, graph_col, "a"),
            roots,
            graph_col,
            "b",
        )
    return labelled
