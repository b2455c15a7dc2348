"""Connected components of similarity graphs, using union-find within each task followed by iterative joins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from fleetpulse.llm.tables import salted_left_join, written
from fleetpulse.runtime import shuffled, staged


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union indices `a` and `b` pairwise, updating `roots` in place to the minimum index of each component."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge (a, b) from the larger `node` to the `smaller` one, dropping self-loops and duplicates."""
    directed = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("smaller")
    )
    return directed.filter("node != smaller").distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return (node, parent, settled) for nodes with a smaller neighbour. `settled` means the node has no other edge."""
    endpoints = edges.unionByName(
        edges.select(col("smaller").alias("node")), allowMissingColumns=True
    )
    per_node = endpoints.groupBy("node").agg(
        F.min("smaller").alias("parent"), (count("*") == 1).alias("settled")
    )
    return per_node.filter(col("parent").isNotNull())


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in `edges` (a, b), where `root` is its component's minimum node.

    Each iteration makes a node's smallest neighbour its parent. The edge to the parent is redirected to
    the grandparent (pointer jumping) and every other edge to the parents of its endpoints, until every
    component is a star. Path lengths halve per iteration and the edge count never grows. Both sides of
    each join are materialised so that adaptive query execution can split the skew from high-degree nodes.
    """
    with staged(_orient_edges(edges)) as directed:
        parents = written(_find_parents(directed))
        if parents.filter(~col("settled")).isEmpty():
            return parents.select("node", col("parent").alias("root"))
        dst_parents = parents.select(
            col("node").alias("smaller"), col("parent").alias("above")
        )
        with_parents = directed.join(shuffled(parents), "node").join(
            shuffled(dst_parents), "smaller", "left"
        )
        new_src = when(col("smaller") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        return find_component_roots(
            with_parents.select(
                new_src.alias("a"), coalesce("above", "smaller").alias("b")
            )
        )


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add `least` to `nodes` (one row per `node`): the minimum of `value_col` over the node's connected component."""
    with_roots = nodes.join(shuffled(find_component_roots(edges)), "node", "left")
    with_roots = written(with_roots.withColumn("root", coalesce("root", "node")))
    component_mins = with_roots.groupBy("root").agg(F.min(value_col).alias("least"))
    return salted_left_join(with_roots, component_mins, "root", spread_by="node").drop(
        "root"
    )
