"""Tests for the shared skew-handling steps: salted joins, tiling and connected components."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from fleetpulse.llm.buckets import ranges, build_tiles, unpack_tiles
from fleetpulse.llm.components import find_component_roots
from fleetpulse.llm.tables import salted_left_join
from fleetpulse.llm.workers import slice_by_size
from tests.llm.support import find_connected_components, table
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "sizes", [[], [None], [0, 0], [100], [3, None, 4, 100, 0, 9, 1, 1], [2**31 - 1] * 3]
)
def test_slices_cover_each_row_once_and_have_bounded_size(sizes):
    chunks = [
        sizes[row_slice] for row_slice in slice_by_size(pa.array(sizes, pa.int32()), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(filter(None, chunk[1:])) < 10 for chunk in chunks)


def test_salted_join_spreads_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(8000).withColumn("key", col("id") % 2 * col("id"))
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS answer")

    joined_df = salted_left_join(
        skewed_df, lookup_df, "key", spread_by="id"
    ).withColumn("task", spark_partition_id())

    result = collect_sorted_rows(joined_df, "id", "key", "answer", "task")
    keys = [n % 2 * n for n in range(8000)]
    assert [row[:3] for row in result] == [
        (n, key, -key if key < 4000 else None) for n, key in enumerate(keys)
    ]
    assert max(Counter(partition_id for *_, partition_id in result).values()) < 3000


def test_tiles_pair_bucket_members_once_and_skip_pairs_within_clique(spark):
    buckets = [[None], [None] * 5, [None] * 60, [1] * 300 + [2] * 4 + [None] * 9]
    rows = [
        (0, key, 1000 * key + n, clique)
        for key, cliques in enumerate(buckets)
        for n, clique in enumerate(cliques)
    ]
    members = spark.createDataFrame(
        table("table int, key long, node long, clique int", rows)
    )

    tiles = build_tiles(members, part_size=8).toArrow()

    pairs = []
    for batch in unpack_tiles(tiles.to_batches()):
        nodes = batch.members.field("node").to_numpy()
        pairs += [
            tuple(sorted(pair))
            for a, b in ranges(batch.first, batch.stop, 100)
            for pair in zip(nodes[a], nodes[b])
        ]
    assert sorted(pairs) == [
        (a[2], b[2])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and not a[3] == b[3] == 1
    ]
    assert max(map(len, tiles["members"].to_pylist())) < 32


def test_component_root_is_min_node_for_chain_star_and_random_graphs(spark):
    rng = Random(1)
    nodes = rng.sample(range(400), 400)
    edges = [
        *pairwise(nodes[:70]),
        *((max(nodes[70:200]), node) for node in nodes[70:200]),
    ]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(130)]

    roots = find_component_roots(spark.createDataFrame(table("a long, b long", edges)))

    expected_roots = map(min, find_connected_components(400, edges))
    assert collect_sorted_rows(roots) == [
        (node, root) for node, root in enumerate(expected_roots) if node != root
    ]
