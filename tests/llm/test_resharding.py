from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from fleetpulse.llm import min_cost_flow
from fleetpulse.llm.min_cost_flow import solve_min_cost_flow
from fleetpulse.llm.queries import balance_shards
from fleetpulse.llm.resharding import reshard
from fleetpulse.llm.shards import ShardedTable
from fleetpulse.runtime import BROADCAST_ROWS
from tests.llm.support import DOCS_DDL, query_duckdb, create_df, write_table
from tests.support import assert_tables_equal, collect_sorted_rows

AMOUNTS = st.lists(st.integers(0, 2), min_size=3, max_size=3)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    amounts=st.tuples(AMOUNTS, AMOUNTS),
    prices=st.lists(st.integers(0, 9), min_size=9, max_size=9),
)
def test_flow_cost_matches_brute_force_minimum(amounts, prices):
    (supply, capacity), cost = map(np.array, sorted(amounts, key=sum)), np.reshape(
        prices, (3, 3)
    )
    flow = solve_min_cost_flow(supply, capacity, cost)
    units = np.arange(3).repeat(supply)
    slots = np.arange(3).repeat(capacity)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supply).all()
        and (flow.sum(axis=0) <= capacity).all()
    )
    assert (flow * cost).sum() == min(
        sum(map(cost.item, units, assignment))
        for assignment in permutations(slots, len(units))
    )


def test_thousands_of_shards_need_only_two_shortest_path_searches(monkeypatch):
    calls = []
    original_search = min_cost_flow._cheapest_path
    monkeypatch.setattr(
        min_cost_flow,
        "_cheapest_path",
        lambda *args: calls.append(1) or original_search(*args),
    )
    supply = np.random.default_rng(0).integers(10**9, size=2000)
    capacity = np.full(2100, supply.sum() // 2100 + 1)

    flow = solve_min_cost_flow(supply, capacity, 1 - np.eye(2000, 2100, dtype=int))

    assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= capacity).all()
    assert flow.trace() == np.minimum(supply, capacity[0]).sum() and len(calls) == 2


@pytest.fixture
def three_shards(spark, tmp_path) -> ShardedTable:
    """Create a table with three shards, each holding four files of 100 ten-byte rows."""
    table_dir = tmp_path / "old 100%"
    table_dir.mkdir()
    for file_index in range(12):
        write_table(
            table_dir,
            f"part[{file_index:02d}]",
            DOCS_DDL,
            [(100 * file_index + row_index, "0123456789") for row_index in range(100)],
        )
    return ShardedTable.adopt(spark, str(table_dir), 3)


def assert_contiguous_slots(shard_slots: list[tuple]) -> None:
    counts = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(
    ("shares", "rows", "moved_bytes", "untouched"),
    [
        ([1, 1, 1], [400] * 3, 0, 12),
        ([1] * 5, [240] * 5, 4800, 6),
        ([3, 0, 1], [900, 0, 300], 5000, 7),
    ],
)
def test_reshard_moves_only_surplus_and_reuses_other_files(
    three_shards, tmp_path, shares, rows, moved_bytes, untouched
):
    result = reshard(three_shards, shares, str(tmp_path / "new"), length("text"))

    table = ShardedTable.load(three_shards.spark, str(tmp_path / "new"))
    assignments = table.read(doc_id=col("doc_id")).toArrow()
    assert np.bincount(assignments["shard"]).tolist() == rows
    assert collect_sorted_rows(assignments, "doc_id") == [
        (doc_id,) for doc_id in range(1200)
    ]
    assert_contiguous_slots(collect_sorted_rows(assignments, "shard", "slot"))
    assert result.moved_bytes == moved_bytes == result.flow.sum() - result.flow.trace()
    assert len(set(table.files) & set(three_shards.files)) == untouched
    assert len(list(Path(tmp_path / "old 100%").iterdir())) == 12


def test_reshard_avoids_expensive_transfers(three_shards, tmp_path):
    def transfer_cost(source: int, target: int) -> int:
        return (source - target) ** 2

    result = reshard(
        three_shards,
        [0, 1, 1, 1],
        str(tmp_path / "new"),
        length("text"),
        cost=transfer_cost,
    )
    assert result.flow.tolist() == [[0, 4000, 0, 0], [0, 0, 4000, 0], [0, 0, 0, 4000]]


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS, 0])
def test_reshard_preserves_edge_case_rows_and_splits_only_oversized_groups(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("fleetpulse.runtime.BROADCAST_ROWS", broadcast_rows)
    texts = [
        *(f"text {n % 150:03d}" for n in range(450)),
        *["hot text"] * 400,
        None,
        None,
        "",
        "x" * 1500,
    ]
    docs = create_df(
        spark, DOCS_DDL, [*enumerate(texts), (None, "nameless"), (None, "nameless")]
    )
    docs.coalesce(2).write.parquet(str(tmp_path / "old"))
    source_table = ShardedTable.adopt(spark, str(tmp_path / "old"), 2)

    table = reshard(
        source_table, [1] * 4, str(tmp_path / "new"), length("text"), group=col("text")
    ).table

    assert_tables_equal(table.read().select("row.*"), docs)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for shard, text in collect_sorted_rows(table.read().select("shard", "row.text")):
        shards_by_text[text].add(shard)
        shard_sizes[shard] += len(text or "")
    assert [
        text for text, shards in shards_by_text.items() if text and len(shards) > 1
    ] == ["hot text"]
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 24


def test_balance_shards_distributes_all_documents_evenly(spark, data_root):
    assignments = balance_shards(spark, str(data_root / "sf0.01")).toArrow()
    doc_sizes = query_duckdb(
        data_root / "sf0.01",
        "documents",
        "SELECT doc_id, strlen(text) + 8 AS size FROM documents",
    )
    shard_sizes = np.bincount(assignments["shard"], assignments["size"])
    assert_tables_equal(assignments.select(["doc_id", "size"]), doc_sizes)
    assert_contiguous_slots(collect_sorted_rows(assignments, "shard", "slot"))
    assert len(shard_sizes) == 24 and shard_sizes.max() < 1.02 * shard_sizes.min()
    assert len(set(collect_sorted_rows(assignments, "text_crc32", "shard"))) == len(
        set(collect_sorted_rows(assignments, "text_crc32"))
    )


def test_consecutive_long_texts_do_not_skew_shard_sizes(spark, tmp_path):
    texts = [
        *(f"é{i}" for i in range(100_000)),
        *(f"{i:05d}" * 4000 for i in range(40)),
        None,
    ]

    assignments = balance_shards(
        spark, write_table(tmp_path, "documents", DOCS_DDL, enumerate(texts))
    ).toArrow()

    shard_sizes = np.bincount(assignments["shard"], assignments["size"])
    assert len(shard_sizes) == 24 and shard_sizes.max() - shard_sizes.min() < 1000
    expected = [
        (doc_id, crc32((text or "").encode()), "bytes", None)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(assignments, "doc_id", "text_crc32", "law", "grown_shard")
        == expected
    )


def test_partition_columns_are_preserved_in_moved_and_untouched_files(spark, tmp_path):
    rows = [
        (doc_id, "x" * 10, ("en", "a/b", None)[doc_id % 3], doc_id % 2)
        for doc_id in range(120)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, shard int"
    )
    docs.coalesce(1).write.partitionBy("lang", "shard").parquet(str(tmp_path / "old"))
    source_table = ShardedTable.adopt(spark, str(tmp_path / "old"), 2)

    reshard(source_table, [1] * 3, str(tmp_path / "new"), length("text") + col("shard"))

    table = ShardedTable.load(spark, str(tmp_path / "new"))
    assert 0 < len(set(table.files) & set(source_table.files)) < len(source_table.files)
    assert_tables_equal(table.read().select("row.*"), docs)
