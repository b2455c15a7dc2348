"""Compare the prefix trie with a dictionary of all prefixes. The chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetpulse.llm.prefix_trie import PrefixTrie
from fleetpulse.llm.ternary_tree import ROOT, TernaryTree
from fleetpulse.llm.trie_shards import TOTAL_COLUMNS
from tests.llm.support import EDGE_CASE_TEXTS, create_df, sort_rows
from tests.support import collect_sorted_rows

TURNS_DDL = "conv_id long, turn long, role string, text string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", *TOTAL_COLUMNS, "ends_sha256")


def reference_trie_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        num_leaves = sum(not children[path] for path in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1])
            for path in subtree
            if path
        )
        ends_digest = sha256(
            ",".join(
                str(member_id)
                for member_id in ids
                if conversations[member_id] == prefix
            ).encode()
        ).hexdigest()
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_conv_id,
                len(ids),
                len(children[prefix]),
                num_leaves,
                saved_tokens,
                ends_digest,
            )
        )
    return sort_rows(nodes)


def reference_dedup_flags(conversations: dict[int, tuple]) -> list[tuple]:
    proper_prefixes = {
        turns[:depth] for turns in conversations.values() for depth in range(len(turns))
    }
    min_id_by_turns = {
        turns: conv_id for conv_id, turns in sorted(conversations.items(), reverse=True)
    }
    return sorted(
        (
            conv_id,
            len(turns),
            turns in proper_prefixes,
            turns not in proper_prefixes and min_id_by_turns[turns] == conv_id,
        )
        for conv_id, turns in conversations.items()
    )


def built(spark, conversations: dict[int, tuple], **options) -> PrefixTrie:
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    ids = create_df(spark, "conv_id long", zip(conversations))
    return PrefixTrie.build(
        create_df(spark, TURNS_DDL, Random(0).sample(rows, len(rows))), ids, **options
    )


@given(st.sets(st.lists(st.integers(0, 4), max_size=5).map(tuple), min_size=1))
def test_tree_stores_each_prefix_once(sequences):
    sorted_sequences = sorted(sequences)
    prefixes = []
    sequences_by_id = {}
    for parent, symbol, sequence_id in TernaryTree(sorted_sequences).prefixes():
        prefixes.append(() if parent is None else (*prefixes[parent], symbol))
        sequences_by_id[sequence_id] = prefixes[-1]
    assert sorted(prefixes) == sorted(
        {
            sequence[:depth]
            for sequence in sorted_sequences
            for depth in range(len(sequence) + 1)
        }
    )
    assert [
        sequences_by_id[i] for i in range(len(sorted_sequences))
    ] == sorted_sequences


def test_median_insertion_balances_the_tree():
    tree = TernaryTree([[symbol] for symbol in range(1023)])
    height = 0
    level = [tree.next[ROOT]]
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert height == 10


@pytest.mark.parametrize(
    ("turns_per_shard", "segment"), [(1, 99), (17, 99), (17, 2), (10_000, 99)]
)
def test_nodes_are_independent_of_shard_and_segment_size_with_many_duplicates(
    spark, setting, turns_per_shard, segment
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(turns_per_shard)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "😀é"), ("use", "rhi")]
    conversations = {
        conv_id: tuple(rng.choices(turns, k=rng.randint(0, 5)))
        for conv_id in range(-50, 250)
    }
    conversations |= dict.fromkeys(rng.sample(range(-50, 1200), 150), tuple(turns[:2]))

    trie = built(
        spark, conversations, turns_per_shard=turns_per_shard, turns_per_segment=segment
    )

    assert collect_sorted_rows(
        trie.with_ends_digest(), *COLUMNS
    ) == reference_trie_nodes(conversations)
    assert collect_sorted_rows(trie.conversations()) == reference_dedup_flags(
        conversations
    )
    assert max(len(ids) for (ids,) in collect_sorted_rows(trie.ends, "conv_ids")) < 100


def test_conversations_can_be_reconstructed_from_stored_trie(spark):
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, "long " * 400_000)]
    conversations = {
        i: tuple(("user", text) for text in (*texts[:i], "end")) for i in range(11)
    }
    trie = built(
        spark, conversations | {99: ()}, turns_per_shard=8, turns_per_segment=3
    )

    nodes_by_id = {
        node_id: fields
        for node_id, *fields in collect_sorted_rows(
            trie.with_last_turns(), "node_id", "parent_id", "role", "text"
        )
    }
    restored = {}
    for node_id, conv_ids in collect_sorted_rows(trie.ends, "node_id", "conv_ids"):
        turns = ()
        while nodes_by_id[node_id][0]:
            node_id, turns = nodes_by_id[node_id][0], (
                tuple(nodes_by_id[node_id][1:]),
                *turns,
            )
        restored |= dict.fromkeys(conv_ids, turns)
    assert restored == conversations | {99: ()}


def test_nulls_ties_and_duplicate_rows(spark):
    tied_rows = [
        (3, 5, "a", "x"),
        (3, 5, "b", "yy"),
        (4, 0, "b", "yy"),
        (4, 0, "a", "x"),
    ]
    null_rows = [
        (1, 0, "a", "z"),
        (1, None, None, None),
        (2, -9, "", ""),
        (2, 1, "a", "z"),
        (2, 1, "a", "z"),
    ]
    nodes = PrefixTrie.build(
        create_df(spark, TURNS_DDL, [*tied_rows, *null_rows, (None, 0, "a", "lost")])
    ).nodes
    expected = [(1, 0, 4), (1, 1, 2), (1, 2, 2), (2, 3, 1), (3, 1, 2), (3, 2, 2)]
    assert collect_sorted_rows(nodes, "conv_id", "depth", "n_convs") == expected
    assert collect_sorted_rows(
        nodes.filter("depth = 0"), "n_leaves", "saved_tokens"
    ) == [(2, 4)]


def test_very_deep_conversations(spark):
    turns = tuple(("user", str(i % 10)) for i in range(30_000))
    nodes = built(
        spark, {1: turns, 2: turns, 3: turns[:20_000]}, turns_per_shard=100
    ).nodes
    assert collect_sorted_rows(
        nodes.filter("depth % 10000 = 0"), "depth", *TOTAL_COLUMNS
    ) == [
        (0, 3, 1, 1, 50_000),
        (10_000, 3, 1, 1, 30_002),
        (20_000, 3, 1, 1, 10_002),
        (30_000, 2, 0, 1, 1),
    ]


@pytest.mark.parametrize("conversations", [{}, {7: (), 10: ()}])
def test_no_turns(spark, conversations):
    trie = built(spark, conversations)
    assert collect_sorted_rows(
        trie.with_ends_digest(), *COLUMNS
    ) == reference_trie_nodes(conversations)
    assert collect_sorted_rows(trie.conversations()) == reference_dedup_flags(
        conversations
    )
