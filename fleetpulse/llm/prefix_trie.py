"""A trie of conversation prefixes, used to find shared prefixes and measure the savings from deduplicating them.

To avoid shuffling text, each conversation is represented as a path of turn digests. `trie_shards` builds the
trie from those paths, after `trie_segments` splits any conversation that is too long for one row.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from fleetpulse.llm.tables import written
from fleetpulse.llm.trie_segments import (
    collect_paths,
    segments,
    with_depth,
    with_descendant_totals,
)
from fleetpulse.llm.trie_shards import DIGEST_BYTES, ROOT_ID, Trie, build_sharded_trie
from fleetpulse.runtime import checkpoint_with_metrics, prepare_join_side, shuffled

TURNS_PER_SHARD = 1 << 16
TURNS_PER_SEGMENT = 1 << 12
DIGESTS_PER_BATCH = 4096


def _build_segmented_trie(
    unsplit: DataFrame,
    segmented: DataFrame,
    turns_per_segment: int,
    turns_per_shard: int,
) -> Trie:
    """Build a single trie from the `unsplit` and `segmented` conversations.

    The first pass computes subtree totals for each continuation segment's stem (its first node); the second adds
    them to its ancestors. A full segment's last node is the next segment's stem, so it takes that id and child count.
    """
    is_stem = col("parent_id") == ROOT_ID
    is_continuation = col("start") > 0
    segmented = written(
        with_descendant_totals(
            segmented,
            build_sharded_trie(
                segmented.filter(is_continuation), turns_per_shard
            ).nodes.filter(is_stem),
        )
    )
    upper = build_sharded_trie(
        unsplit.unionByName(
            segmented.filter(~is_continuation), allowMissingColumns=True
        ).fillna(0),
        turns_per_shard,
    )
    lower = build_sharded_trie(segmented.filter(is_continuation), turns_per_shard)

    stems = lower.nodes.filter(is_stem).select(
        "conv_id", "depth", struct("node_id", "n_children").alias("stem")
    )
    nodes = upper.nodes.union(lower.nodes.filter(~is_stem)).join(
        prepare_join_side(stems), ["conv_id", "depth"], "left"
    )
    nodes = nodes.withColumns(
        {name: coalesce(f"stem.{name}", name) for name in ("node_id", "n_children")}
    )
    is_terminal = expr(f"depth % {turns_per_segment} > 0 OR depth = 0") | is_stem
    return Trie(
        nodes.select(*upper.nodes.columns),
        upper.ends.union(lower.ends).filter(is_terminal),
    )


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        parts = (
            part
            for batch in batches
            for part in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
        )
        for node_id, node_parts in groupby(parts, itemgetter(0)):
            digest = sha256(next(node_parts)[1])
            for _, ids in node_parts:
                digest.update(b"," + ids)
            yield {"node_id": node_id, "ends_sha256": digest.hexdigest()}

    pending = iter_digests()
    while rows := list(islice(pending, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. `nodes` has one row per distinct prefix, including the empty root at depth 0:

    - node_id, parent_id: digests of the prefix with and without its last turn (parent_id is null at the root);
    - depth, tokens: the number of turns, and the length of the last turn's text in code points;
    - conv_id, parent_conv_id: the minimum id of the conversations that start with this prefix,
      and of those that start with the parent's prefix;
    - n_convs, n_children, n_leaves: counts of conversations with this prefix, child nodes and subtree leaves;
    - saved_tokens: (n_convs - 1) * tokens, summed over the subtree. A subtree includes the node itself.

    `ends` lists the conversations ending at each node as (node_id, shard, conv_ids), ids ascending across shards.
    """

    nodes: DataFrame
    ends: DataFrame
    _turns: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        id_col: str = "conv_id",
        order_col: str = "turn",
        role_col: str = "role",
        text_col: str = "text",
        turns_per_shard: int = TURNS_PER_SHARD,
        turns_per_segment: int = TURNS_PER_SEGMENT,
    ) -> "PrefixTrie":
        """Build the trie from `turns`. Integer ids found only in `conversations` are added as empty conversations.

        Turns are compared by role and full text, with nulls treated as empty strings. They are ordered by
        `order_col` (nulls first), then by digest, and duplicate rows count as separate turns. Rows with a null id
        are dropped and other columns are ignored. With no conversations, the trie has no nodes, not even a root.
        `turns_per_shard` and `turns_per_segment` do not affect the computed statistics.
        """
        if turns_per_segment < 2:
            raise ValueError("a segment must hold at least two turns")
        role, text = (
            coalesce(col(name).cast("string"), lit("")) for name in (role_col, text_col)
        )
        digest = left(
            sha2(concat_ws(":", octet_length(role), role, text), 256),
            lit(2 * DIGEST_BYTES),
        )
        conv_id = col(id_col).cast("long").alias("conv_id")
        turns = turns.select(conv_id, col(order_col), digest, role, text).toDF(
            "conv_id", "turn", "digest", "role", "text"
        )
        steps = turns.select(
            "conv_id",
            struct("turn", "digest", length("text").alias("tokens")).alias("step"),
        )
        if conversations is not None:
            steps = steps.unionByName(
                conversations.select(conv_id), allowMissingColumns=True
            )
        steps = written(
            steps.dropna(subset="conv_id").withColumn(
                "copy", monotonically_increasing_id()
            )
        )
        turn_counts = steps.groupBy("conv_id").agg(count("step").alias("turns"))
        long_convs = checkpoint_with_metrics(
            turn_counts.filter(col("turns") >= turns_per_segment), ["conv_id"]
        )

        unsplit = collect_paths(
            steps.join(long_convs.side(), "conv_id", "left_anti").withColumn(
                "start", lit(0)
            )
        )
        if long_convs.size.rows:
            segmented = written(
                segments(
                    steps.join(long_convs.side(), "conv_id", "left_semi"),
                    turns_per_segment,
                )
            )
            trie = _build_segmented_trie(
                unsplit, segmented, turns_per_segment, turns_per_shard
            )
        else:
            trie = build_sharded_trie(unsplit, turns_per_shard)
        return cls(trie.nodes, trie.ends.drop("parent_id", "depth"), turns)

    def with_last_turns(self) -> DataFrame:
        """Return `nodes` with the last turn's role and text (null at the root). With `ends`, this stores each prefix once."""
        turns = with_depth(self._turns, "turn", "digest").select(
            "conv_id", "depth", "role", "text"
        )
        return self.nodes.join(shuffled(turns), ["conv_id", "depth"], "left")

    def conversations(self) -> DataFrame:
        """Return (conv_id, turns, continued, kept) per conversation; `continued` marks a prefix of a longer one.

        `kept` marks the minimum id at each leaf. This is the smallest set of conversations covering every node, so it
        deduplicates logs that snapshot a chat after every turn. An empty trie returns no rows.
        """
        node_stats = self.nodes.selectExpr(
            "node_id",
            "conv_id AS least",
            "depth AS turns",
            "n_children > 0 AS continued",
        )
        exploded = self.ends.join(shuffled(node_stats), "node_id").withColumn(
            "conv_id", explode("conv_ids")
        )
        return exploded.selectExpr(
            "conv_id", "turns", "continued", "NOT continued AND conv_id = least AS kept"
        )

    def with_ends_digest(self) -> DataFrame:
        """Return `nodes` with ends_sha256, the SHA-256 of the sorted, comma-joined ids of conversations ending at each node.

        SHA-256 is sequential, so a single task hashes a node's ids, holding only a few shards' worth in memory at a time.
        """
        ids = array_join(col("conv_ids").cast("array<string>"), ",").cast("binary")
        parts = self.ends.select("node_id", "shard", ids.alias("ids")).repartition(
            "node_id"
        )
        digests = parts.sortWithinPartitions("node_id", "shard").mapInArrow(
            _digest_ends, "node_id binary, ends_sha256 string"
        )
        return self.nodes.join(shuffled(digests), "node_id", "left").fillna(
            sha256().hexdigest(), "ends_sha256"
        )
