"""Split conversations into bounded-length rows for trie construction.

A conversation with at least `segment_size` turns is split into segments. Every segment after the first
starts with a *stem*, a synthetic turn that hashes all preceding turns, so segments share a node if and only
if their conversations share that prefix. The last segment is never full and may contain only its stem.

Each row has conv_id, `start` (the number of preceding turns), `path` (the turn digests) and `tokens`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_xor,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    lpad,
    sort_array,
    unhex,
    xxhash64,
    zeroifnull,
)

from fleetpulse.llm.tables import broadcast_or_salted_join, written
from fleetpulse.operators.ordered import number_rows
from fleetpulse.runtime import shuffled


def with_depth(turns: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add `depth`, the 1-based row number per conversation, using a range sort to spread long ones across tasks."""
    numbered = number_rows(turns, "conv_id", *order_cols).rows
    offsets = written(numbered.groupBy("conv_id").agg(F.min("position").alias("first")))
    return broadcast_or_salted_join(
        numbered, offsets, "conv_id", "position"
    ).withColumn("depth", expr("position - first + 1"))


def collect_paths(steps: DataFrame) -> DataFrame:
    """Aggregate `steps` into one path per (conv_id, start). Each `step` is a (turn, digest, tokens) struct or null."""
    grouped = steps.groupBy("conv_id", "start").agg(
        sort_array(collect_list("step")).alias("all")
    )
    return grouped.select(
        "conv_id",
        "start",
        unhex(array_join("all.digest", "")).alias("path"),
        "all.tokens",
    )


def segments(steps: DataFrame, segment_size: int) -> DataFrame:
    """Split the conversations in `steps` into segments. Duplicate steps must have distinct `copy` values."""
    with_sentinels = steps.dropna(subset="step").unionByName(
        steps.select("conv_id").distinct(), allowMissingColumns=True
    )
    numbered = with_depth(with_sentinels, asc_nulls_last("step"), "copy")
    paths = written(
        collect_paths(
            numbered.withColumn(
                "start", expr(f"(depth - 1) div {segment_size} * {segment_size}")
            )
        )
    )

    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hash_parts = (
        bit_xor(xxhash64(lit(seed), "start", "path")).over(prefix_window)
        for seed in (0, 1)
    )
    prefix_digest = unhex(concat(*(lpad(F.hex(part), 16, "0") for part in hash_parts)))
    return paths.join(
        shuffled(paths.select("conv_id", "start", prefix_digest.alias("stem"))),
        ["conv_id", "start"],
    ).selectExpr(
        "conv_id",
        "start",
        "IF(start > 0, stem || path, path) AS path",
        "IF(start > 0, array_prepend(tokens, 0), tokens) AS tokens",
    )


def with_descendant_totals(
    segment_paths: DataFrame, stem_nodes: DataFrame
) -> DataFrame:
    """Add `more_leaves` and `more_saved`, the totals that later segments contribute to each segment's last node.

    `stem_nodes` are aggregated within their own segments. Each is counted once, under its smallest conv_id.
    """
    stem_totals = stem_nodes.selectExpr(
        "conv_id",
        "depth AS start",
        "n_leaves - 1 AS more_leaves",
        "saved_tokens AS more_saved",
    )
    suffix_window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = segment_paths.select("conv_id", "start").join(
        shuffled(stem_totals), ["conv_id", "start"], "left"
    )
    totals = totals.withColumns(
        {
            name: zeroifnull(F.sum(name).over(suffix_window))
            for name in ("more_leaves", "more_saved")
        }
    )
    return segment_paths.join(shuffled(totals), ["conv_id", "start"])
