"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is a leaf with one entry per distinct text. In each round, nodes whose ids
differ only in their lowest bits merge their runs and keep one entry per text. A fan-in of 2 gives
a standard binomial tree; 2**k combines k such rounds into one multiway merge.

As nodes grow, the digest space is split into proportionally more ranges, and each (node, range) is merged
independently. This bounds runs by `run_length`, keeps the root as parallel as the leaves, and limits
even a heavily duplicated text to `fan_in` entries per merge. The texts themselves are never shuffled.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    floor,
    get,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
    zip_with,
)

from fleetpulse.llm.tables import (
    salted_left_join,
    filter_kept_rows,
    precedence,
    written,
)


def normalised(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming. Null is treated as empty."""
    # The pattern skips single spaces, which are already normalised, to avoid nearly all replacements.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


def _text_key(text: Column) -> Column:
    """Build the deduplication key: a SHA-256 digest for sorting, plus a length and checksum to guard against collisions."""
    return struct(
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("length"),
        xxhash64(text).alias("checksum"),
    )


def _merge_round(entries: DataFrame, fan_in: int, num_ranges: int) -> DataFrame:
    """Merge the runs of each group of `fan_in` sibling nodes. Entries are (node, key, first, size)."""
    digest_prefix = conv(F.hex(substring("key.digest", 1, 4)), 16, 10).cast("long")
    grouped = entries.groupBy(
        floor(col("node") / fan_in).alias("node"),
        shiftright(digest_prefix * num_ranges, 32).alias("range"),
    )
    # sort_array uses a natural merge sort, which detects and merges the already sorted input runs.
    merged = grouped.agg(
        sort_array(collect_list(struct("key", "first", "size"))).alias("run")
    )

    run, starts = col("run"), col("starts")
    indices = sequence(lit(0), F.size(run) - 1)
    key_boundaries = F.filter(
        indices, lambda i: ~run[i]["key"].eqNullSafe(get(run, i - 1)["key"])
    )

    def merge_duplicates(start: Column, next_start: Column) -> Column:
        group_indices = sequence(start, coalesce(next_start, F.size(run)) - 1)
        size = aggregate(
            group_indices, lit(0).cast("long"), lambda acc, i: acc + run[i]["size"]
        )
        return struct(
            run[start]["key"].alias("key"),
            run[start]["first"].alias("first"),
            size.alias("size"),
        )

    deduplicated = zip_with(
        starts, F.slice(starts, 2, F.size(starts)), merge_duplicates
    )
    return merged.withColumn("starts", key_boundaries).select(
        "node", inline(deduplicated)
    )


def _tree_merge(digests: DataFrame, fan_in: int, run_length: int) -> DataFrame:
    """Reduce `digests` (node, key, precedence) to one (key, first, size) row per distinct text."""
    leaf_counts = digests.groupBy("node").count()
    max_leaf_id, total, max_leaf_size = (
        n or 0
        for n in leaf_counts.agg(F.max("node"), F.sum("count"), F.max("count")).first()
    )

    entries = digests.groupBy("node", "key").agg(
        F.min("precedence").alias("first"), count("*").alias("size")
    )
    leaves_per_node = 1
    while leaves_per_node <= max(max_leaf_id, 1):
        leaves_per_node *= fan_in
        entries = _merge_round(
            entries,
            fan_in,
            ceil(min(total, max_leaf_size * leaves_per_node) / run_length),
        )
    return entries.drop("node")


def find_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_in: int = 8,
    run_length: int = 1024,
) -> DataFrame:
    """Return `id_col`, keep_id, group_size, kept, text_sha256 and text_hash (`xxhash64` of the raw text) per input row.

    Texts are duplicates if they are identical once `normalised`, so null and empty texts form one group.
    Exactly one row per group is kept: the one with the smallest id, with nulls last and ties broken by
    input order. Repeated rows are each counted and returned. Texts are hashed in full regardless of
    length, other columns are ignored, and empty input gives an empty result.
    """
    if fan_in < 2 or run_length < 1:
        raise ValueError("fan_in must be at least 2 and run_length at least 1")
    texts = docs.select(
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
        normalised(col(text_col)).alias("text"),
    )
    digests = written(
        texts.select(
            spark_partition_id().alias("node"),
            _text_key(col("text")).alias("key"),
            precedence(col("id")).alias("precedence"),
            "text_hash",
        )
    )
    return salted_left_join(
        digests, _tree_merge(digests, fan_in, run_length), "key", spread_by="precedence"
    ).select(
        col("precedence.id").alias(id_col),
        col("first.id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("precedence.row") == col("first.row")).alias("kept"),
        lower(F.hex("key.digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that `find_duplicates` marks as kept, with all columns unchanged."""
    return filter_kept_rows(
        docs, find_duplicates(docs, id_col, text_col), id_col, text_col
    )
