"""Best-fit packing of documents into training sequences of several allowed lengths.

Best fit only needs the number of chunks of each size. It runs on that histogram, whose size is bounded
by the maximum sequence length, and groups bins with identical contents. Chunks are then ranked with a
range-partitioned sort and assigned to the planned slots. The packing is therefore global, regardless of
corpus size or partitioning, and only token counts are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from fleetpulse.llm.tables import written
from fleetpulse.operators.ordered import number_rows
from fleetpulse.runtime import prepare_join_side, shuffled

# Cost per sequence for each allowed length: its token count, including padding, plus a fixed overhead.
SEQUENCE_COSTS = {length: length + 16 for length in (512, 1024, 2048, 4096)}

# Number of rank buckets (stripes). The stripe is the join key for the range join of chunks to slots.
STRIPES = 1 << 12

_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("low", "high", "first_bin", "per_bin", "first_offset", "length"), pa.int64()
    )
)


class BinGroup(NamedTuple):
    """`count` bins with the same free capacity (`room`) and `contents`: (size, chunk count) pairs, largest first."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...]


def _open_bins(
    size: int, n_pending: int, remaining_tokens: int, costs: Mapping[int, float]
) -> BinGroup:
    """Open empty bins for up to `n_pending` chunks, for as long as the same length remains the cheapest."""
    candidates = (
        (cost / min(length, remaining_tokens), -length)
        for length, cost in costs.items()
        if length >= size
    )
    length = -min(candidates)[1]
    n_chunks = min(n_pending, (remaining_tokens - max(costs)) // size)
    return BinGroup(length, max(1, n_chunks // (length // size)), ())


def best_fit_decreasing(
    histogram: Mapping[int, int], costs: Mapping[int, float]
) -> list[tuple[int, BinGroup]]:
    """Pack `histogram[size]` chunks of each size, largest first, and return (sequence length, bin group) pairs.

    Each chunk goes into the open bin with the tightest fit. If none fits, a new bin is opened with the
    lowest cost per token that can still be packed into it. Finally, every bin is downsized to the
    cheapest length that fits its contents.
    """
    groups = []
    by_capacity = attrgetter("room")
    remaining_tokens = sum(size * count for size, count in histogram.items())
    for size, n_pending in sorted(histogram.items(), reverse=True):
        while n_pending:
            best_idx = bisect_left(groups, size, key=by_capacity)
            bins = (
                groups.pop(best_idx)
                if best_idx < len(groups)
                else _open_bins(size, n_pending, remaining_tokens, costs)
            )
            per_bin = min(bins.room // size, n_pending)
            n_used = min(bins.count, n_pending // per_bin)
            insort(
                groups,
                BinGroup(
                    bins.room - per_bin * size,
                    n_used,
                    (*bins.contents, (size, per_bin)),
                ),
                key=by_capacity,
            )
            if n_used < bins.count:
                insort(
                    groups, bins._replace(count=bins.count - n_used), key=by_capacity
                )
            n_pending = n_pending - n_used * per_bin
            remaining_tokens = remaining_tokens - n_used * per_bin * size

    def get_cheapest_length(bins: BinGroup) -> int:
        n_tokens = sum(size * n_chunks for size, n_chunks in bins.contents)
        return min(
            (cost, length) for length, cost in costs.items() if length >= n_tokens
        )[1]

    return [(get_cheapest_length(bins), bins) for bins in groups]


def _build_placement_table(plan: list[tuple[int, BinGroup]]) -> pa.Table:
    """Map chunk ranks `low` to `high` (largest chunk first) to bins starting at `first_bin`, `per_bin` chunks each."""
    slots, first_bin = [], 0
    for length, bins in plan:
        offset = 0
        for size, per_bin in bins.contents:
            slots.append(
                (-size, bins.count * per_bin, first_bin, per_bin, offset, length)
            )
            offset += size * per_bin
        first_bin += bins.count
    rows, n_assigned = [], 0
    for _, n_chunks, *placement in sorted(slots):
        rows.append(
            dict(
                zip(
                    _PLACEMENT_SCHEMA.names,
                    (n_assigned + 1, n_assigned := n_assigned + n_chunks, *placement),
                )
            )
        )
    return pa.Table.from_pylist(rows, _PLACEMENT_SCHEMA)


def plan_packing(
    docs: DataFrame,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Return one row per document chunk: `id_col`, start, n_tokens, sequence_id, offset and sequence_length.

    Document tokens `start` to `start + n_tokens` are placed at `offset` in that sequence. Only documents over
    the maximum length are split, into full chunks plus a remainder; no tokens are dropped. A document with a
    null, zero or negative count gets one row with 0 tokens and nulls in the last three columns.
    Equal-sized chunks are packed in id order. Null ids and duplicate rows are packed like any other row,
    other columns are ignored, and an empty table produces an empty result.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    total = greatest(col(tokens_col).cast("long"), lit(0))
    token_counts = docs.select(col(id_col).alias("id"), total.alias("total"))
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max(costs)))
    chunks = written(
        token_counts.withColumn("start", explode(starts)).select(
            "id",
            "start",
            least(col("total") - col("start"), lit(max(costs))).alias("n_tokens"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    non_empty_chunks = chunks.filter("n_tokens > 0")
    plan = best_fit_decreasing(
        dict(non_empty_chunks.groupBy("n_tokens").count().collect()), costs
    )
    ranked, n_chunks = number_rows(
        non_empty_chunks, desc("n_tokens"), "id", "start", "copy", name="rank"
    )

    stripe_width = 1 + n_chunks // STRIPES
    stripes = explode(
        expr(f"sequence(low div {stripe_width}, high div {stripe_width})")
    )
    slots = prepare_join_side(
        docs.sparkSession.createDataFrame(_build_placement_table(plan)).withColumn(
            "stripe", stripes
        )
    )
    candidates = ranked.withColumn("stripe", expr(f"rank div {stripe_width}")).join(
        slots, "stripe"
    )
    placements = candidates.filter("rank BETWEEN low AND high").selectExpr(
        "id",
        "start",
        "n_tokens",
        "first_bin + (rank - low) div per_bin AS sequence_id",
        "first_offset + (rank - low) % per_bin * n_tokens AS offset",
        "length AS sequence_length",
    )
    empty_chunks = chunks.filter("n_tokens = 0").drop("copy")
    return placements.unionByName(
        empty_chunks, allowMissingColumns=True
    ).withColumnRenamed("id", id_col)


def assemble_sequences(
    placements: DataFrame,
    docs: DataFrame,
    id_col: str = "doc_id",
    ids_col: str = "ids",
    pad_token_id: int = 0,
) -> DataFrame:
    """Build the sequences from `plan_packing` as (sequence_id, ids, offsets): padded token ids and chunk starts.

    `docs` must contain each packed document once, with a non-null id and an `ids_col` of the planned token count.
    """
    tokens = docs.select(id_col, col(ids_col).alias("ids"))
    chunks = placements.filter(col("sequence_id").isNotNull()).join(
        shuffled(tokens), id_col
    )
    chunk = struct(
        "offset", F.slice("ids", col("start") + 1, col("n_tokens")).alias("ids")
    )
    sequences = chunks.groupBy("sequence_id", "sequence_length").agg(
        sort_array(collect_list(chunk)).alias("pieces"),
        F.sum("n_tokens").alias("filled"),
    )
    pad_tokens = array_repeat(
        lit(pad_token_id), (col("sequence_length") - col("filled")).cast("int")
    )
    ids = concat(flatten("pieces.ids"), pad_tokens)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )
