"""Window and ranking operations that stay parallel under data skew.

A plain window sends all rows for a key to one task. These helpers split each key's rows into
chunks, process each chunk independently, and combine the results using one summary row per chunk.
`chunk_expr` must be non-decreasing in the sort order, such as a timestamp's hourly bucket.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from fleetpulse.runtime import checkpoint, shuffled, spread

STRIPE_SIZE = 1024


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def with_next_value(
    df: DataFrame, keys: Sequence[str], order_col: str, chunk_expr: Column, name: str
) -> DataFrame:
    """Add column `name` with the next `order_col` value within `keys`, or null on the last row.

    `order_col` must be unique per key.
    """
    chunked = df.withColumn("_chunk", chunk_expr)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    inner_rows = chunked.withColumn(name, lead(order_col).over(chunk_window)).filter(
        col(name).isNotNull()
    )

    payload_aggs = [
        max_by(column, order_col).alias(column)
        for column in df.columns
        if column not in (*keys, order_col)
    ]
    chunk_summaries = chunked.groupBy(*keys, "_chunk").agg(
        F.min(order_col).alias("_first"),
        F.max(order_col).alias(order_col),
        *payload_aggs,
    )
    last_rows = chunk_summaries.withColumn(
        name, lead("_first").over(Window.partitionBy(*keys).orderBy("_chunk"))
    )
    return inner_rows.select(*df.columns, name).union(
        last_rows.select(*df.columns, name)
    )


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    chunk_expr: Column | None,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each of `values` with its last non-null value in preceding rows with the same `keys`.

    Rows with a non-null value must be unique per key on the first of `order_cols`. Pass None for
    `chunk_expr` only when each key is known to have few rows.
    """

    def previous_non_null(
        value: Column | str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(value, ignorenulls=True).over(window)

    if chunk_expr is None:
        return df.withColumns(
            {
                name: previous_non_null(value, keys, order_cols)
                for name, value in values.items()
            }
        )

    chunk_key = [*keys, "_chunk"]
    chunked = df.withColumn("_chunk", chunk_expr)
    sort_key = col(order_cols[0])
    last_value_aggs = (
        max_by(value, when(value.isNotNull(), sort_key)).alias(name)
        for name, value in values.items()
    )
    initial_values = struct(
        *(previous_non_null(name, keys, ["_chunk"]).alias(name) for name in values)
    )
    carry_forward = (
        chunked.groupBy(*chunk_key)
        .agg(*last_value_aggs)
        .select(*chunk_key, initial_values.alias("_opening"))
    )
    fill_exprs = {
        name: coalesce(
            previous_non_null(values[name], chunk_key, order_cols), f"_opening.{name}"
        )
        for name in values
    }
    return (
        chunked.join(shuffled(carry_forward), chunk_key)
        .withColumns(fill_exprs)
        .drop("_chunk", "_opening")
    )


def number_rows(
    df: DataFrame, *order_cols: Column | str, name: str = "position"
) -> NumberedRows:
    """Assign global 1-based row numbers, using a range-partitioned sort to avoid a single-partition window."""
    helper_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    ordered = checkpoint(df.orderBy(*order_cols).withColumns(helper_cols))
    offsets, count = {}, 0
    for partition_id, first_row_id, size in sorted(
        ordered.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    ):
        offsets[partition_id] = count + 1 - first_row_id
        count += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return NumberedRows(
        ordered.withColumn(name, expr(f"_row + array({offsets_sql})[_slice]")).drop(
            *helper_cols
        ),
        count,
    )


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Compute exact order statistics over each group's non-null values, for groups of any size.

    `ranks` are 1-based rank expressions in terms of the group size `n`. Returns `keys`, `n` and one
    column per rank.
    """
    non_null = df.filter(col(value_col).isNotNull()).select(
        *keys, value_col, monotonically_increasing_id().alias("_tie")
    )
    ordered = number_rows(checkpoint(non_null), *keys, value_col, "_tie").rows
    groups = ordered.groupBy(*keys).agg(
        F.count("*").alias("n"), (F.min("position") - 1).alias("_before")
    )
    positions = create_map(
        *(
            part
            for name, rank in ranks.items()
            for part in (lit(name), col("_before") + rank)
        )
    )
    target_positions = groups.select(
        *keys, "n", explode(positions).alias("_rank", "position")
    )
    ranked_values = target_positions.join(
        ordered.select("position", value_col), "position"
    )
    return ranked_values.groupBy(*keys, "n").agg(
        *(
            F.max(when(col("_rank") == name, col(value_col))).alias(name)
            for name in ranks
        )
    )


def explode_range(df: DataFrame, first: int, last: int, name: str) -> DataFrame:
    """Repeat each row for `name` = `first`..`last` inclusive, repartitioning by sub-range for parallelism."""
    if last < first:
        return df.withColumn(name, lit(first).cast("bigint")).limit(0)
    stripes = df.withColumn(
        "_stripe",
        explode(sequence(lit(first).cast("bigint"), lit(last), lit(STRIPE_SIZE))),
    )
    stripe_values = sequence(
        "_stripe", least(col("_stripe") + (STRIPE_SIZE - 1), lit(last))
    )
    return (
        spread(stripes, *stripes.columns)
        .withColumn(name, explode(stripe_values))
        .drop("_stripe")
    )
