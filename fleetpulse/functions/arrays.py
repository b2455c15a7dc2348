"""Expressions for array columns that may be null, vary in length or contain nulls."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    get,
    greatest,
    lit,
    nullif,
    struct,
    transform,
    try_divide,
    when,
)


def or_empty(array: Column | str) -> Column:
    return coalesce(array, F.array())


def longest(arrays: Iterable[Column | str]) -> Column:
    """Return the length of the longest array, or null if all are null or empty."""
    return nullif(greatest(*map(array_size, arrays)), lit(0)).cast("bigint")


def positions_between(
    array: Column | str, lower: float, upper: float = float("inf")
) -> Column:
    """Return the zero-based indices of the elements in the range (`lower`, `upper`]."""
    return array_compact(
        transform(array, lambda value, i: when((value > lower) & (value <= upper), i))
    )


def mean_at(array: Column | str, indices: Column | str) -> Column:
    """Return the mean of the non-null elements at the zero-based `indices`, or null if there are none."""

    def accumulate(acc: Column, index: Column) -> Column:
        value = get(array, index)
        updated = struct(
            (acc["total"] + value).alias("total"), (acc["n"] + 1).alias("n")
        )
        return when(value.isNull(), acc).otherwise(updated)

    initial = struct(lit(0.0).alias("total"), lit(0).alias("n"))
    return aggregate(
        indices, initial, accumulate, lambda acc: try_divide(acc["total"], acc["n"])
    )
