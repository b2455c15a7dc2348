"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from fleetpulse.runtime import broadcast_if_small, measure, scratch_folder, shuffled

# Salts hash to tasks unevenly, so rows containing full texts use this many salts per task to balance the load.
SALTS_FOR_WIDE_ROWS = 16


def written(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet in the shared scratch folder for the lifetime of the application."""
    path = f"{scratch_folder(df.sparkSession).path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_column_name(name: str, existing_cols: list[str]) -> str:
    """Append underscores to `name` until it no longer collides with `existing_cols`, ignoring case."""
    while name.lower() in map(str.lower, existing_cols):
        name += "_"
    return name


def precedence(identifier: Column) -> Column:
    """Build a unique sort key struct that orders rows by `id`, with nulls last and ties broken by input order.

    Input order is only stable once the column has been materialised with `written`.
    """
    return struct(
        identifier.isNull().alias("anonymous"),
        identifier.alias("id"),
        monotonically_increasing_id().alias("row"),
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, salts_per_task: int = 1
) -> DataFrame:
    """Left-join `df` to `lookup`, which has one row per `key`, using salting to handle key skew in `df`.

    The salt is derived from the `spread_by` column, and each lookup row is replicated only for the salts
    that occur with its key. Hot keys are spread across all tasks, while a rare key still needs only one row.
    """
    num_salts = salts_per_task * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(shuffled(lookup), key)
    return salted.join(shuffled(salted_lookup), [key, "_salt"], "left").drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, count: int | None = None
) -> DataFrame:
    """Left-join wide rows to a `written` lookup, broadcasting it if small to avoid a shuffle and salting otherwise."""
    if measure(lookup, count).small:
        return df.join(broadcast(lookup), key, "left")
    return salted_left_join(df, lookup, key, spread_by, SALTS_FOR_WIDE_ROWS)


def filter_kept_rows(
    docs: DataFrame, keep_flags: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter `docs` by `keep_flags` (`id_col`, text_hash, kept; one row per input row), preserving all columns.

    Rows are matched on id and the `xxhash64` of the text, so ids may be null or duplicated. At most one
    row per (id, text hash) may be marked as kept. Texts are shuffled only if the set of rows to drop
    is too large to broadcast.
    """
    key = unique_column_name("key", docs.columns)
    any_kept_col = unique_column_name("one_stays", docs.columns)
    flags_by_key = keep_flags.groupBy(
        struct(col(id_col).alias("id"), "text_hash").alias(key)
    )
    keys_with_drops = flags_by_key.agg(
        bool_or("kept").alias(any_kept_col), bool_and("kept").alias("all_stay")
    )
    keys_with_drops = written(keys_with_drops.filter(~col("all_stay")).drop("all_stay"))

    keyed_docs = docs.withColumn(
        key, struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))
    )
    flagged_docs = keyed_docs.join(broadcast_if_small(keys_with_drops), key, "left")
    kept_docs = flagged_docs.filter(col(any_kept_col).isNull())
    if not keys_with_drops.filter(any_kept_col).isEmpty():
        kept_docs = kept_docs.union(
            flagged_docs.filter(any_kept_col).dropDuplicates([key])
        )
    return kept_docs.drop(key, any_kept_col)
