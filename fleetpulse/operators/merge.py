"""Idempotent operations for merging new data into stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    nullif,
    row_number,
    sort_array,
    struct,
    when,
)

from fleetpulse.functions.arrays import or_empty
from fleetpulse.runtime import shuffled
from fleetpulse.schemas import FACT_KEY, METRICS


def keyed_update(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` where the keys match, even with null, and flag those rows as `updated`.

    No rows are inserted. `changes` must be unique on `keys`.
    """
    is_matched = col("_change").isNotNull()
    update_exprs = {
        column: when(is_matched, col("_change")[column]).otherwise(col(column))
        for column in columns
    }
    joined = target.join(
        changes.select(*keys, struct(*columns).alias("_change")), list(keys), "left"
    )
    return joined.withColumns(update_exprs).select(
        *target.columns, is_matched.alias("updated")
    )


def _with_original(
    stored: DataFrame, originals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    original_values = originals.select(*FACT_KEY, struct(*columns).alias("_original"))
    return stored.join(shuffled(original_values), list(FACT_KEY), "left")


def _restore_columns(
    df: DataFrame, timestamps_col: str, columns: Sequence[str]
) -> DataFrame:
    unknown_timestamps = array_except(
        or_empty("ts_list"), concat(timestamps_col, or_empty("_original.ts_list"))
    )
    df = df.withColumn("_explained", array_size(unknown_timestamps) == 0)
    restore_exprs = {
        name: when(col("_explained"), col("_original")[name]).otherwise(col(name))
        for name in columns
    }
    return df.withColumns(restore_exprs)


def roll_back_samples(
    stored: DataFrame, originals: DataFrame, samples: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Restore `columns` to their values before any of `samples` (datetime, du_id, ts_list) were merged.

    Values come from `originals`, or are null if the samples created the row. A row whose `ts_list`
    contains a timestamp from neither source was modified by another writer and is left unchanged.
    """
    sample_timestamps = samples.select(*FACT_KEY, col("ts_list").alias("_times"))
    joined = _with_original(stored, originals, columns).join(
        shuffled(sample_timestamps), list(FACT_KEY), "left"
    )
    return _restore_columns(joined, "_times", columns).select(*stored.columns)


def _unmerged_readings(readings: Column) -> Column:
    """Return readings whose timestamp is not in `ts_list`. `map_zip_with` keeps the cost linear for large bursts."""
    stored_timestamps = array_distinct(array_compact("ts_list"))
    unmatched = map_zip_with(
        map_from_arrays(readings["at"], readings),
        map_from_arrays(stored_timestamps, stored_timestamps),
        lambda _, reading, stored_ts: when(stored_ts.isNull(), reading),
    )
    overlap_count = array_size(array_intersect(readings["at"], "ts_list"))
    return when(overlap_count > 0, array_compact(map_values(unmatched))).otherwise(
        readings
    )


def merge_measurements(stored: DataFrame, minutes: DataFrame) -> DataFrame:
    """Upsert `minute_readings` output into the stored rows, skipping readings already in `ts_list`.

    Each stored mean is weighted by the row's `weight`, and stored uptime is preserved.
    """
    return _merge_readings(stored.join(shuffled(minutes), list(FACT_KEY), "full"))


def rebuild_measurements(
    stored: DataFrame, originals: DataFrame, minutes: DataFrame
) -> DataFrame:
    """Apply the equivalent of `roll_back_samples` then `merge_measurements` in a single pass over `minutes`."""
    columns = (*METRICS, "weight", "ts_list")
    joined = _with_original(stored, originals, columns).join(
        shuffled(minutes), list(FACT_KEY), "full"
    )
    return _merge_readings(_restore_columns(joined, "readings.at", columns))


def _merge_readings(df: DataFrame) -> DataFrame:
    new_readings = col("_new")
    has_new = array_size(new_readings) > 0
    stored_weight = greatest("weight", lit(0))

    def weighted_mean(metric: str) -> Column:
        values = array_compact(new_readings[metric])
        weight = when(col(metric).isNotNull(), stored_weight).otherwise(0)
        total = aggregate(
            values, weight * coalesce(metric, lit(0.0)), lambda acc, x: acc + x
        )
        return coalesce(total / (weight + nullif(array_size(values), lit(0))), metric)

    merged_timestamps = sort_array(
        array_union(array_compact(or_empty("ts_list")), new_readings["at"])
    )
    return df.withColumn("_new", _unmerged_readings(col("readings"))).select(
        *FACT_KEY,
        *(weighted_mean(metric).alias(metric) for metric in METRICS),
        when(has_new, stored_weight + array_size(new_readings))
        .otherwise(col("weight"))
        .alias("weight"),
        "uptime",
        when(has_new, merged_timestamps).otherwise(col("ts_list")).alias("ts_list"),
    )


def with_mixed_flag(minute_spectra: DataFrame) -> DataFrame:
    """Add a `mixed` flag for minutes whose waveforms differ in length and so cannot form a single spectrum."""
    return minute_spectra.withColumn(
        "mixed", count("*").over(Window.partitionBy(*FACT_KEY)) > 1
    )


def merge_spectra(stored: DataFrame, minutes: DataFrame) -> DataFrame:
    """Upsert the non-mixed rows from `with_mixed_flag`, replacing a stored row only if the new one has more samples."""
    incoming = minutes.filter("NOT mixed").drop("mixed")
    candidates = stored.select(*incoming.columns, lit(False).alias("_new")).union(
        incoming.select("*", lit(True))
    )
    rank_window = Window.partitionBy(*FACT_KEY).orderBy(
        coalesce("weight", lit(0)).desc(), "_new"
    )
    return (
        candidates.withColumn("_rank", row_number().over(rank_window))
        .filter("_rank = 1")
        .select(*incoming.columns)
    )
