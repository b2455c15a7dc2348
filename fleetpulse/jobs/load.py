"""Load converted samples into the per-minute tables.

`load_measurements` and `load_spectra` merge into the stored aggregates without retaining the samples.
`log_samples` retains them, so it can rebuild a minute exactly when late samples arrive.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    flatten,
    isnull,
    lit,
    when,
)

from fleetpulse.functions.time import MINUTE
from fleetpulse.jobs import changes
from fleetpulse.jobs.changes import LocatedRows
from fleetpulse.operators import merge, rollup
from fleetpulse.runtime import (
    CheckpointResult,
    run_concurrently,
    checkpoint_with_metrics,
    staged,
)
from fleetpulse.schemas import (
    FACT_KEY,
    FREQUENCY_AXES,
    MEASUREMENTS,
    METRICS,
    POWERS,
    RAW_SAMPLES,
    SPECTRA,
    Schema,
)
from fleetpulse.sources.store import Commit, Store

SAMPLE_LOG = RAW_SAMPLES.named(
    "samples", key=("ts", "du_id", "filename", "entry_no"), dated_by="ts"
)
UNKEYED_SAMPLES = RAW_SAMPLES.named(
    "quarantined_samples", key=("filename", "entry_no"), dated_by="received_at"
)
MIXED_LENGTH_SPECTRA = SPECTRA.named(
    "quarantined_spectra", key=(*FACT_KEY, "len"), bucketed=False
)

# More rows than this for one device and minute may be mostly duplicates, so deduplicate early to avoid task skew.
FLOOD_ROWS = 100_000


def _originals_schema(schema: Schema) -> Schema:
    """Return the schema that preserves rows from other sources as they were before their minute's first logged sample."""
    return schema.named(f"original_{schema.name}", bucketed=False)


def quarantine_unkeyed(store: Store, raw_samples: DataFrame) -> None:
    """Quarantine rows with a null du_id or ts, or a ts outside the supported date range."""
    invalid_samples = raw_samples.filter(~rollup.is_loadable())
    changes.insert_missing(
        store[UNKEYED_SAMPLES],
        invalid_samples.dropDuplicates(list(UNKEYED_SAMPLES.key)),
    )


def _aggregate_minute_spectra(samples: DataFrame) -> CheckpointResult:
    minutes = merge.with_mixed_flag(
        rollup.rollup_spectra(rollup.power_spectrum(samples))
    )
    return checkpoint_with_metrics(
        minutes, FACT_KEY, mixed=count_if("mixed"), lengths=collect_set("len")
    )


def _quarantine_mixed_lengths(store: Store, minutes: CheckpointResult) -> None:
    if minutes.seen["mixed"]:
        changes.upsert(store[MIXED_LENGTH_SPECTRA], minutes.rows.filter("mixed"))


def _add_missing_axes(
    store: Store, minutes: CheckpointResult, sample_rate: float
) -> None:
    axes = store[FREQUENCY_AXES]
    if new_lengths := set(minutes.seen["lengths"]) - {
        length for (length,) in axes.read().select("len").collect()
    }:
        axes.append(
            rollup.frequency_axes(
                minutes.rows.filter(col("len").isin(new_lengths)), sample_rate
            )
        )


def load_measurements(store: Store, raw_samples: DataFrame) -> None:
    """Merge samples into the stored per-minute measurements without double counting."""
    minutes = rollup.minute_readings(rollup.deduplicate_samples(raw_samples))
    run_concurrently(
        store.spark,
        lambda: changes.merge(store[MEASUREMENTS], minutes, merge.merge_measurements),
        lambda: quarantine_unkeyed(store, raw_samples),
    )


def load_spectra(
    store: Store, raw_samples: DataFrame, sample_rate: float = rollup.SAMPLE_RATE
) -> None:
    """Aggregate waveforms into per-minute spectra and upsert them, adding a frequency axis for each new length."""
    minutes = _aggregate_minute_spectra(rollup.deduplicate_samples(raw_samples))
    run_concurrently(
        store.spark,
        lambda: changes.merge(store[SPECTRA], minutes.rows, merge.merge_spectra),
        lambda: _quarantine_mixed_lengths(store, minutes),
        lambda: _add_missing_axes(store, minutes, sample_rate),
        lambda: quarantine_unkeyed(store, raw_samples),
    )


def _snapshot_minutes(
    store: Store, schema: Schema, touched: LocatedRows, logged: DataFrame
) -> CheckpointResult | None:
    """Snapshot the stored rows for the `touched` minutes, saving those with no `logged` sample as originals."""
    if snapshot := changes.snapshot_matching_rows(store[schema], touched):
        if (
            originals := checkpoint_with_metrics(
                snapshot.rows.join(logged, list(FACT_KEY), "left_anti"), FACT_KEY
            )
        ).size.rows:
            changes.insert_missing(store[_originals_schema(schema)], originals.rows)
    return snapshot


def _rebuild_measurements(
    store: Store, samples: DataFrame, touched: LocatedRows, logged: DataFrame
) -> Commit:
    table = store[MEASUREMENTS]
    minutes = rollup.minute_readings(samples)
    stored = changes.get_snapshot_rows(
        table, snapshot := _snapshot_minutes(store, MEASUREMENTS, touched, logged)
    )
    if not snapshot:
        return table.stage(merge.merge_measurements(stored, minutes))
    originals = changes.read_candidate_rows(
        store[_originals_schema(MEASUREMENTS)], touched
    )
    return changes.stage_replace(
        table, snapshot, merge.rebuild_measurements(stored, originals, minutes)
    )


def _rebuild_spectra(
    store: Store,
    samples: DataFrame,
    touched: LocatedRows,
    logged: DataFrame,
    rate: float,
) -> Commit:
    table = store[SPECTRA]
    take_snapshot = partial(_snapshot_minutes, store, SPECTRA, touched, logged)
    minutes, snapshot = run_concurrently(
        store.spark, partial(_aggregate_minute_spectra, samples), take_snapshot
    )
    stored = changes.get_snapshot_rows(table, snapshot)
    if snapshot:
        originals = changes.read_candidate_rows(
            store[_originals_schema(SPECTRA)], touched
        )
        sample_times = minutes.rows.groupBy(*FACT_KEY).agg(
            flatten(collect_list("ts_list")).alias("ts_list")
        )
        stored = merge.roll_back_samples(
            stored, originals, sample_times, ("len", *POWERS, "weight", "ts_list")
        ).dropna(subset="len")
    commit, *_ = run_concurrently(
        store.spark,
        lambda: changes.stage_replace(
            table, snapshot, merge.merge_spectra(stored, minutes.rows)
        ),
        lambda: _quarantine_mixed_lengths(store, minutes),
        lambda: _add_missing_axes(store, minutes, rate),
    )
    return commit


def _get_affected_minutes(store: Store, raw_samples: DataFrame) -> LocatedRows:
    """Return the distinct (minute, device) keys of the loadable samples.

    The `unkeyed` metric flags whether any sample is unloadable; `busiest` is the maximum row count per key.
    """
    sample_keys = raw_samples.select(
        *(when(rollup.is_loadable(), col(name)).alias(name) for name in ("ts", "du_id"))
    )
    key_counts = (
        rollup.with_minute(sample_keys)
        .groupBy(*FACT_KEY)
        .agg(count("ts").alias("n_rows"))
    )
    touched = changes.locate_rows(
        store[MEASUREMENTS],
        key_counts,
        unkeyed=bool_or(isnull("du_id")),
        busiest=F.max("n_rows"),
    )
    return replace(touched, rows=touched.rows.select(*FACT_KEY).dropna())


def log_samples(
    store: Store, raw_samples: DataFrame, sample_rate: float | None = rollup.SAMPLE_RATE
) -> LocatedRows:
    """Append samples to the log and rebuild each affected minute from all logged samples. Return those minutes.

    The result matches a single full load regardless of how the samples are batched; for spectra, the
    batches must be processed in arrival order. Spectra are skipped if `sample_rate` is None.
    """
    sample_log = store[SAMPLE_LOG]
    touched = _get_affected_minutes(store, raw_samples)
    # Staging unkeyed rows with the samples saves a scan, but the early deduplication for skew would drop them.
    stage_unkeyed = (
        touched.seen["unkeyed"] and 0 < touched.seen["busiest"] <= FLOOD_ROWS
    )
    if touched.seen["unkeyed"] and not stage_unkeyed:
        quarantine_unkeyed(store, raw_samples)
    if not touched.spans.ranges:
        return touched

    prior_samples = rollup.with_minute(
        sample_log.within(touched.spans.widened(MINUTE))
    ).join(touched.side(), list(FACT_KEY), "semi")
    logged = prior_samples.select(*FACT_KEY)
    if touched.spans.dates_among(sample_log.dates()):
        prior_samples, logged = (
            checkpointed := checkpoint_with_metrics(prior_samples, FACT_KEY)
        ).rows, checkpointed.side()
    all_samples = prior_samples.withColumn("is_logged", lit(True)).unionByName(
        raw_samples, allowMissingColumns=True
    )
    if touched.seen["busiest"] > FLOOD_ROWS:
        all_samples = rollup.deduplicate_samples(all_samples, desc("is_logged"))

    with staged(
        rollup.samples_by_minute(
            all_samples, desc("is_logged"), keep_unloadable=stage_unkeyed
        )
    ) as samples:
        if stage_unkeyed:
            # Unkeyed rows are clustered together, so Parquet statistics let the scan skip nearly all other rows.
            quarantine_unkeyed(
                store,
                samples.filter("unloadable.split IS NOT NULL").select(
                    *RAW_SAMPLES.columns
                ),
            )
            samples = samples.filter("unloadable.split IS NULL")
        # A stored row counts as original while its minute has no logged sample, so the log is committed first.
        writes = [
            partial(
                sample_log.stage, samples.filter("is_logged IS NULL"), in_place=True
            ),
            partial(_rebuild_measurements, store, samples, touched, logged),
        ]
        if sample_rate:
            writes.append(
                partial(_rebuild_spectra, store, samples, touched, logged, sample_rate)
            )
        for commit in run_concurrently(store.spark, *writes):
            commit()
    return touched


def reprocess_minutes(store: Store, raw_samples: DataFrame) -> DataFrame:
    """Recompute the stored temperature and voltage from samples, without inserting. Return the updated keys."""
    means = rollup.rollup_readings(rollup.deduplicate_samples(raw_samples))
    return changes.update_by_key(store[MEASUREMENTS], means, METRICS)


def extend_frequency_axes(
    store: Store, raw_samples: DataFrame, sample_rate: float = rollup.SAMPLE_RATE
) -> None:
    """Insert a frequency axis for each waveform length that does not have one yet."""
    axes = rollup.frequency_axes(rollup.waveform_lengths(raw_samples), sample_rate)
    changes.insert_missing(store[FREQUENCY_AXES], axes)
