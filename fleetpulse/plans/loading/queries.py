"""Queries that aggregate, validate and load samples into the store."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.time import Period
from fleetpulse.jobs import load
from fleetpulse.operators import registry, rollup
from fleetpulse.plans.defaults import LAST_7_DAYS
from fleetpulse.plans.workspace import (
    with_sized_session,
    create_temp_store,
    with_match_flag,
)
from fleetpulse.schemas import (
    CORE_TABLES,
    DEVICES,
    FREQUENCY_AXES,
    MEASUREMENTS,
    RAW_SAMPLES,
    REGISTRY_LINES,
    SPECTRA,
)
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import read_table, read_tables


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry with the devices observed in stored data or pending raw samples."""
    return registry.registry_reconciliation(
        *read_tables(spark, data_dir, DEVICES, MEASUREMENTS, SPECTRA, RAW_SAMPLES)
    )


@with_sized_session(RAW_SAMPLES)
def rollup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw samples and aggregate them to one row per device and minute."""
    return rollup.rollup_readings(
        rollup.deduplicate_samples(read_table(spark, data_dir, RAW_SAMPLES))
    )


@with_sized_session(RAW_SAMPLES)
def power_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power spectrum of every waveform on each of the four channels."""
    return rollup.power_spectrum(
        rollup.deduplicate_samples(read_table(spark, data_dir, RAW_SAMPLES))
    )


def rollup_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean power spectrum per device, minute and waveform length."""
    return rollup.rollup_spectra(power_spectrum(spark, data_dir))


@with_sized_session(RAW_SAMPLES, MEASUREMENTS)
def load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the converted samples into the per-minute measurements and return the updated table."""
    store = create_temp_store(spark, data_dir, MEASUREMENTS)
    load.load_measurements(store, read_table(spark, data_dir, RAW_SAMPLES))
    return store[MEASUREMENTS].read()


@with_sized_session(RAW_SAMPLES, SPECTRA)
def load_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spectra of the converted waveforms and return the updated table."""
    store = create_temp_store(spark, data_dir, SPECTRA, FREQUENCY_AXES)
    load.load_spectra(store, read_table(spark, data_dir, RAW_SAMPLES))
    return store[SPECTRA].read()


@with_sized_session(RAW_SAMPLES, MEASUREMENTS)
def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update temperature and voltage from the converted samples and return all measurements, flagging updated rows."""
    store = create_temp_store(spark, data_dir, MEASUREMENTS)
    updated_df = load.reprocess_minutes(store, read_table(spark, data_dir, RAW_SAMPLES))
    return with_match_flag(
        store[MEASUREMENTS].read(), updated_df, MEASUREMENTS, "updated"
    )


def extend_frequency_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a frequency axis for each new waveform length and return all axes, flagging new rows."""
    store = create_temp_store(spark, data_dir, FREQUENCY_AXES)
    existing_df = store[FREQUENCY_AXES].read()
    load.extend_frequency_axes(store, read_table(spark, data_dir, RAW_SAMPLES))
    return with_match_flag(
        store[FREQUENCY_AXES].read(),
        existing_df,
        FREQUENCY_AXES,
        "is_new",
        matched=False,
    )
