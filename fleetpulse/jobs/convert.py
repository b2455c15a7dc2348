"""Convert raw files to typed rows in a separate stage before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_distinct, count_if

from fleetpulse.functions.paths import file_name, file_stem
from fleetpulse.jobs.changes import insert_missing
from fleetpulse.operators.decoding import (
    DELIVERY_KEY,
    decode_files,
    decode_parts,
    delivery_verdicts,
    samples_except,
)
from fleetpulse.runtime import run_concurrently, checkpoint_with_metrics, staged
from fleetpulse.schemas import SAMPLE_FIELDS, TRACES, Schema
from fleetpulse.sources.decoders import JSON_LINES, Decoder
from fleetpulse.sources.folders import poll_folder
from fleetpulse.sources.splits import read_parts
from fleetpulse.sources.store import Store

_DELIVERY_COLUMNS = {"path": "string", "modified_at": "timestamp", "digest": "string"}

CONVERTED_SAMPLES = Schema(
    "converted_samples",
    {**_DELIVERY_COLUMNS, "line_no": "bigint", **SAMPLE_FIELDS},
    key=(*DELIVERY_KEY, "line_no"),
    dated_by="modified_at",
)
CORRUPT_FILES = Schema(
    "quarantined_files",
    {**_DELIVERY_COLUMNS, "error": "string"},
    key=DELIVERY_KEY,
    dated_by="modified_at",
)


def _store_entries(store: Store, decoded: DataFrame) -> None:
    with staged(decoded) as entries:
        corrupt_files = checkpoint_with_metrics(
            delivery_verdicts(entries).filter("error IS NOT NULL"), DELIVERY_KEY
        )
        run_concurrently(
            store.spark,
            lambda: insert_missing(
                store[CONVERTED_SAMPLES], samples_except(entries, corrupt_files.side())
            ),
            lambda: insert_missing(store[CORRUPT_FILES], corrupt_files.rows),
        )


def convert_deliveries(
    store: Store, deliveries: DataFrame, decoder: Decoder = JSON_LINES
) -> None:
    """Store the samples and waveforms of each new valid delivery, and quarantine corrupt ones with their error."""
    _store_entries(store, decode_files(deliveries, decoder))


def convert_folder(store: Store, folder: str, decoder: Decoder = JSON_LINES) -> None:
    """Convert files of any size from a filesystem folder as `convert_deliveries` does, skipping dotfiles."""
    visible_files = poll_folder(store.spark, folder).filter(
        ~file_name("path").startswith(".")
    )
    _store_entries(store, decode_parts(read_parts(visible_files, folder, decoder)))


def conversion_results(store: Store) -> DataFrame:
    """Return one row per converted sample and one per corrupt delivery."""
    results = (
        store[CONVERTED_SAMPLES]
        .read()
        .unionByName(store[CORRUPT_FILES].read(), allowMissingColumns=True)
    )
    stem = file_stem("path").alias("stem")
    is_corrupt = col("error").isNotNull().alias("corrupt")
    return results.select(
        *DELIVERY_KEY, stem, "line_no", *SAMPLE_FIELDS, is_corrupt, "error"
    )


def conversion_summary(store: Store) -> DataFrame:
    """Return one row per delivery with its event, waveform and device counts, time range and any error."""
    waveform_count = sum(count_if(array_size(trace) > 0) for trace in TRACES)
    return (
        conversion_results(store)
        .groupBy(*DELIVERY_KEY, "stem", "corrupt", "error")
        .agg(
            count("line_no").alias("events"),
            waveform_count.alias("waveforms"),
            count_distinct("du_id").alias("devices"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
