"""Utilities for scratch storage, checkpointing, size metrics, partition sizing, join hints and concurrent writes."""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fleetpulse.filesystem import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SINGLE_MACHINE_CHECKPOINTS = "/tmp/fleetpulse-checkpoints"

# Broadcast row limits: one for narrow numeric rows (four years at one row per minute), one for file names.
BROADCAST_ROWS = 2_000_000
BROADCAST_NAMES = 200_000

# Maximum total size of the string, binary and array values in a broadcast.
BROADCAST_BYTES = 32 << 20

# Target compressed bytes per task, read from files or a shuffle. Readings compress so well that sorting or
# grouping them needs 20-40x as much memory.
TASK_BYTES = 8 << 20

# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 3


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must survive the loss of any executor."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] == "local":
        return SINGLE_MACHINE_CHECKPOINTS
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` and apply `settings` to the clone only, so other jobs are unaffected."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _parse_bytes(setting: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", setting.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session tuned for `input_bytes`, so that more input produces more tasks rather than larger ones.

    Existing settings of `spark` that produce even smaller tasks are preserved.
    """
    if input_bytes <= TASK_BYTES:
        return spark
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }
    conf = spark.conf.getAll
    shuffle_key = "spark.sql.shuffle.partitions"
    settings = {
        name: min(limit, _parse_bytes(conf.get(name, str(limit))))
        for name, limit in limits.items()
    }
    settings[shuffle_key] = max(
        int(spark.conf.get(shuffle_key)),
        input_bytes * SHUFFLE_EXPANSION_FACTOR // TASK_BYTES,
    )
    return clone_session(spark, {name: str(value) for name, value in settings.items()})


def current_streaming_query_id(spark: SparkSession) -> str | None:
    """Return the ID of the streaming query whose micro-batch this thread is processing, if any."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def scratch_folder(spark: SparkSession) -> TempFolder:
    return TempFolder(spark, get_checkpoint_root(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_root(spark))
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as Parquet in the shared directory for the duration of the `with` block.

    Unlike a checkpoint, the copy supports column pruning and gives Spark accurate size statistics.
    """
    folder = scratch_folder(rows.sparkSession)
    try:
        rows.write.parquet(f"{folder.path}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    finally:
        folder.discard()


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the fact tables, so a low size estimate cannot broadcast it."""
    return rows.hint("merge")


class JoinSideSize(NamedTuple):
    """The row count of a join side, and whether it is within the broadcast row and byte limits."""

    rows: int
    small: bool


def _variable_length_sizes(value: Column, kind: DataType) -> list[Column]:
    """Return a byte-size expression for each variable-length part of `value`, including nested ones."""
    if isinstance(kind, StructType):
        return [
            size
            for field in kind
            for size in _variable_length_sizes(value[field.name], field.dataType)
        ]
    if isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        total = aggregate(
            value,
            zero,
            lambda acc, x: sum(_variable_length_sizes(x, kind.elementType), acc + 8),
        )
        return [coalesce(total, zero)]
    return (
        [coalesce(octet_length(value), lit(0))]
        if isinstance(kind, StringType | BinaryType)
        else []
    )


def _byte_size_aggregates(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return aggregates that sum the byte sizes of the variable-length values in `columns`."""
    return [
        F.sum(size)
        for name in columns
        for size in _variable_length_sizes(rows[name], rows.schema[name].dataType)
    ]


def _classify_size(count: int, weights: Sequence[int | None]) -> JoinSideSize:
    max_rows = BROADCAST_NAMES if weights else BROADCAST_ROWS
    return JoinSideSize(
        count, count <= max_rows and sum(filter(None, weights)) <= BROADCAST_BYTES
    )


def measure(rows: DataFrame, count: int | None = None) -> JoinSideSize:
    """Measure a join side's rows and bytes in one scan. For narrow rows, pass an upper bound `count` to skip it."""
    size_aggs = _byte_size_aggregates(rows, rows.columns)
    if count is not None:
        return _classify_size(count, [0] * len(size_aggs))
    count, *byte_sizes = rows.agg(F.count("*"), *size_aggs).first()
    return _classify_size(count, byte_sizes)


@dataclass(frozen=True)
class CheckpointResult:
    """A checkpointed DataFrame, the size of its `key` columns, and the metrics observed during the write (`seen`)."""

    rows: DataFrame
    key: Sequence[str]
    size: JoinSideSize
    seen: Mapping[str, Any]

    def side(self, subset_df: DataFrame | None = None) -> DataFrame:
        """Return the keys, or a `subset_df` no larger than them, hinted as broadcast if small, else as sort-merge."""
        subset_df = self.rows.select(*self.key) if subset_df is None else subset_df
        return broadcast(subset_df) if self.size.small else shuffled(subset_df)

    def few(self, subset_df: DataFrame) -> DataFrame:
        """Like `side`, but measure `subset_df`, usually far smaller, when the keys are too large to broadcast."""
        return broadcast(subset_df) if self.size.small else prepare_join_side(subset_df)


def checkpoint_with_metrics(
    rows: DataFrame,
    key: Sequence[str] | None = None,
    temp_cols: Mapping[str, Column] | None = None,
    **metrics: Column,
) -> CheckpointResult:
    """Checkpoint `rows`, observing their size and the aggregate `metrics` in the same job.

    The observation runs in the final stage, where Spark counts each partition once regardless of task retries.
    It is evaluated slowly, row by row, so precompute expensive expressions as `temp_cols`, which are then dropped.
    """
    key = key or rows.columns
    observation = Observation()
    metrics["size"] = array(F.count(lit(1)), *_byte_size_aggregates(rows, key))
    report = struct(*(metric.alias(name) for name, metric in metrics.items()))
    input_df = rows.withColumns(temp_cols) if temp_cols else rows
    observed_df = input_df.observe(
        observation, to_json(report, {"ignoreNullFields": "false"}).alias("report")
    )
    checkpointed_df = checkpoint(
        observed_df.drop(*temp_cols) if temp_cols else observed_df
    )
    observed_metrics = json.loads(observation.get["report"])
    count, *byte_sizes = observed_metrics.pop("size")
    return CheckpointResult(
        checkpointed_df, key, _classify_size(count, byte_sizes), observed_metrics
    )


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Broadcast a join side if `measure` reports it as small; otherwise hint a sort-merge join."""
    return broadcast(rows) if measure(rows, count).small else shuffled(rows)


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialize and measure a join side before the join is planned.

    Otherwise Spark would only detect that an aggregate is small after shuffling the other side too.
    """
    return checkpoint_with_metrics(rows).side()


def prefilter_by_keys(large_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `large_df` at scan time with a broadcast semi join, ahead of the main join, if `keys_df` is small."""
    return (
        large_df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if measure(keys_df).small
        else large_df
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, since Spark would coalesce the still-small input into too few tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all, and return their results or raise the first failure."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
