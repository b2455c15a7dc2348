"""Lookups and updates by key or time range, with a cost proportional to the change rather than the table.

The row count and partitions of the changes are collected as observed metrics while they are computed. These
drive partition pruning and broadcast decisions without an extra Spark job. Only folders with replaced or
deleted rows are rewritten; new keys are appended.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    pmod,
    substring_index,
    unix_date,
    xxhash64,
)

from fleetpulse.filesystem import Folder
from fleetpulse.functions.spans import EMPTY_SPANS, Spans
from fleetpulse.functions.time import clamped_utc_date
from fleetpulse.operators.merge import keyed_update
from fleetpulse.runtime import CheckpointResult, checkpoint_with_metrics, shuffled
from fleetpulse.sources.layout import date_of, labels_of
from fleetpulse.sources.store import Commit, Table

# Maximum number of key values pushed down to Parquet's Bloom filters. More would match most row groups anyway.
MAX_PUSHDOWN_NAMES = 4096

# Spark assigns a whole bucket to one task, so a long history is joined in chunks of this many dates.
DATES_PER_TASK = 32

# Maximum Parquet bytes sorted by a bucketed join task. Larger buckets fall back to a shuffle join.
BUCKET_BYTES_PER_TASK = 4 << 20

# Maximum Parquet bytes per task when repartitioning by folder. Each task sorts once to join and again to write.
FOLDER_BYTES_PER_TASK = 1 << 20

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class LocatedRows(CheckpointResult):
    """Checkpointed rows with their time `spans`, (date, bucket) partitions (`cells`) and bucket count (`buckets`)."""

    spans: Spans
    cells: frozenset[tuple[str, str]]
    buckets: int

    @property
    def dates(self) -> set[date]:
        return {date.fromisoformat(day) for day, _ in self.cells}


def locate_rows(
    table: Table, rows: DataFrame, end_col: str | None = None, **metrics: Column
) -> LocatedRows:
    """Checkpoint `rows`, which must contain the table's key, and collect their time spans and partitions.

    If `end_col` is given, each row covers the interval up to that timestamp, which must be on the same date.
    """
    helper_cols = {}
    if time_col := table.schema.dated_by:
        helper_cols["_hours"] = Spans.hours(time_col, end_col or time_col)
        metrics["spans"] = Spans.metric(time_col, end_col, "_hours")
    if table.schema.bucketed:
        helper_cols["_cell"] = (
            unix_date(clamped_utc_date(time_col)).cast("long") * table.layout.buckets
            + table.layout.bucket()
        )
        metrics["cells"] = collect_set("_cell")
    checkpointed = checkpoint_with_metrics(
        rows, table.schema.key, helper_cols, **metrics
    )
    spans = Spans.observed(checkpointed.seen["spans"]) if time_col else EMPTY_SPANS
    day_bucket_pairs = (
        divmod(partition_id, table.layout.buckets)
        for partition_id in checkpointed.seen.get("cells", ())
    )
    partitions = frozenset(
        ((date(1970, 1, 1) + timedelta(day)).isoformat(), str(bucket))
        for day, bucket in day_bucket_pairs
    )
    return LocatedRows(
        **vars(checkpointed),
        spans=spans,
        cells=partitions,
        buckets=table.layout.buckets,
    )


def get_candidate_folders(table: Table, lookup: LocatedRows) -> list[str]:
    """Return the folders of a date-partitioned table that may contain a key in `lookup`."""
    folders = table.folders_on(lookup.spans.dates_among(table.dates()))
    if not table.schema.bucketed or lookup.buckets != table.layout.buckets:
        return folders
    return [
        folder
        for folder in folders
        if (labels_of(folder)["date"], labels_of(folder)["bucket"]) in lookup.cells
    ]


def _to_sql_literal(value: bytes) -> str:
    return (
        f"'{value.decode()}'"
        if re.fullmatch(rb"[\w ./:-]*", value)
        else f"string(X'{value.hex()}')"
    )


def read_candidate_rows(
    table: Table, lookup: LocatedRows, labelled: bool = False
) -> DataFrame:
    """Read the stored rows that may share a key with `lookup`, using predicate pushdown to skip most others."""
    if time_col := table.schema.dated_by:
        return table.layout.read(get_candidate_folders(table, lookup), labelled).filter(
            lookup.spans.contains(time_col)
        )
    stored = table.layout.read(table.folders, labelled)
    key_col = table.schema.key[0]
    if (
        not (table.folders and table.schema.keyed_by_name and lookup.size.small)
        or lookup.size.rows > MAX_PUSHDOWN_NAMES
    ):
        return stored
    literals = ", ".join(
        _to_sql_literal(value)
        for (value,) in lookup.rows.selectExpr(f"binary({key_col})").dropna().collect()
    )
    return stored.filter(f"{key_col} IN ({literals or 'NULL'})")


def read_existing_keys(table: Table, lookup: LocatedRows) -> DataFrame:
    """Return a join side containing every stored key that is in `lookup`.

    If `lookup` is small, the result contains only those keys and is broadcast.
    """
    stored = read_candidate_rows(table, lookup).select(*table.schema.key)
    return lookup.side(
        stored.join(lookup.side(), stored.columns, "left_semi")
        if lookup.size.small
        else stored
    )


def _filter_new_rows(table: Table, incoming: LocatedRows) -> DataFrame:
    return incoming.rows.join(
        read_existing_keys(table, incoming), list(table.schema.key), "left_anti"
    )


def missing(table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the table."""
    if not table.folders:
        return rows
    incoming = locate_rows(table, rows)
    return _filter_new_rows(table, incoming) if incoming.size.rows else rows.limit(0)


def insert_missing(table: Table, rows: DataFrame) -> None:
    """Append the rows whose key is not in the table yet. `rows` must have unique keys."""
    if not table.folders:
        table.append(rows)
    elif (incoming := locate_rows(table, rows)).size.rows:
        table.append(_filter_new_rows(table, incoming))


def snapshot_rows(table: Table, labelled: DataFrame) -> CheckpointResult:
    """Checkpoint folder-labelled rows that are about to be replaced, collecting their `folders` as a metric."""
    return checkpoint_with_metrics(
        labelled.drop("carried"), table.schema.key, folders=collect_set("folder")
    )


def snapshot_matching_rows(
    table: Table, lookup: LocatedRows
) -> CheckpointResult | None:
    """Snapshot the rows of a date-partitioned table that match a key in `lookup`, or return None if none match."""
    if not get_candidate_folders(table, lookup):
        return None
    snapshot = snapshot_rows(
        table,
        read_candidate_rows(table, lookup, labelled=True).join(
            lookup.side(), list(table.schema.key), "left_semi"
        ),
    )
    return snapshot if snapshot.size.rows else None


def get_snapshot_rows(table: Table, snapshot: CheckpointResult | None) -> DataFrame:
    return snapshot.rows.select(*table.schema.columns) if snapshot else table.read(())


def _union_carryover_rows(rows: DataFrame, carryover: DataFrame) -> DataFrame:
    return rows.selectExpr(*carryover.columns, "false AS carried").union(
        carryover.selectExpr("*", "true")
    )


def stage_replace(
    table: Table, snapshot: CheckpointResult | None, rows: DataFrame
) -> Commit:
    """Stage a single commit that deletes the rows in `snapshot` and inserts `rows`."""
    if not (snapshot and (folders := snapshot.seen["folders"])):
        return table.stage(rows)
    carryover = table.layout.read(folders).join(
        snapshot.side(), list(table.schema.key), "left_anti"
    )
    return table.stage(_union_carryover_rows(rows, carryover), folders)


def merge(table: Table, changes: DataFrame, combine: CombineFn) -> None:
    """Replace the stored rows that share a key with `changes` with `combine(stored, changes)`.

    If the table is not partitioned by date, all of its rows are passed to `combine` and replaced.
    """
    if not (table.schema.dated_by and table.folders):
        table.overwrite(combine(table.read(), changes))
    elif (incoming := locate_rows(table, changes)).size.rows:
        snapshot = snapshot_matching_rows(table, incoming)
        stage_replace(
            table, snapshot, combine(get_snapshot_rows(table, snapshot), incoming.rows)
        )()


def upsert(table: Table, rows: DataFrame) -> None:
    """Insert `rows`, replacing stored rows with the same key. `rows` must have unique keys."""

    def replace_by_key(stored: DataFrame, changes: DataFrame) -> DataFrame:
        if table.schema.dated_by:
            return changes
        return stored.join(
            shuffled(changes), list(table.schema.key), "left_anti"
        ).unionByName(changes)

    merge(table, rows.select(*table.schema.columns), replace_by_key)


def _chunk_dates(folders: Sequence[str]) -> list[list[str]]:
    days = sorted({date_of(folder).isoformat() for folder in folders})
    return [
        days[start : start + DATES_PER_TASK]
        for start in range(0, len(days), DATES_PER_TASK)
    ]


def _buckets_fit_in_task(table: Table, folders: Sequence[str]) -> bool:
    """Return whether each bucket in each date chunk is small enough for one task."""
    chunk_by_date = {
        day: index for index, days in enumerate(_chunk_dates(folders)) for day in days
    }
    root = Folder(table.spark, table.path)
    sizes = Counter()
    for folder, partition_values in zip(folders, map(labels_of, folders)):
        sizes[
            partition_values["bucket"], chunk_by_date[partition_values["date"]]
        ] += root.size(folder)
    return max(sizes.values()) <= BUCKET_BYTES_PER_TASK


@contextmanager
def _combine_with_stored(
    table: Table,
    folders: Sequence[str],
    changes: DataFrame,
    combine: CombineFn,
    in_buckets: bool,
) -> Iterator[DataFrame]:
    """Yield `combine(stored, changes)` for the folder-labelled rows stored in `folders`.

    If `in_buckets` is set, use a bucketed read with one task per bucket and date chunk.
    """
    if not in_buckets:
        yield combine(table.layout.read(folders, labelled=True), changes)
        return
    date_chunks = _chunk_dates(folders)
    stored_date = substring_index("folder", "=", -1)
    change_date = clamped_utc_date(table.schema.dated_by).cast("string")
    with table.layout.by_bucket(folders) as stored:
        results = (
            combine(
                stored.filter(stored_date.isin(days)),
                changes.filter(change_date.isin(days)),
            )
            for days in date_chunks
        )
        yield reduce(DataFrame.union, results)


def _repartition_by_folder(
    table: Table, folders: Sequence[str], *join_sides: DataFrame
) -> list[DataFrame]:
    """Co-partition folder-labelled `join_sides` by `_task`, packing small folders and splitting large ones by key."""
    root, assignments, num_tasks, remaining_bytes = (
        Folder(table.spark, table.path),
        [],
        0,
        0,
    )
    for folder in sorted(folders):
        folder_bytes = root.size(folder)
        num_splits = ceil(folder_bytes / FOLDER_BYTES_PER_TASK)
        if folder_bytes > remaining_bytes:
            num_tasks, remaining_bytes = num_tasks + num_splits, FOLDER_BYTES_PER_TASK
        remaining_bytes -= folder_bytes
        assignments.append(
            {"folder": folder, "_first": num_tasks - num_splits, "_parts": num_splits}
        )
    assignments_df = broadcast(
        table.spark.createDataFrame(pa.Table.from_pylist(assignments))
    )
    task_id = (col("_first") + pmod(xxhash64(*table.schema.key), "_parts")).cast("int")
    return [
        df.join(assignments_df, "folder")
        .withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        for df in join_sides
    ]


def update_by_key(
    table: Table, changes: DataFrame, columns: Sequence[str], labelled: bool = False
) -> DataFrame:
    """Update `columns` of a bucketed table where the keys match, without inserting. Return the updated keys.

    The changes are shuffled to match the table's bucketing, and each task rewrites the files it reads. Stored
    rows are shuffled only if a bucket is too large for one task. Changes already `labelled` with the folder
    of their target row skip the lookup, and a single shuffle then serves both the join and the write.
    """
    key_cols = list(table.schema.key)

    def find_matches(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return stored.select(*key_cols, "folder").join(
            incoming.side(updates.select(key_cols)), key_cols, "left_semi"
        )

    def apply_updates(
        stored: DataFrame, updates: DataFrame, join_keys: Sequence[str] = key_cols
    ) -> DataFrame:
        return keyed_update(stored, shuffled(updates), join_keys, columns)

    if labelled:
        incoming = snapshot = snapshot_rows(
            table, changes.select(*key_cols, *columns, "folder")
        )
    else:
        incoming = locate_rows(table, changes.select(*key_cols, *columns))
        if not (folders := get_candidate_folders(table, incoming)):
            return table.read(()).select(key_cols)
        with _combine_with_stored(
            table,
            folders,
            incoming.rows,
            find_matches,
            _buckets_fit_in_task(table, folders),
        ) as rows:
            snapshot = snapshot_rows(table, rows)
    if affected_folders := snapshot.seen["folders"]:
        in_buckets = _buckets_fit_in_task(table, affected_folders)
        if labelled and not in_buckets:
            stored, updates = _repartition_by_folder(
                table,
                affected_folders,
                table.layout.read(affected_folders, labelled=True),
                incoming.rows,
            )
            table.stage(
                apply_updates(stored, updates, [*key_cols, "_task"]),
                affected_folders,
                in_place=True,
            )()
        else:
            with _combine_with_stored(
                table, affected_folders, incoming.rows, apply_updates, in_buckets
            ) as rows:
                table.stage(rows, affected_folders, in_place=in_buckets)()
    return snapshot.rows.select(key_cols)


def overwrite_spans(table: Table, rows: DataFrame, spans: Spans) -> None:
    """Atomically delete the rows within `spans` and insert `rows`."""
    in_spans = spans.contains(table.schema.dated_by)
    folders = table.folders_on(spans.dates_among(table.dates()))
    if folders:
        affected_folders = (
            table.layout.read(folders, labelled=True)
            .filter(in_spans)
            .select("folder")
            .distinct()
        )
        folders = [folder for (folder,) in affected_folders.collect()]
    table.stage(
        _union_carryover_rows(rows, table.layout.read(folders).filter(~in_spans)),
        folders,
    )()
