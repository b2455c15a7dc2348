"""Maintenance jobs for tables that receive small streaming appends."""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetpulse.filesystem import Folder
from fleetpulse.schemas import Schema
from fleetpulse.sources.store import Store, Table

MAX_SMALL_FOLDERS = 32
SMALL_FOLDER_BYTES = 32 << 20


def compact(
    table: Table,
    aggregate_fn: Callable[[DataFrame], DataFrame] | None = None,
    at_least: int = MAX_SMALL_FOLDERS,
    small_bytes: int = SMALL_FOLDER_BYTES,
) -> None:
    """Compact a partition's small folders once their count reaches `at_least`, applying `aggregate_fn` if given.

    Slices other than slice 0 are eligible only if they span multiple folders.
    """
    folders_by_slice = defaultdict(list)
    folders_by_partition = defaultdict(list)
    root = Folder(table.spark, table.path)
    for folder in table.folders:
        folders_by_slice[tuple(folder.split("/")[1:])].append(folder)
    for (slice_label, *partition), folders in folders_by_slice.items():
        if slice_label == "slice=0" or len(folders) > 1:
            folders_by_partition[tuple(partition)] += folders
    candidate_groups = (
        folders for folders in folders_by_partition.values() if len(folders) >= at_least
    )
    small_folder_groups = (
        [folder for folder in folders if root.size(folder) < small_bytes]
        for folders in candidate_groups
    )
    if folders_to_compact := [
        folder
        for folders in small_folder_groups
        if len(folders) >= at_least
        for folder in folders
    ]:
        rows = table.layout.read(folders_to_compact)
        table.stage(
            (aggregate_fn(rows) if aggregate_fn else rows).withColumn(
                "carried", lit(True)
            ),
            folders_to_compact,
        )()


def rebucket(store: Store, schema: Schema, num_buckets: int) -> None:
    """Rewrite a bucketed table with `num_buckets` buckets, for example after the fleet has grown.

    The rows and the new bucket count are committed atomically, so an interrupted job is safe to rerun.
    This is a no-op if the table is empty or already has that bucket count.
    """
    if num_buckets < 1:
        raise ValueError("a table needs at least one bucket")
    table = store[schema]
    if table.folders and table.layout.buckets != num_buckets:
        rows, table.layout = table.read(), replace(table.layout, buckets=num_buckets)
        table.overwrite(rows)


def list_obsolete_paths(table: Table) -> list[str]:
    """List unreferenced folders and old commit files, which a retention policy may delete while no job is running."""
    unreferenced_folders = sorted(
        set(table.layout.folders_of("write=*")) - set(table.folders)
    )
    old_commit_files = Folder(table.spark, table.path).find("_commits/*/*.json")[:-1]
    return [
        f"{table.path}/{name}" for name in (*unreferenced_folders, *old_commit_files)
    ]
