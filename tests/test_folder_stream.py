"""Tests for the folder streaming source on the local filesystem. All files are synthetic."""

import os
import tracemalloc
from hashlib import sha256
from pathlib import Path
from threading import Timer

import pytest

from fleetpulse.sources.folder_stream import (
    OPEN_COST_BYTES,
    FolderUnavailableError,
    FolderReader,
)
from tests.support import at, put_file

# This file is unreadable even by root.
UNREADABLE_PATH = "/proc/sys/vm/drop_caches"


class StreamReaderHarness:
    """Drives a FolderReader through Spark's micro-batch call sequence."""

    def __init__(self, root: Path, offset: int = 0, **options: object):
        (root / "in").mkdir(exist_ok=True)
        paths = {"folder": f"file:{root}/in", "journal": f"file:{root}/journal"}
        self.reader = FolderReader(
            paths
            | {"settle_seconds": 0, "most_bytes": 100, "bytes_per_task": 10**9}
            | options
        )
        self.offset = {"listing": offset}

    def plan(self) -> list:
        start_offset, self.offset = self.offset, self.reader.latestOffset()
        return self.reader.partitions(start_offset, self.offset)

    def read(self, partitions: list) -> list[tuple]:
        rows = [
            row
            for partition in partitions
            for batch in self.reader.read(partition)
            for row in batch.to_pylist()
        ]
        self.reader.commit(self.offset)
        return [
            (
                Path(row["path"]).name,
                row["error"][:10] if row["error"] else row["content"],
            )
            for row in rows
        ]

    def take(self) -> list[tuple]:
        return self.read(self.plan())


@pytest.mark.parametrize("digests", ["true", "false"])
def test_large_file_is_not_fully_loaded_into_memory(tmp_path, digests):
    harness = StreamReaderHarness(tmp_path, digests=digests)
    content = bytes(64 << 20)
    put_file(tmp_path / "in" / "large", content)
    (partition,) = harness.plan()
    tracemalloc.start()
    row = harness.reader._row(*partition.shown)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row.get("digest") == (
        sha256(content).hexdigest() if digests == "true" else None
    )
    assert peak_bytes < len(content) / 16


def test_uncommitted_listing_survives_restart_and_batch_replay_is_deterministic(
    tmp_path,
):
    put_file(tmp_path / "in" / "a", b"1")
    original_partitions = StreamReaderHarness(tmp_path).plan()
    put_file(tmp_path / "in" / "b", b"2")

    restarted = StreamReaderHarness(tmp_path)

    assert restarted.take() == [("a", b"1"), ("b", b"2")]
    assert (
        restarted.reader.partitions({"listing": 0}, {"listing": 1})
        == original_partitions
    )
    assert StreamReaderHarness(tmp_path, offset=2).take() == []


def test_missing_replaced_oversized_and_unreadable_files_do_not_block_others(tmp_path):
    harness = StreamReaderHarness(tmp_path)
    input_dir = tmp_path / "in"
    for name in ("gone", "replaced", "sound", os.fsdecode(b"\xff")):
        put_file(input_dir / name, b"old")
    put_file(input_dir / "large", bytes(101))
    (input_dir / "locked").symlink_to(UNREADABLE_PATH)
    partitions = harness.plan()
    (input_dir / "gone").rename(tmp_path / "gone")
    put_file(input_dir / "replaced", b"new", modified=at(1))

    expected = [
        ("large", None),
        ("locked", "unreadable"),
        ("sound", b"old"),
        ("\ufffd", "unreadable"),
    ]
    assert harness.read(partitions) == expected
    assert harness.take() == [("replaced", b"new")]


def test_unreadable_file_is_retried_once_readable_after_restart(tmp_path):
    harness = StreamReaderHarness(tmp_path)
    file = tmp_path / "in" / "flaky"
    put_file(file, b"abc")
    partitions = harness.plan()
    file.rename(tmp_path / "aside")
    file.symlink_to(UNREADABLE_PATH)
    assert harness.read(partitions) == [("flaky", "unreadable")]
    (tmp_path / "aside").replace(file)

    restarted = StreamReaderHarness(tmp_path, offset=1)

    assert [restarted.take(), restarted.take()] == [[("flaky", b"abc")], []]


def test_partially_written_file_is_deferred_until_stable(tmp_path):
    harness = StreamReaderHarness(tmp_path, settle_seconds=0.6)
    for name in ("done", "growing"):
        put_file(tmp_path / "in" / name, b"a")
    Timer(0.3, put_file, (tmp_path / "in" / "growing", b"ab")).start()
    assert [harness.take(), harness.take()] == [[("done", b"a")], [("growing", b"ab")]]


def test_files_are_packed_into_partitions_and_journal_prunes_removed_files(tmp_path):
    harness = StreamReaderHarness(tmp_path, bytes_per_task=4 * OPEN_COST_BYTES + 4)
    for batch_id in range(3):
        (tmp_path / "in").rename(tmp_path / f"archive {batch_id}")
        for file_index in range(10):
            put_file(tmp_path / "in" / f"{batch_id}-{file_index}", b"x")
        partitions = harness.plan()
        assert [len(harness.read([partition])) for partition in partitions] == [4, 4, 2]
    assert len(list((tmp_path / "journal" / "listings").iterdir())) == 1
    assert len(harness.reader.journal.load(3)) == 10


def test_drained_mode_reads_redelivered_file_with_same_mtime_and_size(tmp_path):
    harness = StreamReaderHarness(tmp_path, drained="true")
    for content in (b"torn", b"good"):
        put_file(tmp_path / "in" / "a", content)
        assert harness.take() == [("a", content)]
        (tmp_path / "in" / "a").rename(tmp_path / content.decode())


def test_file_missing_at_read_time_is_retried_if_still_listed(tmp_path):
    harness = StreamReaderHarness(tmp_path)
    file = tmp_path / "in" / "a"
    put_file(file, b"abc")
    partitions = harness.plan()
    file.rename(tmp_path / "aside")
    assert harness.read(partitions) == []
    (tmp_path / "aside").rename(file)

    assert [harness.take(), harness.take()] == [[("a", b"abc")], []]


def test_file_with_version_mismatch_at_read_time_is_retried_if_still_listed(tmp_path):
    harness = StreamReaderHarness(tmp_path)
    file = tmp_path / "in" / "a"
    put_file(file, b"abc")
    partitions = harness.plan()
    put_file(file, b"a", modified=at(-1))
    assert harness.read(partitions) == []
    put_file(file, b"abc")

    assert [harness.take(), harness.take()] == [[("a", b"abc")], []]


def test_temporarily_unavailable_folder_causes_no_duplicates(tmp_path):
    harness = StreamReaderHarness(tmp_path)
    put_file(tmp_path / "in" / "a", b"1")
    assert harness.take() == [("a", b"1")]
    (tmp_path / "in").rename(tmp_path / "away")
    assert harness.take() == []
    (tmp_path / "away").rename(tmp_path / "in")
    put_file(tmp_path / "in" / "b", b"2")

    assert harness.take() == [("b", b"2")]


def test_temporarily_empty_mount_point_causes_no_duplicates_across_restart(tmp_path):
    harness = StreamReaderHarness(tmp_path)
    input_dir = tmp_path / "in"
    put_file(input_dir / "read", b"1")
    assert harness.take() == [("read", b"1")]
    put_file(input_dir / "listed", b"2")
    partitions = harness.plan()
    input_dir.rename(tmp_path / "away")
    input_dir.mkdir()
    assert [harness.read(partitions), harness.take()] == [[], []]

    restarted = StreamReaderHarness(tmp_path, offset=harness.offset["listing"])
    assert restarted.take() == []
    (tmp_path / "away").replace(input_dir)

    assert [restarted.take(), restarted.take()] == [[("listed", b"2")], []]


def test_folder_missing_at_startup_raises(tmp_path):
    with pytest.raises(FolderUnavailableError, match="mistyped"):
        StreamReaderHarness(tmp_path, folder=f"file:{tmp_path}/mistyped").plan()


def test_unreachable_folder_at_read_time_writes_one_retry_record_and_loses_no_files(
    tmp_path,
):
    harness = StreamReaderHarness(tmp_path)
    for name in "ab":
        put_file(tmp_path / "in" / name, b"1")
    partitions = harness.plan()
    (tmp_path / "in").rename(tmp_path / "away")
    assert harness.read(partitions) == [("a", "unreadable"), ("b", "unreadable")]
    (tmp_path / "away").rename(tmp_path / "in")

    assert StreamReaderHarness(tmp_path, offset=1).take() == [("a", b"1"), ("b", b"1")]
    assert len(list((tmp_path / "journal" / "unread").iterdir())) == 1
