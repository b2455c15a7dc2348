from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, timestamp_micros, unix_micros, when

from fleetpulse.cli import main
from fleetpulse.functions.time import Period
from fleetpulse.jobs.changes import (
    insert_missing,
    locate_rows,
    missing,
    read_candidate_rows,
    update_by_key,
    upsert,
)
from fleetpulse.jobs.maintenance import compact, rebucket, list_obsolete_paths
from fleetpulse.schemas import CORE_TABLES, LEDGER, MEASUREMENTS, REJECTS
from fleetpulse.sources.layout import Layout
from fleetpulse.sources.store import MicroBatch, Store
from fleetpulse.sources.tables import read_table
from tests.support import (
    InjectedFailure,
    FaultInjectingStore,
    at,
    list_files_by_date,
    create_df,
    plan_of,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, store):
    table = store[MEASUREMENTS]
    table.overwrite(
        create_df(
            spark,
            MEASUREMENTS,
            [(at(days=day, hours=23), 1, float(day)) for day in range(3)],
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions_and_preserves_earlier_snapshots(
    spark, store, table
):
    snapshot_df = table.read()
    files_before = list_files_by_date(table)

    upsert(
        table,
        create_df(
            spark, MEASUREMENTS, [(at(days=1, hours=23), 1, 9.0), (at(days=1), 2, 8.0)]
        ),
    )

    assert collect_sorted_rows(store[MEASUREMENTS].read(), "du_id", "temperature") == [
        (1, 0),
        (1, 2),
        (1, 9),
        (2, 8),
    ]
    assert collect_sorted_rows(snapshot_df, "temperature") == [(0,), (1,), (2,)]
    assert [
        day
        for day, files in list_files_by_date(table).items()
        if files != files_before[day]
    ] == [date(2024, 1, 2)]
    assert [Path(path).name for path in list_obsolete_paths(table)] == [
        "date=2024-01-02",
        "000000000001.json",
    ]


def test_range_scan_prunes_date_partitions(spark, store, table):
    period = Period(at(days=1, hours=1), at(days=2, hours=1))
    for df in (table.scan(period), read_table(spark, store.root, MEASUREMENTS, period)):
        assert {Path(file).parent.name for file in df.inputFiles()} == {
            "date=2024-01-02",
            "date=2024-01-03",
        }
    assert collect_sorted_rows(table.scan(period), "temperature") == [(1,)]


def test_failed_write_leaves_table_unchanged(store, table):
    failing_df = table.read().withColumn(
        "voltage", when(col("temperature") > 1, raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(failing_df)
    assert store[MEASUREMENTS].read().count() == 3


def test_commit_from_stale_writer_is_rejected(spark, store, table):
    store[MEASUREMENTS].append(create_df(spark, MEASUREMENTS, [(at(0), 2)]))
    with pytest.raises(FileExistsError):
        table.overwrite(table.read())
    assert store[MEASUREMENTS].read().count() == 4


def test_table_tracks_applied_micro_batches(store, table):
    table.overwrite(table.read(), MicroBatch("one", 4))
    table.overwrite(table.read())
    batches = (MicroBatch("one", 4), MicroBatch("one", 5), MicroBatch("other", 0))
    assert [store[MEASUREMENTS].has_applied(batch) for batch in batches] == [
        True,
        False,
        False,
    ]


def test_compaction_merges_small_appends(spark, store):
    for i in range(3):
        store[MEASUREMENTS].append(create_df(spark, MEASUREMENTS, [(at(i), 1)]))
        store[REJECTS].append(create_df(spark, REJECTS, [(str(i), at(0), "error")]))
    for schema in (MEASUREMENTS, REJECTS):
        compact(store[schema], at_least=3)
        assert (
            store[schema].read().count(),
            len(store[schema].read().inputFiles()),
        ) == (3, 1)


@pytest.fixture
def fleet(spark, tmp_path):
    """Create a measurements table with two date partitions, 64 devices and 16 buckets."""
    rows = [
        (at(minute, days=day), du_id, 0.0)
        for day in range(2)
        for minute in range(10)
        for du_id in range(64)
    ]
    Store(spark, str(tmp_path / "it's a store"), buckets=16)[MEASUREMENTS].overwrite(
        create_df(spark, MEASUREMENTS, rows)
    )
    return Store(spark, str(tmp_path / "it's a store"))[MEASUREMENTS]


def test_upsert_rewrites_one_bucket_for_update_and_none_for_insert(spark, fleet):
    folders_before = set(fleet.folders)

    upsert(
        fleet,
        create_df(spark, MEASUREMENTS, [(at(3), 1, 9.0), (at(3.5, days=1), 2, 8.0)]),
    )

    assert len(folders_before) == 32 and len(folders_before - set(fleet.folders)) == 1
    assert (
        fleet.layout.read(sorted(set(fleet.folders) - folders_before)).count() < 640 / 6
    )
    assert collect_sorted_rows(fleet.read().filter("temperature > 0"), "datetime") == [
        (at(3),),
        (at(3.5, days=1),),
    ]
    assert fleet.read().count() == 1281


def test_upsert_rewrites_only_one_hour_of_previously_updated_date(spark, store):
    table = store[MEASUREMENTS]
    table.overwrite(
        create_df(
            spark, MEASUREMENTS, [(at(minute), 1, 0.0) for minute in range(0, 600, 20)]
        )
    )
    upsert(table, create_df(spark, MEASUREMENTS, [(at(500), 1, 7.0)]))
    folders_before = set(table.folders)

    upsert(table, create_df(spark, MEASUREMENTS, [(at(80), 1, 9.0), (at(590), 1, 8.0)]))

    assert collect_sorted_rows(
        table.layout.read([*folders_before - set(table.folders)]), "datetime"
    ) == [(at(60),), (at(80),), (at(100),)]
    assert collect_sorted_rows(table.read().filter("temperature > 0"), "datetime") == [
        (at(80),),
        (at(500),),
        (at(590),),
    ]
    assert table.read().count() == 31


def test_update_by_key_over_broadcast_limit_does_not_shuffle_target_table(
    spark, fleet, monkeypatch
):
    plans = []
    original_write = Layout.write
    folders_before = set(fleet.folders)
    monkeypatch.setattr("fleetpulse.runtime.BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        Layout,
        "write",
        lambda *args: (
            plans.append((plan_of(args[1]), args[3])),
            original_write(*args),
        ),
    )
    changes = [
        (at(3), 1, 9.0),
        (at(3), 7, None),
        (at(3.5), 1, 5.0),
        (at(0.5, days=1), 9, 5.0),
    ]

    updated_keys_df = update_by_key(
        fleet, create_df(spark, MEASUREMENTS, changes), ["temperature"]
    )

    [(plan, in_place)] = plans
    target_side, _, changes_side = plan.partition("FileScan")
    assert in_place and "SortMergeJoin" in target_side and "Exchange" not in target_side
    assert "Bucketed: true" in changes_side and changes_side.count("Exchange") == 1
    assert (
        collect_sorted_rows(updated_keys_df) == [(at(3), 1), (at(3), 7)]
        and len(folders_before - set(fleet.folders)) <= 2
    )
    assert collect_sorted_rows(
        fleet.read().filter("NOT temperature <=> 0"), "du_id", "temperature"
    ) == [(1, 9), (7, None)]
    assert fleet.read().count() == 1280


def test_empty_write_creates_no_files(table):
    paths_before = sorted(Path(table.path).rglob("*"))
    insert_missing(table, table.read())
    upsert(table, table.read().limit(0))
    assert sorted(Path(table.path).rglob("*")) == paths_before


def test_ledger_lookup_of_scattered_filenames_skips_most_rows_and_finds_all_duplicates(
    spark, store
):
    """Verify data skipping when the batch and every ledger file span the full range of filenames."""
    ledger = store[LEDGER]
    for file_index in range(10):
        ledger.append(
            create_df(
                spark,
                LEDGER,
                [
                    (f"SITE1_{number:05d}", at(0))
                    for number in range(file_index, 20_000, 10)
                ],
            )
        )
    new_names = [
        "'\\é",
        *(f"SITE1_{number:05d}.new" for number in range(0, 20_000, 40)),
        "notes.txt",
    ]
    batch_df = create_df(
        spark,
        LEDGER,
        [(name, at(0)) for name in [*new_names, "SITE1_00000", "SITE1_19999"]],
    )

    candidates_df = read_candidate_rows(ledger, locate_rows(ledger, batch_df))
    candidates_df.collect()

    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 4000
    assert collect_sorted_rows(missing(ledger, batch_df), "filename") == [
        (name,) for name in new_names
    ]


def test_ledger_lookup_uses_shuffle_join_over_broadcast_byte_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr("fleetpulse.runtime.BROADCAST_BYTES", 1000)
    existing_name, new_name = "a" * 600, "b" * 600
    store[LEDGER].append(create_df(spark, LEDGER, [(existing_name, at(0))]))

    missing_df = missing(
        store[LEDGER],
        create_df(spark, LEDGER, [(existing_name, at(1)), (new_name, at(1))]),
    )

    assert "Broadcast" not in plan_of(missing_df)
    assert collect_sorted_rows(missing_df, "filename") == [(new_name,)]


def test_compaction_skips_already_compacted_ledger_files(spark, store):
    file_sets = []
    for i in range(6):
        store[LEDGER].append(
            create_df(
                spark, LEDGER, [(f"{i}-{hash((i, n))}", at(0)) for n in range(1000)]
            )
        )
        compact(store[LEDGER], at_least=3, small_bytes=60_000)
        file_sets.append(set(store[LEDGER].read().inputFiles()))
    assert file_sets[2] < file_sets[5] and len(file_sets[5]) == 2


def test_insert_missing_is_idempotent_for_extreme_timestamps(spark, store):
    extreme_df = create_df(
        spark, MEASUREMENTS, [(None, -(10**18)), (None, 10**18)]
    ).withColumn("datetime", timestamp_micros("du_id"))
    for _ in range(2):
        insert_missing(store[MEASUREMENTS], extreme_df)
    assert collect_sorted_rows(
        store[MEASUREMENTS].read().select(unix_micros("datetime"))
    ) == [(-(10**18),), (10**18,)]


def test_reading_missing_table_raises_unless_missing_ok(spark, store):
    with pytest.raises(FileNotFoundError):
        read_table(spark, store.root, LEDGER)
    assert read_table(spark, store.root, LEDGER, missing_ok=True).isEmpty()


def test_update_across_many_dates_uses_more_tasks_than_buckets(
    spark, store, monkeypatch
):
    monkeypatch.setattr("fleetpulse.jobs.changes.DATES_PER_TASK", 2)
    monkeypatch.setattr("fleetpulse.runtime.BROADCAST_ROWS", 10)
    table = store[MEASUREMENTS]
    keys = [(at(days=day), du_id) for day in range(5) for du_id in range(40)]
    table.overwrite(create_df(spark, MEASUREMENTS, [(*key, 1.0) for key in keys]))
    updates_df = create_df(
        spark, MEASUREMENTS, [(*key, 2.0) for key in (*keys[1:], (at(days=9), 1))]
    )

    assert (
        collect_sorted_rows(update_by_key(table, updates_df, ["temperature"]))
        == keys[1:]
    )

    expected = [(*keys[0], 1.0), *((*key, 2.0) for key in keys[1:])]
    assert (
        collect_sorted_rows(table.read(), "datetime", "du_id", "temperature")
        == expected
    )
    writer_task_ids = {
        Path(file).name.split("-")[1] for file in table.read().inputFiles()
    }
    assert len(writer_task_ids) == 3 * store.buckets


def test_rebucket_preserves_rows_after_failure_and_reduces_write_amplification(
    spark, store
):
    rows = [(at(days=day), du_id, 1.0) for day in range(2) for du_id in range(200)]
    batch = MicroBatch("stream", 3)
    store[MEASUREMENTS].append(create_df(spark, MEASUREMENTS, rows), batch)
    with pytest.raises(InjectedFailure):
        rebucket(FaultInjectingStore(store), MEASUREMENTS, 13)
    assert Store(spark, store.root).buckets == store.buckets

    main(["rebucket", store.root, "--buckets", "13"])
    folders_before = set(store[MEASUREMENTS].folders)
    main(["rebucket", store.root, "--buckets", "13"])
    update_by_key(
        table := store[MEASUREMENTS],
        create_df(spark, MEASUREMENTS, [(at(0), 0, 2.0)]),
        ["temperature"],
    )

    assert collect_sorted_rows(table.read(), "datetime", "du_id", "temperature") == [
        (at(0), 0, 2.0),
        *rows[1:],
    ]
    assert (len(folders_before), len(folders_before - set(table.folders))) == (26, 1)
    assert Store(spark, store.root).buckets == 13 and table.has_applied(batch)
