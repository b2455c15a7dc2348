"""Test that task sizes and shuffle counts stay bounded as tables grow."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from fleetpulse.jobs import load
from fleetpulse.jobs.changes import get_candidate_folders, locate_rows, update_by_key
from fleetpulse.operators import merge, rollup
from fleetpulse.runtime import get_sized_session, staged
from fleetpulse.schemas import LISTINGS, MEASUREMENTS, RAW_SAMPLES
from fleetpulse.sources.layout import Layout
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import read_table, table_bytes
from fleetpulse.streaming import settling
from tests.support import Feed, at, create_df, plan_of, collect_sorted_rows


def largest_task(rows: DataFrame) -> int:
    return (
        rows.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
        .max()
    )


@pytest.mark.parametrize("count", [50_000, 200_000])
def test_task_size_stays_bounded_as_table_grows(spark, tmp_path, monkeypatch, count):
    monkeypatch.setattr("fleetpulse.runtime.TASK_BYTES", 64 << 10)
    devices_df = spark.range(count).select(xxhash64("id").alias("du_id"))
    devices_df.write.option("parquet.block.size", 16 << 10).parquet(
        f"{tmp_path}/measurements.parquet"
    )
    conf_before = spark.conf.getAll

    df = read_table(
        get_sized_session(spark, table_bytes(spark, str(tmp_path), MEASUREMENTS)),
        str(tmp_path),
        MEASUREMENTS,
    )

    assert (
        largest_task(df) < 12_000 and largest_task(df.groupBy("du_id").count()) < 12_000
    )
    assert spark.conf.getAll == conf_before


def test_sized_session_preserves_settings_that_yield_smaller_tasks(spark, setting):
    setting("spark.sql.files.maxPartitionBytes", "2MB")
    setting("spark.sql.shuffle.partitions", "999")
    sized_conf = get_sized_session(spark, 100 << 20).conf
    assert sized_conf.get("spark.sql.files.maxPartitionBytes") == str(2 << 20)
    assert sized_conf.get("spark.sql.shuffle.partitions") == "999"


@pytest.fixture
def writes(monkeypatch):
    """Return a function that spies on `Layout.write`, recording the latest `(inspect_df(rows), in_place)` per table."""

    def spy_on_writes(inspect_df):
        captured_writes, original_write = {}, Layout.write

        def record_write(
            layout: Layout, rows: DataFrame, target: str, in_place: bool
        ) -> None:
            captured_writes[layout.schema.name] = inspect_df(rows), in_place
            original_write(layout, rows, target, in_place)

        monkeypatch.setattr(Layout, "write", record_write)
        return captured_writes

    return spy_on_writes


def test_update_of_oversized_bucket_is_split_across_tasks(
    spark, tmp_path, monkeypatch, setting, writes
):
    monkeypatch.setattr("fleetpulse.jobs.changes.BUCKET_BYTES_PER_TASK", 1000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Store(spark, str(tmp_path), buckets=1)[MEASUREMENTS]
    keys = [(at(0), du_id) for du_id in range(800)]
    table.overwrite(create_df(spark, MEASUREMENTS, [(*key, 1.0) for key in keys]))
    updates_df = create_df(
        spark, MEASUREMENTS, [(*key, None) for key in (*keys[1:], (at(1), 1))]
    )
    captured_writes = writes(largest_task)

    assert (
        collect_sorted_rows(update_by_key(table, updates_df, ["temperature"]))
        == keys[1:]
    )

    expected = [(*keys[0], 1.0), *((*key, None) for key in keys[1:])]
    assert (
        collect_sorted_rows(table.read(), "datetime", "du_id", "temperature")
        == expected
    )
    assert captured_writes[MEASUREMENTS.name][0] < 200


@pytest.mark.parametrize("bucket_bytes", [0, 1 << 20])
def test_labelled_and_unlabelled_updates_match_on_duplicates_and_nulls(
    spark, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr("fleetpulse.jobs.changes.BUCKET_BYTES_PER_TASK", bucket_bytes)
    rows = [
        (at(0), 1, 1.0),
        (at(0), 1, 1.0),
        (at(1), 1, None),
        (at(1), None, 2.0),
        (at(2), 2, 3.0),
        (at(days=9), 2),
    ]

    def run_update(labelled: bool) -> list[tuple]:
        table = Store(spark, f"{tmp_path}/{labelled}", buckets=1)[MEASUREMENTS]
        table.overwrite(create_df(spark, MEASUREMENTS, rows))
        updates_df = table.layout.read(
            folders_before := table.folders, labelled
        ).withColumn("temperature", lit(7.0))
        assert (
            collect_sorted_rows(
                update_by_key(
                    table, updates_df.where("du_id = 9"), ["temperature"], labelled
                )
            )
            == []
        )
        assert table.folders == folders_before
        update_by_key(table, updates_df.where("du_id = 1"), ["temperature"], labelled)
        assert set(folders_before) & set(table.folders) == {folders_before[-1]}
        return collect_sorted_rows(table.read())

    assert run_update(labelled=True) == run_update(labelled=False)


def sample(second: int, temperature: float, received: int = 0) -> dict:
    source_metadata = {
        "filename": f"file-{received}",
        "entry_no": second,
        "received_at": at(received),
    }
    return {
        **source_metadata,
        "du_id": 1,
        "ts": at(seconds=second),
        "temperature": temperature,
    }


@pytest.mark.parametrize(("copies", "shuffles"), [(1, 1), (50, 2)])
def test_log_samples_shuffles_once_unless_batch_is_skewed(
    spark, store, monkeypatch, writes, copies, shuffles
):
    staged_plans = []
    captured_writes = writes(plan_of)
    monkeypatch.setattr(load, "FLOOD_ROWS", 10)
    monkeypatch.setattr(
        load, "staged", lambda rows: staged_plans.append(plan_of(rows)) or staged(rows)
    )
    rows = [
        *[sample(0, 9.0, received=1)] * copies,
        sample(0, 1.0),
        sample(10, 3.0),
        sample(60, 5.0),
    ]

    load.log_samples(store, create_df(spark, RAW_SAMPLES, rows), sample_rate=None)

    (staged_plan,), (write_plan, in_place) = (
        staged_plans,
        captured_writes[load.SAMPLE_LOG.name],
    )
    assert (
        staged_plan.count("Exchange") == shuffles
        and in_place
        and "Exchange" not in write_plan
    )
    assert ("WindowGroupLimit" in staged_plan.rpartition("Exchange")[2]) == (
        shuffles == 2
    )
    assert collect_sorted_rows(store[load.SAMPLE_LOG].read(), "temperature") == [
        (1,),
        (3,),
        (5,),
    ]
    assert collect_sorted_rows(store[MEASUREMENTS].read(), "temperature", "weight") == [
        (2, 2),
        (5, 1),
    ]


def test_invalid_samples_are_quarantined_without_extra_scan(spark, store):
    def count_rows_read(rows: list[dict]) -> int:
        row_counter = spark.sparkContext.accumulator(0)

        def count_batch_rows(batches):
            for batch in batches:
                row_counter.add(batch.num_rows)
                yield batch

        load.log_samples(
            store,
            create_df(spark, RAW_SAMPLES, rows)
            .coalesce(1)
            .mapInArrow(count_batch_rows, RAW_SAMPLES.ddl),
            None,
        )
        return row_counter.value

    null_key_cases = ((1, "du_id"), (1, "du_id"), (2, "ts"), (3, "ts"))
    null_key_rows = [
        sample(second, 9.0) | {column: None} for second, column in null_key_cases
    ]
    mixed_rows = [
        sample(0, 1.0),
        sample(0, 1.0),
        *null_key_rows,
        sample(4, 9.0) | {"ts": -(2**63) + 1},
    ]

    assert count_rows_read(mixed_rows) == 3 * len(mixed_rows)
    assert (
        count_rows_read([sample(5, 9.0) | {"du_id": None, "ts": None}]) == 2
        and count_rows_read([]) == 0
    )
    assert collect_sorted_rows(
        store[load.UNKEYED_SAMPLES].read().select("entry_no")
    ) == [(1,), (2,), (3,), (4,), (5,)]
    assert collect_sorted_rows(store[load.SAMPLE_LOG].read(), "entry_no") == [(0,)]
    assert collect_sorted_rows(store[MEASUREMENTS].read(), "temperature", "weight") == [
        (1, 1)
    ]


def test_invalid_samples_are_quarantined_in_skewed_batch(spark, store, monkeypatch):
    monkeypatch.setattr(load, "FLOOD_ROWS", 1)
    rows = [sample(0, 1.0), sample(0, 1.0), sample(1, 9.0) | {"du_id": None}]
    load.log_samples(store, create_df(spark, RAW_SAMPLES, rows), sample_rate=None)
    assert collect_sorted_rows(store[load.UNKEYED_SAMPLES].read(), "entry_no") == [(1,)]


def test_null_key_rows_are_distributed_across_tasks(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    null_key_df = create_df(
        spark,
        RAW_SAMPLES,
        [sample(second, 1.0) | {"du_id": None, "ts": None} for second in range(800)],
    )
    assert (
        largest_task(rollup.samples_by_minute(null_key_df, keep_unloadable=True)) < 200
    )


def test_merge_into_existing_minutes_aggregates_samples_once(spark, store, writes):
    store[MEASUREMENTS].append(
        create_df(spark, MEASUREMENTS, [(at(0), 1, 2.0, None, 1)])
    )
    captured_writes = writes(plan_of)

    for rows in (
        [sample(0, 9.0, received=1)],
        [sample(0, 1.0), sample(10, 6.0), sample(60, 5.0)],
    ):
        load.log_samples(store, create_df(spark, RAW_SAMPLES, rows), sample_rate=None)

    assert captured_writes[MEASUREMENTS.name][0].count("partial_collect_list") == 1
    assert collect_sorted_rows(store[MEASUREMENTS].read(), "temperature", "weight") == [
        (3, 3),
        (5, 1),
    ]


def test_pre_epoch_rows_are_located_in_correct_partition(spark, store):
    table = store[MEASUREMENTS]
    rows = [(at(days=day), du_id) for day in (-30_000, 0) for du_id in range(20)]
    table.append(create_df(spark, MEASUREMENTS, rows))

    located = locate_rows(table, create_df(spark, MEASUREMENTS, rows[1:2]))

    assert (
        located.rows.columns == list(MEASUREMENTS.columns)
        and len(folders := get_candidate_folders(table, located)) == 1
    )
    assert rows[1] in collect_sorted_rows(
        table.layout.read(folders), "datetime", "du_id"
    )


def test_flagging_mixed_length_minutes_adds_no_shuffle(spark):
    rows = [
        sample(second, 0.0) | {"trace_0": [1.0] * length}
        for second, length in ((0, 2), (1, 4), (60, 2))
    ]
    rollup_df = rollup.rollup_spectra(
        rollup.power_spectrum(create_df(spark, RAW_SAMPLES, rows))
    )

    flagged_df = merge.with_mixed_flag(rollup_df)

    assert plan_of(flagged_df).count("Exchange") == plan_of(rollup_df).count("Exchange")
    assert collect_sorted_rows(flagged_df, "datetime", "len", "mixed") == [
        (at(0), 2, True),
        (at(0), 4, True),
        (at(1), 2, False),
    ]


def test_files_in_same_state_shard_have_independent_deadlines(
    store, tmp_path, monkeypatch
):
    def make_poll_rows(path: str, *seconds: float) -> list[tuple]:
        return [(path, at(seconds=second), 7) for second in seconds]

    def start_stream(*args):
        streams.append(settling.decide_stable_files(*args))
        return streams[-1]

    monkeypatch.setattr(settling, "SHARDS", 1)
    streams = []
    feed = Feed(tmp_path, LISTINGS, start_stream, store)
    feed.add(
        make_poll_rows("quiet", 0, 1)
        + make_poll_rows("slow", 200, 201, 400)
        + make_poll_rows("late", 150)
        + make_poll_rows("idle", 399)
    ).run()
    assert streams[0].lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert collect_sorted_rows(store[settling.EXPIRED_FILES].read()) == [
        ("quiet", at(5))
    ]

    feed.add(
        make_poll_rows("quiet", 401)
        + make_poll_rows("slow", 500)
        + make_poll_rows("late", 451)
    ).add(make_poll_rows("idle", 501, 502, 503)).run()

    assert collect_sorted_rows(store[settling.FILE_DECISIONS].read()) == [
        ("idle", "stable", at(seconds=503), 7),
        ("late", "unstable", at(seconds=450), None),
        ("quiet", "unstable", at(5), None),
        ("slow", "stable", at(seconds=500), 7),
    ]
