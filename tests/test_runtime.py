from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fleetpulse import runtime
from tests.support import plan_of


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_dir_is_required_on_cluster():
    assert (
        runtime.get_checkpoint_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert (
        runtime.get_checkpoint_root(make_stub_session("local[2]", {}))
        == runtime.SINGLE_MACHINE_CHECKPOINTS
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_root(make_stub_session("yarn", {}))


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with runtime.staged(spark.range(5)) as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 5
    assert staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not staged_file.exists()


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', 500)",
        "binary(repeat('x', 1000))",
        "named_struct('name', repeat('x', 1000), 'note', string(NULL), 'size', id)",
        "sequence(1, 125)",
        "array(repeat('x', 984), NULL)",
    ],
)
def test_wide_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch, value):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 2000)
    right_dfs = [
        spark.range(row_count).selectExpr("id", f"IF(id > 0, {value}, NULL) AS value")
        for row_count in (0, 3, 4)
    ]

    plans = [
        plan_of(spark.range(9).join(runtime.broadcast_if_small(df), "id"))
        for df in right_dfs[1:]
    ]

    assert list(map(runtime.measure, right_dfs)) == [(0, True), (3, True), (4, False)]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
