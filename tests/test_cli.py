import pytest

from fleetpulse.cli import main
from fleetpulse.jobs.bookkeeping import LOGGED_REJECTS
from fleetpulse.jobs.convert import conversion_summary
from fleetpulse.jobs.dashboards import GAUGE_PANELS, SPECTRUM_PANEL
from fleetpulse.plans.catalog import all_queries
from fleetpulse.schemas import MEASUREMENTS
from fleetpulse.streaming.live_fleet import FLEET_STATUS
from tests.support import (
    at,
    create_df,
    put_file,
    collect_sorted_rows,
    encode_sample_lines,
)


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_queries()
    )


def test_query_rejects_unsupported_option():
    with pytest.raises(SystemExit, match="takes no du_ids"):
        main(["query", "device_positions", "anywhere", "--du-ids", "1"])


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_end_to_end_pipeline_from_setup_to_dashboards(spark, store, tmp_path):
    """The input files and log lines are synthetic."""
    put_file(tmp_path / "devices.csv", b"10.5,45,1,\n10.6,45,2,900\n")
    put_file(tmp_path / "logs" / "processed", b"SITE1_MD_a-10s-0\r\n")
    put_file(
        tmp_path / "logs" / "error.log",
        b"2024-01-01T00:00:00+00:00 | /in/x | ERROR: full\n",
    )
    put_file(
        tmp_path / "old" / "SITE1_MD_a-10s-0", encode_sample_lines((1, at(9), 0.0))
    )
    put_file(
        tmp_path / "old" / "SITE1_MD_a-10s-1",
        encode_sample_lines((1, at(0), 4.0, [1.0, -1.0])),
    )
    put_file(tmp_path / "in" / "RUN_2", encode_sample_lines((1, at(1), 6.0)))
    period_args = ("--period", "2024-01-01", "2024-01-01T00:10")

    run("setup", store.root)
    run("register", tmp_path / "devices.csv", store.root, "--batch-id", 1)
    with pytest.raises(SystemExit, match="already registered"):
        run("register", tmp_path / "devices.csv", store.root, "--batch-id", 2)
    run("import-logs", tmp_path / "logs", store.root)
    run("backfill", tmp_path / "old", store.root)
    run(
        "watch",
        tmp_path / "in",
        store.root,
        "--once",
        "--pattern",
        "RUN_*",
        "--converter",
        "cat",
    )
    run("update-uptime", store.root)
    run("dashboards", store.root, *period_args)
    run(
        "query",
        "bucketed_temperature",
        store.root,
        *period_args,
        "--output",
        tmp_path / "chart"
    )

    assert collect_sorted_rows(store[MEASUREMENTS].read(), "datetime", "uptime") == [
        (at(0), 0),
        (at(1), 60),
    ]
    assert collect_sorted_rows(store[LOGGED_REJECTS].read(), "path", "message") == [
        ("/in/x", "full")
    ]
    assert collect_sorted_rows(store[GAUGE_PANELS].read(), "du_id", "effective") == [
        (1, 20),
        (2, 0),
    ]
    assert collect_sorted_rows(store[SPECTRUM_PANEL].read(), "freq", "chan_0") == [
        (250, 2)
    ]
    chart_df = spark.read.parquet(str(tmp_path / "chart"))
    assert collect_sorted_rows(chart_df, "du_id", "temperature") == [
        (1, 4),
        (1, 6),
        (2, None),
        (2, None),
    ]


def test_convert_then_catch_up_and_compact_after_manual_append(spark, store, tmp_path):
    """The input files are synthetic, and one is truncated."""
    put_file(
        tmp_path / "in" / "SITE1_MD_a-10s-1",
        encode_sample_lines((1, at(0), 4.0), (1, at(4), 6.0)),
    )
    put_file(tmp_path / "in" / "torn", b"{")
    run("setup", store.root, "--buckets", 2)
    run("convert", tmp_path / "in", store.root)
    run("backfill", tmp_path / "in", store.root, "--live")
    assert collect_sorted_rows(
        store[FLEET_STATUS].read(), "n_rows", "total_uptime", "closed_alerts"
    ) == [(2, 240, 1)]
    store[MEASUREMENTS].append(create_df(spark, MEASUREMENTS, [(at(2), 1)]))

    run("catch-up", store.root)
    run("compact", store.root)

    assert collect_sorted_rows(
        store[FLEET_STATUS].read(), "n_rows", "total_uptime", "closed_alerts"
    ) == [(3, 360, 0)]
    assert (
        store.buckets,
        len(store[MEASUREMENTS].folders),
        store[MEASUREMENTS].read().count(),
    ) == (2, 1, 3)
    assert collect_sorted_rows(conversion_summary(store), "corrupt", "events") == [
        (False, 2),
        (True, 0),
    ]
