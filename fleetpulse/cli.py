"""Run the monitoring jobs and queries from the command line."""

import argparse
import inspect
import shlex
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.time import Period, instant
from fleetpulse.jobs import (
    bookkeeping,
    convert,
    dashboards,
    folders,
    maintenance,
    migration,
    setup,
    uptime,
)
from fleetpulse.jobs.changes import locate_rows
from fleetpulse.jobs.ingest import Follower
from fleetpulse.jobs.run_index import RUN_INDEX, RunIndex, follow_runs
from fleetpulse.operators.files import DEFAULT_RULES, WatchRules
from fleetpulse.operators.uptime import DEFAULT_START
from fleetpulse.plans.catalog import all_queries
from fleetpulse.schemas import CORE_TABLES, FACT_KEY, MEASUREMENTS, RAW_SAMPLES, SPECTRA
from fleetpulse.session import build_session
from fleetpulse.sources.decoders import JSON_LINES, Decoder, program_decoder
from fleetpulse.sources.folders import read_log_folder, read_registry_batch
from fleetpulse.sources.layout import DEFAULT_BUCKETS
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import read_table, stream_table
from fleetpulse.streaming.files import ingest_live
from fleetpulse.streaming.live_fleet import (
    DEVICE_HOURS,
    FLEET_STATUS,
    follow_fleet,
    silence_alerts,
)
from fleetpulse.streaming.live_spectra import follow_spectra
from fleetpulse.streaming.minutes import absorb_samples
from fleetpulse.streaming.run import StreamConfig

QUERY_OPTIONS = ("period", "du_ids", "at", "start", "stored_tier")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_store(args: argparse.Namespace) -> Store:
    return Store(_get_session(), args.store)


def _build_watch_rules(args: argparse.Namespace) -> WatchRules:
    return WatchRules(pattern=args.pattern, partial_suffixes=tuple(args.ignore_suffix))


def _decoder(args: argparse.Namespace) -> Decoder:
    return (
        program_decoder(shlex.split(args.converter), args.converter_timeout)
        if args.converter
        else JSON_LINES
    )


def _get_followers(args: argparse.Namespace) -> Sequence[Follower]:
    """Return the followers to run. Existing live metrics or a run index are maintained even without --live."""
    if args.live or _open_store(args)[FLEET_STATUS].exists():
        return follow_fleet, follow_spectra
    return (follow_runs,) if _open_store(args)[RUN_INDEX].exists() else ()


def _get_uptime_follower(store: Store) -> Follower:
    return follow_fleet if store[FLEET_STATUS].exists() else follow_runs


def _get_or_build_run_index(args: argparse.Namespace) -> RunIndex:
    """Return the store's run index, building it on first use."""
    if not (index := RunIndex(_open_store(args))).table.exists():
        index.catch_up()
    return index


def _build_run_config(args: argparse.Namespace) -> StreamConfig:
    return StreamConfig(
        args.restart_state, None if args.once else timedelta(seconds=args.interval)
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a store or a folder of tables."""
    query = all_queries()[args.name]
    options = {
        name: getattr(args, name)
        for name in QUERY_OPTIONS
        if getattr(args, name) is not None
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    _output_result(query(_get_session(), args.tables, **options), args)


def _setup(args: argparse.Namespace) -> None:
    """Create a store, either empty or from existing tables."""
    store = Store(_get_session(), args.store, args.buckets)
    schemas = CORE_TABLES if args.tables else ()
    setup.set_up_store(
        store,
        {
            s.name: read_table(store.spark, args.tables, s, missing_ok=True)
            for s in schemas
        },
    )
    if schemas and store[RUN_INDEX].exists():
        _catch_up(args)


def _import_sql(args: argparse.Namespace) -> None:
    """Import registry seed scripts and plain-text database dumps. Each file is loaded in full or rejected."""
    rejections = migration.import_scripts(store := _open_store(args), args.scripts)
    if store[RUN_INDEX].exists():
        _catch_up(args)
    if rejections:
        raise SystemExit(
            "\n".join(
                f"{path} refused: {reason}" for path, reason in rejections.items()
            )
        )


def _register(args: argparse.Namespace) -> None:
    """Load a text file of longitude,latitude,du_id,altitude into the registry as an all-or-nothing batch."""
    store = _open_store(args)
    rejection = setup.load_registry(
        store, read_registry_batch(store.spark, args.file, args.batch_id)
    ).first()
    if rejection:
        raise SystemExit(f"batch {rejection.batch_id} refused: {rejection.reason}")


def _watch(args: argparse.Namespace) -> None:
    """Watch a folder and ingest files as they arrive."""
    options = {
        "rules": _build_watch_rules(args),
        "decoder": _decoder(args),
        "files_per_batch": args.files_per_batch,
    }
    watcher = ingest_live(
        args.folder,
        _open_store(args),
        _get_followers(args),
        _build_run_config(args),
        archive=args.archive,
        **options,
    )
    watcher.awaitTermination()


def _merge_converted(args: argparse.Namespace) -> None:
    """Stream a table of converted samples, merging them into the minute tables and updating the run index."""
    store = _open_store(args)
    samples = stream_table(_get_session(), args.tables, RAW_SAMPLES)
    absorb_samples(
        samples, store, _build_run_config(args), _get_uptime_follower(store)
    ).awaitTermination()


def _uptime(args: argparse.Namespace) -> None:
    """Report uptime for each stored minute, or the devices that were up at a given time, using the run index."""
    index = _get_or_build_run_index(args)
    _output_result(index.up_at(args.at) if args.at else index.uptime(args.period), args)


def _coverage(args: argparse.Namespace) -> None:
    """Report each device's runs, dropouts and tick coverage, using only the run index."""
    _output_result(_get_or_build_run_index(args).coverage(args.period), args)


def _list_unindexed(args: argparse.Namespace) -> None:
    """List the stored minutes missing from the run index. If there are any, run catch-up."""
    _output_result(RunIndex(_open_store(args)).unindexed(args.period), args)


def _catch_up(args: argparse.Namespace) -> None:
    """Update the run index and any live metrics with rows that were loaded out of band."""
    store = _open_store(args)
    if period := getattr(args, "period", None):
        table = store[MEASUREMENTS]
        _get_uptime_follower(store)(
            store, locate_rows(table, table.scan(period).select(*FACT_KEY))
        )
    elif store[FLEET_STATUS].exists():
        follow_fleet(store, everything=True)
    else:
        RunIndex(store).catch_up()


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in the five core tables. Streaming jobs do this automatically."""
    for schema in CORE_TABLES:
        maintenance.compact(
            _open_store(args)[
                setup.REGISTRY if schema.name == setup.REGISTRY.name else schema
            ],
            at_least=2,
        )


def _rebucket(args: argparse.Namespace) -> None:
    """Redistribute a store's devices across a new number of buckets. Stop its streaming jobs first."""
    for schema in (MEASUREMENTS, SPECTRA, dashboards.ZOOM_ROLLUPS, DEVICE_HOURS):
        maintenance.rebucket(_open_store(args), schema, args.buckets)


def _status(args: argparse.Namespace) -> None:
    """Report each device's status, as maintained by watch --live."""
    _output_result(_open_store(args)[FLEET_STATUS].read(), args)


def _alerts(args: argparse.Namespace) -> None:
    """Report the open and closed silence alerts maintained by watch --live."""
    _output_result(silence_alerts(_open_store(args)), args)


def _chart(args: argparse.Namespace) -> None:
    """Report temperature and voltage from the watch --live rollups, at a zoom level suited to the period."""
    _output_result(
        dashboards.read_zoom_rollup(
            _open_store(args), args.period or Period.last(dashboards.DEFAULT_LENGTH)
        ),
        args,
    )


def _backfill(args: argparse.Namespace) -> None:
    """Ingest a folder's backlog in a single batch."""
    outcomes = folders.backfill_folder(
        _open_store(args),
        args.folder,
        _build_watch_rules(args),
        _decoder(args),
        _get_followers(args),
    )
    outcomes.groupBy("status").count().show()


def _convert(args: argparse.Namespace) -> None:
    """Convert the files in a folder to typed samples without loading them into the minute tables."""
    convert.convert_folder(_open_store(args), args.folder, _decoder(args))


def _import_logs(args: argparse.Namespace) -> None:
    """Import processed file names and rejects from a legacy watcher's text logs."""
    store = _open_store(args)
    logs = read_log_folder(store.spark, args.folder)
    bookkeeping.restore_processed_names(store, logs)
    bookkeeping.import_reject_logs(store, logs)


def _update_uptime(args: argparse.Namespace) -> None:
    """Recompute the stored uptime from a given start time."""
    uptime.update_uptime(_open_store(args), args.start)


def _dashboards(args: argparse.Namespace) -> None:
    """Refresh the panels of the environment and spectrum dashboards."""
    dashboards.refresh_dashboards(_open_store(args), args.period)


class _PeriodAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, Period(*values))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetpulse", description=__doc__, epilog="Times are ISO text, UTC by default."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument(
        "tables", help="a store, or a folder of NAME.parquet tables"
    )
    query_parser.add_argument("--du-ids", nargs="+", type=int, metavar="DU_ID")
    query_parser.add_argument("--at", type=instant, metavar="TIME")
    query_parser.add_argument("--start", type=instant, metavar="TIME")
    query_parser.add_argument(
        "--stored-tier",
        action="store_const",
        const=True,
        help="read the store's expanded spectra",
    )

    chart_parser = add_command("chart", _chart, "store")
    uptime_parser = add_command("uptime", _uptime, "store")
    uptime_parser.add_argument(
        "--at",
        type=instant,
        metavar="TIME",
        help="a single moment, instead of a period",
    )
    report_parsers = (
        query_parser,
        chart_parser,
        uptime_parser,
        add_command("coverage", _coverage, "store"),
        add_command("unindexed", _list_unindexed, "store"),
    )
    for subparser in (
        *report_parsers,
        add_command("status", _status, "store"),
        add_command("alerts", _alerts, "store"),
    ):
        subparser.add_argument(
            "--output",
            help="write Parquet to this new folder instead of showing the first rows",
        )

    setup_parser = add_command("setup", _setup, "store")
    setup_parser.add_argument(
        "--tables", help="a folder of NAME.parquet or NAME.csv tables"
    )
    setup_parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="one for every few hundred devices",
    )
    add_command("import-sql", _import_sql, "store").add_argument("scripts", nargs="+")
    add_command("compact", _compact, "store")
    add_command("rebucket", _rebucket, "store").add_argument(
        "--buckets", type=int, required=True
    )
    add_command("register", _register, "file", "store").add_argument(
        "--batch-id", type=int, required=True
    )

    watch_parser = add_command("watch", _watch, "folder", "store")
    watch_parser.add_argument("--archive", help="move handled files to this folder")
    watch_parser.add_argument("--files-per-batch", type=int)
    for subparser in (
        watch_parser,
        add_command("absorb", _merge_converted, "tables", "store"),
    ):
        subparser.add_argument(
            "--restart-state",
            help="the stream's checkpoint folder; by default inside the store",
        )
        subparser.add_argument(
            "--interval",
            type=float,
            default=5,
            help="seconds between looks at the folder",
        )
        subparser.add_argument(
            "--once",
            action="store_true",
            help="stop after the files that are there now",
        )

    backfill_parser = add_command("backfill", _backfill, "folder", "store")
    for subparser in (
        watch_parser,
        backfill_parser,
        add_command("convert", _convert, "folder", "store"),
    ):
        subparser.add_argument(
            "--converter",
            help="a command that turns a native file on its input into JSON lines",
        )
        subparser.add_argument(
            "--converter-timeout",
            type=float,
            help="seconds per file; by default there is no limit",
        )
    for subparser in (watch_parser, backfill_parser):
        subparser.add_argument(
            "--live",
            action="store_true",
            help="also keep uptime, status, alerts and panels current",
        )
        subparser.add_argument(
            "--pattern", default=DEFAULT_RULES.pattern, help="the names to load"
        )
        subparser.add_argument(
            "--ignore-suffix",
            action="append",
            default=[],
            help="the ending of unfinished files",
        )

    add_command("import-logs", _import_logs, "folder", "store")
    add_command("update-uptime", _update_uptime, "store").add_argument(
        "--start", type=instant, default=DEFAULT_START
    )

    for subparser in (
        *report_parsers,
        add_command("catch-up", _catch_up, "store"),
        add_command("dashboards", _dashboards, "store"),
    ):
        subparser.add_argument(
            "--period",
            nargs=2,
            type=instant,
            action=_PeriodAction,
            metavar=("FROM", "TO"),
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    args.run(args)
