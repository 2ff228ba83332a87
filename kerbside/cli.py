"""Run the fleet telemetry jobs and queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.operators.activity import RETENTION_HOURS
from kerbside.operators.decode import decode_positions
from kerbside.operators.panels import LOOKBACK_HOURS
from kerbside.plans import capture, maintenance, naming
from kerbside.plans.cold_start import run_feed_to_dashboard
from kerbside.plans.dashboard import (
    DashboardView,
    publish_plain_parquet,
    refresh_dashboard,
    refresh_saved_views,
)
from kerbside.plans.history import update_history
from kerbside.plans.home import Home
from kerbside.queries.index import all_queries
from kerbside.session import get_session
from kerbside.sources.feed import (
    LAYOUTS,
    scan_snapshots,
    read_response_stream,
    read_snapshot_stream,
)
from kerbside.sources.legacy import scan_legacy_metrics, scan_legacy_positions
from kerbside.sources.plain import is_plain_copy, list_superseded_folders
from kerbside.sources.table import Table
from kerbside.streaming.feed import stream_capture_run
from kerbside.streaming.fixes import stream_gps_dedup
from kerbside.streaming.outages import stream_feed_outages
from kerbside.streaming.reconciliation import mark_complete, stream_store_reconciliation
from kerbside.streaming.silence import stream_silence_alerts

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--home": {
        "required": True,
        "type": Home.under,
        "help": "folder of the stores and outputs",
    },
    "--feed": {"required": True, "help": "folder in which the feed lands"},
    "--layout": {
        "choices": LAYOUTS,
        "default": "captures",
        "help": "what that folder holds",
    },
    "--retention-hours": {"type": float, "default": RETENTION_HOURS},
    "--catalog": {"help": "official route sheet; without one, names are placeholders"},
    "--catalog-format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--as-of": {"type": datetime.fromisoformat, "help": "the viewer's clock"},
    "--split": {
        "type": datetime.fromisoformat,
        "help": "when a model's training period ends",
    },
    "--lookback-hours": {"type": float, "default": LOOKBACK_HOURS},
    "--operators": {
        "type": int,
        "nargs": "*",
        "default": (),
        "help": "ids; all by default",
    },
    "--views": {"required": True, "help": "Parquet table of saved views"},
    "--keep-known": {
        "action": "store_true",
        "help": "merge into the names instead of replacing",
    },
    "--every-seconds": {
        "type": float,
        "help": "keep running; by default stop when caught up",
    },
    "--files-per-batch": {"type": int},
    "--positions": {"help": "Parquet positions to start the store from"},
    "--history": {"help": "Parquet metrics to start the history from"},
    "--legacy": {
        "action": "store_true",
        "help": "they are single files with Spanish columns",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--disorder-minutes": {
        "type": float,
        "default": 0,
        "help": "how far rows may lag the newest",
    },
    "--complete-through": {
        "type": datetime.fromisoformat,
        "help": "judge all up to this time",
    },
    "task": {"choices": ("expire", "compact", "rebuild", "repair", "merge")},
    "subject": {"choices": ("fixes", "silences", "outages")},
    "positions_feed": {"help": "folder in which Parquet positions land"},
    "history_feed": {"help": "folder in which Parquet metrics land"},
    "table": {"help": "location of a store or of an output table"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder with the input tables"},
}
_FEED_OPTIONS = ("--feed", "--layout")
_CATALOG_OPTIONS = ("--catalog", "--catalog-format")
_TRIGGER_OPTIONS = ("--every-seconds", "--files-per-batch")
_VIEW_OPTIONS = ("--as-of", "--lookback-hours", "--operators")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the command and show its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    result = options.run(get_session(), options)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=0 if "folder" in result.columns else 60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbside", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *options: str) -> None:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])

    add_command("capture", _run_capture, "--home", *_FEED_OPTIONS, "--retention-hours")
    add_command(
        "stream",
        _run_stream,
        "--home",
        *_FEED_OPTIONS,
        "--retention-hours",
        *_TRIGGER_OPTIONS,
    )
    add_command("history", _run_history, "--home", *_FEED_OPTIONS)
    add_command(
        "watch",
        _run_watch,
        "subject",
        "--home",
        *_FEED_OPTIONS,
        *_TRIGGER_OPTIONS,
        "--disorder-minutes",
    )
    timing_options = "--every-seconds", "--disorder-minutes", "--complete-through"
    add_command(
        "reconcile",
        _run_reconcile,
        "positions_feed",
        "history_feed",
        "--home",
        *timing_options,
    )
    add_command("backfill", _run_backfill, "--home", *_FEED_OPTIONS)
    add_command("quarantine", _run_quarantine, "--home", *_FEED_OPTIONS)
    add_command("names", _run_names, "--home", *_CATALOG_OPTIONS, "--keep-known")
    add_command("dashboard", _run_dashboard, "--home", *_VIEW_OPTIONS)
    add_command("views", _views, "--home", "--views")
    add_command("publish", _run_publish, "--home", *_VIEW_OPTIONS)
    add_command(
        "cold-start",
        _run_cold_start,
        "--home",
        *_FEED_OPTIONS,
        *_CATALOG_OPTIONS,
        *_VIEW_OPTIONS,
    )
    add_command("import", _run_import, "--home", "--positions", "--history", "--legacy")
    add_command("maintain", _run_maintain, "task", "--home", "--retention-hours")
    add_command("read", _run_read, "table", "--output")
    add_command("unused", _run_unused, "table")
    add_command(
        "query", _run_query, "name", "data_dir", "--output", "--as-of", "--split"
    )
    return parser


def _run_capture(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest the landed feed into both stores and report on each operator."""
    home = options.home
    result = capture.run_capture(
        spark,
        options.feed,
        home.positions,
        home.history,
        options.layout,
        options.retention_hours,
    )
    result.coverage.show()
    return result.report.orderBy("total_buses", "operator_id", ascending=[False, True])


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run the capture job as a restartable stream."""
    home = options.home
    stream_capture_run(
        spark,
        options.feed,
        home.positions,
        home.history,
        home.report,
        home.checkpoint,
        options.layout,
        options.files_per_batch,
        _get_trigger_interval(options),
        options.retention_hours,
    ).awaitTermination()


def _run_history(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update only the history and print its plain Parquet path."""
    snapshots = scan_snapshots(spark, options.feed, options.layout)
    print(update_history(snapshots, options.home.history).folder)


def _run_watch(spark: SparkSession, options: Namespace) -> None:
    """Stream deduplicated GPS fixes, silence alerts or feed outages, and print the output path."""
    source_args = spark, options.feed, options.layout, options.files_per_batch
    output, checkpoint = options.home.of_monitor(options.subject)
    sink_args = (output, checkpoint, _get_trigger_interval(options))
    watermark_delay = _get_watermark_delay(options)
    if options.subject == "fixes":
        query = stream_gps_dedup(
            read_snapshot_stream(*source_args), *sink_args, disorder=watermark_delay
        )
    elif options.subject == "silences":
        positions = decode_positions(read_snapshot_stream(*source_args))
        query = stream_silence_alerts(positions, *sink_args, disorder=watermark_delay)
    else:
        query = stream_feed_outages(read_response_stream(*source_args), *sink_args)
    print(output)
    query.awaitTermination()


def _run_reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile the positions and metrics streams and report mismatched snapshots."""
    output, checkpoint = options.home.of_monitor("findings")
    if options.complete_through:
        mark_complete(spark, checkpoint, options.complete_through)
    streams = (
        spark.readStream.schema(schemas.POSITIONS).parquet(options.positions_feed),
        spark.readStream.schema(schemas.METRICS).parquet(options.history_feed),
    )
    timing_args = _get_trigger_interval(options), _get_watermark_delay(options)
    stream_store_reconciliation(
        *streams, output, checkpoint, *timing_args
    ).awaitTermination()
    return Table(spark, output).read()


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the history with metrics from old responses, without changing the positions."""
    job = (
        capture.ingest_metrics
        if options.layout == "captures"
        else capture.backfill_history
    )
    job(spark, options.feed, options.home.history, options.layout)


def _run_quarantine(spark: SparkSession, options: Namespace) -> DataFrame:
    """Quarantine the records rejected during decoding and count them by reason."""
    table = capture.quarantine_records(
        spark, options.feed, options.home.quarantine, options.layout
    )
    return table.read().groupBy("reason").count()


def _run_names(spark: SparkSession, options: Namespace) -> DataFrame:
    """Infer the operators' names and publish the names file."""
    job = naming.refresh_operator_names if options.keep_known else naming.name_operators
    home = options.home
    names = job(
        spark, home.positions, home.names, options.catalog, options.catalog_format
    )
    return names.orderBy("operator_id")


def _run_dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the dataset for every dashboard panel. The as-of time defaults to now."""
    home, view = options.home, _build_view(options)
    return refresh_dashboard(
        spark, home.positions, home.history, home.names, home.dashboard, view
    )


def _views(spark: SparkSession, options: Namespace) -> None:
    """Publish the filtered panels of every saved view."""
    home = options.home
    views = spark.read.schema(schemas.DASHBOARD_VIEWS).parquet(options.views)
    for panel, table in refresh_saved_views(
        views, home.history, home.names, home.views
    ).items():
        print(panel, *map(table.location, table.segments))


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish both stores and all panels as plain Parquet and print their paths."""
    home = options.home
    locations = home.positions, home.history, home.names, home.published
    for dataset, folder in publish_plain_parquet(
        spark, *locations, _build_view(options)
    ).items():
        print(dataset, folder)


def _run_cold_start(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the capture, names and dashboard jobs in sequence."""
    return run_feed_to_dashboard(
        spark,
        options.feed,
        options.home,
        _build_view(options),
        options.catalog,
        options.layout,
        options.catalog_format,
    )


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Bootstrap the stores from existing Parquet data."""

    def read_source(
        path: str, scan_legacy: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        return scan_legacy(spark, path) if options.legacy else spark.read.parquet(path)

    home = options.home
    if options.positions:
        maintenance.import_positions(
            read_source(options.positions, scan_legacy_positions), home.positions
        )
    if options.history:
        maintenance.import_history(
            read_source(options.history, scan_legacy_metrics), home.history
        )


def _run_maintain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Expire or compact the positions; rebuild or repair the history, or merge its past days."""
    positions = options.home.positions
    history = options.home.history
    tasks = {
        "expire": lambda: maintenance.expire_positions(
            spark, positions, options.retention_hours
        ),
        "compact": lambda: maintenance.compact_positions(spark, positions).read(),
        "rebuild": lambda: maintenance.rebuild_history(
            spark, positions, history
        ).read(),
        "repair": lambda: maintenance.repair_history_gaps(spark, positions, history),
        "merge": lambda: maintenance.compact_history(spark, history).read(),
    }
    return tasks[options.task]()


def _run_read(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Show a table that a job has written, or export it as plain Parquet."""
    return _export_or_return(Table(spark, options.table).read(), options.output)


def _run_unused(spark: SparkSession, options: Namespace) -> None:
    """List the directories that a table or published store no longer uses. Nothing is deleted."""
    if is_plain_copy(spark, options.table):
        folders = list_superseded_folders(spark, options.table)
    else:
        folders = Table(spark, options.table).unused_folders()
    for folder in folders:
        print(folder)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a named query on a directory of input tables."""
    query = all_queries()[options.name]
    time_kwargs = {
        name: time for name in ("as_of", "split") if (time := getattr(options, name))
    }
    if unsupported := time_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    return _export_or_return(
        query(spark, options.data_dir, **time_kwargs), options.output
    )


def _export_or_return(df: DataFrame, output_path: str | None) -> DataFrame | None:
    if output_path is None:
        return df
    df.write.parquet(output_path)
    return None


def _get_trigger_interval(options: Namespace) -> timedelta | None:
    return (
        None
        if options.every_seconds is None
        else timedelta(seconds=options.every_seconds)
    )


def _get_watermark_delay(options: Namespace) -> timedelta:
    return timedelta(minutes=options.disorder_minutes)


def _build_view(options: Namespace) -> DashboardView:
    return DashboardView(
        options.as_of or datetime.now(), options.lookback_hours, options.operators
    )
