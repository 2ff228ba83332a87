"""Queries that replay a table through a streaming job and return the job's output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.queries.stores import create_scratch_stores
from kerbside.scratch import create_scratch_dir
from kerbside.sources.dataset import TABLES, load, get_table_path
from kerbside.sources.stores import open_history_store, open_position_store
from kerbside.sources.table import Table
from kerbside.streaming import feed, fixes, fleet, outages, reconciliation, silence
from kerbside.streaming.replay import OrderedReplay, prepare_landing_folder, replay


def stream_capture_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending captures into both stores and return the per-operator report."""
    landing = prepare_landing_folder(
        spark, get_table_path(data_dir, "feed_snapshots"), TABLES["feed_snapshots"]
    )
    report_path = create_scratch_dir(spark, "report")
    feed.stream_capture_run(
        spark,
        landing.path,
        *create_scratch_stores(spark, data_dir),
        report_path,
        create_scratch_dir(spark, "checkpoint"),
        files_per_batch=landing.files_per_batch,
    ).awaitTermination()
    return Table(spark, report_path).read()


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captures into an empty position store with seven-day retention."""
    output_path = _run(feed.stream_positions, spark, data_dir, "feed_snapshots")
    return open_position_store(spark, output_path).read()


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream capture metrics into an empty metrics history."""
    output_path = _run(feed.stream_metrics, spark, data_dir, "feed_snapshots")
    return open_history_store(spark, output_path).read()


def stream_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update trailing-hour distinct and active bus counts per operator as captures arrive."""
    output_path = _run(feed.stream_window_activity, spark, data_dir, "feed_snapshots")
    return Table(spark, output_path).read()


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming responses as valid or failed and return hourly counts by status."""
    output_path = _run(feed.stream_file_intake, spark, data_dir, "feed_files")
    return Table(spark, f"{output_path}/counts").read()


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and active buses per operator in one-hour windows with a ten-minute slide."""
    output_path = _run(
        fleet.stream_sliding_activity, spark, data_dir, "stored_positions"
    )
    return Table(spark, output_path).read()


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per bus with its latest position and last movement time."""
    output_path = _run(fleet.stream_vehicle_state, spark, data_dir, "stored_positions")
    return Table(spark, output_path).read()


def stream_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time an in-service bus does not move for 30 minutes."""
    output_path = _run(fleet.stream_stall_alerts, spark, data_dir, "stored_positions")
    return Table(spark, output_path).read()


def stream_operator_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the operator board from the metrics stream, enriched with operator names."""
    operator_names = load(spark, data_dir, "operator_names")
    output_path = _run(
        fleet.stream_operator_board, spark, data_dir, "metrics_history", operator_names
    )
    return Table(spark, output_path).read()


def stream_gps_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each on-time GPS fix exactly once and return passed, duplicate and late counts."""
    captures = OrderedReplay(load(spark, data_dir, "feed_snapshots"), "landed_ts")
    return fixes.transmission_outcomes(
        spark, _run_incrementally(fixes.stream_gps_dedup, captures)
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time an in-service bus does not report for over 30 minutes."""
    positions = OrderedReplay(load(spark, data_dir, "stored_positions"), "snapshot_ts")
    return Table(
        spark, _run_incrementally(silence.stream_silence_alerts, positions)
    ).read()


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failed responses into outages with start and end times and an ongoing flag."""
    return Table(
        spark, _run(outages.stream_feed_outages, spark, data_dir, "feed_files")
    ).read()


def stream_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operator snapshots with missing metrics, missing positions or mismatched counts."""
    positions, history = (
        OrderedReplay(load(spark, data_dir, table), "snapshot_ts")
        for table in ("stored_positions", "metrics_history")
    )
    scratch_dir = create_scratch_dir(spark, "stream")
    output_path = f"{scratch_dir}/output"
    checkpoint_path = f"{scratch_dir}/checkpoint"
    latest_ts = max(filter(None, (positions.newest, history.newest)), default=None)
    for is_last, _ in zip(positions, history):
        if is_last and latest_ts:
            reconciliation.mark_complete(spark, checkpoint_path, latest_ts)
        job = reconciliation.stream_store_reconciliation
        job(
            positions.stream, history.stream, output_path, checkpoint_path
        ).awaitTermination()
    return Table(spark, output_path).read()


def _run_incrementally(job: Callable[..., StreamingQuery], rows: OrderedReplay) -> str:
    """Run ``job`` from its checkpoint after each batch arrives and return the output path."""
    scratch_dir = create_scratch_dir(rows.stream.sparkSession, "stream")
    for _ in rows:
        job(
            rows.stream, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
        ).awaitTermination()
    return f"{scratch_dir}/output"


def _run(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    table: str,
    *static: DataFrame,
) -> str:
    """Stream all of ``table`` through ``job`` and return the output path."""
    scratch_dir = create_scratch_dir(spark, "stream")
    stream = replay(spark, get_table_path(data_dir, table), TABLES[table])
    job(
        stream, *static, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return f"{scratch_dir}/output"
