"""Queries that read, populate and maintain the position store and the metrics history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.files import Location
from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.functions.literals import literal_rows
from kerbside.operators import activity, keyed, metrics
from kerbside.plans import capture, maintenance
from kerbside.plans.history import publish_history, update_history
from kerbside.queries import feed
from kerbside.scratch import create_scratch_dir
from kerbside.session import run_concurrently
from kerbside.sources import stores
from kerbside.sources.dataset import load, get_table_path
from kerbside.sources.table import Table

# Landing-time cutoffs that split a day of pending captures into successive runs.
RUN_CUTS = datetime(2026, 6, 16, 18), datetime(2026, 6, 17), datetime(2026, 6, 17, 6)
POLL_CUTS = (
    datetime(2026, 6, 17),
    datetime(2026, 6, 17, 11, 50),
    datetime(2026, 6, 17, 12),
)


def capture_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending captures into both stores and return a per-operator report."""
    feed_path = get_table_path(data_dir, "feed_snapshots")
    return capture.run_capture(
        spark, feed_path, *create_scratch_stores(spark, data_dir)
    ).report


def ingest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending captures, apply seven-day retention and return the stored positions."""
    feed_path = get_table_path(data_dir, "feed_snapshots")
    store = capture.ingest_positions(
        spark, feed_path, create_scratch_positions(spark, data_dir)
    )
    return store.read().withColumn("snapshot_date", F.to_date("snapshot_ts"))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metrics from pending captures and return the updated history."""
    feed_path = get_table_path(data_dir, "feed_snapshots")
    history = capture.ingest_metrics(
        spark, feed_path, create_scratch_history(spark, data_dir)
    )
    return history.read().drop("capture_id")


def incremental_history_runs(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = POLL_CUTS
) -> DataFrame:
    """Update the history incrementally and return table size and write statistics per run.

    The final run replays the full feed with no new captures.
    """
    history = maintenance.import_history(
        scan_metrics(spark, data_dir), create_scratch_dir(spark, "history")
    )
    publish_history(history)
    captures = load(spark, data_dir, "feed_snapshots")
    run_stats = []
    for run_no, cutoff in enumerate([*cuts, datetime.max, datetime.max], 1):
        landed_captures = captures.filter(
            F.col("landed_ts") < timestamp_ntz_literal(cutoff)
        )
        output_dir, *write_stats = update_history(landed_captures, history.path)
        totals = spark.read.parquet(output_dir).agg(
            F.count("*"), F.zeroifnull(F.sum("total_buses"))
        )
        run_stats.append((run_no, *totals.first(), *write_stats))
    columns = "history_rows", "bus_sum", "added_rows", "changed_rows", "written_rows"
    schema = ", ".join(["run_no int", *(f"{name} long" for name in columns)])
    return spark.range(1).select(literal_rows(run_stats, schema))


def backfill_history_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metrics from raw responses saved by failed runs and return the updated history."""
    files_path = get_table_path(data_dir, "feed_files")
    history, _ = capture.backfill_history(
        spark, files_path, create_scratch_history(spark, data_dir)
    )
    return history.read().drop("capture_id")


def expire_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to the position store and return daily retained and expired row counts."""
    return maintenance.expire_positions(
        spark, create_scratch_positions(spark, data_dir)
    )


def reclaim_store_space(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = RUN_CUTS
) -> DataFrame:
    """Ingest pending captures in batches (four by default), reclaiming disk space in each run.

    Return the live and on-disk row counts per run.
    """
    positions = scan_positions(spark, data_dir)
    captures = load(spark, data_dir, "feed_snapshots")
    store = maintenance.import_positions(
        positions, create_scratch_dir(spark, "positions")
    )
    batch_index = sum(
        (
            (F.col("landed_ts") >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in cuts
        ),
        F.lit(0),
    )
    batches = (captures.filter(batch_index == i) for i in range(len(cuts) + 1))
    run_stats = [
        (run_no, *stats)
        for run_no, stats in enumerate(capture.ingest_and_reclaim(store, batches), 1)
    ]
    base_schema = (
        "run_no int, live_rows long, oldest_ts timestamp_ntz, newest_ts timestamp_ntz"
    )
    return spark.range(1).select(
        literal_rows(run_stats, f"{base_schema}, disk_rows long")
    )


def compact_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and return the position store, dropping superseded snapshots and duplicate rows."""
    return maintenance.compact_positions(
        spark, create_scratch_positions(spark, data_dir)
    ).read()


def rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute metrics for every snapshot in the position store and return the updated history."""
    positions_path = get_table_path(data_dir, "stored_positions")
    history = maintenance.rebuild_history(
        spark, positions_path, create_scratch_history(spark, data_dir)
    )
    return history.read().drop("capture_id")


def repair_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill metrics for snapshots with positions but no history and return the inserted rows."""
    positions_path = get_table_path(data_dir, "stored_positions")
    return maintenance.repair_history_gaps(
        spark, positions_path, create_scratch_history(spark, data_dir)
    )


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both stores' row counts and position coverage of the seven-day retention window."""
    return activity.store_coverage(
        scan_positions(spark, data_dir), scan_metrics(spark, data_dir)
    )


def scan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the position store with its declared schema, returning no rows if it is missing."""
    return stores.scan_positions(spark, get_table_path(data_dir, "stored_positions"))


def scan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metrics history with its declared schema, returning no rows if it is missing."""
    return stores.scan_metrics(spark, get_table_path(data_dir, "metrics_history"))


def retain_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions within the retention window without modifying the store."""
    return activity.apply_retention(
        scan_positions(spark, data_dir), activity.RETENTION_HOURS
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored positions with pending feed positions without ingesting them."""
    return keyed.append_rows(
        scan_positions(spark, data_dir), feed.decode_positions(spark, data_dir)
    )


def keep_last_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pending metrics for upsert, keeping the latest capture's row per key."""
    return metrics.keep_latest_metrics(feed.fleet_metrics(spark, data_dir))


def create_scratch_stores(spark: SparkSession, data_dir: str) -> list[str]:
    """Create scratch copies of the dataset's position store and history and return their paths."""
    return run_concurrently(
        spark,
        lambda: create_scratch_positions(spark, data_dir),
        lambda: create_scratch_history(spark, data_dir),
    )


def create_scratch_positions(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch position store seeded from the dataset and return its path."""
    store = stores.open_position_store(spark, create_scratch_dir(spark, "positions"))
    return _seed_store(get_table_path(data_dir, "stored_positions"), store)


def create_scratch_history(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch metrics history seeded from the dataset and return its path."""
    history = stores.open_history_store(spark, create_scratch_dir(spark, "history"))
    return _seed_store(get_table_path(data_dir, "metrics_history"), history)


def _seed_store(source: str, store: Table) -> str:
    if Location(store.spark, source).exists():
        store.adopt(source)
    return store.path
