"""The capture job: ingest the landed feed into the position store and the metrics history."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.files import Location
from kerbside.operators.activity import RETENTION_HOURS, operator_report, store_coverage
from kerbside.operators.decode import decode_positions, decode_records
from kerbside.operators.feed_health import rejected_records
from kerbside.operators.metrics import fleet_metrics
from kerbside.operators.responses import STATUS_OK
from kerbside.schemas import RECORD_KEY
from kerbside.scratch import staging
from kerbside.session import run_concurrently
from kerbside.sources.feed import extract_captures, scan_feed
from kerbside.sources.periods import span_aggregates
from kerbside.sources.stores import (
    append_new_rows,
    open_history_store,
    open_position_store,
    write_metrics,
    write_positions,
)
from kerbside.sources.table import Table

log = logging.getLogger(__name__)


class CaptureRunResult(NamedTuple):
    """A capture run's record counts by outcome, per-operator report and store coverage summary.

    ``files`` counts raw responses by status.
    """

    accepted: int
    skipped: dict[str, int]
    report: DataFrame
    coverage: DataFrame
    files: dict[str, int]


class StoreSize(NamedTuple):
    """A store's live row count and time range, and the row count of all its data files on disk."""

    live_rows: int
    oldest_ts: datetime | None
    newest_ts: datetime | None
    disk_rows: int


@contextmanager
def taking_in(feed: DataFrame) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Yield a feed's captures and, for a raw feed, file counts by status, which are also logged."""
    if "status" not in feed.columns:
        yield feed, {}
        return
    with staging(feed) as parsed:
        file_counts = dict(parsed.groupBy("status").count().collect())
        log.log(
            logging.WARNING if file_counts.keys() - {STATUS_OK} else logging.INFO,
            "files: %s",
            file_counts,
        )
        yield extract_captures(parsed), file_counts


def run_capture(
    spark: SparkSession,
    feed_path: str,
    positions_path: str,
    history_path: str,
    layout: str = "captures",
    retention_hours: float = RETENTION_HOURS,
) -> CaptureRunResult:
    """Ingest the landed feed into both stores and report on their updated contents."""
    store = open_position_store(spark, positions_path)
    history = open_history_store(spark, history_path)
    with taking_in(scan_feed(spark, feed_path, layout)) as (captures, file_counts):
        accepted, skipped = update_stores(
            decode_records(captures), store, history, retention_hours
        )
    stored_dfs = store.read(), history.read()
    coverage = store_coverage(*stored_dfs, retention_hours)
    return CaptureRunResult(
        accepted, skipped, operator_report(*stored_dfs), coverage, file_counts
    )


def update_stores(
    records: DataFrame,
    store: Table,
    history: Table,
    retention_hours: float = RETENTION_HOURS,
) -> tuple[int, dict[str, int]]:
    """Write accepted records and their metrics. Return their count and skipped counts by reason.

    Both writes are idempotent, and the metrics are computed from all accepted records, not only
    those new to the store. A run that fails after only one write can therefore be recovered by
    rerunning it. If no record is accepted, nothing is written.
    """
    with staging(records) as decoded:
        skipped = dict(decoded.groupBy("reason").count().collect())
        if accepted := skipped.pop(None, 0):
            positions = decoded.filter("reason IS NULL")
            run_concurrently(
                store.spark,
                lambda: write_positions(positions, store, retention_hours),
                lambda: write_metrics(fleet_metrics(positions), history),
            )
    log.info("accepted %d records and skipped %s", accepted, skipped or "none")
    log.info(
        "the stores hold %d positions over %s and %d history rows",
        store.row_count,
        store.span.last - store.span.first if store.span else "no time",
        history.row_count,
    )
    return accepted, skipped


def ingest_positions(
    spark: SparkSession,
    feed_path: str,
    positions_path: str,
    layout: str = "captures",
    retention_hours: float = RETENTION_HOURS,
) -> Table:
    """Ingest the landed feed into the position store only, and return the store."""
    store = open_position_store(spark, positions_path)
    feed = scan_feed(spark, feed_path, layout)
    with taking_in(feed) as (captures, _), staging(
        decode_positions(captures)
    ) as positions:
        log.info(
            "the store holds %d positions",
            write_positions(positions, store, retention_hours),
        )
    return store


def ingest_and_reclaim(
    store: Table, batches: Iterable[DataFrame], retention_hours: float = RETENTION_HOURS
) -> Iterator[StoreSize]:
    """Ingest each batch of captures into the position store, vacuum it and yield its size.

    Only obsolete files written through ``store`` are deleted. Deletion is immediate, so there
    should be no concurrent readers. A stream vacuums automatically, after a one-hour grace period
    for readers.
    """
    for captures in batches:
        with staging(decode_positions(captures)) as positions:
            write_positions(positions, store, retention_hours)
        store.free_space()
        live_stats = (
            store.read().agg(F.count("*"), *span_aggregates("snapshot_ts")).first()
        )
        data_dir = Location(store.spark, f"{store.path}/data")
        reader = store.spark.read.schema(store.schema).option(
            "recursiveFileLookup", True
        )
        yield StoreSize(
            *live_stats,
            reader.parquet(str(data_dir)).count() if data_dir.exists() else 0,
        )


def ingest_metrics(
    spark: SparkSession, feed_path: str, history_path: str, layout: str = "captures"
) -> Table:
    """Ingest the landed feed into the metrics history only, and return the history."""
    return backfill_history(spark, feed_path, history_path, layout)[0]


def backfill_history(
    spark: SparkSession,
    responses_path: str,
    history_path: str,
    layout: str = "responses",
) -> tuple[Table, dict[str, int]]:
    """Backfill an outage from raw responses. Return the history and file counts by status."""
    history = open_history_store(spark, history_path)
    with taking_in(scan_feed(spark, responses_path, layout)) as (captures, file_counts):
        write_metrics(fleet_metrics(decode_positions(captures)), history)
    log.info("the history holds %d rows", history.row_count)
    return history, file_counts


def quarantine_records(
    spark: SparkSession, feed_path: str, quarantine_path: str, layout: str = "captures"
) -> Table:
    """Append rejected records to the quarantine table without duplicates, and return the table."""
    feed = scan_feed(spark, feed_path, layout)
    with taking_in(feed) as (captures, _), staging(
        rejected_records(captures)
    ) as rejected:
        quarantine = Table(spark, quarantine_path, rejected.schema)
        append_new_rows(rejected, quarantine, RECORD_KEY)
    log.info("the quarantine holds %d records", quarantine.row_count)
    return quarantine
