"""Reads and writes for the position store (one-week retention) and the permanent metrics history."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.operators.activity import RETENTION_HOURS
from kerbside.operators.keyed import append_rows, upsert
from kerbside.operators.metrics import keep_latest_metrics
from kerbside.operators.skew import MAX_BROADCAST_ROWS
from kerbside.scratch import cached
from kerbside.sources.periods import (
    Span,
    rebalance_by_period,
    collect_time_spans,
    within_spans,
)
from kerbside.sources.segments import segment_folder
from kerbside.sources.table import Table, read_rows

# Compact a past day of the history into one segment when it has more segments than this.
MAX_SEGMENTS_PER_DAY = 4

_COUNTS = [name for name in schemas.METRICS.names if name not in schemas.METRIC_KEY]


class UpsertResult(NamedTuple):
    """Upsert statistics: keys inserted, keys whose counts changed, and total rows written."""

    added: int = 0
    changed: int = 0
    written: int = 0


def open_position_store(spark: SparkSession, path: str) -> Table:
    """Open the position store for writing."""
    return Table(spark, path, schemas.POSITIONS, "snapshot_ts")


def open_history_store(spark: SparkSession, path: str) -> Table:
    """Open the metrics history for writing."""
    return Table(spark, path, schemas.STORED_METRICS, "snapshot_ts")


def scan_positions(
    spark: SparkSession, path: str, since: datetime | None = None
) -> DataFrame:
    """Read positions from a store or plain Parquet, optionally starting at ``since``."""
    return _scan(spark, path, schemas.POSITIONS, since)


def scan_metrics(
    spark: SparkSession, path: str, since: datetime | None = None
) -> DataFrame:
    """Read metrics from a history table or plain Parquet, optionally starting at ``since``."""
    return _scan(spark, path, schemas.METRICS, since)


def _scan(
    spark: SparkSession, path: str, schema: StructType, since: datetime | None
) -> DataFrame:
    if since is None:
        return read_rows(spark, path, schema)
    df = read_rows(spark, path, schema, Span(since, datetime.max))
    return df.filter(F.col("snapshot_ts") >= timestamp_ntz_literal(since))


def read_latest(store: Table, hours: float) -> DataFrame:
    """Read the segments that overlap the window of ``hours`` ending at the store's latest row."""
    return store.read(store.span and store.overlapping([store.span.trailing(hours)]))


def write_positions(
    positions: DataFrame, store: Table, hours: float = RETENTION_HOURS
) -> int:
    """Insert new records and enforce retention in a single commit.

    Returns the store's row count. ``positions`` is read several times, so stage it if it is
    expensive to compute.
    """
    expire(store, hours, filter_new_rows(positions, store, schemas.RECORD_KEY))
    return store.row_count


def append_new_rows(
    rows: DataFrame, table: Table, key: list[str], id_range: Sequence[int | None] = ()
) -> None:
    """Append rows whose ``key`` is not in the table. ``key`` must include ``capture_id``."""
    if (new_rows := filter_new_rows(rows, table, key, id_range)) is not None:
        table.append(new_rows, from_footers=True)


def filter_new_rows(
    rows: DataFrame, table: Table, key: list[str], id_range: Sequence[int | None] = ()
) -> DataFrame | None:
    """Return rows whose ``key`` is not in the table, or ``None`` if no row has a ``capture_id``.

    Capture ids increase with arrival time, so all segments are pruned for a new capture. The anti
    join is only needed for replayed or out-of-order captures. Pass the min and max id of ``rows``
    as ``id_range``, if known, to avoid an extra scan. No range is needed for an empty table.
    """
    if not (table.segments or id_range):
        return None if rows.filter(F.isnotnull("capture_id")).isEmpty() else rows
    min_id, max_id = (
        id_range or rows.agg(F.min("capture_id"), F.max("capture_id")).first()
    )
    if min_id is None:
        return None
    candidates = [
        s for s in table.segments if s.last_capture is None or s.last_capture >= min_id
    ]
    existing = (
        table.read(candidates)
        .filter(F.col("capture_id").between(min_id, max_id))
        .select(key)
    )
    return (
        rows
        if not candidates or existing.isEmpty()
        else rows.join(existing.distinct(), key, "anti")
    )


def expire(
    store: Table, hours: float = RETENTION_HOURS, incoming: DataFrame | None = None
) -> None:
    """Retain only the stored and ``incoming`` rows within ``hours`` of the latest row.

    Fully expired segments are dropped without being read, and expired incoming rows are never
    written. Only segments that span the cutoff are rewritten. If one is longer than an hour, the
    rest of that day is partitioned by hour, so later runs rewrite at most one hour of data.
    """
    spans = [segment.span for segment in store.segments]
    spans += [] if incoming is None else collect_time_spans(incoming, "snapshot_ts")
    if not spans:
        return
    cutoff = max(span.trailing(hours).first for span in spans)
    expired = [segment for segment in store.segments if segment.span.first < cutoff]
    partially_expired = [segment for segment in expired if segment.span.last >= cutoff]
    if partially_expired or incoming is not None:
        rows = store.read(partially_expired)
        rows = (
            rows
            if incoming is None
            else append_rows(rows, incoming.select(*rows.columns))
        )
        retained = rows.filter(F.col("snapshot_ts") >= timestamp_ntz_literal(cutoff))
        store.rewrite(
            expired, retained, hourly_until=datetime.combine(cutoff, time.max)
        )
    elif expired:
        store.rewrite(expired, None)


def write_metrics(metrics: DataFrame, history: Table) -> int:
    """Upsert per-capture metrics and return the history's row count.

    Each key keeps the stored or incoming row with the highest ``capture_id``, so writes are
    idempotent and order-independent. A write that changes the table also compacts past days.
    """
    if upsert_metrics(metrics, history).written:
        consolidate(history)
    return history.row_count


def upsert_metrics(
    metrics: DataFrame, history: Table, in_order: bool = False
) -> UpsertResult:
    """Upsert rows that are new or from a later capture, rewriting only the affected segments.

    Set ``in_order`` only if no capture with a lower id can still arrive. Updates that leave the
    stored counts unchanged are then skipped.
    """
    incoming_id = F.col("capture_id")
    stored_id = F.col("stored.capture_id")
    is_newer = F.coalesce(
        incoming_id > stored_id, stored_id.isNull() & incoming_id.isNotNull()
    )
    return _merge(
        metrics, history, is_newer & F.col("differs") if in_order else is_newer
    )


def force_upsert_metrics(metrics: DataFrame, history: Table) -> int:
    """Like ``write_metrics``, but overwrite matching rows regardless of their ``capture_id``."""
    _merge(
        metrics,
        history,
        F.expr("differs OR capture_id IS DISTINCT FROM stored.capture_id"),
    )
    return history.row_count


def consolidate(history: Table) -> None:
    """Compact the small segments left by frequent runs on past days. The data is unchanged."""
    days = [segment.span.first.date() for segment in history.segments]
    segments_per_day = Counter(days)
    segments_per_day.pop(max(days, default=None), None)
    to_compact = [
        segment
        for segment, day in zip(history.segments, days)
        if segments_per_day[day] > MAX_SEGMENTS_PER_DAY
    ]
    if to_compact:
        rows = rebalance_by_period(
            history.read(to_compact), time_column=history.time_column
        )
        history.rewrite(to_compact, rows)


def _merge(
    metrics: DataFrame, history: Table, update_condition: Column
) -> UpsertResult:
    """Merge the latest row per key: insert new keys and update those meeting ``update_condition``.

    Only segments that overlap ``metrics`` in time are read, and only those with updates rewritten.
    """
    with cached(keep_latest_metrics(metrics)) as incoming:
        if not (spans := collect_time_spans(incoming, "snapshot_ts")):
            return UpsertResult()
        if not (candidates := history.overlapping(spans)):
            added = sum(
                segment.rows
                for segment in history.append(rebalance_by_period(incoming))
            )
            return UpsertResult(added, 0, added)
        stored = history.read(candidates).filter(within_spans(spans, "snapshot_ts"))
        changes = _join_stored_metrics(incoming, stored).filter(
            F.isnull("stored") | update_condition
        )
        folder = segment_folder("stored.file_path", candidates).alias("folder")
        with cached(changes.select(*incoming.columns, "differs", folder)) as upserts:
            return _write_upserts(upserts, history)


def _write_upserts(upserts: DataFrame, history: Table) -> UpsertResult:
    """Apply upserts. ``folder`` is the segment of the row to update, or null for an insert."""
    folder_stats = (
        upserts.groupBy("folder").agg(F.count("*"), F.count_if("differs")).collect()
    )
    if not folder_stats:
        return UpsertResult()
    update_counts = {folder: count for folder, count, _ in folder_stats}
    added = update_counts.pop(None, 0)
    changed = sum(n_changed for *_, n_changed in folder_stats)
    to_rewrite = [
        segment for segment in history.segments if segment.folder in update_counts
    ]
    updates = upserts.filter(F.isnotnull("folder"))
    if sum(update_counts.values()) <= MAX_BROADCAST_ROWS:
        updates = F.broadcast(updates)
    incoming = upserts.drop("differs", "folder")
    merged = upsert(history.read(to_rewrite), incoming, schemas.METRIC_KEY, updates)
    new_segments = history.rewrite(to_rewrite, rebalance_by_period(merged))
    return UpsertResult(added, changed, sum(segment.rows for segment in new_segments))


def _join_stored_metrics(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join each key's ``stored`` row and file path, and flag changed counts in ``differs``."""
    stored_structs = stored.select(
        F.struct(*stored.columns, "_metadata.file_path").alias("stored")
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col("stored")[name]) for name in schemas.METRIC_KEY
    ]
    counts_differ = F.struct(*_COUNTS) != F.struct(
        *(f"stored.{name}" for name in _COUNTS)
    )
    joined = incoming.join(stored_structs, join_condition, "left")
    return joined.withColumn("differs", F.isnotnull("stored") & counts_differ)
