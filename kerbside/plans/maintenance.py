"""Maintenance jobs for the two stores: import, expiry, compaction and repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.operators.activity import RETENTION_HOURS
from kerbside.operators.keyed import anti_join_null_safe
from kerbside.operators.metrics import compute_missing_metrics, recount_metrics
from kerbside.operators.positions import is_moving, deduplicate_positions
from kerbside.scratch import checkpoint_dataframe
from kerbside.session import run_concurrently
from kerbside.sources.legacy import scan_legacy_metrics, scan_legacy_positions
from kerbside.sources.periods import ALWAYS_HOURLY, rebalance_by_period
from kerbside.sources.stores import (
    consolidate,
    expire,
    open_history_store,
    force_upsert_metrics,
    open_position_store,
    scan_positions,
    filter_new_rows,
)
from kerbside.sources.table import Table


def import_positions(positions: DataFrame, positions_path: str) -> Table:
    """Append ``positions`` to a store, skipping existing records. Retention is not applied."""
    store = open_position_store(positions.sparkSession, positions_path)
    if (
        new_positions := filter_new_rows(positions, store, schemas.RECORD_KEY)
    ) is not None:
        store.append(
            rebalance_by_period(new_positions, ALWAYS_HOURLY),
            ALWAYS_HOURLY,
            from_footers=True,
        )
    return store


def import_history(metrics: DataFrame, history_path: str) -> Table:
    """Append ``metrics`` to a history, skipping existing keys.

    Any capture may overwrite the imported rows.
    """
    history = open_history_store(metrics.sparkSession, history_path)
    new_metrics = anti_join_null_safe(metrics, history.read(), schemas.METRIC_KEY)
    history.append(
        rebalance_by_period(new_metrics.withColumn("capture_id", F.lit(None))),
        from_footers=True,
    )
    return history


def import_legacy_stores(
    spark: SparkSession,
    legacy_positions_path: str,
    legacy_history_path: str,
    positions_path: str,
    history_path: str,
) -> DataFrame:
    """Idempotently migrate a pandas-based installation's two files into the stores.

    Return the stores' counts per snapshot and operator, for reconciliation with the legacy files.
    """
    store, history = run_concurrently(
        spark,
        lambda: import_positions(
            scan_legacy_positions(spark, legacy_positions_path), positions_path
        ),
        lambda: import_history(
            scan_legacy_metrics(spark, legacy_history_path), history_path
        ),
    )
    level = F.col("level")
    total_buses = F.col("total_buses")
    return (
        store.read()
        .unionByName(history.read(), allowMissingColumns=True)
        .groupBy("snapshot_ts", "operator_id")
        .agg(
            F.count("record_pos").alias("position_rows"),
            F.count_if(is_moving()).alias("moving_rows"),
            F.count_if(level == schemas.SERVICE_LEVEL).alias("service_rows"),
            F.max(F.when(level == schemas.OPERATOR_LEVEL, total_buses)).alias(
                "total_buses"
            ),
        )
    )


def expire_positions(
    spark: SparkSession, positions_path: str, retention_hours: float = RETENTION_HOURS
) -> DataFrame:
    """Enforce retention without ingesting data. Return retained and expired row counts per day."""
    store = open_position_store(spark, positions_path)
    snapshot_date = F.to_date("snapshot_ts").alias("snapshot_date")
    counts_before = checkpoint_dataframe(store.read().groupBy(snapshot_date).count())
    expire(store, retention_hours)
    counts_after = (
        store.read()
        .groupBy(snapshot_date)
        .agg(
            F.count("*").alias("kept_rows"),
            F.min("snapshot_ts").alias("oldest_kept_ts"),
        )
    )
    return (
        counts_before.join(counts_after, "snapshot_date", "left")
        .fillna(0, ["kept_rows"])
        .withColumn("expired_rows", F.col("count") - F.col("kept_rows"))
        .select("snapshot_date", "kept_rows", "expired_rows", "oldest_kept_ts")
    )


def compact_positions(spark: SparkSession, positions_path: str) -> Table:
    """Rewrite the store in hourly partitions, removing recaptured snapshots and duplicate rows."""
    store = open_position_store(spark, positions_path)
    store.replace(
        rebalance_by_period(deduplicate_positions(store.read()), ALWAYS_HOURLY),
        ALWAYS_HOURLY,
    )
    return store


def compact_history(spark: SparkSession, history_path: str) -> Table:
    """Compact the small files left by frequent updates in the history's completed days."""
    history = open_history_store(spark, history_path)
    consolidate(history)
    return history


def rebuild_history(
    spark: SparkSession, positions_path: str, history_path: str
) -> Table:
    """Recompute and upsert the metrics for every stored snapshot, e.g. after a rule change."""
    history = open_history_store(spark, history_path)
    force_upsert_metrics(
        recount_metrics(scan_positions(spark, positions_path)), history
    )
    return history


def repair_history_gaps(
    spark: SparkSession, positions_path: str, history_path: str
) -> DataFrame:
    """Backfill and return the metrics for snapshots that exist only in the position store."""
    history = open_history_store(spark, history_path)
    missing_metrics = checkpoint_dataframe(
        compute_missing_metrics(scan_positions(spark, positions_path), history.read())
    )
    if not missing_metrics.isEmpty():
        history.append(missing_metrics)
    return missing_metrics.select(*schemas.METRICS.names)
