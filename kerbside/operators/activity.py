"""Counts of observed and active buses over trailing windows."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    CADENCE,
    HOUR,
    MICROSECOND,
    hours_between,
    time_bucket_index,
    time_bucket_start,
)
from kerbside.operators.positions import is_moving
from kerbside.schemas import OPERATOR_LEVEL

# The retention period for positions, and the window over which a bus counts as active.
RETENTION_HOURS = 168
WINDOW_HOURS = 1

# Number of sliding windows encoded in one bitmask.
_MASK_BITS = 48


def apply_retention(df: DataFrame, hours: float) -> DataFrame:
    """Keep rows within ``hours`` of the latest snapshot, regardless of wall-clock time.

    The cutoff is a scalar subquery, which Spark evaluates first and pushes into the Parquet scan.
    """
    cutoff = df.agg(F.max("snapshot_ts") - timedelta(hours=hours)).scalar()
    return df.filter(F.col("snapshot_ts") >= cutoff)


def vehicle_activity(positions: DataFrame, hours: float = WINDOW_HOURS) -> DataFrame:
    """Return an active flag and row count per operator and plate in the trailing window."""
    return (
        apply_retention(positions, hours)
        .groupBy("operator_id", "plate")
        .agg(F.bool_or(is_moving()).alias("active"), F.count("*").alias("observations"))
    )


def window_activity(positions: DataFrame, hours: float = WINDOW_HOURS) -> DataFrame:
    """Count the distinct buses per operator in the trailing window, and how many moved."""
    return (
        vehicle_activity(positions, hours)
        .groupBy("operator_id")
        .agg(
            F.count("*").alias("unique_buses"),
            F.count_if("active").alias("active_buses"),
        )
    )


def sliding_activity(positions: DataFrame) -> DataFrame:
    """Compute ``window_activity`` over clock-aligned one-hour windows with a ten-minute slide."""
    return count_windows(window_masks(positions))


def window_masks(positions: DataFrame) -> DataFrame:
    """Build each bus's ``seen`` and ``moved`` bitmasks of sliding windows from ``first_window``.

    A position falls in six or seven windows. Setting one bit per window avoids duplicating the
    row for each, so only one row per bus per eight hours is shuffled.
    """
    snapshot_ts = F.col("snapshot_ts")
    block = F.col("block")
    start_bit = F.greatest(F.col("first") - block * _MASK_BITS, F.lit(0))
    end_bit = F.least(F.col("last") - block * _MASK_BITS + 1, F.lit(_MASK_BITS))
    blocks = F.sequence(
        *(F.floor(F.col(bound) / _MASK_BITS) for bound in ("first", "last"))
    )
    return merge_masks(
        positions.withColumns(
            {
                "first": time_bucket_index(snapshot_ts - MICROSECOND, CADENCE) + 1,
                "last": time_bucket_index(snapshot_ts, CADENCE) + HOUR // CADENCE,
            }
        )
        .withColumn("block", F.explode(blocks))
        .withColumn("seen", (2**end_bit - 2**start_bit).cast("long"))
        .withColumn("moved", F.when(is_moving(), F.col("seen")).otherwise(0))
        .withColumn("first_window", time_bucket_start(block * _MASK_BITS, CADENCE))
    )


def merge_masks(masks: DataFrame) -> DataFrame:
    """Merge ``window_masks`` per bus and eight-hour block. Duplicates have no effect."""
    aggregations = (F.bit_or(name).alias(name) for name in ("seen", "moved"))
    return masks.groupBy("operator_id", "plate", "first_window").agg(*aggregations)


def explode_windows(masks: DataFrame) -> DataFrame:
    """Return one row for each ``bit`` set in ``seen``, with its ``window_end``."""
    return (
        masks.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_MASK_BITS - 1))))
        .filter(F.bit_get("seen", "bit") == 1)
        .withColumn("window_end", F.col("first_window") + F.col("bit") * CADENCE)
    )


def count_windows(masks: DataFrame) -> DataFrame:
    """Count distinct and active buses per window and operator from merged masks."""
    unique_count = F.count("*").alias("unique_buses")
    active_count = F.sum(F.bit_get("moved", "bit")).alias("active_buses")
    return (
        explode_windows(masks)
        .groupBy("window_end", "operator_id")
        .agg(unique_count, active_count)
    )


def rolling_hour_activity(positions: DataFrame) -> DataFrame:
    """Compute ``window_activity`` as of every stored snapshot time.

    The number of windows per position depends on the polling frequency, so positions are not
    exploded into windows. Instead, each bus emits window entry and exit events per clock hour, and
    a running sum per operator and hour is sampled at the poll times.
    """
    deltas = _window_count_deltas(positions)
    partition_cols = ["operator_id", "hour"]
    polls = positions.select(F.col("snapshot_ts").alias("at")).distinct()
    sample_points = (
        deltas.select(*partition_cols)
        .distinct()
        .join(polls.withColumn("hour", time_bucket_index(F.col("at"), HOUR)), "hour")
        .withColumn("is_reading", F.lit(True))
    )
    running_window = Window.partitionBy(*partition_cols).orderBy("at")
    return (
        deltas.unionByName(sample_points, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("unique_buses", "active_buses")
            }
        )
        .filter(F.col("is_reading") & (F.col("unique_buses") > 0))
        .select(
            F.col("at").alias("window_end"),
            "operator_id",
            "unique_buses",
            "active_buses",
        )
    )


def _window_count_deltas(positions: DataFrame) -> DataFrame:
    """Compute deltas to each operator's bus counts per timestamp ``at``, resetting every hour.

    Within a clock hour, the trailing window includes a bus until one hour after its last row in
    the previous hour, and again from its first row in the current hour.
    """
    snapshot_ts = F.col("snapshot_ts")
    hour = F.col("hour")
    conditions = {"unique_buses": F.lit(True), "active_buses": is_moving()}
    bounds, events = [], []
    for name, condition in conditions.items():
        prev_hour_last_ts = F.max(
            F.when(condition & (F.col("hours_ago") == 1), snapshot_ts)
        )
        bounds += [
            (prev_hour_last_ts + (HOUR + MICROSECOND)).alias(f"{name}_leaves"),
            F.min(F.when(condition & (F.col("hours_ago") == 0), snapshot_ts)).alias(
                f"{name}_since"
            ),
        ]
        exit_ts = F.col(f"{name}_leaves")
        entry_ts = F.col(f"{name}_since")
        for event_ts, delta in (
            (F.when(exit_ts.isNotNull(), time_bucket_start(hour, HOUR)), 1),
            (exit_ts, -1),
            (F.when(entry_ts.isNotNull(), F.greatest(entry_ts, exit_ts)), 1),
        ):
            delta_cols = (
                F.lit(delta if metric == name else 0).alias(metric)
                for metric in conditions
            )
            events.append(F.struct(event_ts.alias("at"), *delta_cols))
    return (
        positions.withColumn("hour", time_bucket_index(snapshot_ts, HOUR))
        .withColumn("hours_ago", F.explode(F.lit([0, 1])))
        .withColumn("hour", hour + F.col("hours_ago"))
        .groupBy("operator_id", "plate", "hour")
        .agg(*bounds)
        .select("operator_id", "hour", F.inline(F.array(*events)))
        .filter(F.col("at").isNotNull())
        .groupBy("operator_id", "hour", "at")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def store_coverage(
    positions: DataFrame, history: DataFrame, hours: float = RETENTION_HOURS
) -> DataFrame:
    """Return one row with both stores' row counts and the retention coverage of the positions."""
    span_hours = hours_between(F.col("oldest_ts"), F.col("newest_ts"))
    return positions.agg(
        F.count("*").alias("position_rows"),
        F.min("snapshot_ts").alias("oldest_ts"),
        F.max("snapshot_ts").alias("newest_ts"),
    ).select(
        "position_rows",
        history.agg(F.count("*")).scalar().alias("history_rows"),
        "oldest_ts",
        "newest_ts",
        span_hours.alias("span_hours"),
        (span_hours / 24).alias("span_days"),
        (span_hours / hours).alias("retention_share"),
    )


def operator_report(
    positions: DataFrame, history: DataFrame, row_counts: Sequence[DataFrame] = ()
) -> DataFrame:
    """Report row counts, trailing-hour activity and current fleet per operator in either store.

    Fleet metrics are null for an operator that is absent from the latest history snapshot.
    If per-operator ``row_counts`` are given for both stores, only their latest rows are needed.
    """
    row_counts = row_counts or [
        store.groupBy("operator_id").count() for store in (positions, history)
    ]
    count_cols = ["position_rows", "history_rows", "unique_buses", "active_buses"]
    fleet_cols = ["total_buses", "moving_buses", "moving_pct"]
    latest_snapshot = apply_retention(history, hours=0).filter(
        F.col("level") == OPERATOR_LEVEL
    )
    metric_dfs = [
        *(
            df.withColumnRenamed("count", name)
            for df, name in zip(row_counts, count_cols)
        ),
        window_activity(positions),
        latest_snapshot.select("operator_id", *fleet_cols),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )
        .groupBy("operator_id")
        .agg(*(F.max(name).alias(name) for name in count_cols + fleet_cols))
        .fillna(0, count_cols)
    )
