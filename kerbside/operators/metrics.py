"""Aggregate fleet counts per capture for the metrics history table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.rounding import rounded_percent
from kerbside.operators.keyed import top_row_per_key
from kerbside.operators.positions import deduplicate_records, is_moving
from kerbside.operators.skew import Lookup
from kerbside.schemas import METRIC_KEY, METRICS, OPERATOR_LEVEL, SERVICE_LEVEL

# Group by capture to avoid double counting when a snapshot is captured twice.
_OPERATOR_GROUP_KEY = ["capture_id", "snapshot_ts", "operator_id"]
_SERVICE_GROUP_KEY = [*_OPERATOR_GROUP_KEY, "service_id"]
_COUNT_COLUMNS = ["capture_id", *METRIC_KEY, "total_buses", "moving_buses"]


def fleet_metrics(positions: DataFrame) -> DataFrame:
    """Compute bus counts and rates per capture at operator and service level in a single pass."""
    level = F.when(F.grouping("service_id") == 1, OPERATOR_LEVEL).otherwise(
        SERVICE_LEVEL
    )
    counts = positions.groupingSets(
        [_OPERATOR_GROUP_KEY, _SERVICE_GROUP_KEY], *_SERVICE_GROUP_KEY
    ).agg(level.alias("level"), *_bus_count_aggs())
    return derive_rates(counts).select("capture_id", *METRICS.names)


def operator_metrics(positions: DataFrame) -> DataFrame:
    """Count total and moving buses per capture and operator. Plates are not deduplicated."""
    counts = positions.groupBy(*_OPERATOR_GROUP_KEY).agg(*_bus_count_aggs())
    level_columns = {
        "level": F.lit(OPERATOR_LEVEL),
        "service_id": F.lit(None).cast("string"),
    }
    return counts.withColumns(level_columns).select(*_COUNT_COLUMNS)


def service_metrics(positions: DataFrame) -> DataFrame:
    """Count total and moving buses per capture, operator and service."""
    counts = positions.groupBy(*_SERVICE_GROUP_KEY).agg(*_bus_count_aggs())
    return counts.withColumn("level", F.lit(SERVICE_LEVEL)).select(*_COUNT_COLUMNS)


def union_levels(operator_counts: DataFrame, service_counts: DataFrame) -> DataFrame:
    """Union operator-level and service-level counts that were computed separately."""
    return operator_counts.unionByName(service_counts)


def derive_rates(counts: DataFrame) -> DataFrame:
    """Add ``idle_buses``, which includes buses at a stop, and ``moving_pct``."""
    total = F.col("total_buses")
    moving = F.col("moving_buses")
    return counts.withColumns(
        {"idle_buses": total - moving, "moving_pct": rounded_percent(moving, total)}
    )


def keep_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate on the metric key, keeping the row from the latest capture."""
    return top_row_per_key(metrics, METRIC_KEY, by=["capture_id"])


def recount_metrics(stored_positions: DataFrame) -> DataFrame:
    """Recompute ``fleet_metrics`` from the position store, first removing any duplicate records."""
    columns = ["snapshot_ts", "operator_id", "service_id", "state"]
    return fleet_metrics(deduplicate_records(stored_positions, *columns))


def compute_missing_metrics(
    stored_positions: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute metrics for (snapshot, operator) pairs that have positions but no history rows."""
    key_columns = ["snapshot_ts", "operator_id"]
    min_snapshot_ts = stored_positions.agg(F.min("snapshot_ts")).scalar()
    existing_keys = (
        history.filter(F.col("snapshot_ts") >= min_snapshot_ts)
        .select(*key_columns)
        .distinct()
    )
    missing_keys = (
        stored_positions.groupBy(*key_columns)
        .agg(F.max("capture_id").alias("capture_id"))
        .join(existing_keys, key_columns, "left_anti")
    )
    return recount_metrics(
        Lookup(missing_keys, missing_keys.columns).join(stored_positions, "semi")
    )


def _bus_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("total_buses"),
        F.count_if(is_moving()).alias("moving_buses"),
    ]
