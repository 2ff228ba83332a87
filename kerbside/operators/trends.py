"""Analyses over the whole metrics history: audits, rollups, gaps, episodes and anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    CADENCE,
    HOUR,
    MICROSECOND,
    WEEK,
    ceil_time,
    floor_time,
    is_weekend,
    minutes_between,
    aligned_timestamps_between,
)
from kerbside.functions.rounding import percent
from kerbside.operators.panels import LOOKBACK_HOURS, filter_level
from kerbside.operators.ranking import with_median
from kerbside.operators.sequences import collapse_runs_by_day, with_next_by_day
from kerbside.operators.skew import Lookup
from kerbside.schemas import OPERATOR_LEVEL, SERVICE_LEVEL

# A poll may normally be up to five minutes late.
REPORTING_GAP_THRESHOLD = CADENCE + timedelta(minutes=5)

# The dashboard draws its reference line at this moving percentage.
LOW_ACTIVITY_PCT = 50

# The anomaly threshold, in median absolute deviations from the median.
ANOMALY_SCORE = 5


def history_audit(history: DataFrame) -> DataFrame:
    """Return the snapshots in which an operator's service rows do not sum to its operator row."""
    sums = {
        f"{level}_{metric}": F.sum(
            F.when(F.col("level") == level, F.col(f"{metric}_buses"))
        )
        for level in (OPERATOR_LEVEL, SERVICE_LEVEL)
        for metric in ("total", "moving")
    }
    problem = (
        F.when(F.isnull("operator_total"), "no_operator_row")
        .when(F.isnull("service_total"), "no_service_rows")
        .when(
            (F.col("operator_total") != F.col("service_total"))
            | (F.col("operator_moving") != F.col("service_moving")),
            "sum_mismatch",
        )
    )
    return (
        history.groupBy("snapshot_ts", "operator_id")
        .agg(*(total.alias(name) for name, total in sums.items()))
        .select("snapshot_ts", "operator_id", problem.alias("problem"), *sums)
        .filter(F.col("problem").isNotNull())
    )


def fleet_timeline(
    history: DataFrame, max_fill_hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Resample the fleet KPIs to ten-minute ticks using each operator's latest measurement.

    A measurement is forward-filled until the operator's next one, for at most ``max_fill_hours``.
    That normally covers a single tick, so the explode does not inflate the row count.
    """
    snapshot_ts = F.col("snapshot_ts")
    operator_metrics = filter_level(history, OPERATOR_LEVEL).select(
        "operator_id", "snapshot_ts", "total_buses", "moving_buses"
    )
    last_tick = operator_metrics.agg(ceil_time(F.max(snapshot_ts), CADENCE)).scalar()
    fill_until = F.least(
        F.col("next.snapshot_ts") - MICROSECOND,
        snapshot_ts + timedelta(hours=max_fill_hours),
        last_tick,
    )
    return (
        with_next_by_day(operator_metrics, ["operator_id"])
        .withColumn("until", fill_until)
        .withColumn(
            "tick_ts",
            F.explode(aligned_timestamps_between(snapshot_ts, F.col("until"), CADENCE)),
        )
        .groupBy("tick_ts")
        .agg(
            F.count("*").alias("operators"),
            F.sum("total_buses").alias("total_buses"),
            F.sum("moving_buses").alias("moving_buses"),
        )
        .withColumn("moving_pct", percent(F.col("moving_buses"), F.col("total_buses")))
    )


def daily_fleet_rollup(history: DataFrame) -> DataFrame:
    """Compute daily peak fleet size and moving share per service, per operator and network-wide."""
    count_cols = ["total_buses", "moving_buses"]
    service_metrics = (
        filter_level(history, SERVICE_LEVEL)
        .filter(F.col("service_id").isNotNull())
        .select("snapshot_ts", "operator_id", "service_id", *count_cols)
    )
    # Service rows are already unique per snapshot; only the operator and fleet scopes need summing.
    operator_key = ["snapshot_ts", "operator_id"]
    rollups = service_metrics.groupingSets(
        [operator_key, ["snapshot_ts"]], *operator_key
    ).agg(*(F.sum(name).alias(name) for name in count_cols))
    scope = (
        F.when(F.isnull("operator_id"), "fleet")
        .when(F.isnull("service_id"), "operator")
        .otherwise("service")
    )
    snapshot_date = F.to_date("snapshot_ts").alias("snapshot_date")
    snapshot_count = F.sum("snapshots")
    moving_sum = F.sum("moving_buses")
    # Grouping by fleet size first removes ties for the peak time and lets both steps use hash
    # aggregation instead of sorting.
    return (
        service_metrics.unionByName(rollups, allowMissingColumns=True)
        .groupBy(snapshot_date, "operator_id", "service_id", "total_buses")
        .agg(
            F.count("*").alias("snapshots"),
            F.min("snapshot_ts").alias("first_ts"),
            moving_sum.alias("moving_buses"),
        )
        .groupBy("snapshot_date", scope.alias("scope"), "operator_id", "service_id")
        .agg(
            snapshot_count.alias("snapshots"),
            F.max("total_buses").alias("peak_buses"),
            F.max_by("first_ts", "total_buses").alias("peak_ts"),
            (moving_sum / snapshot_count).alias("mean_moving"),
            percent(moving_sum, F.sum(F.col("total_buses") * F.col("snapshots"))).alias(
                "moving_pct"
            ),
        )
    )


def reporting_gaps(
    history: DataFrame, threshold: timedelta = REPORTING_GAP_THRESHOLD
) -> DataFrame:
    """Return each operator's reporting gaps. A gap reaching the end of the history is ongoing."""
    start, end = F.col("gap_start"), F.col("gap_end")
    latest_ts = history.agg(F.max("snapshot_ts")).scalar()
    reports = history.select("operator_id", "snapshot_ts").distinct()
    return (
        with_next_by_day(reports, ["operator_id"])
        .withColumns(
            {
                "gap_start": F.col("snapshot_ts"),
                "gap_end": F.coalesce("next.snapshot_ts", latest_ts),
            }
        )
        .filter(end > start + threshold)
        .select(
            "operator_id",
            start,
            end,
            minutes_between(start, end).alias("gap_minutes"),
            F.isnull("next").alias("ongoing"),
        )
    )


def low_activity_episodes(
    history: DataFrame, threshold_pct: float = LOW_ACTIVITY_PCT
) -> DataFrame:
    """Return contiguous periods in which an operator's moving share was below ``threshold_pct``."""
    flagged = filter_level(history, OPERATOR_LEVEL).withColumn(
        "low", F.col("moving_pct") < threshold_pct
    )
    measures = {
        "min_pct": (F.min, F.col("moving_pct")),
        "max_idle": (F.max, F.col("idle_buses")),
    }
    return (
        collapse_runs_by_day(flagged, ["operator_id"], ["low"], measures)
        .filter("low")
        .drop("low")
    )


def week_over_week(history: DataFrame) -> DataFrame:
    """Compare each operator's hourly mean of moving buses with the same hour a week earlier."""
    hourly = (
        filter_level(history, OPERATOR_LEVEL)
        .groupBy("operator_id", floor_time(F.col("snapshot_ts"), HOUR).alias("hour_ts"))
        .agg(F.avg("moving_buses").alias("mean_moving"))
    )
    previous_week = hourly.select(
        "operator_id",
        (F.col("hour_ts") + WEEK).alias("hour_ts"),
        F.col("mean_moving").alias("previous_mean"),
    )
    joined = hourly.join(previous_week, ["operator_id", "hour_ts"], "left")
    return joined.withColumn("ratio", F.try_divide("mean_moving", "previous_mean"))


def activity_anomalies(
    history: DataFrame, min_score: float = ANOMALY_SCORE
) -> DataFrame:
    """Detect outliers in moving bus counts per operator, hour and day type (weekday or weekend).

    Scores use the median and the median absolute deviation (MAD), which are robust to outliers.
    The MAD has a lower bound of one bus.
    """
    group_cols = ["operator_id", "hour", "weekend"]
    moving = F.col("moving_buses")
    baseline = F.col("usual")
    operator_metrics = filter_level(history, OPERATOR_LEVEL).withColumns(
        {"hour": F.hour("snapshot_ts"), "weekend": is_weekend(F.col("snapshot_ts"))}
    )
    outlier_values = (
        operator_metrics.groupBy(*group_cols, moving)
        .count()
        .transform(with_median, group_cols, moving, "usual")
        .withColumn("deviation", F.abs(moving - baseline))
        .transform(with_median, group_cols, F.col("deviation"), "spread")
        .withColumn("spread", F.greatest("spread", F.lit(1.0)))
        .withColumn("score", (moving - baseline) / F.col("spread"))
        .filter(F.abs("score") >= min_score)
    )
    anomalies = Lookup(outlier_values, [*group_cols, "moving_buses"]).join(
        operator_metrics
    )
    return anomalies.select(
        "operator_id", "snapshot_ts", moving, baseline, "spread", "score"
    )
