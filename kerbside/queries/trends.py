"""Queries over the full metrics history."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import context, shifts, tracks, trends
from kerbside.sources.dataset import load


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots where service-level totals do not match the operator-level row."""
    return trends.history_audit(_load_history(spark, data_dir))


def fleet_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample fleet totals to ten-minute intervals, forward-filling each operator's values."""
    return trends.fleet_timeline(_load_history(spark, data_dir))


def daily_fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily peak fleet size and moving share at service, operator and network level."""
    return trends.daily_fleet_rollup(_load_history(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed captures and operators that have stopped reporting."""
    return trends.reporting_gaps(_load_history(spark, data_dir))


def low_activity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when less than half of an operator's fleet was moving."""
    return trends.low_activity_episodes(_load_history(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's hourly mean moving bus count with the same hour a week earlier."""
    return trends.week_over_week(_load_history(spark, data_dir))


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each operator's moving bus count, e.g. from strikes or feed faults."""
    return trends.activity_anomalies(_load_history(spark, data_dir))


def fleet_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest sustained level shift in each operator's fleet size."""
    return shifts.detect_fleet_level_shifts(_load_history(spark, data_dir))


def fleet_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each operator's history at change points into periods of stable fleet size."""
    return shifts.fleet_levels(_load_history(spark, data_dir))


def episode_stopped_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each low-activity episode to the operator's buses that were stopped during it."""
    stopped_intervals = tracks.stopped_spells(load(spark, data_dir, "stored_positions"))
    return context.episode_stopped_buses(
        low_activity_episodes(spark, data_dir), stopped_intervals
    )


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metrics_history")
