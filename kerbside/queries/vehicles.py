"""Vehicle activity queries over the position store."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import (
    activity,
    context,
    incidents,
    operations,
    positions,
    tracks,
)
from kerbside.sources.dataset import load


def vehicle_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each bus seen in the trailing hour moved."""
    return activity.vehicle_activity(_positions(spark, data_dir))


def window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed and moving buses per operator over the trailing hour."""
    return activity.window_activity(_positions(spark, data_dir))


def rolling_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing-hour summary as of each stored snapshot."""
    return activity.rolling_hour_activity(_positions(spark, data_dir))


def vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and duration of each bus's shifts."""
    return tracks.vehicle_shifts(_positions(spark, data_dir))


def stopped_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where buses were stopped for at least 30 minutes."""
    return tracks.stopped_spells(_positions(spark, data_dir))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bus's daily distance in kilometres."""
    return tracks.vehicle_daily_distance(_positions(spark, data_dir))


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive positions of a bus that imply an impossible speed."""
    return tracks.gps_jumps(_positions(spark, data_dir))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the moving, at-stop and stopped states per operator."""
    return tracks.state_transitions(_positions(spark, data_dir))


def service_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily one-way trips and their running times per service and direction."""
    return tracks.service_trips(_positions(spark, data_dir))


def vehicle_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's operator and service history as validity intervals."""
    return tracks.vehicle_assignments(_positions(spark, data_dir))


def plate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate plates in a snapshot, within or across operators."""
    return positions.plate_conflicts(_positions(spark, data_dir))


def fleet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's daily kilometres in and out of service, and its commercial speed."""
    return operations.fleet_utilisation(_positions(spark, data_dir))


def fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buses that joined or left each operator's active fleet, day over day."""
    return operations.fleet_turnover(_positions(spark, data_dir))


def service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last bus times and the longest gap per service, direction and day."""
    return operations.service_span(_positions(spark, data_dir))


def positions_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each position to the latest metrics for its service."""
    metrics_df = load(spark, data_dir, "metrics_history")
    return context.positions_with_metrics(_positions(spark, data_dir), metrics_df)


def silence_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each reporting gap of an in-service bus to missed polls or to the bus itself."""
    return incidents.classify_silences(_positions(spark, data_dir))


def stall_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stalls by the bus's next trip: same service, reassigned, withdrawn or pending."""
    return incidents.stall_outcomes(_positions(spark, data_dir))


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_positions")
