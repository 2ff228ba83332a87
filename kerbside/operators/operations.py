"""Daily operating KPIs that a transport authority uses to evaluate its operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import minutes_between
from kerbside.operators.positions import is_in_service, is_moving
from kerbside.operators.sequences import with_next
from kerbside.operators.tracks import get_valid_legs


def fleet_utilisation(positions: DataFrame) -> DataFrame:
    """Compute in-service distance, dead mileage and commercial speed per operator and day.

    A leg takes its operator and service status from its start fix and its date from its end fix.
    Commercial speed is based on all time in service, including stops and layovers.
    """
    flagged_positions = positions.withColumn("in_service", is_in_service())
    in_service = F.col("in_service")
    service_km = F.sum(F.when(in_service, F.col("km")).otherwise(0))
    service_hours = F.sum(F.when(in_service, F.col("hours")).otherwise(0))
    return (
        get_valid_legs(flagged_positions, "operator_id", "in_service")
        .groupBy("operator_id", F.to_date("to_ts").alias("snapshot_date"))
        .agg(
            F.count_distinct("plate").alias("buses"),
            service_km.alias("service_km"),
            F.sum(F.when(in_service, 0).otherwise(F.col("km"))).alias("dead_km"),
            service_hours.alias("service_hours"),
            F.try_divide(service_km, service_hours).alias("commercial_kmh"),
        )
    )


def fleet_turnover(positions: DataFrame) -> DataFrame:
    """Count buses that moved per operator and day, with day-over-day additions and withdrawals.

    The first day with any moving bus is excluded because it has no previous day to compare with.
    """
    snapshot_date = F.col("snapshot_date")
    active_buses = (
        positions.filter(is_moving() & (F.col("plate") != ""))
        .select("operator_id", "plate", F.to_date("snapshot_ts").alias("snapshot_date"))
        .distinct()
    )
    min_date, max_date = (
        active_buses.agg(agg_func(snapshot_date)).scalar()
        for agg_func in (F.min, F.max)
    )
    return (
        active_buses.withColumn("days_ago", F.explode(F.lit([0, 1])))
        .groupBy(
            "operator_id",
            "plate",
            F.date_add(snapshot_date, "days_ago").alias("snapshot_date"),
        )
        .agg(
            (F.min("days_ago") == 0).alias("today"),
            (F.max("days_ago") == 1).alias("yesterday"),
        )
        .groupBy("operator_id", snapshot_date)
        .agg(
            F.count_if("today").alias("buses"),
            F.count_if(~F.col("yesterday")).alias("joined"),
            F.count_if(~F.col("today")).alias("withdrawn"),
        )
        .filter((snapshot_date > min_date) & (snapshot_date <= max_date))
    )


def service_span(positions: DataFrame) -> DataFrame:
    """Compute first and last movement times and the longest gap per service, direction and day."""
    group_key = ["service_id", "direction", "snapshot_date"]
    snapshot_ts = F.col("snapshot_ts")
    active_snapshots = (
        positions.filter(is_moving() & is_in_service())
        .select("service_id", "direction", snapshot_ts)
        .distinct()
        .withColumn("snapshot_date", F.to_date(snapshot_ts))
    )
    return (
        with_next(active_snapshots, group_key)
        .groupBy(*group_key)
        .agg(
            F.min(snapshot_ts).alias("first_ts"),
            F.max(snapshot_ts).alias("last_ts"),
            F.count("*").alias("snapshots"),
            F.max(minutes_between(snapshot_ts, F.col("next.snapshot_ts"))).alias(
                "longest_break_min"
            ),
        )
    )
