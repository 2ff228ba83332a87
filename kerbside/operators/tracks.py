"""Per-bus time series analyses: shifts, standstills, legs, trips and assignments."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.barrier import evaluate_once
from kerbside.functions.clock import hours_between, minutes_between
from kerbside.functions.geo import distance_km, has_valid_coordinates
from kerbside.operators.positions import TOP_SPEED_KMH, is_in_service, is_moving
from kerbside.operators.ranking import with_median
from kerbside.operators.sequences import (
    MAX_GAP,
    to_time_series,
    collapse_runs,
    with_next,
    with_run_start,
)
from kerbside.schemas import RECORD_KEY, STOPPED

# The minimum duration for a standstill to be reported.
LONG_STANDSTILL = timedelta(minutes=30)

ROUTE = ["operator_id", "service_id", "direction"]


def build_tracks(positions: DataFrame, *columns: str, row_count: int = 0) -> DataFrame:
    """Return ``columns`` from the last record received for each non-empty plate and snapshot."""
    with_plate = positions.filter(F.col("plate") != "")
    records = with_plate.select("plate", "snapshot_ts", *RECORD_KEY, *columns)
    return to_time_series(records, ["plate"], by=RECORD_KEY, row_count=row_count).drop(
        *RECORD_KEY
    )


def legs(
    positions: DataFrame, *columns: str, within: timedelta | None = None
) -> DataFrame:
    """Return the straight-line legs between each bus's consecutive valid GPS fixes.

    Each leg includes ``km`` and ``hours``. Additional ``columns`` come from the earlier fix.
    """
    fixes = build_tracks(
        positions.filter(has_valid_coordinates()), "lat", "lon", *columns
    )
    km = distance_km(F.col("lat"), F.col("lon"), F.col("next.lat"), F.col("next.lon"))
    start = F.col("snapshot_ts")
    end = F.col("next.snapshot_ts")
    return (
        with_next(fixes, ["plate"], ["lat", "lon"], within)
        .filter(F.isnotnull("next"))
        .select(
            "plate",
            *columns,
            start.alias("from_ts"),
            end.alias("to_ts"),
            evaluate_once(km=km, hours=hours_between(start, end)),
        )
        .withColumn("implied_kmh", F.col("km") / F.col("hours"))
    )


def get_valid_legs(positions: DataFrame, *columns: str) -> DataFrame:
    """Return the ``legs`` that span neither a reporting gap nor a GPS jump."""
    return legs(positions, *columns, within=MAX_GAP).filter(
        F.col("implied_kmh") <= TOP_SPEED_KMH
    )


def vehicle_daily_distance(positions: DataFrame) -> DataFrame:
    """Sum the kilometres travelled per bus and day, excluding reporting gaps and GPS jumps."""
    return (
        get_valid_legs(positions)
        .groupBy("plate", F.to_date("to_ts").alias("snapshot_date"))
        .agg(
            F.count("*").alias("legs"),
            F.sum("km").alias("km"),
            F.sum("hours").alias("hours"),
        )
    )


def gps_jumps(positions: DataFrame) -> DataFrame:
    """Return legs with an implausibly high speed, which indicate bad fixes or cloned plates."""
    return legs(positions).filter(F.col("implied_kmh") > TOP_SPEED_KMH).drop("hours")


def vehicle_shifts(positions: DataFrame) -> DataFrame:
    """Sessionize each bus's movement into shifts separated by long periods of inactivity."""
    vehicle_key = ["operator_id", "plate"]
    moving = positions.filter(is_moving() & (F.col("plate") != "")).select(
        *vehicle_key, "snapshot_ts"
    )
    shifts = collapse_runs(to_time_series(moving, vehicle_key), vehicle_key)
    return shifts.withColumn(
        "duration_min", minutes_between(F.col("start_ts"), F.col("end_ts"))
    )


def stopped_spells(
    positions: DataFrame, min_duration: timedelta = LONG_STANDSTILL
) -> DataFrame:
    """Return the periods in which a bus was stopped for at least ``min_duration``.

    The operator and location come from the period's first snapshot.
    """
    detail_cols = ["operator_id", "lat", "lon"]
    tracks = build_tracks(
        positions.withColumn("stopped", F.col("state") == STOPPED),
        "stopped",
        *detail_cols,
    )
    measures = {"first": (F.min, F.struct("snapshot_ts", *detail_cols))}
    return (
        collapse_runs(tracks, ["plate"], ["stopped"], measures=measures)
        .filter(
            F.col("stopped") & (F.col("end_ts") >= F.col("start_ts") + min_duration)
        )
        .select(
            "plate",
            "start_ts",
            "end_ts",
            "snapshots",
            *(f"first.{name}" for name in detail_cols),
        )
    )


def state_transitions(positions: DataFrame) -> DataFrame:
    """Compute state transition counts and shares between consecutive polls, per operator."""
    state_pairs = with_next(
        build_tracks(positions, "operator_id", "state"), ["plate"], ["state"], MAX_GAP
    )
    from_state_window = Window.partitionBy("operator_id", "from_state")
    return (
        state_pairs.filter(F.isnotnull("next"))
        .groupBy(
            "operator_id",
            F.col("state").alias("from_state"),
            F.col("next.state").alias("to_state"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "share", F.col("transitions") / F.sum("transitions").over(from_state_window)
        )
    )


def trips(positions: DataFrame) -> DataFrame:
    """Return one-way trips: two or more consecutive polls of a bus on one service and direction."""
    runs = collapse_runs(build_tracks(positions, *ROUTE), ["plate"], ROUTE)
    return runs.filter(is_in_service() & (F.col("snapshots") > 1))


def service_trips(positions: DataFrame) -> DataFrame:
    """Aggregate daily trips, buses and median running time per operator, service and direction."""
    group_cols = [*ROUTE, "trip_date"]
    trip_durations = trips(positions).withColumns(
        {
            "trip_date": F.to_date("start_ts"),
            "minutes": minutes_between(F.col("start_ts"), F.col("end_ts")),
        }
    )
    # Trips are already partitioned by plate, so counting each bus's first trip per group gives a
    # distinct count without shuffling plates.
    vehicle_window = Window.partitionBy("plate", *group_cols).orderBy("start_ts")
    histogram = (
        trip_durations.withColumn("is_first", F.row_number().over(vehicle_window) == 1)
        .groupBy(*group_cols, "minutes")
        .agg(F.count("*").alias("count"), F.count_if("is_first").alias("vehicles"))
    )
    return (
        with_median(histogram, group_cols, F.col("minutes"), "median_min")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("trips"),
            F.sum("vehicles").alias("vehicles"),
            F.max("median_min").alias("median_min"),
        )
    )


def vehicle_assignments(positions: DataFrame) -> DataFrame:
    """Return each bus's operator and service assignments as validity intervals (SCD type 2).

    The latest assignment has a null ``valid_to``.
    """
    assignment_cols = ["operator_id", "service_id"]
    runs = collapse_runs(
        build_tracks(positions, *assignment_cols),
        ["plate"],
        assignment_cols,
        max_gap=None,
    )
    return with_next(runs, ["plate"], time="start_ts").select(
        "plate",
        F.col("start_ts").alias("valid_from"),
        F.col("next.start_ts").alias("valid_to"),
        *assignment_cols,
        "snapshots",
    )


def stall_alerts(positions: DataFrame, after: timedelta = LONG_STANDSTILL) -> DataFrame:
    """Return one alert per stall, triggered once an in-service bus has not moved for ``after``.

    Whether a stall starts at a given time, and its alert, depend only on the rows from ``MAX_GAP``
    before that time to ``after + MAX_GAP`` after it.
    """
    snapshot_ts = F.col("snapshot_ts")
    flagged = positions.withColumn("stalled", ~is_moving() & is_in_service())
    tracks = build_tracks(flagged, "stalled", "operator_id", "service_id")
    return (
        with_run_start(tracks, ["plate"], ["stalled"])
        .filter(F.col("stalled") & (snapshot_ts >= F.col("start_ts") + after))
        .groupBy("plate", "start_ts")
        .agg(
            F.min(
                F.struct(snapshot_ts.alias("alert_ts"), "operator_id", "service_id")
            ).alias("alert")
        )
        .select("plate", "start_ts", "alert.*")
    )


def get_latest_vehicle_state(positions: DataFrame) -> DataFrame:
    """Return each bus's latest position, when it was first seen and when it last moved."""
    state_cols = ["operator_id", "service_id", "lat", "lon", "state"]
    return (
        positions.filter(F.col("plate") != "")
        .groupBy("plate")
        .agg(
            F.max(F.struct("snapshot_ts", *RECORD_KEY, *state_cols)).alias("current"),
            F.min("snapshot_ts").alias("first_seen_ts"),
            F.max(F.when(is_moving(), F.col("snapshot_ts"))).alias("last_moving_ts"),
        )
        .select("plate", "current.*", "first_seen_ts", "last_moving_ts")
        .drop(*RECORD_KEY)
    )
