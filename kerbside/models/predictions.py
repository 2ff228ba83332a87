"""Predictions of fleet size, motion and speed.

Functions that take a ``split_ts`` train on earlier rows and return the remaining rows with both
predicted and actual values, so that accuracy can be evaluated on held-out data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    is_weekend,
    minute_of_day,
    aligned_timestamps_between,
    timestamp_ntz_literal,
)
from kerbside.functions.geo import CELL_COLUMNS, grid_cell, has_valid_coordinates
from kerbside.models.factors import Factor, FactorModel
from kerbside.operators.activity import apply_retention
from kerbside.operators.panels import filter_level
from kerbside.operators.positions import (
    TOP_SPEED_KMH,
    deduplicate_records,
    is_in_service,
    is_moving,
    is_plausible_speed,
)
from kerbside.operators.sequences import MAX_GAP, with_next
from kerbside.operators.tracks import build_tracks
from kerbside.schemas import MOVING, OPERATOR_LEVEL, RECORD_KEY

# Operator size, network-wide daily and weekly seasonality, and per-operator daily seasonality.
FLEET_FACTORS = (
    Factor(("operator_id",)),
    Factor(("weekend", "half_hour"), prior_rows=1),
    Factor(("weekday", "hour"), prior_rows=20),
    Factor(("operator_id", "weekend", "half_hour"), prior_rows=1),
)

# The current motion state, and its interactions with time of day and with service.
MOTION_FACTORS = (
    Factor(("state", "in_service", "speed_band")),
    Factor(("state", "in_service", "weekend", "half_hour"), prior_rows=10),
    Factor(("state", "in_service", "operator_id", "service_id"), prior_rows=100),
)

# Time-of-day, location and route effects.
SPEED_FACTORS = (
    Factor(("weekend", "half_hour"), prior_rows=5),
    Factor(("cell_y", "cell_x"), prior_rows=5),
    Factor(("operator_id", "service_id"), prior_rows=10),
)

SPEED_CELLS_PER_DEGREE = 200


def forecast_moving_buses(history: DataFrame, split_ts: datetime) -> DataFrame:
    """Forecast each operator's moving bus count using only its ID and calendar features."""
    features_df = filter_level(history, OPERATOR_LEVEL).withColumns(
        _calendar_features()
    )
    model = FactorModel.fit(
        features_df.filter(_is_before_split(split_ts)), "moving_buses", FLEET_FACTORS
    )
    return model.predict(
        features_df.filter(~_is_before_split(split_ts)), "predicted"
    ).select(
        "operator_id", "snapshot_ts", F.col("moving_buses").alias("actual"), "predicted"
    )


def next_day_forecast(history: DataFrame) -> DataFrame:
    """Forecast moving bus counts every half hour for the 24 hours after the history ends.

    Trains on the full history and covers the operators that reported in its last 24 hours.
    """
    snapshot_ts = F.col("snapshot_ts")
    operator_df = filter_level(history, OPERATOR_LEVEL)
    model = FactorModel.fit(
        operator_df.withColumns(_calendar_features()), "moving_buses", FLEET_FACTORS
    )
    forecast_times = operator_df.agg(
        aligned_timestamps_between(
            F.max(snapshot_ts) + MICROSECOND, F.max(snapshot_ts) + DAY, HOUR / 2
        )
    ).scalar()
    future_df = (
        apply_retention(operator_df, hours=24)
        .select("operator_id")
        .distinct()
        .withColumn("ticks", forecast_times)
        .withColumn("snapshot_ts", F.explode("ticks"))
        .withColumns(_calendar_features())
    )
    return model.predict(future_df, "predicted").select(
        "operator_id", snapshot_ts.alias("tick_ts"), "predicted"
    )


def predict_next_motion(positions: DataFrame, split_ts: datetime) -> DataFrame:
    """Predict the probability that a bus is moving at its next snapshot, given its current row."""
    train_df = _motion_examples(positions.filter(_is_before_split(split_ts)))
    model = FactorModel.fit(train_df, "next_moving", MOTION_FACTORS)
    scored = model.predict(
        _motion_examples(positions.filter(~_is_before_split(split_ts))), "chance"
    )
    return scored.select(
        "plate",
        "snapshot_ts",
        "next_moving",
        F.least("chance", F.lit(1.0)).alias("probability"),
    )


def predict_road_speed(positions: DataFrame, split_ts: datetime) -> DataFrame:
    """Predict a moving bus's speed at its location and time, as a baseline for congestion."""
    features_df = _speed_examples(positions)
    model = FactorModel.fit(
        features_df.filter(_is_before_split(split_ts)), "speed_avg", SPEED_FACTORS
    )
    return model.predict(features_df.filter(~_is_before_split(split_ts)), "kmh").select(
        *RECORD_KEY,
        F.col("speed_avg").alias("actual"),
        F.least("kmh", F.lit(TOP_SPEED_KMH)).alias("predicted"),
    )


def live_congestion(positions: DataFrame) -> DataFrame:
    """Compare observed and expected speeds per grid cell over the latest hour of data.

    The expected speed is learned from all earlier positions. A ``speed_ratio`` well below 1 over
    several observations indicates congestion beyond what is normal for the time of day.
    """
    features_df = _speed_examples(positions)
    is_recent = (
        F.col("snapshot_ts") >= positions.agg(F.max("snapshot_ts") - HOUR).scalar()
    )
    model = FactorModel.fit(features_df.filter(~is_recent), "speed_avg", SPEED_FACTORS)
    return (
        model.predict(features_df.filter(is_recent), "kmh")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").alias("observations"),
            F.avg("speed_avg").alias("mean_kmh"),
            F.avg("kmh").alias("usual_kmh"),
        )
        .withColumn("speed_ratio", F.try_divide("mean_kmh", "usual_kmh"))
    )


def _speed_examples(positions: DataFrame) -> DataFrame:
    moving_df = positions.filter(
        is_moving() & has_valid_coordinates() & is_plausible_speed("speed_avg")
    ).withColumns(grid_cell(SPEED_CELLS_PER_DEGREE))
    columns = ["snapshot_ts", "operator_id", "service_id", *CELL_COLUMNS, "speed_avg"]
    return deduplicate_records(moving_df, *columns).withColumns(_calendar_features())


def _motion_examples(positions: DataFrame) -> DataFrame:
    speed_band = F.when(
        is_plausible_speed("speed_avg"), F.ceil(F.col("speed_avg") / 10)
    ).otherwise(-1)
    features_df = positions.withColumns(
        {"in_service": is_in_service(), "speed_band": speed_band}
    )
    tracks = build_tracks(
        features_df, "state", "in_service", "speed_band", "operator_id", "service_id"
    )
    return (
        with_next(tracks, ["plate"], ["state"], MAX_GAP)
        .filter(F.isnotnull("next"))
        .withColumns(
            {"next_moving": F.col("next.state") == MOVING, **_calendar_features()}
        )
    )


def _is_before_split(split_ts: datetime) -> Column:
    return F.col("snapshot_ts") < timestamp_ntz_literal(split_ts)


def _calendar_features() -> dict[str, Column]:
    snapshot_ts = F.col("snapshot_ts")
    return {
        "weekday": F.weekday(snapshot_ts),
        "weekend": is_weekend(snapshot_ts),
        "hour": F.hour(snapshot_ts),
        "half_hour": F.floor(minute_of_day(snapshot_ts) / 30),
    }
