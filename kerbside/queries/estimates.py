"""Estimation queries: sketches, forecasts and classifications."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.models import predictions, services
from kerbside.operators import churn, sketches
from kerbside.scratch import create_scratch_dir
from kerbside.sources.dataset import load
from kerbside.sources.table import Table

# Default train/test cutoffs. Models train on data before the cutoff and score the rest.
SPLIT = datetime(2026, 6, 15, 12)
SPLIT_DAY = datetime(2026, 6, 15)


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bus counts per service, per day and overall from stored daily sketches."""
    sketch_table = Table(spark, create_scratch_dir(spark, "sketches"))
    sketch_table.replace(
        sketches.build_vehicle_sketches(_load_positions(spark, data_dir))
    )
    return sketches.estimate_distinct_vehicles(sketch_table.read())


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper speed quantiles per operator and hour of day."""
    return sketches.estimate_speed_quantiles(_load_positions(spark, data_dir))


def approx_busy_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that account for roughly 1% or more of the stored positions."""
    return sketches.find_frequent_services(_load_positions(spark, data_dir))


def service_fleet_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's day-over-day retained, gained and lost buses from stored sketches."""
    return churn.fleet_churn(_materialize_fleet_sketches(spark, data_dir))


def service_core_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many buses ran each service on all of its active days, from stored sketches."""
    return churn.core_fleet(_materialize_fleet_sketches(spark, data_dir))


def forecast_moving_buses(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Forecast each operator's moving bus count from its daily and weekly seasonality."""
    return predictions.forecast_moving_buses(
        load(spark, data_dir, "metrics_history"), split
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active operator's moving bus count for the next day at 30-minute intervals."""
    return predictions.next_day_forecast(load(spark, data_dir, "metrics_history"))


def predict_next_motion(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Predict the probability that each bus is moving at its next snapshot."""
    return predictions.predict_next_motion(_load_positions(spark, data_dir), split)


def predict_road_speed(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT
) -> DataFrame:
    """Predict the speed of each running bus from its location, service and time."""
    return predictions.predict_road_speed(_load_positions(spark, data_dir), split)


def live_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last hour's speed in each grid cell with the baseline for that cell and time."""
    return predictions.live_congestion(_load_positions(spark, data_dir))


def cluster_service_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services into four clusters by daily activity profile."""
    return services.cluster_service_profiles(load(spark, data_dir, "metrics_history"))


def infer_missing_service(
    spark: SparkSession, data_dir: str, split: datetime = SPLIT_DAY
) -> DataFrame:
    """Infer the most likely service for each bus and day from its positions."""
    return services.infer_missing_service(_load_positions(spark, data_dir), split)


def _materialize_fleet_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    sketch_table = Table(spark, create_scratch_dir(spark, "sketches"))
    sketch_table.replace(churn.daily_fleet_sketches(_load_positions(spark, data_dir)))
    return sketch_table.read()


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_positions")
