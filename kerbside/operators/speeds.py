"""Bus speed statistics by route and by location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import CELL_COLUMNS, grid_cell, has_valid_coordinates
from kerbside.operators.positions import (
    deduplicate_records,
    is_moving,
    is_plausible_speed,
)
from kerbside.operators.ranking import with_median
from kerbside.schemas import STOPPED


def service_speed_profile(positions: DataFrame) -> DataFrame:
    """Compute the mean and exact median running speed per service, direction and hour of day.

    Speeds are stored to one decimal place, so a group has at most 1,201 distinct values.
    """
    group_key = ["service_id", "direction", "hour_of_day"]
    speed, count = F.col("speed_avg"), F.col("count")
    moving_positions = positions.filter(
        is_moving() & (F.col("service_id") != "") & is_plausible_speed("speed_avg")
    ).withColumn("hour_of_day", F.hour("snapshot_ts"))
    return (
        deduplicate_records(moving_positions, *group_key, speed)
        .groupBy(*group_key, speed)
        .count()
        .transform(with_median, group_key, speed, "median_kmh")
        .groupBy(*group_key)
        .agg(
            F.sum(count).alias("observations"),
            (F.sum(speed * count) / F.sum(count)).alias("mean_kmh"),
            F.max("median_kmh").alias("median_kmh"),
        )
    )


def speed_grid(positions: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Build a congestion map of density, moving share and mean speed per cell and hour of day."""
    group_key = [*CELL_COLUMNS, "hour_of_day"]
    has_running_speed = (F.col("state") != STOPPED) & is_plausible_speed("speed_avg")
    gridded_positions = positions.filter(has_valid_coordinates()).withColumns(
        {
            **grid_cell(cells_per_degree),
            "hour_of_day": F.hour("snapshot_ts"),
            "plate": F.nullif("plate", F.lit("")),
            "moving": is_moving(),
            "kmh": F.when(has_running_speed, F.col("speed_avg")),
        }
    )
    return (
        deduplicate_records(gridded_positions, *group_key, "plate", "moving", "kmh")
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("plate").alias("vehicles"),
            (F.count_if("moving") / F.count("*")).alias("moving_share"),
            F.avg("kmh").alias("mean_kmh"),
        )
    )
