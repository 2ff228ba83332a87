"""Approximate aggregations using bounded-size sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.positions import is_moving, is_plausible_speed

# 2**14 HyperLogLog registers give a standard error of 0.8 %. Small sets use far less space.
REGISTER_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
SPEED_PERCENTILES = (50, 85, 95)

# This many counters keep the error in a service's estimated count below 0.03 % of all rows.
TRACKED_SERVICES = 10_000


def build_vehicle_sketches(positions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of plates per service and day, kept after positions expire."""
    return (
        positions.filter(F.col("plate") != "")
        .groupBy("service_id", F.to_date("snapshot_ts").alias("snapshot_date"))
        .agg(F.hll_sketch_agg("plate", REGISTER_BITS).alias("sketch"))
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bus counts per service and day, per service, per day and overall."""
    scope = F.get(
        F.lit(["service_day", "service", "day", "all"]), F.grouping_id().cast("int")
    )
    vehicle_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("service_id", "snapshot_date")
        .agg(scope.alias("scope"), vehicle_count.alias("vehicles"))
        .select("scope", "service_id", "snapshot_date", "vehicles")
    )


def estimate_speed_quantiles(positions: DataFrame) -> DataFrame:
    """Estimate median and upper-percentile speeds of moving buses per operator and hour of day."""
    fractions = [percentile / 100 for percentile in SPEED_PERCENTILES]
    estimates = F.percentile_approx("speed_now", fractions, QUANTILE_ACCURACY)
    return (
        positions.filter(is_moving() & is_plausible_speed("speed_now"))
        .groupBy("operator_id", F.hour("snapshot_ts").alias("hour_of_day"))
        .agg(
            F.count("*").alias("observations"),
            *(
                estimates[index].alias(f"p{pct}")
                for index, pct in enumerate(SPEED_PERCENTILES)
            ),
        )
    )


def find_frequent_services(positions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find services with roughly ``min_share`` or more of all rows using a frequent-items sketch.

    The threshold is 10 % below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    k = ceil(1 / threshold)
    max_items_tracked = max(TRACKED_SERVICES, 50 * k)
    top_k = F.call_function(
        "approx_top_k", F.col("service_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        positions.agg(top_k.alias("top"), F.count("*").alias("total_records"))
        .select(F.inline("top").alias("service_id", "records"), "total_records")
        .filter(F.col("records") >= threshold * F.col("total_records"))
    )
