"""Fleet churn per service, computed from sketches that are retained longer than the positions.

Theta sketches support intersection and difference as well as union. They are exact for sets of up
to ``2 ** SKETCH_BITS`` buses. Beyond that, an estimate of r buses from sets whose union has size n
has a standard error of at most sqrt(r * n / 2 ** SKETCH_BITS): 1.6% of n at worst.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 12

# Days from the Unix epoch to the first Monday, used to align weekly periods.
_FIRST_MONDAY_EPOCH_DAY = 4


def daily_fleet_sketches(
    positions: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Build one ``sketch`` of non-empty plates per service and ``snapshot_date``."""
    return (
        positions.filter(F.col("plate") != "")
        .groupBy("service_id", F.to_date("snapshot_ts").alias("snapshot_date"))
        .agg(F.theta_sketch_agg("plate", sketch_bits).alias("sketch"))
    )


def fleet_churn(
    sketches: DataFrame, days: int = 1, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the ``buses``, ``kept``, ``gained`` and ``lost`` counts per service and period.

    ``days`` is the period length. If a service did not run in a period, all its buses count as
    lost. The first period is omitted because there is no previous period to compare it with.
    """
    epoch_day = F.unix_date("snapshot_date")
    period = F.col("period")
    period_df = sketches.withColumn(
        "period", epoch_day - F.pmod(epoch_day - _FIRST_MONDAY_EPOCH_DAY, days)
    )
    first_period, last_period = (
        period_df.agg(agg_fn(period)).scalar() for agg_fn in (F.min, F.max)
    )
    current, previous = F.col("now"), F.col("before")

    def union_sketches(lag_days: int) -> Column:
        return F.theta_union_agg(
            F.when(F.col("age") == lag_days, F.col("sketch")), sketch_bits
        )

    churn_sketches = {
        "buses": current,
        "kept": F.theta_intersection(current, previous),
        "gained": F.theta_difference(current, previous),
        "lost": F.theta_difference(previous, current),
    }
    return (
        period_df.withColumn("age", F.explode(F.lit([0, days])))
        .withColumn("period", period + F.col("age"))
        .filter((period > first_period) & (period <= last_period))
        .groupBy("service_id", F.date_from_unix_date(period).alias("period_start"))
        .agg(union_sketches(0).alias("now"), union_sketches(days).alias("before"))
        .withColumns(
            {
                name: F.theta_sketch_estimate(sketch)
                for name, sketch in churn_sketches.items()
            }
        )
        .drop("now", "before")
    )


def core_fleet(sketches: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Count each service's operating ``days``, distinct ``buses`` and ``core_buses`` seen daily."""
    daily_sketches = sketches.groupBy("service_id", "snapshot_date").agg(
        F.theta_union_agg("sketch", sketch_bits).alias("sketch")
    )
    return daily_sketches.groupBy("service_id").agg(
        F.count("*").alias("days"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits)).alias(
            "buses"
        ),
        F.theta_sketch_estimate(F.theta_intersection_agg("sketch")).alias("core_buses"),
    )
