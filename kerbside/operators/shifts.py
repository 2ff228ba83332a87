"""Change point detection: find the dates of sustained level shifts in a time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import is_weekend
from kerbside.operators.moments import (
    merge_moments,
    compute_moments,
    pooled_mean,
    with_running_moments,
)
from kerbside.operators.panels import filter_level
from kerbside.schemas import OPERATOR_LEVEL
from kerbside.scratch import IterativeStager

# Minimum segment length, in days, for a level to count as sustained.
MIN_DAYS = 2

# Floor on the standard deviation, or one extra bus in a constant fleet would score infinitely high.
MIN_SPREAD = 1.0

# Successive polls are highly autocorrelated, so a change point needs many standard errors.
MIN_SCORE = 10

# Floating-point tolerance for shifts and score differences.
_EPSILON = 1e-9


def detect_fleet_level_shifts(
    history: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Run ``find_change_point`` on each operator's fleet, net of daily and weekly seasonality."""
    residuals = daily_residuals(hourly_fleet_moments(history), ["operator_id"])
    return find_change_point(residuals, ["operator_id"], min_days)


def fleet_levels(
    history: DataFrame, min_score: float = MIN_SCORE, min_days: int = MIN_DAYS
) -> DataFrame:
    """Segment each operator's history at every change point scoring above ``min_score``.

    Each segment has a ``first_date``, ``last_date`` and ``snapshots`` count, plus the mean
    (``offset``) and standard deviation (``spread``) of the fleet's residuals from its seasonal
    baseline. Uses binary segmentation (Scott and Knott, 1974): each iteration splits every open
    segment at its highest-scoring change point.
    """
    segment_key = ["operator_id", "first_date"]
    date = F.col("date")
    shift_date = F.col("shift_date")
    first_date = F.min(date).over(Window.partitionBy("operator_id"))
    residuals = daily_residuals(hourly_fleet_moments(history), ["operator_id"])
    stager = IterativeStager()
    residuals = stager.save(
        residuals.withColumns({"first_date": first_date, "is_open": F.lit(True)})
    )
    while not (open_segments := residuals.filter("is_open")).isEmpty():
        shifts = find_change_point(open_segments, segment_key, min_days).filter(
            F.col("score") > min_score
        )
        first_date = F.when(date >= shift_date, shift_date).otherwise(
            F.col("first_date")
        )
        residuals = stager.save(
            residuals.join(shifts.select(*segment_key, shift_date), segment_key, "left")
            .withColumns({"first_date": first_date, "is_open": shift_date.isNotNull()})
            .drop(shift_date)
        )
    segment_window = Window.partitionBy(*segment_key)
    return merge_moments(
        residuals.withColumn("last_date", F.max(date).over(segment_window)),
        [*segment_key, "last_date"],
    ).selectExpr(
        *segment_key,
        "last_date",
        "n AS snapshots",
        "mean AS offset",
        "sqrt(m2 / n) AS spread",
    )


def hourly_fleet_moments(history: DataFrame) -> DataFrame:
    """Compute fleet size moments per operator, ``date`` and ``hour`` in a single scan."""
    time_columns = F.to_date("snapshot_ts").alias("date"), F.hour("snapshot_ts").alias(
        "hour"
    )
    return compute_moments(
        filter_level(history, OPERATOR_LEVEL),
        ["operator_id", *time_columns],
        "total_buses",
    )


def daily_residuals(hourly_moments: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute daily moments of residuals from the mean for each hour and weekday/weekend group."""
    seasonal_window = Window.partitionBy(*key, "hour", is_weekend(F.col("date")))
    # A key has 24 rows a day regardless of volume, so one shuffle by key serves all later windows.
    residuals = hourly_moments.repartition(*key).withColumn(
        "mean", F.col("mean") - pooled_mean(seasonal_window)
    )
    return merge_moments(residuals, [*key, "date"])


def find_change_point(
    daily_moments: DataFrame, key: Sequence[str], min_days: int = MIN_DAYS
) -> DataFrame:
    """Find each key's highest-scoring ``shift_date`` with at least ``min_days`` on each side.

    ``shift`` is the later mean minus the earlier, ``spread`` is the pooled standard deviation of
    the two segments, and ``score`` is the absolute shift in standard errors. Ties are broken by
    earliest date.
    """
    key_window = Window.partitionBy(*key)
    asc_window = key_window.orderBy("date")
    desc_window = key_window.orderBy(F.desc("date"))
    before = F.col("before")
    after = F.col("after")
    score = F.col("score")
    total_count = before["n"] + after["n"]
    mean_diff = after["mean"] - before["mean"]
    shift = F.when(F.abs(mean_diff) >= _EPSILON, mean_diff).otherwise(0.0)
    stddev = F.greatest(
        F.sqrt((before["m2"] + after["m2"]) / total_count), F.lit(MIN_SPREAD)
    )
    date_bounds = F.lag("date", min_days), F.lead("date", min_days - 1)
    has_min_days = F.isnotnull(date_bounds[0].over(asc_window)) & F.isnotnull(
        date_bounds[1].over(asc_window)
    )
    candidates = (
        daily_moments.transform(with_running_moments, desc_window, "after")
        .transform(with_running_moments, asc_window, "before")
        .withColumns(
            {"before": F.lag(before).over(asc_window), "has_room": has_min_days}
        )
        .filter("has_room")
        .select(
            *key,
            F.col("date").alias("shift_date"),
            before["n"].alias("rows_before"),
            after["n"].alias("rows_after"),
            shift.alias("shift"),
            stddev.alias("spread"),
            (
                F.abs(shift) / stddev * F.sqrt(before["n"] * (after["n"] / total_count))
            ).alias("score"),
        )
    )
    earliest_best_date = F.min(
        F.when(score >= F.col("best") - _EPSILON, F.col("shift_date"))
    )
    return (
        candidates.withColumn("best", F.max(score).over(key_window))
        .withColumn("chosen", earliest_best_date.over(key_window))
        .filter("shift_date = chosen")
        .select(*candidates.columns)
    )
