"""Incident analysis: root causes of silence alerts and outcomes of stall alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import CADENCE, DAY, minutes_between
from kerbside.operators.positions import is_in_service
from kerbside.operators.sequences import MAX_GAP, with_next
from kerbside.operators.time_joins import as_of_join, interval_join
from kerbside.operators.tracks import ROUTE, stall_alerts, build_tracks, trips
from kerbside.operators.trends import reporting_gaps
from kerbside.scratch import staged


def silences(positions: DataFrame, limit: timedelta = MAX_GAP) -> DataFrame:
    """Compute the batch equivalent of ``stream_silence_alerts`` from positions in any order.

    A silence lasts until ``end_ts``: its ``resumed_ts``, or else the latest snapshot overall.
    """
    snapshot_ts = F.col("snapshot_ts")
    resumed_ts = F.col("next.snapshot_ts")
    detail_cols = ["operator_id", "service_id", "lat", "lon"]
    return (
        with_next(build_tracks(positions, *ROUTE, "lat", "lon"), ["plate"])
        .withColumns(
            {
                "resumed_ts": resumed_ts,
                "end_ts": F.coalesce(resumed_ts, _latest_snapshot_ts(positions)),
            }
        )
        .filter(is_in_service() & (F.col("end_ts") > snapshot_ts + limit))
        .select(
            "plate",
            snapshot_ts.alias("last_seen_ts"),
            *detail_cols,
            "resumed_ts",
            "end_ts",
        )
    )


def classify_silences(positions: DataFrame, limit: timedelta = MAX_GAP) -> DataFrame:
    """Classify the ``cause`` of each of the ``silences`` as ``feed`` or ``bus``.

    Missed polls trigger alerts for a whole fleet, masking the few real GPS unit failures.
    ``unpolled_min`` is the part of ``silent_min`` during which a poll was overdue in one of the
    operator's ``reporting_gaps``, and ``feed_gaps`` counts those gaps. The cause is ``feed`` if
    the remaining duration does not exceed ``limit``.
    """
    silences_df = staged(silences(positions, limit).drop("lat", "lon"))
    due_ts = (F.col("gap_start") + CADENCE).alias("due_ts")
    gaps = reporting_gaps(positions).select("operator_id", due_ts, "gap_end")
    joined = interval_join(
        gaps,
        silences_df,
        ["operator_id"],
        ("due_ts", "gap_end"),
        ("last_seen_ts", "end_ts"),
    )
    overlap = F.least("gap_end", "end_ts") - F.greatest("due_ts", "last_seen_ts")
    start = F.col("last_seen_ts")
    end = F.col("end_ts")
    adjusted_start = start + F.coalesce("unpolled", F.lit(timedelta(0)))
    return (
        joined.filter(overlap > timedelta(0))
        .select(*silences_df.columns, overlap.alias("unpolled"))
        .unionByName(silences_df, allowMissingColumns=True)
        .groupBy(*silences_df.columns)
        .agg(
            F.count("unpolled").alias("feed_gaps"), F.sum("unpolled").alias("unpolled")
        )
        .select(
            *silences_df.drop("end_ts").columns,
            minutes_between(start, end).alias("silent_min"),
            "feed_gaps",
            minutes_between(start, adjusted_start).alias("unpolled_min"),
            F.when(end > adjusted_start + limit, "bus")
            .otherwise("feed")
            .alias("cause"),
        )
    )


def stall_outcomes(positions: DataFrame, max_wait: timedelta = DAY) -> DataFrame:
    """Join each of the ``stall_alerts`` to the bus's next trip starting within ``max_wait``.

    The ``outcome`` is ``same_service`` or ``reassigned``. If no trip matches it is ``withdrawn``,
    or ``pending`` if the data ends before ``max_wait`` has elapsed.
    """
    next_trips = trips(positions).selectExpr(
        "plate", "start_ts AS next_trip_ts", "service_id AS next_service_id"
    )
    alert_ts = F.col("alert_ts")
    next_trip_ts = F.col("next_trip_ts")
    outcome = (
        F.when(F.col("next_service_id") == F.col("service_id"), "same_service")
        .when(next_trip_ts.isNotNull(), "reassigned")
        .when(alert_ts + max_wait < _latest_snapshot_ts(positions), "withdrawn")
        .otherwise("pending")
    )
    joined = as_of_join(
        staged(stall_alerts(positions)),
        staged(next_trips),
        ["plate"],
        "alert_ts",
        "next_trip_ts",
        direction="forward",
        tolerance=max_wait,
    )
    return joined.withColumns(
        {"wait_min": minutes_between(alert_ts, next_trip_ts), "outcome": outcome}
    )


def _latest_snapshot_ts(positions: DataFrame) -> Column:
    return positions.agg(F.max("snapshot_ts")).scalar()
