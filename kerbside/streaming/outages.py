"""Streaming sessionization of failed feed responses into outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import (
    HOUR,
    MICROSECOND,
    as_utc_timestamp,
    time_bucket_index,
)
from kerbside.operators.responses import STATUS_OK, classify_responses
from kerbside.operators.sequences import with_start
from kerbside.operators.trends import REPORTING_GAP_THRESHOLD
from kerbside.scratch import cached
from kerbside.sources.table import Table
from kerbside.streaming.sinks import start


def stream_feed_outages(
    responses: DataFrame,
    outages_path: str,
    checkpoint: str,
    every: timedelta | None = None,
    gap: timedelta = REPORTING_GAP_THRESHOLD,
) -> StreamingQuery:
    """Maintain the ``feed_outages`` table, regardless of the order in which files are read.

    Late files are always included and may merge two outages, so sessions are never closed. State
    still stays small: at most four rows per status and hour.
    """
    outages = Table(responses.sparkSession, outages_path)

    def write_batch(batch: DataFrame) -> None:
        with cached(batch) as sessions:
            outages.replace(_merge_outage_sessions(sessions, gap))

    return start(
        _sessionize_by_hour(responses, gap), write_batch, checkpoint, every, "complete"
    )


def feed_outages(
    responses: DataFrame, gap: timedelta = REPORTING_GAP_THRESHOLD
) -> DataFrame:
    """Group failures with the same ``status`` that landed at most ``gap`` apart into outages.

    Each outage has a ``start_ts``, ``end_ts`` and ``files`` count. It is ``ongoing`` if the latest
    file of any status landed within ``gap`` of its end.
    """
    return _merge_outage_sessions(_sessionize_by_hour(responses, gap), gap)


def _sessionize_by_hour(responses: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize per status and hour. Status has low cardinality, so the hour adds parallelism."""
    landed_ts = F.col("landed_ts")
    session = F.session_window(
        as_utc_timestamp(landed_ts), f"{gap // MICROSECOND} microseconds"
    )
    return (
        classify_responses(responses)
        .select("status", landed_ts, time_bucket_index(landed_ts, HOUR).alias("hour"))
        .groupBy("status", "hour", session)
        .agg(
            F.min(landed_ts).alias("start_ts"),
            F.max(landed_ts).alias("end_ts"),
            F.count("*").alias("files"),
        )
    )


def _merge_outage_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    start_ts = F.col("start_ts")
    end_ts = F.col("end_ts")
    status_window = Window.partitionBy("status").orderBy(start_ts)
    is_continuation = start_ts <= F.lag(end_ts).over(status_window) + gap
    return (
        sessions.filter(F.col("status") != STATUS_OK)
        .transform(with_start, is_continuation, start_ts, status_window, "outage")
        .groupBy("status", F.col("outage").alias("start_ts"))
        .agg(F.max(end_ts).alias("end_ts"), F.sum("files").alias("files"))
        .withColumn("ongoing", end_ts + gap >= sessions.agg(F.max(end_ts)).scalar())
    )
