"""Watermark helpers for timestamps without a time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from kerbside.functions.clock import as_utc_timestamp

EVENT_TIME = "event_time"

# Spark tracks watermarks at millisecond resolution.
WATERMARK_MARGIN = timedelta(milliseconds=1)

_WATERMARK_POLICY_KEY = "spark.sql.streaming.multipleWatermarkPolicy"


def with_watermark(df: DataFrame, event_time: Column, disorder: timedelta) -> DataFrame:
    """Add ``event_time`` as ``EVENT_TIME``, with a watermark allowing rows up to ``disorder`` late.

    Spark drops rows exactly at the watermark, so the delay includes an extra ``WATERMARK_MARGIN``.
    This lets rows with the same timestamp span micro-batches even when ``disorder`` is zero. The
    watermark starts at the Unix epoch, so event times must be later than that.
    """
    delay = f"{-(-disorder // WATERMARK_MARGIN) + 1} milliseconds"
    return df.withColumn(EVENT_TIME, as_utc_timestamp(event_time)).withWatermark(
        EVENT_TIME, delay
    )


def require_slowest_watermark(spark: SparkSession) -> None:
    """Raise ``RuntimeError`` unless the session's multiple-watermark policy is ``min``."""
    if spark.conf.get(_WATERMARK_POLICY_KEY).lower() != "min":
        raise RuntimeError(f"this job needs {_WATERMARK_POLICY_KEY} to be min")
