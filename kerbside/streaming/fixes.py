"""Streaming deduplication of GPS fixes, with state bounded to about one hour."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.operators.feed_health import GPS_FIX_COLUMNS, usable_transmissions
from kerbside.schemas import RECORD_KEY
from kerbside.scratch import cached
from kerbside.session import run_concurrently
from kerbside.sources.stores import append_new_rows
from kerbside.sources.table import Table
from kerbside.streaming.sinks import initialize_schema, start
from kerbside.streaming.watermarks import (
    EVENT_TIME,
    require_slowest_watermark,
    with_watermark,
)

# A fix is late if it lands more than this long after its GPS timestamp.
MAX_DELAY = timedelta(minutes=60)

_CAPTURE_OPERATOR_KEY = ["capture_id", "operator_id"]
_TRANSMISSION_KEY = [*RECORD_KEY, "transmission"]
_FIX_COLUMNS = ["plate", "gps_ts", *GPS_FIX_COLUMNS, "landed_ts", *_TRANSMISSION_KEY]


def stream_gps_dedup(
    captures: DataFrame,
    output_path: str,
    checkpoint: str,
    every: timedelta | None = None,
    max_delay: timedelta = MAX_DELAY,
    disorder: timedelta = timedelta(0),
) -> StreamingQuery:
    """Deduplicate usable transmissions and write three tables under ``output_path``.

    ``late`` holds those that landed more than ``max_delay`` after their GPS time, with ``reason``
    set to ``delayed``. Of the rest, ``fixes`` holds the first arrival per plate and GPS time.
    ``counts`` holds total transmissions per capture and operator, so that
    ``transmission_outcomes`` can reconcile them.

    A fix is evicted from state once any further duplicate would be late. Eviction follows landing
    time, so a device whose clock runs ahead does not affect others. Captures should be read in
    landing order, within a tolerance of ``disorder``. A capture that is further behind may contain
    fixes older than the watermark. Those go to ``late`` as ``overtaken``, so a transmission is only
    dropped if it duplicates an emitted fix.
    """
    spark = captures.sparkSession
    require_slowest_watermark(spark)
    is_delayed = F.col("gps_ts") + max_delay < F.col("landed_ts")
    transmissions = usable_transmissions(captures, "landed_ts").select(*_FIX_COLUMNS)
    # Without the coalesce, Spark would infer a not-null filter on this branch's scans only, which
    # would stop the two branches from reusing one scan and shuffle of the oversized captures.
    on_time = transmissions.filter(F.coalesce(~is_delayed, F.lit(False)))
    deduplicated = _deduplicate_fixes(on_time, captures, max_delay, disorder)
    stream = transmissions.select(F.struct(*_FIX_COLUMNS).alias("sent")).unionByName(
        deduplicated, True
    )

    def split_by_table(
        batch: DataFrame, cutoff: datetime
    ) -> dict[str, tuple[DataFrame, list[str]]]:
        incoming = batch.filter(F.isnotnull("sent")).select("sent.*")
        counts = incoming.groupBy(*_CAPTURE_OPERATOR_KEY, "landed_ts").agg(
            F.count("*").alias("transmissions")
        )
        reason = F.when(is_delayed, "delayed")
        reason = reason.when(
            F.col("gps_ts") < timestamp_ntz_literal(cutoff), "overtaken"
        )
        return {
            "counts": (counts, _CAPTURE_OPERATOR_KEY),
            "fixes": (
                batch.filter(F.isnotnull("passed")).select("passed.*"),
                _TRANSMISSION_KEY,
            ),
            "late": (
                incoming.withColumn("reason", reason).dropna(subset="reason"),
                _TRANSMISSION_KEY,
            ),
        }

    tables = {
        name: Table(spark, f"{output_path}/{name}", rows.schema, "landed_ts")
        for name, (rows, _) in split_by_table(stream, datetime.max).items()
    }

    def append(
        name: str, rows: DataFrame, key: list[str], id_range: Sequence[int | None]
    ) -> None:
        append_new_rows(rows, tables[name], key, id_range)
        initialize_schema(tables[name])

    def write_batch(updates: DataFrame) -> None:
        with cached(updates) as batch:
            cutoff, id_ranges = _collect_batch_bounds(batch, is_delayed)
            write_tasks = (
                partial(append, name, rows, key, id_ranges.get(name, ()))
                for name, (rows, key) in split_by_table(batch, cutoff).items()
            )
            run_concurrently(spark, *write_tasks)

    return start(stream, write_batch, checkpoint, every, "update")


def transmission_outcomes(spark: SparkSession, output_path: str) -> DataFrame:
    """Count passed, duplicate and late transmissions per capture and operator."""
    counts, fixes, late = (
        Table(spark, f"{output_path}/{name}").read()
        for name in ("counts", "fixes", "late")
    )
    total = F.sum("transmissions")
    passed_count = F.count("passed_ts")
    late_count = F.count("late_ts")
    return (
        counts.unionByName(
            fixes.select(*_CAPTURE_OPERATOR_KEY, F.col("gps_ts").alias("passed_ts")),
            True,
        )
        .unionByName(
            late.select(*_CAPTURE_OPERATOR_KEY, F.col("gps_ts").alias("late_ts")), True
        )
        .groupBy(*_CAPTURE_OPERATOR_KEY)
        .agg(
            total.alias("transmissions"),
            passed_count.alias("passed"),
            (total - passed_count - late_count).alias("duplicates"),
            late_count.alias("late"),
            F.max("passed_ts").alias("newest_passed_ts"),
        )
    )


def _collect_batch_bounds(
    batch: DataFrame, is_delayed: Column
) -> tuple[datetime, dict[str, list[int | None]]]:
    """Collect the batch's earliest ``checked_ts`` and each table's capture id range in one pass.

    The watermark filters by time, so it dropped every fix before the earliest checked one. If it
    dropped any, the range for ``late`` is omitted, since this pass cannot yet identify those rows.
    """
    id_columns = {
        "counts": F.col("capture_id"),
        "fixes": F.col("passed.capture_id"),
        "late": F.when(is_delayed, F.col("capture_id")),
    }
    bounds = batch.select("sent.*", "passed", "checked_ts").agg(
        F.min("checked_ts"),
        F.min(F.when(~is_delayed, F.col("gps_ts"))),
        *(F.array(F.min(column), F.max(column)) for column in id_columns.values()),
    )
    min_checked_ts, min_on_time_ts, *ranges = bounds.first()
    cutoff = min_checked_ts or datetime.max
    id_ranges = dict(zip(id_columns, ranges))
    if min_on_time_ts and min_on_time_ts < cutoff:
        del id_ranges["late"]
    return cutoff, id_ranges


def _deduplicate_fixes(
    on_time: DataFrame, captures: DataFrame, max_delay: timedelta, disorder: timedelta
) -> DataFrame:
    """Emit ``checked_ts`` for each fix checked against state, plus ``passed`` if the fix is new.

    A fix's event time is its expiry time. Landing times are unioned in as rows without a fix:
    Spark uses the minimum of the two watermarks, so no fix is evicted before it expires.
    """
    first = F.col("first")
    # In a stream, current_timestamp() is the batch timestamp, even on replay, so it orders batches.
    arrival_order = (
        F.current_timestamp().alias("batch_ts"),
        "landed_ts",
        *_TRANSMISSION_KEY,
    )
    candidates = on_time.select(
        "plate", "gps_ts", F.struct(*arrival_order, *GPS_FIX_COLUMNS).alias("first")
    )
    landing_times = with_watermark(captures, F.col("landed_ts"), disorder).select(
        EVENT_TIME
    )
    return (
        with_watermark(candidates, F.col("gps_ts") + max_delay, disorder)
        .unionByName(landing_times, allowMissingColumns=True)
        .groupBy("plate", "gps_ts", EVENT_TIME)
        .agg(F.min(first).alias("first"))
        .select("plate", "gps_ts", "first.*")
        .select(
            F.col("gps_ts").alias("checked_ts"),
            F.when(
                F.col("batch_ts") == F.current_timestamp(), F.struct(*_FIX_COLUMNS)
            ).alias("passed"),
        )
    )
